"""Tests for the ML models: brute-force comparisons, holdout evaluation and label leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earshot.learning import neighbours
from earshot.learning.neighbours import nearest_neighbours
from earshot.learning.sound import build_audio_vectors
from earshot.plans import training
from earshot.queries import models
from earshot.queries.readers import read_features
from earshot.sources.inputs import INPUT_PARTITIONS_SETTING
from tests.compare import run_definition, to_records, run_sql, values
from tests.rows import UNIT_INTERVAL_FEATURES, play, sound, utc


def load_valid_feature_vectors(data_dir: str) -> dict[str, np.ndarray]:
    features = {}
    for row in to_records(run_definition("staged_features", data_dir)):
        unit_features = [row[name] for name in UNIT_INTERVAL_FEATURES]
        if None not in (row["track_id"], row["tempo"], *unit_features):
            if (
                row["tempo"] >= 0
                and 0 <= min(unit_features)
                and max(unit_features) <= 1
            ):
                features[row["track_id"]] = np.array(
                    [*unit_features, min(row["tempo"] / 200, 1)]
                )
    return features


def read_evaluation(warehouse, name: str) -> dict:
    (row,) = to_records(warehouse[f"{name}_evaluation"].read())
    return row


def make_points_df(spark, vectors: np.ndarray, is_candidate: np.ndarray):
    ids = [f"{i:05d}" for i in range(len(vectors))]
    columns = {"id": ids, "vector": vectors.tolist(), "is_candidate": is_candidate}
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize(
    "sizes", [{"cell_size": 8}, {"cell_size": 200, "group_size": 40}]
)
def test_exact_knn_matches_brute_force_with_duplicates_dense_clusters_and_outliers(
    spark, sizes
):
    rng = np.random.default_rng(3)
    uniform = rng.random((400, 8))
    grid = rng.integers(2, size=(150, 8))
    cluster = 0.3 + 1e-9 * rng.random((150, 8))
    duplicates = np.full((350, 8), 0.5)
    vectors = rng.permutation(
        np.vstack([uniform, grid, cluster, duplicates, np.full((1, 8), 40)])
    )
    is_candidate = rng.random(len(vectors)) < 0.8

    actual = values(
        nearest_neighbours(make_points_df(spark, vectors, is_candidate), k=5, **sizes)
    )
    expected = []
    for i, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        sorted_indices = np.argsort(distances, kind="stable")
        candidates = [j for j in sorted_indices if is_candidate[j] and j != i]
        for rank, j in enumerate(candidates[:5], start=1):
            expected.append((f"{i:05d}", rank, f"{j:05d}", distances[j]))
    assert actual == expected


def test_approximate_knn_has_high_recall_with_default_reach(spark):
    vectors = np.random.default_rng(4).random((3000, 8))
    points_df = make_points_df(spark, vectors, np.ones(len(vectors), bool))
    knn_df = nearest_neighbours(
        points_df, k=10, reach=models.sound.DEFAULT_REACH, cell_size=50
    )
    distances = np.array([row[-1] for row in values(knn_df)]).reshape(len(vectors), 10)
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - v, axis=1))[10] for v in vectors]
    )
    assert np.mean(distances <= kth_distances[:, None]) > 0.99


def test_knn_group_sizes_stay_bounded_with_sparse_candidates(spark, monkeypatch):
    max_group_sizes = {}

    def spy_on(name: str, size_fn) -> None:
        def wrapper(*args, original=getattr(neighbours, name)):
            groups = original(*args)
            max_group_sizes[name] = max(row[-1] for row in size_fn(groups).collect())
            return groups

        monkeypatch.setattr(neighbours, name, wrapper)

    spy_on("home_groups", lambda df: df.groupBy("cell", "block").count())
    spy_on(
        "visiting_groups",
        lambda dfs: dfs[0].groupBy("cell", "block").agg(F.sum(F.size("ids"))),
    )
    vectors = np.random.default_rng(5).random((100_000, 8))
    points_df = make_points_df(spark, vectors, np.arange(len(vectors)) < 1000)
    assert nearest_neighbours(points_df, k=1, group_size=2000).count() == len(vectors)
    assert (
        max_group_sizes["home_groups"] < 3000
        and max_group_sizes["visiting_groups"] < 8000
    )


def test_similar_tracks_cover_all_valid_tracks_with_exact_distances(spark, odd_dir):
    features = load_valid_feature_vectors(odd_dir)
    matches_by_track = defaultdict(list)
    for track, _, neighbour, distance in values(
        models.similar_tracks(spark, odd_dir, k=30)
    ):
        assert distance == pytest.approx(
            np.linalg.norm(features[track] - features[neighbour])
        )
        matches_by_track[track].append((distance, neighbour))
    assert matches_by_track.keys() == features.keys()
    for track, matches in matches_by_track.items():
        assert matches == sorted(matches)
        assert sorted(neighbour for _, neighbour in matches) == sorted(
            features.keys() - {track}
        )


def test_clusters_are_compact_and_stored_centroids_assign_tracks(
    spark, sample_dir, warehouse
):
    features = load_valid_feature_vectors(sample_dir)
    result_df = models.track_sound_clusters(spark, sample_dir, root=warehouse.root)
    tracks, cluster_ids, distances = map(np.array, zip(*values(result_df.drop("mood"))))
    assert list(tracks) == sorted(features)
    vectors = np.array([features[track] for track in tracks])
    centroids = np.array([vectors[cluster_ids == i].mean(axis=0) for i in range(8)])
    assert distances == pytest.approx(
        np.linalg.norm(vectors - centroids[cluster_ids], axis=1)
    )
    assert (distances**2).sum() <= 0.4 * ((vectors - vectors.mean(axis=0)) ** 2).sum()

    nearest = np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == cluster_ids) >= 0.95
    assigned_df = training.assign_to_clusters(
        warehouse, build_audio_vectors(read_features(spark, sample_dir))
    )
    assert values(assigned_df, "track_id", "cluster_id") == list(zip(tracks, nearest))


@pytest.mark.parametrize("distinct", [1, 3, 9])
def test_cluster_count_is_min_of_k_and_distinct_vectors(spark, data, distinct):
    energies = [0.1] * 200 + [0.1 + 0.8 * 0.1**power for power in range(distinct - 1)]
    features = [
        sound(f"{energy}/{n}", energy=energy) for n, energy in enumerate(energies)
    ]
    result_df = models.track_sound_clusters(spark, data(raw_features=features))
    assignments = values(result_df, "track_id", "cluster_id")
    energy_clusters = {
        (track.split("/")[0], cluster_id) for track, cluster_id in assignments
    }
    assert len(energy_clusters) == distinct
    assert {cluster_id for _, cluster_id in energy_clusters} == set(
        range(min(distinct, 8))
    )


def test_mood_estimates_halve_mean_baseline_error(spark, sample_dir, warehouse):
    estimates = to_records(
        models.missing_mood_estimates(spark, sample_dir, root=warehouse.root)
    )
    played_tracks = values(run_definition("distinct_track_ids", sample_dir))
    assert sorted((row["track_id"],) for row in estimates) == played_tracks
    metrics = read_evaluation(warehouse, "mood_estimates")
    for target in ("energy", "valence"):
        assert all(0 <= row[f"estimated_{target}"] <= 1 for row in estimates)
        pairs = [
            (row[target], row[f"estimated_{target}"])
            for row in estimates
            if row["labelled"]
        ]
        labels, predictions = np.array(pairs).T
        errors = (
            np.abs(labels - predictions).mean(),
            np.abs(labels - labels.mean()).mean(),
        )
        reported_errors = (
            metrics[f"{target}_error"],
            metrics[f"baseline_{target}_error"],
        )
        assert reported_errors == pytest.approx(errors)
        assert errors[0] < errors[1] / 2


def test_track_features_do_not_leak_into_own_mood_estimate(spark, data):
    tracks = ["own", "own", "other", "own", None, "", "unknown"]
    plays = [
        play(f"10:0{n}:00", track, album_id="al") for n, track in enumerate(tracks)
    ]
    plays.append(play(None, "stray", artist=None))

    def estimate_energy(*own_features: dict) -> dict:
        data_dir = data(
            raw_plays=plays, raw_features=[sound("other", energy=0.3), *own_features]
        )
        result_df = models.missing_mood_estimates(spark, data_dir)
        return dict(values(result_df, "track_id", "estimated_energy"))

    labelled = estimate_energy(sound("own", energy=0.987654321))
    unlabelled = estimate_energy()
    assert labelled.keys() == {"own", "other", "unknown", "stray"}
    assert labelled["own"] == unlabelled["own"]
    assert labelled["unknown"] > unlabelled["unknown"]


def test_genre_predictions_outperform_most_frequent_genre_baseline(
    spark, sample_dir, warehouse
):
    artist_genres = run_sql(
        "SELECT artist_id, unnest(genres) FROM artist_genres", sample_dir
    )
    labels = {(artist, genre) for artist, genre in values(artist_genres) if genre}
    features = load_valid_feature_vectors(sample_dir)
    played = set(
        values(run_definition("staged_plays", sample_dir), "artist_id", "track_id")
    )
    track_counts = Counter(
        a for a, track in played if a is not None and track in features
    )
    labelled = {artist for artist, _ in labels} & track_counts.keys()

    predictions = values(
        models.artist_genre_prediction(spark, sample_dir, root=warehouse.root)
    )
    expected = sorted(
        (artist, count, artist in labelled) for artist, count in track_counts.items()
    )
    assert [row[:3] for row in predictions] == expected
    hits = sum((artist, genre) in labels for artist, *_, genre in predictions)
    baseline_hits = max(
        Counter(genre for artist, genre in labels if artist in labelled).values()
    )
    assert hits >= 3 * baseline_hits
    metrics = [len(labelled), hits / len(labelled), baseline_hits / len(labelled)]
    assert list(
        read_evaluation(warehouse, "genre_predictions").values()
    ) == pytest.approx(metrics)


def test_genre_prediction_excludes_own_labels(spark, data):
    data_dir = data(
        raw_plays=[
            play("10:00:00", artist, artist) for artist in ("a", "b", "soundless")
        ],
        raw_features=[sound("a"), sound("b")],
        artist_genres=[
            {"artist_id": "a", "genres": ["folk"]},
            {"artist_id": "b", "genres": [""]},
        ],
    )
    expected = [("a", 1, True, None), ("b", 1, False, "folk")]
    assert values(models.artist_genre_prediction(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_recommendations_match_brute_force_top_k_from_stored_model(
    request, spark, warehouse, folder
):
    data_dir = request.getfixturevalue(folder)
    train_artists, holdout = defaultdict(set), set()
    plays = values(
        run_definition("staged_plays", data_dir),
        "listener_id",
        "artist_id",
        "played_at",
    )
    for listener, artist, played_at in (row for row in plays if None not in row):
        if played_at < utc("2024-04-01"):
            train_artists[listener].add(artist)
        else:
            holdout.add((listener, artist))

    recs = defaultdict(list)
    result_df = models.artist_recommendations(spark, data_dir, root=warehouse.root)
    for listener, rank, artist, score, played_later in values(result_df):
        assert (rank, played_later) == (
            len(recs[listener]) + 1,
            (listener, artist) in holdout,
        )
        recs[listener].append((artist, score))
    assert recs.keys() == train_artists.keys()

    popularity = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    weights = {
        (row[0], row[1]): row[2]
        for row in values(warehouse["recommender_tastes"].read())
    }
    clusters = dict(
        values(warehouse["recommender_artists"].read(), "artist_id", "scene")
    )
    cluster_popularity = Counter(clusters[artist] for artist in popularity.elements())
    baseline_hits = 0
    for listener, played in train_artists.items():
        total_weight = sum(weights[listener, artist] for artist in played)
        unplayed = popularity.keys() - played
        scores = {
            artist: popularity[artist] / popularity.total() / 2 for artist in unplayed
        }
        most_popular = sorted(scores, key=lambda artist: (-popularity[artist], artist))[
            :10
        ]
        baseline_hits += sum((listener, artist) in holdout for artist in most_popular)
        for artist, candidate in product(played, unplayed):
            if clusters[artist] == clusters[candidate]:
                share = popularity[candidate] / cluster_popularity[clusters[candidate]]
                scores[candidate] += (
                    weights[listener, artist] / total_weight * share / 2
                )
        assert dict(recs[listener]) == pytest.approx(
            {a: scores[a] for a, _ in recs[listener]}
        )
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [score for _, score in recs[listener]] == pytest.approx(top_scores)

    metrics = read_evaluation(warehouse, "recommendations")
    assert metrics["baseline_hits"] == baseline_hits
    assert metrics["hits"] >= baseline_hits * 2 / 3


def test_forecast_outperforms_last_week_and_zero_baselines(
    spark, sample_dir, warehouse
):
    mart = run_definition("daily_listening", sample_dir)
    daily_rows = values(mart, "listener_id", "play_date", "tracks_played")
    plays = Counter(
        {(listener, day): count for listener, day, count in daily_rows if day}
    )
    forecasts = values(
        models.listening_forecast(spark, sample_dir, root=warehouse.root)
    )
    train_listeners = {
        listener for listener, day in plays if day < models.FORECAST_START
    }
    assert (
        len(forecasts)
        == len({row[:2] for row in forecasts})
        == 7 * len(train_listeners)
    )
    for listener, day, predicted, actual, last_week in forecasts:
        assert predicted >= 0
        assert (actual, last_week) == (
            plays[listener, day],
            plays[listener, day - timedelta(7)],
        )
    metrics = read_evaluation(warehouse, "forecast")
    assert metrics["error"] == pytest.approx(
        sum((row[2] - row[3]) ** 2 for row in forecasts)
    )
    assert metrics["error"] < min(metrics["last_week_error"], metrics["zero_error"])


def test_forecast_captures_weekly_seasonality_and_ignores_future_plays(spark, data):
    saturdays = [date(2024, 4, 13) - timedelta(weeks=weeks) for weeks in range(12)]
    plays = [
        play(f"{day}T10:00:00Z", listener=listener)
        for day in saturdays
        for listener in (1, 2)
    ]
    plays += [play("2024-04-15T00:00:00Z", listener=listener) for listener in (2, 3)]
    forecasts = values(
        models.listening_forecast(spark, data(raw_plays=[*plays, play(None)]))
    )
    forecast_1, forecast_2 = np.array([row[2] for row in forecasts]).reshape(2, 7)
    assert forecast_1.argmax() == 5
    assert forecast_1 == pytest.approx(forecast_2)
    without_holdout = values(
        models.listening_forecast(spark, data(raw_plays=plays[:-2]))
    )
    assert [row[2] for row in without_holdout] == pytest.approx(
        [*forecast_1, *forecast_2]
    )


def test_tracks_with_similar_embeddings_have_similar_audio_features(
    spark, sample_dir, warehouse
):
    features = load_valid_feature_vectors(sample_dir)
    rows = to_records(
        models.session_track_embeddings(spark, sample_dir, root=warehouse.root)
    )
    assert len(rows) == run_definition("distinct_track_ids", sample_dir).num_rows
    rows = [row for row in rows if row["embedding"] and row["track_id"] in features]
    embeddings = np.array([row["embedding"] for row in rows])
    assert np.linalg.norm(embeddings, axis=1) == pytest.approx(1, abs=1e-5)

    audio_vectors = np.array([features[row["track_id"]] for row in rows])
    nearest = (embeddings @ embeddings.T - 2 * np.eye(len(rows))).argmax(axis=1)
    baseline = np.linalg.norm(audio_vectors[:, None] - audio_vectors, axis=2).mean()
    assert (
        np.linalg.norm(audio_vectors - audio_vectors[nearest], axis=1).mean()
        < 0.6 * baseline
    )
    metrics = read_evaluation(warehouse, "track_embeddings")
    assert metrics["same_artist_cosine"] > metrics["baseline_cosine"] + 0.2


def test_embeddings_are_independent_of_partition_count(spark, sample_dir):
    def train_embeddings(num_partitions: int) -> np.ndarray:
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        for setting in ("spark.sql.shuffle.partitions", INPUT_PARTITIONS_SETTING):
            session.conf.set(setting, num_partitions)
        rows = values(models.session_track_embeddings(session, sample_dir))
        return np.array([embedding for *_, embedding in rows if embedding])

    assert train_embeddings(1) == pytest.approx(train_embeddings(4), abs=1e-3)


def test_track_without_adjacent_tracks_has_no_embedding(spark, data):
    tracks = {
        "10:00:00": "a",
        "10:01:00": "b",
        "10:02:00": None,
        "10:03:00": "c",
        None: "d",
    }
    data_dir = data(raw_plays=[play(time, track) for time, track in tracks.items()])
    rows = values(models.session_track_embeddings(spark, data_dir, dimensions=4))
    embedding_sizes = [(track, len(embedding or [])) for track, _, embedding in rows]
    assert embedding_sizes == [("a", 4), ("b", 4), ("c", 0), ("d", 0)]
