"""Training jobs that write model outputs and evaluate them against a baseline."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame

from earshot.functions.dates import instant
from earshot.learning import (
    clusters,
    embeddings,
    forecast,
    genres,
    moods,
    recommendations,
)
from earshot.learning.embeddings import FactorizationConfig
from earshot.parallel import run_concurrently
from earshot.sources.scratch import ScratchSpace
from earshot.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def cluster_tracks(
    warehouse: Warehouse, audio_features: DataFrame, k: int = 8
) -> DataFrame:
    """Write track clusters to ``sound_clusters`` and centroids to ``sound_cluster_centres``."""
    with ScratchSpace(warehouse.spark) as scratch:
        audio_features = scratch.store(audio_features)
        assignments = clusters.assign_clusters(
            audio_features, clusters.fit_centroids(audio_features, k)
        )
        means = warehouse["sound_cluster_centres"].replace(
            clusters.compute_cluster_means(assignments)
        )
        return warehouse["sound_clusters"].replace(
            clusters.distances_to_means(assignments, means)
        )


def assign_to_clusters(warehouse: Warehouse, audio_features: DataFrame) -> DataFrame:
    """Assign new tracks to the existing clusters without retraining."""
    return clusters.assign_clusters(
        audio_features,
        clusters.collect_centroids(warehouse["sound_cluster_centres"].read()),
    )


def estimate_moods(
    warehouse: Warehouse, plays: DataFrame, features: DataFrame
) -> DataFrame:
    """Write ``mood_estimates`` for all played tracks."""
    with ScratchSpace(warehouse.spark) as scratch:
        estimates = moods.estimate_moods(scratch.store(plays), features)
        stored = warehouse["mood_estimates"].replace(estimates)
    _store_evaluation(warehouse, "mood_estimates", moods.evaluate(stored))
    return stored


def predict_genres(
    warehouse: Warehouse, plays: DataFrame, audio_features: DataFrame, labels: DataFrame
) -> DataFrame:
    """Write ``genre_predictions`` for all played artists that have audio features."""
    stored = warehouse["genre_predictions"].replace(
        genres.predict_genres(plays, audio_features, labels)
    )
    _store_evaluation(warehouse, "genre_predictions", genres.evaluate(stored, labels))
    return stored


def recommend_artists(
    warehouse: Warehouse,
    plays: DataFrame,
    cutoff: datetime,
    count: int = 10,
    community_config: FactorizationConfig = FactorizationConfig(),
) -> DataFrame:
    """Write ``recommendations`` and the ``recommender_*`` tables, trained up to ``cutoff``.

    Plays at or after ``cutoff`` are held out and used only for evaluation.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        plays = scratch.store(plays.filter("artist_id IS NOT NULL"))
        train_plays = plays.filter(f"played_at < {instant(cutoff)}")
        holdout_plays = plays.filter(f"played_at >= {instant(cutoff)}")
        affinities, communities = run_concurrently(
            warehouse.spark,
            lambda: warehouse["recommender_tastes"].replace(
                recommendations.compute_artist_affinities(train_plays)
            ),
            lambda: recommendations.fit_artist_communities(
                train_plays, community_config, scratch
            ),
        )
        artists = recommendations.compute_artist_popularity(
            affinities, communities, scratch
        )
        model = recommendations.RecommenderModel(
            affinities, warehouse["recommender_artists"].replace(artists)
        )

        popular = scratch.store(recommendations.get_popular_unplayed(model, count))
        recommended = recommendations.recommend(model, popular, count)
        recommended = recommendations.mark_played_later(recommended, holdout_plays)
        stored = warehouse["recommendations"].replace(recommended)
        baseline = recommendations.mark_played_later(popular, holdout_plays)
        _store_evaluation(
            warehouse, "recommendations", recommendations.evaluate(stored, baseline)
        )
    return stored


def forecast_listening(
    warehouse: Warehouse, plays: DataFrame, start: date
) -> DataFrame:
    """Write the ``forecast`` of each listener's plays for the week beginning on ``start``."""
    with ScratchSpace(warehouse.spark) as scratch:
        daily_counts = scratch.store(forecast.daily_counts(plays, start))
        weights = forecast.fit_weights(daily_counts)
        log.info("forecast: %s", weights)
        stored = warehouse["forecast"].replace(
            forecast.forecast_week(daily_counts, start, weights)
        )
    _store_evaluation(warehouse, "forecast", forecast.evaluate(stored))
    return stored


def embed_tracks(
    warehouse: Warehouse,
    plays: DataFrame,
    config: FactorizationConfig = FactorizationConfig(),
) -> DataFrame:
    """Write ``track_embeddings`` for all played tracks."""
    with ScratchSpace(warehouse.spark) as scratch:
        plays = scratch.store(plays)
        track_embeddings = embeddings.track_embeddings(plays, config, scratch)
        stored = warehouse["track_embeddings"].replace(track_embeddings)
        _store_evaluation(
            warehouse, "track_embeddings", embeddings.evaluate(stored, plays)
        )
    return stored


def _store_evaluation(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Write the single row of ``metrics`` to ``<name>_evaluation`` and log it."""
    stored = warehouse[f"{name}_evaluation"].replace(metrics)
    log.info("%s: %s", name, stored.first().asDict())
