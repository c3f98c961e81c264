"""Test the reports on small inputs against hand-calculated results."""

from __future__ import annotations

from datetime import date

from earshot.queries import charts, habits, history, loading, playlists, quality
from tests.compare import values
from tests.rows import make_page, play, sound

JAN_1, JAN_8, JAN_22 = (date(2024, 1, day) for day in (1, 8, 22))


def heard(day: str, artists: str, listener: int = 1) -> list[dict]:
    """Build a session on a day in 2024, with one play per letter (used as track and artist ID)."""
    return [
        play(f"2024-{day}T10:{minute:02d}:00Z", artist, artist, listener)
        for minute, artist in enumerate(artists)
    ]


def genres(**genres_by_artist: list) -> list[dict]:
    return [
        {"artist_id": artist, "genres": names}
        for artist, names in genres_by_artist.items()
    ]


def make_playlist_items_page(tracks: str, pull_id: str = "p", **page_kwargs) -> dict:
    items = [
        {
            "added_at": "2024-01-02T00:00:00Z",
            "track": {"id": track, "artists": [{"id": track}]},
        }
        for track in tracks
    ]
    return make_page({"items": items}, pull=pull_id, **page_kwargs)


def test_genre_evolution(spark, data):
    data_dir = data(
        raw_plays=[*heard("01-01", "ab"), *heard("01-14", "ax"), *heard("01-22", "a")],
        artist_genres=genres(a=["folk", "folk"], b=["folk", "pop"], x=[""]),
    )
    shares_df = history.genre_evolution(spark, data_dir).drop("listener_id")
    assert values(shares_df) == [
        ("month", JAN_1, "folk", 3.5, 0.875, 0, 0.875),
        ("month", JAN_1, "pop", 0.5, 0.125, 0, 0.125),
        ("week", JAN_1, "folk", 1.5, 0.75, 0, 0.75),
        ("week", JAN_1, "pop", 0.5, 0.25, 0, 0.25),
        ("week", JAN_8, "folk", 1, 1, 0.75, 0.25),
        ("week", JAN_8, "pop", 0, 0, 0.25, -0.25),
        ("week", JAN_22, "folk", 1, 1, 0, 1),
    ]


def test_top_genre_history(spark, data):
    artists_by_day = {"01-01": "ab", "01-15": "a", "01-22": "abb", "01-29": "a"}
    data_dir = data(
        raw_plays=[
            row
            for day, artists in artists_by_day.items()
            for row in heard(day, artists)
        ],
        artist_genres=genres(a=["folk"], b=["pop"]),
    )
    assert values(history.top_genre_history(spark, data_dir)) == [
        (1, JAN_1, JAN_22, "folk", 2),
        (1, JAN_22, date(2024, 1, 29), "pop", 1),
        (1, date(2024, 1, 29), None, "folk", 1),
    ]


def test_listened_time(spark, data):
    times = ["10:00:00", "10:03:00", "23:59:00", "2024-01-02T00:00:30Z"]
    data_dir = data(raw_plays=[*map(play, times), play("10:04:00", duration_ms=None)])
    assert values(habits.listened_time(spark, data_dir)) == [
        (1, JAN_1, 4, 2, 9, 3 + 1 + 1.5),
        (1, date(2024, 1, 2), 1, 0, 3, 3),
    ]


def test_artist_discovery(spark, data):
    artists_by_day = {"01-05": "ab", "02-05": "accc", "03-05": "bc", "05-05": "c"}
    data_dir = data(
        raw_plays=[
            row for day, ids in artists_by_day.items() for row in heard(day, ids)
        ]
    )
    assert [
        (row[1].month, *row[2:])
        for row in values(habits.artist_discovery(spark, data_dir))
    ] == [
        (1, 2, 2, 0, 0, 0, 1),
        (2, 2, 1, 1, 0, 1, 0.75),
        (3, 2, 0, 1, 1, 1, 0),
        (5, 1, 0, 0, 1, 0, 0),
    ]


def test_streaks_and_lifetime_totals(spark, data):
    plays = [
        *heard("01-01", "ab"),
        *heard("01-02", "a"),
        *heard("01-08", "c"),
        play(None),
    ]
    data_dir = data(raw_plays=plays)
    assert values(habits.listening_streaks(spark, data_dir)) == [
        (1, JAN_1, date(2024, 1, 2), 2, 3, 9, None),
        (1, JAN_8, JAN_8, 1, 1, 3, 5),
    ]
    assert values(habits.lifetime_totals(spark, data_dir)) == [(1, 5, 3, 0.25, 3)]


def test_mood_shares_transitions_and_heatmap(spark, data):
    data_dir = data(
        raw_plays=[*heard("01-01", "hhs"), *heard("01-02", "uh")],
        raw_features=[
            sound("h", energy=1, valence=0.6),
            sound("s", energy=0.19, valence=0),
        ],
    )
    expected_shares = [(1, "happy", 3, 60), (1, "neutral", 1, 20), (1, "sad", 1, 20)]
    assert values(habits.mood_share(spark, data_dir)) == expected_shares
    assert values(habits.mood_transitions(spark, data_dir)) == [
        (1, "happy", "happy", 1, 0.5),
        (1, "happy", "sad", 1, 0.5),
        (1, "neutral", "happy", 1, 1),
    ]
    expected_cells = [(1, 1, 0, 1, 1, 0.25), (1, 9, 6, 3, 1, 0.75)]
    assert values(habits.mood_heatmap(spark, data_dir)) == expected_cells


def test_weekly_artist_chart(spark, data):
    plays = [*heard("01-01", "ab"), *heard("01-07", "b", 2), *heard("01-08", "ba")]
    data_dir = data(raw_plays=[*plays, *heard("01-22", "b")])
    assert values(charts.weekly_artist_chart(spark, data_dir).drop("artist_name")) == [
        (JAN_1, 1, "b", 2, 2, None, 1),
        (JAN_1, 2, "a", 1, 1, None, 1),
        (JAN_8, 1, "a", 1, 1, 2, 2),
        (JAN_8, 2, "b", 1, 1, 1, 2),
        (JAN_22, 1, "b", 1, 1, None, 3),
    ]


def test_next_artists(spark, data):
    data_dir = data(raw_plays=[*heard("01-01", "aabababac"), *heard("01-02", "ac", 2)])
    expected = [("a", 1, "c", 2, 2), ("a", 2, "b", 1, 3), ("b", 1, "a", 1, 3)]
    assert values(charts.next_artists(spark, data_dir)) == expected


def test_credited_artist_plays(spark, data):
    credits = [["a", "b", "a"], [None, "b"], None]
    data_dir = data(
        raw_plays=[play(None, str(n), artist_ids=ids) for n, ids in enumerate(credits)]
    )
    expected = [("a", 1, 0, 1, 1), ("b", 0, 2, 1, 2)]
    assert values(charts.credited_artist_plays(spark, data_dir)) == expected


def test_playlist_changes(spark, data):
    pages = [
        make_playlist_items_page("aabc", "z", extracted="2024-03-01"),
        make_playlist_items_page("dca", "y"),
    ]
    changes_df = playlists.playlist_changes(spark, data(playlist_item_pages=pages))
    assert values(changes_df.drop("listener_id", "playlist_id")) == [
        ("y", "a", "z", 2, 1, "removed"),
        ("y", "b", "z", 1, 0, "removed"),
        ("y", "d", "z", 0, 1, "added"),
    ]


def test_playlist_profile_and_play_share(spark, data):
    data_dir = data(
        raw_plays=[*heard("01-01", "ax"), *heard("01-02", "aa")],
        raw_features=[
            sound("a", energy=1, valence=1),
            sound("b", energy=0.25, tempo=None),
        ],
        playlist_pages=[make_page({"items": [{"id": "l"}]})],
        playlist_item_pages=[make_playlist_items_page("aabc")],
    )
    expected_profile = (1, "l", 4, 3, 3, 0.75, 2.5 / 3, 0.5, 100, "happy")
    assert values(playlists.playlist_audio_profile(spark, data_dir)) == [
        expected_profile
    ]
    assert values(playlists.playlist_play_share(spark, data_dir)) == [
        (1, 4, 3, 2, 0.75, 3, 2)
    ]


def test_late_arrivals_load_counts_and_coverage_gaps(spark, data):
    original, duplicate = (
        play("00:00:00", loaded=day) for day in ("2024-01-03", "2024-01-04")
    )
    items = [
        {"played_at": f"2024-01-0{day}T00:00:00Z", "track": {"id": "t"}}
        for day in (1, 2)
    ]
    data_dir = data(
        raw_plays=[
            original,
            duplicate,
            duplicate,
            play("12:00:00", loaded="2024-01-04"),
        ],
        play_pages=[
            make_page({"items": items}, pull="p"),
            make_page({"items": items[1:]}, pull="q"),
        ],
    )
    assert values(loading.late_arrival_report(spark, data_dir)) == [
        (date(2024, 1, 3), 1, 1, 0, 0, 48),
        (date(2024, 1, 4), 3, 1, 2, 1, 60),
    ]
    counts = values(loading.load_counts(spark, data_dir), "row_count", "current_rows")
    assert counts == [(1, 0), (3, 2)]
    gaps_df = loading.pull_coverage_gaps(spark, data_dir)
    expected = [("p", 2, 1, False), ("q", 1, 0, True)]
    assert (
        values(gaps_df, "pull_id", "pulled_plays", "stored_plays", "possible_gap")
        == expected
    )


def test_feature_revision_impact(spark, data):
    revisions = [
        sound("a", "2024-02-01", energy=1, valence=1),
        sound("b", "2024-02-01", tempo=1),
    ]
    data_dir = data(
        raw_plays=heard("01-01", "aab"), raw_features=[*map(sound, "ab"), *revisions]
    )
    expected = [("a", 0.5, 0.5, 1, 1, "neutral", "happy", 2, 2)]
    assert values(quality.feature_revision_impact(spark, data_dir)) == expected


def test_artist_rename_creates_duplicate_keys_in_artist_and_track_stats(spark, data):
    data_dir = data(raw_plays=[play("10:00:00"), play("11:00:00", artist_name="new")])
    duplicates = values(
        quality.check_unique(spark, data_dir), "model", "key_value", "row_count"
    )
    assert duplicates == [("artist_stats", "a", 2), ("track_stats", "t", 2)]
