"""Business rules of the marts and dashboard queries, each tested on a minimal input."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from earshot.operators.sessions import SessionRule
from earshot.queries import dashboard, marts
from tests.compare import values
from tests.rows import play, sound


def test_inactivity_gap_splits_sessions(spark, data):
    times = ["10:00:00", "10:04:00", "10:08:00", "11:00:00", "11:04:00"]
    data_dir = data(
        raw_plays=[*map(play, times), play("10:00:00", listener=2), play(None)]
    )
    sessions_df = marts.listening_sessions(spark, data_dir)
    session_sizes = values(sessions_df, "listener_id", "session_id", "tracks_played")
    assert session_sizes == [(1, 1, 3), (1, 2, 2), (2, 1, 1)]


@pytest.mark.parametrize(
    ("mode", "expected"), [("boundary", [1, 1, 2]), ("elapsed", [1, 2, 2])]
)
def test_gap_mode_uses_minute_boundaries_or_elapsed_time(spark, data, mode, expected):
    pairs = [
        ("10:00:00", "10:30:00"),
        ("10:00:00", "10:30:59"),
        ("10:00:59", "10:31:00"),
    ]
    plays = [play(time, listener=i) for i, pair in enumerate(pairs) for time in pair]
    sessionized_df = marts.session_plays(spark, data(raw_plays=plays), gap_mode=mode)
    assert dict(values(sessionized_df, "listener_id", "session_id")) == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("arguments", [(0, "boundary"), (30, "rounded")])
def test_session_rule_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        SessionRule(*arguments)


def test_session_spanning_midnight_orders_artists_by_first_play(spark, data):
    plays = [
        play("23:50:00", "sad", "B"),
        play("23:55:00", "happy", None),
        play("2024-01-02T00:05:00Z", "happy", "A"),
        play("2024-01-02T00:10:00Z", "sad", "B"),
    ]
    features = [sound("sad", energy=0, valence=0), sound("happy", energy=1, valence=1)]
    sessions_df = marts.listening_sessions(
        spark, data(raw_plays=plays, raw_features=features)
    )
    columns = (
        "artists",
        "dominant_mood",
        "total_minutes",
        "session_start_hour",
        "first_play_hour",
    )
    assert values(sessions_df, *columns) == [("B, A", "happy", 12, 0, 23)]


def test_daily_top_artist_ignores_nulls_and_breaks_ties_by_name(spark, data):
    artists = ["B", "B", "A", "A", None, None, None]
    plays = [
        play(f"10:0{minute}:00", artist=artist) for minute, artist in enumerate(artists)
    ]
    daily_df = marts.daily_listening(spark, data(raw_plays=plays))
    assert values(daily_df, "tracks_played", "unique_artists", "top_artist") == [
        (7, 2, "A")
    ]


def test_local_daily_listening_handles_dst_transition(spark, data):
    data_dir = data(
        raw_plays=[play("2024-03-30T23:30:00Z"), play("2024-03-31T21:30:00Z")]
    )
    daily_df = marts.local_daily_listening(spark, data_dir, zone="Europe/Berlin")
    assert values(daily_df, "play_date", "first_hour", "last_hour") == [
        (date(2024, 3, 31), 0, 23)
    ]


def test_timeline_kpis_cover_90_active_days_and_round_half_to_even(spark, data):
    days = [date(2023, 1, 1) + timedelta(2 * i) for i in range(100)]
    plays = [
        play(f"{day}T10:00:00Z", listener=listener, duration_ms=duration_ms)
        for day in days
        for listener, duration_ms in [(1, 150_000), (2, 210_000)]
    ]
    kpis_df = dashboard.timeline_kpis(spark, data(raw_plays=plays))
    assert values(kpis_df, "avg_daily_minutes", "days_tracked") == [(2, 90), (4, 90)]


def test_top_artists_respects_limit_with_ties(spark, data):
    artist_ids = [f"a{i:02d}" for i in range(21)]
    data_dir = data(
        raw_plays=[play("10:00:00", artist, artist) for artist in reversed(artist_ids)]
    )
    top_artists = values(dashboard.top_artists(spark, data_dir), "rank", "artist_id")
    assert top_artists == list(enumerate(artist_ids[:20], start=1))


def test_artist_audio_profile_caps_tempo_and_preserves_nulls(spark, data):
    tempos = {"fast": 250, "slow": 100, "unknown": None}
    data_dir = data(
        raw_plays=[play("10:00:00", name, name) for name in tempos],
        raw_features=[sound(name, tempo=tempo) for name, tempo in tempos.items()],
    )
    df = dashboard.artist_audio_profile(spark, data_dir).filter(
        "category = 'Tempo (norm)'"
    )
    assert dict(values(df, "artist_name", "value")) == {
        "fast": 1,
        "slow": 0.5,
        "unknown": None,
    }
