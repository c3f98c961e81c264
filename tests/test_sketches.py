"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from earshot.queries import charts
from tests.compare import run_definition, to_records, values
from tests.rows import play, write_tables


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory) -> str:
    """Generate one month with more tracks and sessions than the sketches can store exactly."""
    rng = Random(8)
    plays = []
    for i in range(40_000):
        played_at = datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(31 * 86_400))
        track = i if i % 3 else int(rng.paretovariate(0.3))
        fields = {"listener": rng.randrange(900), "duration_ms": rng.randrange(400_000)}
        plays.append(
            play(f"{played_at.isoformat()}Z", f"t{track}", f"a{track % 7000}", **fields)
        )
    return write_tables(tmp_path_factory.mktemp("long_tail"), raw_plays=plays)


@pytest.fixture(params=["odd_dir", "long_tail_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_timestamped_plays(data_dir: str) -> list[tuple]:
    columns = ("played_at", "listener_id", "track_id", "artist_id")
    return [
        row
        for row in values(run_definition("staged_plays", data_dir), *columns)
        if row[0]
    ]


def test_approx_reach_is_within_five_percent(spark, folder):
    ids_by_period = defaultdict(list)
    for played_at, *ids in get_timestamped_plays(folder):
        day = played_at.date()
        starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in [*starts.items(), ("all", None)]:
            ids_by_period[period].append(ids)

    estimates = values(charts.approx_period_reach(spark, folder))
    assert len(estimates) == len(ids_by_period)
    for grain, start, play_count, *approx_counts in estimates:
        assert play_count == len(ids_by_period[grain, start])
        exact_counts = [
            len(set(ids) - {None}) for ids in zip(*ids_by_period[grain, start])
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_heavy_hitters_include_all_frequent_tracks_and_no_rare_tracks(spark, folder):
    counts = Counter(
        (played_at.date().replace(day=1), track)
        for played_at, _, track, _ in get_timestamped_plays(folder)
        if track is not None
    )
    monthly_totals = Counter(month for month, _ in counts.elements())

    heavy_hitters = values(charts.approx_heavy_tracks(spark, folder))
    required = {
        key for key, count in counts.items() if count >= 0.002 * monthly_totals[key[0]]
    }
    assert required and required <= {
        (month, track) for month, track, *_ in heavy_hitters
    }
    for month, track, estimate, month_plays in heavy_hitters:
        assert month_plays == monthly_totals[month]
        assert counts[month, track] >= 0.001 * month_plays
        assert abs(estimate - counts[month, track]) <= 0.001 * month_plays


def test_session_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    durations_by_mood = defaultdict(list)
    for session in to_records(run_definition("listening_sessions", folder)):
        if session["total_minutes"] is not None:
            for mood in (session["dominant_mood"], "all"):
                durations_by_mood[mood].append(session["total_minutes"])

    estimates = values(charts.approx_session_quantiles(spark, folder))
    assert len(estimates) == len(durations_by_mood)
    for mood, num_sessions, shortest, *percentiles, longest in estimates:
        durations = durations_by_mood[mood]
        assert (num_sessions, shortest, longest) == (
            len(durations),
            min(durations),
            max(durations),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in durations
            assert (
                sum(x < estimate for x in durations)
                <= (quantile + 0.005) * num_sessions
            )
            assert (
                sum(x <= estimate for x in durations)
                >= (quantile - 0.005) * num_sessions
            )
