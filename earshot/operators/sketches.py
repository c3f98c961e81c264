"""Approximate metrics across all listeners, computed from bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from earshot.functions.dates import extract_date, truncate_to_period
from earshot.functions.sql import alias_exprs, alias_columns
from earshot.functions.totals import TOTAL_MINUTES, dominant_mood
from earshot.operators.sessions import filter_timed_plays

_REACH_COLUMNS = {
    "listeners": "listener_id",
    "tracks": "track_id",
    "artists": "artist_id",
}

# The error of a frequent-items sketch with m counters is at most this factor times (rows / m).
_FREQUENT_ITEMS_ERROR = 3.5


def daily_reach_sketches(plays: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Compute exact daily play counts and HyperLogLog sketches of listeners, tracks and artists.

    The default of 2^14 buckets gives a standard error of 0.8%. IDs are hashed first because the
    sketch would ignore an empty string.
    """
    sketch_exprs = {
        name: f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {lg_buckets})"
        for name, column in _REACH_COLUMNS.items()
    }
    return (
        filter_timed_plays(plays)
        .groupBy(*alias_columns(play_date=extract_date("played_at")))
        .agg(*alias_columns(plays="count(*)", **sketch_exprs))
    )


def period_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners, tracks and artists per day, week, month and overall."""
    periods_expr = """stack(4, 'day', play_date, 'week', trunc(play_date, 'week'),
        'month', trunc(play_date, 'month'), 'all', NULL) AS (grain, period_start)"""
    estimates = {
        f"approx_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _REACH_COLUMNS
    }
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(*alias_columns(plays="sum(plays)", **estimates))
    )


def session_quantiles(
    session_totals: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of session minutes per dominant mood and overall (``'all'``).

    The relative rank error is at most 1 / ``accuracy``.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentile_exprs = {
        f"p{p}_minutes": f"quantiles[{index}]" for index, p in enumerate(percentiles)
    }
    return (
        session_totals.filter(f"{TOTAL_MINUTES} IS NOT NULL")
        .selectExpr(
            f"{TOTAL_MINUTES} AS total_minutes",
            f"explode(array({dominant_mood()}, 'all')) AS dominant_mood",
        )
        .groupBy("dominant_mood")
        .agg(
            *alias_columns(
                sessions="count(*)",
                min_minutes="min(total_minutes)",
                quantiles=f"percentile_approx(total_minutes, array({fractions}), {accuracy})",
                max_minutes="max(total_minutes)",
            )
        )
        .selectExpr(
            "dominant_mood",
            "sessions",
            "min_minutes",
            *alias_exprs(**percentile_exprs),
            "max_minutes",
        )
    )


def find_heavy_hitter_tracks(plays: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every track with at least ``share`` of a month's plays, and none below ``share / 2``.

    The sketch is sized for a maximum error of ``share / 4``; the threshold is midway between the bounds.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    top_k = math.ceil(2 / share)
    return (
        filter_timed_plays(plays)
        .filter("track_id IS NOT NULL")
        .groupBy(*alias_columns(month_start=truncate_to_period("played_at", "month")))
        .agg(
            *alias_columns(
                month_plays="count(*)",
                hits=f"approx_top_k(track_id, {top_k}, {num_counters})",
            )
        )
        .selectExpr(
            "month_start", "inline(hits) AS (track_id, approx_plays)", "month_plays"
        )
        .filter(f"approx_plays >= month_plays * {0.75 * share}D")
    )
