"""Artist aggregates across all listeners: charts, credits and artist-to-artist transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.dates import truncate_to_period
from earshot.functions.sql import CUMULATIVE_FRAME, alias_exprs, alias_columns, over
from earshot.operators.graphs import page_rank
from earshot.operators.ranking import top_k
from earshot.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    filter_timed_plays,
    transitions,
)


def weekly_artist_chart(plays: DataFrame, size: int = 50) -> DataFrame:
    """Rank each week's most-played artists, with their previous week's rank and weeks on chart."""
    counts = (
        filter_timed_plays(plays)
        .filter("artist_id IS NOT NULL")
        .groupBy(
            "artist_id",
            *alias_columns(week_start=truncate_to_period("played_at", "week")),
        )
        .agg(
            *alias_columns(
                artist_name="min(artist_name)",
                plays="count(*)",
                listeners="count(DISTINCT listener_id)",
            )
        )
    )
    artist_window = over(["artist_id"], "week_start")
    charted_last_week = f"lag(week_start) {artist_window} = week_start - 7"
    return top_k(counts, ["week_start"], "plays DESC, artist_id", size).selectExpr(
        "week_start",
        "rank",
        "artist_id",
        "artist_name",
        "plays",
        "listeners",
        *alias_exprs(
            previous_rank=f"if({charted_last_week}, lag(rank) {artist_window}, NULL)",
            weeks_on_chart=f"count(*) {over(['artist_id'], 'week_start', CUMULATIVE_FRAME)}",
        ),
    )


def credited_artist_plays(credits: DataFrame) -> DataFrame:
    """Count each artist's plays as lead (first credit) and guest, using an ``artist_ids`` array."""
    return (
        credits.selectExpr(
            "listener_id",
            "track_id",
            "get(artist_ids, 0) AS lead_id",
            "explode(array_distinct(artist_ids)) AS artist_id",
        )
        .filter("artist_id IS NOT NULL")
        .groupBy("artist_id")
        .agg(
            *alias_columns(
                lead_plays="count_if(artist_id <=> lead_id)",
                guest_plays="count_if(NOT artist_id <=> lead_id)",
                listeners="count(DISTINCT listener_id)",
                tracks="count(DISTINCT track_id)",
            )
        )
    )


def artist_transitions(plays: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Count in-session transitions from one artist to another, and their distinct listeners."""
    return (
        transitions(plays, ["artist_id"], rule)
        .filter("artist_id != previous_artist_id")
        .selectExpr(
            "listener_id",
            "previous_artist_id AS artist_id",
            "artist_id AS next_artist_id",
        )
        .groupBy("artist_id", "next_artist_id")
        .agg(*alias_columns(listeners="count(DISTINCT listener_id)", moves="count(*)"))
    )


def top_next_artists(transition_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top artists played next after each artist, ranked by listener count."""
    ranked = top_k(
        transition_counts,
        ["artist_id"],
        "listeners DESC, moves DESC, next_artist_id",
        limit,
    )
    return ranked.selectExpr(
        "artist_id", "rank", "next_artist_id", "listeners", "moves"
    )


def artist_flow_rank(plays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over the artist transition graph. ``plays`` is read twice."""
    nodes = (
        filter_timed_plays(plays)
        .filter("artist_id IS NOT NULL")
        .selectExpr("artist_id AS node")
    )
    edges = artist_transitions(plays).selectExpr(
        "artist_id AS source", "next_artist_id AS target", "moves AS weight"
    )
    return page_rank(nodes, edges, iterations).selectExpr(
        "node AS artist_id", "weight_in AS moves_in", "weight_out AS moves_out", "score"
    )
