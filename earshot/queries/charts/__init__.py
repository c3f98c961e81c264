"""Artist, track and session queries across all listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.totals import AVERAGED_FEATURES
from earshot.operators import charts, graphs, sessions, sketches, staging
from earshot.queries.readers import read_enriched, read_plays
from earshot.sources.inputs import read_table
from earshot.sources.scratch import materialize
from earshot.sources.warehouse import Warehouse


def weekly_artist_chart(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Return the most-played artists of each week, with their rank in the previous week."""
    return charts.weekly_artist_chart(
        read_plays(spark, data_dir, "artist_id", "artist_name"), size
    )


def credited_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's plays as primary and featured artist; the marts count only the former."""
    credits = staging.stage_credits(read_table(spark, data_dir, "raw_plays"))
    return charts.credited_artist_plays(credits)


def next_artists(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """For each artist, return the artists that the most listeners play next within a session."""
    return charts.top_next_artists(
        charts.artist_transitions(read_plays(spark, data_dir, "artist_id")), limit
    )


def artist_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score artists by PageRank over the artist transitions within sessions."""
    plays = materialize(read_plays(spark, data_dir, "artist_id"))
    return charts.artist_flow_rank(plays, iterations)


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of artists linked by shared credits."""
    credits = staging.extract_credit_lists(read_table(spark, data_dir, "raw_plays"))
    return graphs.summarize_cooccurrence_graph(
        credits.selectExpr("artist_ids AS nodes")
    ).selectExpr(
        "node AS artist_id", "neighbours AS collaborators", "group_id", "group_size"
    )


def approx_period_reach(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct listeners, tracks and artists per period from stored daily sketches."""
    daily_sketches = sketches.daily_reach_sketches(
        read_plays(spark, data_dir, "artist_id")
    )
    return sketches.period_reach(
        Warehouse.at(spark, root)["daily_reach"].replace(daily_sketches)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of session minutes, per mood and overall."""
    play_totals = sessions.play_totals(
        read_enriched(spark, data_dir, "duration_ms", *AVERAGED_FEATURES)
    )
    return sketches.session_quantiles(sessions.session_totals(play_totals))


def approx_heavy_tracks(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Estimate play counts of each month's heavy hitters: tracks with a given share of plays."""
    return sketches.find_heavy_hitter_tracks(read_plays(spark, data_dir), share)
