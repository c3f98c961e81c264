"""Per-listener dashboard panel queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import panels
from earshot.plans.dashboard import refresh_dashboard
from earshot.plans.marts import build_marts
from earshot.queries import marts
from earshot.queries.readers import read_raw
from earshot.sources.warehouse import Warehouse


def recent_days(spark: SparkSession, data_dir: str, limit: int = 90) -> DataFrame:
    """Return each listener's most recent active days for the timeline."""
    return panels.recent_days(marts.daily_listening(spark, data_dir), limit)


def timeline_kpis(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Compute the timeline KPIs: mean minutes, tracks and artists per active day."""
    return panels.timeline_kpis(recent_days(spark, data_dir, days))


def top_artists(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return each listener's most-played artists."""
    return panels.top_artists(marts.artist_stats(spark, data_dir), limit)


def top_tracks(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return each listener's most-played tracks, with mood, energy and valence."""
    return panels.top_tracks(marts.track_stats(spark, data_dir), limit)


def track_mood_map(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return energy vs. valence scatter plot data for each listener's most-played tracks."""
    return panels.track_mood_map(marts.track_stats(spark, data_dir), limit)


def artist_audio_profile(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return radar chart values for each selectable name among a listener's top artists."""
    return panels.artist_audio_profile(marts.artist_stats(spark, data_dir), limit)


def recent_sessions(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return each listener's latest sessions, with start time, duration, mood and artists."""
    return panels.recent_sessions(marts.listening_sessions(spark, data_dir), limit)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the marts, write all seven panels, and summarize each listener's dashboard."""
    warehouse = Warehouse.at(spark, root)
    mart_dfs = build_marts(warehouse, *read_raw(spark, data_dir))
    return panels.build_overview(
        mart_dfs["fct_daily_listening"], refresh_dashboard(warehouse)
    )
