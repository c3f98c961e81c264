"""Staging and mart queries: on-demand computation, full refreshes and incremental upserts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import marts, sessions, staging
from earshot.operators.enrich import enrich_plays
from earshot.operators.sessions import SessionRule
from earshot.plans import incremental, merging, serving
from earshot.plans import marts as model_run
from earshot.queries.readers import read_enriched, read_plays, read_raw
from earshot.sources.inputs import read_table
from earshot.sources.scratch import materialize
from earshot.sources.warehouse import Warehouse

MERGE_CUTOFFS = (datetime(2024, 4, 1, tzinfo=UTC), datetime(2024, 4, 15, tzinfo=UTC))

SESSIONS_PER_DAY_SQL = """
    SELECT day.listener_id, day.play_date, day.tracks_played, day.total_minutes,
        coalesce(started.sessions, 0) AS sessions_started,
        started.longest AS longest_session_plays
    FROM fct_daily_listening AS day
    LEFT JOIN (
        SELECT listener_id, session_date, count(*) AS sessions, max(tracks_played) AS longest
        FROM fct_listening_sessions
        GROUP BY listener_id, session_date
    ) AS started ON started.listener_id = day.listener_id AND started.session_date = day.play_date
    WHERE day.play_date IS NOT NULL
"""

_MEASURE_FIELDS = ("duration_ms", "danceability", "tempo")
_DAILY_FIELDS = ("artist_id", "artist_name", *_MEASURE_FIELDS)


def type_plays(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse raw plays into typed columns, keeping every loaded version for inspection."""
    return staging.type_plays(read_table(spark, data_dir, "raw_plays"), strict).drop(
        "raw_data"
    )


def type_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse raw audio features into typed columns, keeping every loaded version for inspection."""
    raw_features = read_table(spark, data_dir, "raw_features")
    return staging.parse_features(raw_features, strict).drop("raw_data")


def staged_plays(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the latest typed record for each play. With ``strict``, fail on invalid values."""
    return staging.stage_plays(read_table(spark, data_dir, "raw_plays"), strict)


def staged_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the latest typed audio features for each track."""
    return staging.stage_features(read_table(spark, data_dir, "raw_features"), strict)


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with its track's audio features, mood and calendar fields."""
    plays = staged_plays(spark, data_dir).drop("loaded_at")
    return enrich_plays(plays, staged_features(spark, data_dir))


def artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, tracks, days, minutes and mean audio features per listener and artist."""
    return marts.artist_stats(
        read_enriched(spark, data_dir, *_DAILY_FIELDS, "popularity")
    )


def track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play counts and play times per listener and track, with track metadata."""
    name_fields = ("track_name", "artist_name", "album_name")
    attribute_fields = (
        *_MEASURE_FIELDS,
        "explicit",
        "acousticness",
        "instrumentalness",
    )
    return marts.track_stats(
        read_enriched(spark, data_dir, *name_fields, *attribute_fields)
    )


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track-artist bridge table with one row per credit, including featured artists."""
    return staging.artist_credits(read_table(spark, data_dir, "raw_plays"))


def daily_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, minutes, mean audio features, mood and top artist per listener and day."""
    return marts.daily_listening(read_enriched(spark, data_dir, *_DAILY_FIELDS))


def local_daily_listening(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Compute the daily mart in the given time zone, with each day's first and last local hour."""
    plays = read_enriched(spark, data_dir, *_DAILY_FIELDS, zone=zone)
    return marts.daily_listening(plays, with_hours=True)


def overall_daily_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mart aggregated across all listeners."""
    return marts.daily_listening(
        read_enriched(spark, data_dir, *_DAILY_FIELDS), keys=()
    )


def session_plays(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: int = 30,
    gap_mode: str = "boundary",
) -> DataFrame:
    """Sessionize timestamped plays, adding the previous play, a new-session flag and session ID."""
    plays = materialize(read_plays(spark, data_dir))
    plays = plays.selectExpr("listener_id", "played_at_text", "track_id", "played_at")
    return sessions.assign_session_ids(plays, SessionRule(gap_minutes, gap_mode))


def listening_sessions(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: int = 30,
    gap_mode: str = "boundary",
) -> DataFrame:
    """Aggregate the time range, play count, mean audio features, mood and artists per session."""
    enriched = read_enriched(spark, data_dir, "artist_name", *_MEASURE_FIELDS)
    plays = materialize(enriched.selectExpr(*sessions.SUMMARY_INPUT))
    return sessions.listening_sessions(plays, SessionRule(gap_minutes, gap_mode))


def build_marts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the four stored marts and return their totals per listener."""
    mart_dfs = model_run.build_marts(
        Warehouse.at(spark, root), *read_raw(spark, data_dir)
    )
    return marts.mart_totals(
        mart_dfs["dim_artists"],
        mart_dfs["dim_tracks"],
        mart_dfs["fct_daily_listening"],
        mart_dfs["fct_listening_sessions"],
    )


def query_marts(
    spark: SparkSession,
    data_dir: str,
    sql: str = SESSIONS_PER_DAY_SQL,
    root: str | None = None,
) -> DataFrame:
    """Write the marts and run ``sql`` on them. The default counts sessions started per day."""
    warehouse = Warehouse.at(spark, root)
    model_run.build_marts(warehouse, *read_raw(spark, data_dir))
    return serving.query_marts(warehouse, sql)


def upsert_daily_listening(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = MERGE_CUTOFFS,
    root: str | None = None,
) -> DataFrame:
    """Upsert loads into the daily mart, with one run per cutoff and a final run for the rest."""
    return _upsert_incrementally(
        Warehouse.at(spark, root), data_dir, cutoffs, "fct_daily_listening"
    )


def upsert_sessions(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = MERGE_CUTOFFS,
    root: str | None = None,
) -> DataFrame:
    """Upsert loads into the session mart. Late plays may extend, merge or renumber sessions."""
    return _upsert_incrementally(
        Warehouse.at(spark, root), data_dir, cutoffs, "fct_listening_sessions"
    )


def upsert_artist_stats(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = MERGE_CUTOFFS,
    root: str | None = None,
) -> DataFrame:
    """Upsert loads into the artist mart. Plays may be added or reassigned between artist rows."""
    return _upsert_incrementally(
        Warehouse.at(spark, root), data_dir, cutoffs, "dim_artists"
    )


def _upsert_incrementally(
    warehouse: Warehouse, data_dir: str, cutoffs: Sequence[datetime], mart_name: str
) -> DataFrame:
    for cutoff in [*sorted(cutoffs), None]:
        merging.stage_new_loads(warehouse, data_dir, cutoff)
        mart_dfs = incremental.upsert_marts(warehouse, [mart_name])
    return mart_dfs[mart_name]
