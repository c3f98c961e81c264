"""Queries on how each listener's artists and genres changed over time.

Artist history queries read stored snapshots from ``data_dir`` if it is a warehouse with a history.
Otherwise they read from ``root``, after backfilling any missing ``timestamps``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.dates import as_utc
from earshot.operators import genres, history
from earshot.plans.serving import query_marts
from earshot.plans.snapshots import backfill_artist_history, has_history, read_history
from earshot.queries.readers import read_genres, read_plays, read_raw
from earshot.sources.warehouse import Warehouse

MONTHLY_STAMPS = tuple(datetime(2024, month, 1, tzinfo=UTC) for month in (2, 3, 4, 5))

# Rank artists within each tier and offset by the row count of the higher tiers, so no single task
# sorts all of a listener's rows.
RANK_COMPARISON_SQL = """
    WITH held AS (
        SELECT *, left(artist_id, 1) AS initial
        FROM snap_listening_habits LATERAL VIEW explode(array('now', 'then')) AS moment
        WHERE (moment = 'now' AND valid_to IS NULL)
            OR (moment = 'then' AND valid_from <= :then AND nvl(valid_to > :then, true))
    ), tiers AS (
        SELECT listener_id, moment, total_plays, initial,
            sum(count(*)) OVER (PARTITION BY listener_id, moment ORDER BY total_plays DESC, initial)
                - count(*) AS above
        FROM held
        GROUP BY listener_id, moment, total_plays, initial
    ), ranked AS (
        SELECT *, int(above + row_number() OVER tier) AS rank
        FROM held JOIN tiers USING (listener_id, moment, total_plays, initial)
        WINDOW tier AS (PARTITION BY listener_id, moment, total_plays, initial ORDER BY artist_id)
    )
    SELECT listener_id, artist_id, now.artist_name, now.total_plays, now.rank,
        past.artist_name AS past_name, past.total_plays AS past_plays, past.rank AS past_rank
    FROM (SELECT * FROM ranked WHERE moment = 'now') AS now
    LEFT JOIN (SELECT * FROM ranked WHERE moment = 'then') AS past USING (listener_id, artist_id)
"""


def artist_snapshot(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = MONTHLY_STAMPS,
    root: str | None = None,
) -> DataFrame:
    """Snapshot each listener's artist totals at every timestamp into an SCD Type 2 table."""
    return backfill_artist_history(
        Warehouse.at(spark, root), *read_raw(spark, data_dir), timestamps
    )


def query_artist_history(
    spark: SparkSession,
    data_dir: str,
    sql: str = RANK_COMPARISON_SQL,
    then: datetime = MONTHLY_STAMPS[1],
    timestamps: Sequence[datetime] = MONTHLY_STAMPS,
    root: str | None = None,
) -> DataFrame:
    """Run SQL against the stored history; by default, compare artist ranks now and at ``then``."""
    return query_marts(
        _ensure_history(spark, data_dir, timestamps, root), sql, then=as_utc(then)
    )


def taste_changes(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = MONTHLY_STAMPS,
    root: str | None = None,
) -> DataFrame:
    """Compute changes in an artist's plays, tracks and minutes between consecutive versions."""
    return history.taste_changes(
        read_history(_ensure_history(spark, data_dir, timestamps, root))
    )


def artist_history_lookup(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = MONTHLY_STAMPS,
    root: str | None = None,
) -> DataFrame:
    """Join each play to the artist history version valid at play time (point-in-time join)."""
    versions = read_history(_ensure_history(spark, data_dir, timestamps, root))
    return history.artist_history_lookup(
        read_plays(spark, data_dir, "artist_id"), versions
    )


def genre_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's weekly and monthly genre shares, with period-over-period changes."""
    plays = read_plays(spark, data_dir, "artist_id")
    return genres.genre_evolution(plays, read_genres(spark, data_dir))


def top_genre_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each listener's top genre, showing when it changed."""
    plays = read_plays(spark, data_dir, "artist_id")
    return genres.top_genre_history(plays, read_genres(spark, data_dir))


def _ensure_history(
    spark: SparkSession, data_dir: str, timestamps: Sequence[datetime], root: str | None
) -> Warehouse:
    """Return the warehouse at ``data_dir`` if it has a history, else one backfilled at ``root``."""
    warehouse = Warehouse(spark, data_dir)
    if not has_history(warehouse):
        warehouse = Warehouse.at(spark, root)
        backfill_artist_history(warehouse, *read_raw(spark, data_dir), timestamps)
    return warehouse
