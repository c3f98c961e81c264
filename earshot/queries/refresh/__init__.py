"""Daily refresh and backfill jobs on a warehouse seeded from the raw tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.sql import alias_columns
from earshot.operators import raw
from earshot.operators.enrich import enrich_plays
from earshot.operators.joins import union_by_name
from earshot.operators.marts import LISTENER_KEY, artist_totals, count_rows_per_listener
from earshot.operators.pages import DAILY_ITEM_CAP
from earshot.parallel import run_concurrently
from earshot.plans import merging, serving
from earshot.plans.refresh import backfill, refresh
from earshot.plans.snapshots import has_history, snapshot_artists, read_history
from earshot.sources.inputs import RAW_ROW_SCHEMA, read_table
from earshot.sources.warehouse import Warehouse, new_run_id, format_run_id

HISTORY_START = datetime(2024, 4, 29, tzinfo=UTC)
RUN_TIME = datetime(2024, 5, 2, tzinfo=UTC)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    history_start: datetime = HISTORY_START,
    max_items: int | None = DAILY_ITEM_CAP,
    root: str | None = None,
) -> DataFrame:
    """Run the daily job end to end and return per-listener row counts for its output tables."""
    warehouse = Warehouse.at(spark, root)
    run_concurrently(
        spark,
        lambda: _initialize_history(warehouse, data_dir, history_start),
        lambda: refresh(warehouse, data_dir, as_of, "land_features", max_items),
    )
    refresh(warehouse, data_dir, as_of, max_items=max_items)

    def read_run_output(table: str, schema: str = "listener_id bigint") -> DataFrame:
        return warehouse[table].read_run(format_run_id(as_of), schema)

    history = read_history(warehouse)
    return count_rows_per_listener(
        landed_plays=read_run_output("raw_plays"),
        staged_rows=merging.merged_plays(warehouse).read(),
        artist_rows=read_run_output("dim_artists"),
        track_rows=read_run_output("dim_tracks"),
        daily_rows=read_run_output("fct_daily_listening"),
        session_rows=read_run_output("fct_listening_sessions"),
        history_rows=history,
        open_history_rows=history.filter("valid_to IS NULL"),
    )


def daily_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    stop_after_steps: Sequence[str] = ("land_plays", "build_marts"),
    as_of: datetime = RUN_TIME,
    history_start: datetime = HISTORY_START,
    root: str | None = None,
) -> DataFrame:
    """Stop, resume and rerun the daily job to exercise recovery, then return the artist history.

    The result matches that of a single uninterrupted run.
    """
    warehouse = Warehouse.at(spark, root)
    _initialize_history(warehouse, data_dir, history_start)
    for step in stop_after_steps:
        refresh(warehouse, data_dir, as_of, stop_after=step)
    for _ in ("finish", "repeat"):
        refresh(warehouse, data_dir, as_of)
    version_columns = (
        "listener_id",
        "artist_id",
        "valid_from",
        "valid_to",
        "artist_name",
    )
    metric_columns = ("total_plays", "unique_tracks", "total_minutes", "avg_energy")
    return read_history(warehouse).selectExpr(*version_columns, *metric_columns)


def backfill_pulls(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_TIME,
    max_items: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Run the daily job, backfill the items skipped by its per-pull cap and update the marts."""
    warehouse = Warehouse.at(spark, root)
    run_id = new_run_id()
    refresh(warehouse, data_dir, as_of, stop_after="build_marts")
    staged_plays = merging.merged_plays(warehouse)
    initial_write_count = staged_plays.table.write_count()
    backfill(warehouse, data_dir, run_id, max_items)

    marts = serving.current_marts(warehouse)
    metrics = {
        "backfilled_plays": (warehouse["raw_plays"].read_run(run_id), "1"),
        "backfilled_features": (
            raw.extract_lineage(
                warehouse["raw_features"].read_run(run_id, RAW_ROW_SCHEMA)
            ),
            "1",
        ),
        "recovered_plays": (staged_plays.changes_since(initial_write_count), "sign"),
        "artist_rows": (marts["dim_artists"], "1"),
        "track_rows": (marts["dim_tracks"], "1"),
        "daily_rows": (marts["fct_daily_listening"], "1"),
        "session_rows": (marts["fct_listening_sessions"], "1"),
        "total_plays": (marts["fct_daily_listening"], "tracks_played"),
    }
    metric_dfs = (
        df.selectExpr(*LISTENER_KEY, f"{expr} AS {name}")
        for name, (df, expr) in metrics.items()
    )
    totals = (
        union_by_name(metric_dfs)
        .groupBy(*LISTENER_KEY)
        .agg(*alias_columns(**{name: f"sum({name})" for name in metrics}))
    )
    listeners = (
        read_table(spark, data_dir, "play_pages").select(*LISTENER_KEY).distinct()
    )
    return listeners.join(totals, list(LISTENER_KEY), "left").fillna(0, list(metrics))


def _initialize_history(warehouse: Warehouse, data_dir: str, start: datetime) -> None:
    """Seed the artist history from the raw tables in ``data_dir`` if it does not exist yet.

    Pages may be ingested beforehand or concurrently; they are left for the daily job to merge.
    """
    if not has_history(warehouse):
        merging.stage_new_loads(warehouse, data_dir, landed=False)
        plays = enrich_plays(*merging.read_staged_tables(warehouse).values())
        snapshot_artists(warehouse, artist_totals(plays), start)
