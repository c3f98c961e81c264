"""Serving layer: exposes job outputs under the names used by SQL queries and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.parallel import map_concurrently
from earshot.plans import marts, merging, snapshots
from earshot.plans.incremental import get_incremental_mart
from earshot.sources.warehouse import Table, Warehouse

HISTORY_VIEW = "snap_listening_habits"


def current_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read each stored mart from the last completed build or its upserts, whichever is newer."""
    build_id = marts.latest_build(warehouse)

    def read_mart(name: str) -> DataFrame | None:
        incremental_mart = get_incremental_mart(warehouse, name)
        if _is_merge_newer(incremental_mart.table, warehouse[name], build_id):
            return incremental_mart.read().drop("first_run", "changed_run")
        return warehouse[name].read_run(build_id) if build_id else None

    mart_dfs = map_concurrently(warehouse.spark, marts.MARTS, read_mart)
    return {name: df for name, df in mart_dfs.items() if df is not None}


def current_staging(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the staged plays and features from the last build or merge, whichever is newer."""
    build_id = marts.latest_build(warehouse)
    # A build from the merged tables does not write its own staging tables.
    if build_id not in warehouse["enriched_plays"].runs():
        build_id = None
    merged_tables = (
        merging.merged_plays(warehouse).table,
        merging.merged_features(warehouse).table,
    )
    is_newer = (
        _is_merge_newer(table, warehouse["enriched_plays"], build_id)
        for table in merged_tables
    )
    if all(table.runs() for table in merged_tables) and any(is_newer):
        return merging.read_staged_tables(warehouse)
    return marts.read_build_staging(warehouse, build_id) if build_id else {}


def current_features(warehouse: Warehouse) -> DataFrame:
    """Read features from :func:`current_staging`, falling back to a streaming backfill's output."""
    staged = current_staging(warehouse)
    return staged["staged_features"] if staged else warehouse["staged_features"].read()


def register_warehouse_views(warehouse: Warehouse) -> None:
    """Register the available staged tables, marts and artist history as session views."""
    views = current_staging(warehouse) | current_marts(warehouse)
    if snapshots.has_history(warehouse):
        views[HISTORY_VIEW] = snapshots.read_history(warehouse)
    if not views:
        raise FileNotFoundError(f"no marts have been built in {warehouse.root}")
    marts.register_views(views)


def query_marts(warehouse: Warehouse, sql: str, **parameters) -> DataFrame:
    """Run Spark SQL against the views from :func:`register_warehouse_views`.

    ``parameters`` are bound to ``:name`` placeholders.
    """
    with marts.VIEWS_LOCK:
        register_warehouse_views(warehouse)
        return warehouse.spark.sql(sql, parameters or None)


def _is_merge_newer(
    merged_table: Table, build_table: Table, build_id: str | None
) -> bool:
    runs = merged_table.runs()
    return bool(runs) and (
        not build_id
        or merged_table.written_at(runs[-1]) > build_table.written_at(build_id)
    )
