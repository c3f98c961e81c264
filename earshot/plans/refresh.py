"""The daily job: land new pages, update the marts, run quality checks and snapshot artist totals.

Steps share data only through the warehouse, and each writes its output under the run ID.
Restarting a run therefore resumes it, and a completed run is not repeated.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from earshot.operators.pages import DAILY_ITEM_CAP
from earshot.parallel import run_concurrently
from earshot.plans import (
    incremental,
    loading,
    marts,
    merging,
    serving,
    snapshots,
    upkeep,
)
from earshot.sources.inputs import SCHEMAS, read_table
from earshot.sources.warehouse import Warehouse, new_run_id, format_run_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loaded:
    """Number of raw rows written by a run."""

    plays: int
    features: int


@dataclass(frozen=True)
class _RefreshRun:
    warehouse: Warehouse
    data_dir: str
    name: str
    max_items: int | None
    rebuild: bool
    as_of: datetime | None = None

    def land_plays(self) -> None:
        loading.land_plays(
            self.warehouse, self.pages("play_pages"), self.name, self.max_items
        )

    def land_features(self) -> None:
        pages = self.pages("feature_pages")
        loading.land_features(
            self.warehouse, pages, self.landed("raw_plays"), self.name
        )

    def build_marts(self) -> None:
        merging.stage_new_loads(self.warehouse, self.data_dir)
        if self.rebuild:
            incremental.rebuild_marts(self.warehouse, self.name)
        else:
            incremental.upsert_marts(self.warehouse)
            serving.register_warehouse_views(self.warehouse)

    def check_and_snapshot(self) -> None:
        run_concurrently(self.warehouse.spark, self.check, self.snapshot)

    def check(self) -> None:
        upkeep.check_quality(
            self.warehouse, merging.read_staged_tables(self.warehouse), self.name
        )

    def snapshot(self) -> None:
        if self.has_written(incremental.ARTIST_TOTALS_TABLE):
            totals = self.warehouse[incremental.ARTIST_TOTALS_TABLE].read_run(self.name)
        else:
            totals = incremental.get_incremental_mart(
                self.warehouse, incremental.ARTIST_TOTALS_TABLE
            ).read()
        snapshots.snapshot_artists(self.warehouse, totals, self.as_of, self.name)

    def report(self) -> Loaded:
        counts = Loaded(
            self.landed("raw_plays").count(), self.landed("raw_features").count()
        )
        log.info("run %s: %s", self.name, counts)
        return counts

    def landed(self, table: str) -> DataFrame:
        return self.warehouse[table].read_run(self.name, SCHEMAS[table])

    def has_written(self, table: str) -> bool:
        return self.name in self.warehouse[table].runs()

    def pages(self, table: str) -> DataFrame:
        return read_table(self.warehouse.spark, self.data_dir, table)


# Steps in order, each with the output tables that mark it complete. Upserts track their own state.
STEPS = {
    "land_plays": (_RefreshRun.land_plays, ("raw_plays", "unreadable_plays")),
    "land_features": (
        _RefreshRun.land_features,
        ("raw_features", "unreadable_features"),
    ),
    "build_marts": (
        _RefreshRun.build_marts,
        (*marts.MARTS, incremental.ARTIST_TOTALS_TABLE),
    ),
    "check_and_snapshot": (
        _RefreshRun.check_and_snapshot,
        ("quality_report", snapshots.HISTORY_TABLE),
    ),
}


def refresh(
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime,
    stop_after: str | None = None,
    max_items: int | None = DAILY_ITEM_CAP,
    rebuild: bool = True,
) -> Loaded:
    """Start or resume the ``as_of`` run on the pages in ``data_dir`` and return its load counts.

    Each pull is paginated until it reaches ``max_items``, or to its end if that is ``None``. Only
    raw rows not staged by an earlier run are parsed. The marts are then overwritten, or upserted if
    ``rebuild`` is false. Failed data quality checks are recorded but do not fail the run.
    ``stop_after`` names the last step to execute.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"{stop_after!r} is not one of the steps {', '.join(STEPS)}")
    run = _RefreshRun(
        warehouse, data_dir, format_run_id(as_of), max_items, rebuild, as_of
    )
    for step_name, (step, output_tables) in STEPS.items():
        if not all(map(run.has_written, output_tables)):
            log.info("run %s: %s", run.name, step_name)
            step(run)
        if step_name == stop_after:
            break
    return run.report()


def backfill(
    warehouse: Warehouse,
    data_dir: str,
    run_id: str | None = None,
    max_items: int | None = None,
    rebuild: bool = True,
) -> Loaded:
    """Land the records in ``data_dir`` that a lower item cap skipped, and update the marts.

    Only records missing from the warehouse are landed, under ``run_id``, so repeating a backfill
    lands nothing. See :func:`refresh` for the other parameters.
    """
    run = _RefreshRun(warehouse, data_dir, run_id or new_run_id(), max_items, rebuild)
    pages = run.pages("play_pages"), run.pages("feature_pages")
    loading.land_remainder(warehouse, *pages, run.name, max_items)
    run.build_marts()
    return run.report()
