"""Snapshot job that maintains an SCD Type 2 history of each listener's artist totals.

Each run writes all open versions and the versions it closes in a single write, partitioned by
state. A closed version is therefore written once, and the next run reads only the open partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from earshot.functions.dates import as_utc, instant
from earshot.operators import history
from earshot.sources.scratch import ScratchSpace
from earshot.sources.warehouse import Warehouse, format_run_id

HISTORY_TABLE = "artist_history"


def has_history(warehouse: Warehouse) -> bool:
    """Return whether any snapshot has been written."""
    return bool(warehouse[HISTORY_TABLE].runs())


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read all open and closed versions in the history."""
    closed = warehouse[HISTORY_TABLE].read().filter("state = 'closed'")
    return _read_open_versions(warehouse, closed.schema).union(closed.drop("state"))


def superseded(warehouse: Warehouse) -> list[str]:
    """Return the ``state=open`` partition paths of earlier runs, which retention may delete."""
    return [
        f"{run_dir}/state=open" for run_dir in warehouse[HISTORY_TABLE].folders()[:-1]
    ]


def snapshot_artists(
    warehouse: Warehouse, totals: DataFrame, as_of: datetime, run_id: str | None = None
) -> None:
    """Merge the artist ``totals`` observed at ``as_of`` into the history.

    Rerunning adds no new versions. A rejected or interrupted run leaves the history unchanged.
    """

    def merge_snapshot(open_versions: DataFrame | None) -> DataFrame:
        versions = history.snapshot_scd2(
            open_versions, totals, history.ARTIST_SNAPSHOT, as_of
        )
        return versions.selectExpr(
            "*", "if(valid_to IS NULL, 'open', 'closed') AS state"
        )

    versions = merge_snapshot(None)
    if has_history(warehouse):
        versions = merge_snapshot(_read_open_versions(warehouse, versions.schema))
    warehouse[HISTORY_TABLE].append(versions, run_id, partition_by=["state"])


def backfill_artist_history(
    warehouse: Warehouse,
    raw_plays: DataFrame,
    raw_features: DataFrame,
    timestamps: Sequence[datetime],
) -> DataFrame:
    """Run one snapshot per timestamp over the data loaded before it, and return the history.

    Timestamps that already have a snapshot are skipped, so an interrupted backfill resumes. The raw
    tables are parsed once, or not at all if no snapshots are pending.
    """
    if not timestamps:
        raise ValueError("a backfill needs at least one stamp")
    completed_runs = warehouse[HISTORY_TABLE].runs()
    if pending := sorted(
        {as_utc(ts) for ts in timestamps if format_run_id(ts) not in completed_runs}
    ):
        with ScratchSpace(warehouse.spark) as scratch:
            preaggregated = scratch.store(
                history.preaggregate_artist_plays(raw_plays, pending)
            )
            snapshot_totals = scratch.store(
                history.artist_totals_as_of(preaggregated, raw_features, pending)
            )
            for ts in pending:
                totals = snapshot_totals.filter(f"as_of = {instant(ts)}").drop("as_of")
                snapshot_artists(warehouse, totals, ts, format_run_id(ts))
    return read_history(warehouse)


def _read_open_versions(warehouse: Warehouse, schema) -> DataFrame:
    table = warehouse[HISTORY_TABLE]
    return (
        table.scan(table.folders()[-1:], schema).filter("state = 'open'").drop("state")
    )
