"""Incremental staging of plays and features, parsing each raw row once.

Progress is checkpointed per raw file, so late-arriving loads are picked up regardless of their
timestamps. Conflicts on a key are resolved by load order, not merge order. Merging a file is
therefore idempotent, and an interrupted run can simply be rerun.

Payloads account for most of the bytes and stay in the raw files. They are only read and parsed
again when a single load has conflicting values for the same key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from earshot.functions.dates import extract_date, instant
from earshot.functions.sql import alias_columns
from earshot.operators import revisions, staging
from earshot.operators.joins import lookup_join, apply_bloom_filter, union_by_name
from earshot.parallel import run_concurrently
from earshot.plans.loading import raw_locations
from earshot.sources import files
from earshot.sources.inputs import read_files
from earshot.sources.scratch import ScratchSpace
from earshot.sources.upserts import KeyedTable, collect_days_expr
from earshot.sources.warehouse import Warehouse, new_run_id

_EARLIEST, _LATEST = -(2**63), 2**63 - 1

_Transform = Callable[[DataFrame], DataFrame]


def merged_plays(warehouse: Warehouse) -> KeyedTable:
    """Return the table of the latest typed record for each play, including its ``play_date``."""
    sort_columns = ("track_id", "listener_id", "played_at")
    return KeyedTable(
        warehouse["merged_plays"], staging.PLAY_KEY, "play_date", order=sort_columns
    )


def merged_features(warehouse: Warehouse) -> KeyedTable:
    """Return the table of the latest typed feature record for each track."""
    return KeyedTable(warehouse["merged_features"], staging.FEATURE_KEY)


def read_staged_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read ``staged_plays`` and ``staged_features`` as of the last merge."""
    return {
        "staged_plays": merged_plays(warehouse)
        .read()
        .select(*staging.STAGED_PLAY_COLUMNS),
        "staged_features": merged_features(warehouse)
        .read()
        .drop(*staging.LOAD_ORDER[1:]),
    }


def stage_new_loads(
    warehouse: Warehouse,
    data_dir: str,
    until: datetime | None = None,
    landed: bool = True,
) -> None:
    """Merge raw rows that are not yet staged, optionally only those loaded before ``until``.

    Reads the raw tables in ``data_dir`` and, if ``landed`` is set, those in the warehouse too.
    """

    def parse_plays(raw: DataFrame) -> DataFrame:
        return staging.type_plays(raw).selectExpr(
            "*", f"{extract_date('played_at')} AS play_date"
        )

    def parse_features(raw: DataFrame) -> DataFrame:
        return staging.parse_features(raw)

    def merge_table(
        name: str, target: KeyedTable, parse: _Transform, dedup: _Transform
    ) -> None:
        checkpoint = warehouse[f"merged_{name}_files"]
        done = checkpoint.read(f"{files.FILE_METADATA_SCHEMA}, until bigint")
        raw_files = files.list_file_metadata(
            warehouse.spark, raw_locations(warehouse, data_dir, name, landed)
        )
        pending = _find_pending_files(raw_files, done, until)
        paths_by_range = defaultdict(list)
        for file in pending.collect():
            paths_by_range[file.since, file.until].append(file.path)
        if paths_by_range or not target.table.runs():
            read_previous = partial(_read_merged_loads, warehouse, name, done)
            _StagingMerge(
                target,
                parse,
                dedup,
                _read_loads(warehouse, name, paths_by_range),
                read_previous,
            ).run()
            checkpoint.append(pending.drop("since"))

    run_concurrently(
        warehouse.spark,
        lambda: merge_table(
            "raw_plays", merged_plays(warehouse), parse_plays, staging.dedup_plays
        ),
        lambda: merge_table(
            "raw_features",
            merged_features(warehouse),
            parse_features,
            staging.dedup_features,
        ),
    )


def _find_pending_files(
    raw_files: DataFrame, done: DataFrame, until: datetime | None
) -> DataFrame:
    """Return files with an unmerged load-time range, as ``since`` and ``until`` in microseconds.

    A file that has been overwritten at the same path is treated as a new file.
    """
    watermarks = done.groupBy(*raw_files.columns).agg(
        *alias_columns(since="max(until)")
    )
    upper_bound = f"unix_micros({instant(until)})" if until else _LATEST
    return (
        raw_files.join(watermarks, raw_files.columns, "left")
        .selectExpr(
            *raw_files.columns,
            f"nvl(since, {_EARLIEST}) AS since",
            f"{upper_bound} AS until",
        )
        .filter("since < until")
    )


def _read_loads(
    warehouse: Warehouse, name: str, paths_by_range: dict[tuple[int, int], list[str]]
) -> DataFrame:
    loads = [read_files(warehouse.spark, name, [])]
    for (since, until), paths in paths_by_range.items():
        df = read_files(warehouse.spark, name, paths)
        if since > _EARLIEST:
            df = df.filter(
                f"loaded_at >= timestamp_micros({since}) OR loaded_at IS NULL"
            )
        if until < _LATEST:
            df = df.filter(f"loaded_at < timestamp_micros({until})")
        loads.append(df)
    return union_by_name(loads)


def _read_merged_loads(
    warehouse: Warehouse, name: str, done: DataFrame, since: int
) -> DataFrame:
    """Read merged raw rows loaded at or after ``since``, skipping modified or deleted files."""
    spark = warehouse.spark
    by_file = done.filter(f"until > {since}").groupBy("path", "length", "modified")
    watermarks = {
        file[:3]: file.until
        for file in by_file.agg(*alias_columns(until="max(until)")).collect()
    }
    existing_paths = sorted(
        {path for path, *_ in watermarks if files.exists(spark, path)}
    )
    paths_by_range = defaultdict(list)
    for file in files.list_file_metadata(spark, existing_paths).collect():
        if tuple(file) in watermarks:
            paths_by_range[since, watermarks[tuple(file)]].append(file.path)
    return _read_loads(warehouse, name, paths_by_range)


@dataclass(frozen=True)
class _StagingMerge:
    """One merge of ``raw`` rows. ``earlier`` reads already merged rows from a given load time on."""

    merged: KeyedTable
    parse: _Transform
    dedup: _Transform
    raw: DataFrame
    earlier: Callable[[int], DataFrame]

    def run(self) -> None:
        """Write new and updated records, along with the existing records they replace."""
        with ScratchSpace(self.raw.sparkSession) as scratch:
            incoming, days = self._current_deliveries(scratch)
            if self.merged.table.runs():
                self._upsert(incoming, days, scratch)
            else:
                self.merged.replace(incoming, new_run_id())

    def _current_deliveries(
        self, scratch: ScratchSpace
    ) -> tuple[DataFrame, list[int] | None]:
        days_expr = collect_days_expr(self.merged.date) if self.merged.date else "NULL"
        latest, (days, conflict_count) = scratch.store_and_measure(
            staging.deduplicate_by_latest_load(self.parse(self.raw), self.merged.key),
            f"struct({days_expr}, count_if(disputed))",
        )
        deduplicated = latest.filter("NOT disputed").drop("disputed")
        if conflict_count:
            resolved = self._with_payloads(latest.filter("disputed"), self.raw).drop(
                "raw_data"
            )
            deduplicated = deduplicated.unionByName(scratch.store(resolved))
        return deduplicated, days

    def _upsert(
        self, incoming: DataFrame, days: list[int] | None, scratch: ScratchSpace
    ) -> None:
        key = self.merged.key
        existing = self.merged.read(
            lambda df: apply_bloom_filter(df, incoming, key), days
        )
        unchanged_expr = " AND ".join(
            f"new.{column} <=> old.{column}" for column in incoming.columns
        )
        changes, earliest_tie_micros = scratch.store_and_measure(
            revisions.get_upsert_candidates(incoming, existing, key).filter(
                f"NOT (tied AND {unchanged_expr})"
            ),
            f"min(if(tied, nvl(unix_micros(new.loaded_at), {_EARLIEST}), NULL))",
        )
        if earliest_tie_micros is not None:
            existing_tied = changes.filter("tied").select("old.*")
            incoming_payloads = self._with_payloads(existing_tied, self.raw).select(
                *incoming.columns, "raw_data"
            )
            recovered_payloads = self._with_payloads(
                existing_tied, self.earlier(earliest_tie_micros)
            )
            # An existing record with no raw row has no payload and loses the tie, as in a rebuild.
            existing_payloads = lookup_join(
                existing_tied.select(*key),
                recovered_payloads,
                key,
                "left",
                null_safe=True,
            )
            tied = revisions.get_upsert_candidates(
                incoming_payloads, existing_tied, key
            )
            resolved = revisions.resolve_ties(tied, existing_payloads, key)
            resolved = resolved.withColumn(
                "new", resolved["new"].dropFields("raw_data")
            )
            changes = changes.filter("NOT tied").unionByName(scratch.store(resolved))
        replaced = changes.filter("old IS NOT NULL").select("old.*")
        self.merged.upsert(changes.select("new.*"), new_run_id(), deleted=replaced)

    def _with_payloads(self, records: DataFrame, raw: DataFrame) -> DataFrame:
        """Parse and deduplicate the ``raw`` rows that match ``records`` on key and load."""
        join_keys = [*self.merged.key, "loaded_at", "batch_id"]
        filtered_raw = apply_bloom_filter(raw, records, raw.drop("raw_data").columns)
        candidates = apply_bloom_filter(self.parse(filtered_raw), records, join_keys)
        return self.dedup(
            lookup_join(
                candidates, records.select(join_keys), join_keys, "semi", null_safe=True
            )
        )
