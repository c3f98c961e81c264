"""Merge-on-read upserts on Parquet, whose cost scales with changed rows rather than table size.

A table consists of a base snapshot and appended, versioned changes. Reads resolve the latest
version among the changes only, then union the result with the base rows whose keys are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from earshot.operators.joins import lookup_join, apply_bloom_filter, union_by_name
from earshot.operators.ranking import first_per_key
from earshot.sources.warehouse import Table

_NULL_DAY_SENTINEL = -(2**31)


def collect_days_expr(date: str) -> str:
    """Build a SQL aggregate of distinct dates, including null, for :meth:`KeyedTable.read`."""
    return f"collect_set(nvl(unix_date({date}), {_NULL_DAY_SENTINEL}))"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per ``key``, compared using null-safe equality.

    If a ``date`` column is given, it must be constant for each key. The table is then partitioned
    by month, so reads of specific days can prune partitions, and files are sorted by ``order``
    (default: the date). Once there are ``rewrite_every`` directories, the changes are compacted
    into a new base to limit read amplification.
    """

    table: Table
    key: Sequence[str]
    date: str | None = None
    rewrite_every: int = 64
    order: Sequence[str] = ()

    def replace(self, df: DataFrame, run: str) -> None:
        """Overwrite the table with ``df`` as its new base snapshot."""
        self._write(self.table.replace, _with_version_columns(df, 0), run)

    def upsert(self, df: DataFrame, run: str, deleted: DataFrame | None = None) -> None:
        """Atomically delete the keys in ``deleted`` and then upsert the rows of ``df``."""
        if run in self.table.runs():
            return
        num_folders = len(self.table.folders())
        if not num_folders:
            self.replace(df, run)
            return
        if num_folders >= self.rewrite_every:
            self.replace(self.read(), f"before-{run}")
        version = self.table.write_count()
        changes = [_with_version_columns(df, version)]
        if deleted is not None:
            changes.append(_with_version_columns(deleted, version, deleted=True))
        self._write(self.table.append, union_by_name(changes), run)

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``days`` from :func:`collect_days_expr`.

        ``prefilter`` is applied before versions are resolved. It must filter on key columns only,
        unless every upsert has passed the full rows it replaced as ``deleted``.
        """
        apply_filter = prefilter or (lambda df: df)
        folders = self.table.folders()
        base_scan = self.table.scan(folders[:1])
        base = apply_filter(self._on(days, base_scan))
        if change_folders := folders[1:]:
            changes = apply_filter(
                self._on(days, self.table.scan(change_folders, base_scan.schema))
            )
            changed_keys = changes.select(*self.key)
            unmatched_dfs = []
            if prefilter is None and days is None:
                # On a full scan, use a Bloom filter to shuffle only base rows that may have changed.
                unmatched_dfs = [
                    apply_bloom_filter(base, changed_keys, self.key, "anti")
                ]
                base = apply_bloom_filter(base, changed_keys, self.key)
            unchanged = lookup_join(
                base, changed_keys, self.key, "anti", null_safe=True
            )
            latest_changes = first_per_key(changes, self.key, "_version DESC, _deleted")
            base = union_by_name(
                [*unmatched_dfs, unchanged, latest_changes.filter("NOT _deleted")]
            )
        return base.drop("_version", "_deleted")

    def changes_since(self, write_count: int) -> DataFrame:
        """Return upserts (``sign`` 1) and deletes (-1) after the first ``write_count`` writes."""
        changes = self.table.appended_since(write_count).selectExpr(
            "*", "if(_deleted, -1, 1) AS sign"
        )
        return changes.drop("_version", "_deleted", "_month")

    def _write(
        self, write_fn: Callable[..., DataFrame], df: DataFrame, run: str
    ) -> None:
        if self.date is None:
            write_fn(df, run)
            return
        with_month = df.selectExpr("*", f"{_month(self.date)} AS _month")
        sorted_df = with_month.sortWithinPartitions(
            "_month", *(self.order or [self.date])
        )
        write_fn(sorted_df, run, partition_by=["_month"])

    def _on(self, days: Collection[int] | None, df: DataFrame) -> DataFrame:
        if days is not None:
            date_exprs = [
                "date(NULL)",
                *(
                    f"date_from_unix_date({day})"
                    for day in days
                    if day != _NULL_DAY_SENTINEL
                ),
            ]
            null_date_predicate = (
                f"{self.date} IS NULL AND {_NULL_DAY_SENTINEL in days}"
            )
            df = df.filter(f"_month IN ({', '.join(map(_month, date_exprs))})").filter(
                f"{self.date} IN ({', '.join(date_exprs[1:] or date_exprs)}) OR {null_date_predicate}"
            )
        return df.drop("_month")


def _month(date: str) -> str:
    return f"nvl(year({date}) * 100 + month({date}), 0)"


def _with_version_columns(
    df: DataFrame, version: int, deleted: bool = False
) -> DataFrame:
    return df.selectExpr("*", f"{version} AS _version", f"{deleted} AS _deleted")
