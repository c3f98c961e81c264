"""Skew-resistant ranking and row numbering that avoid shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earshot.functions.sql import PRECEDING_ROWS_FRAME, alias_columns, over
from earshot.operators.joins import lookup_join


def top_k(rows: DataFrame, keys: Sequence[str], order: str, k: int) -> DataFrame:
    """Return the first ``k`` rows per key, sorted by ``order``, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a hot key sends only ``k`` rows per map task.
    """
    return rows.selectExpr("*", f"row_number() {over(keys, order)} AS rank").filter(
        f"rank <= {k}"
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare as equal."""
    return top_k(rows, keys, order, 1).drop("rank")


def add_row_numbers(
    rows: DataFrame, block_columns: Sequence[str], order: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no`` per key, sorted by ``block_columns`` and then by ``order``.

    Each block is numbered independently and offset by the row count of the preceding blocks, so the
    per-key window sees only one row per block. ``rows`` is read twice; block columns must not be null.
    """
    block_key = [*keys, *block_columns]
    preceding_window = over(keys, ", ".join(block_columns), PRECEDING_ROWS_FRAME)
    offsets = (
        rows.groupBy(*block_key)
        .agg(*alias_columns(block_rows="count(*)"))
        .selectExpr(
            *block_key,
            f"coalesce(sum(block_rows) {preceding_window}, 0) AS rows_before",
        )
    )
    return (
        lookup_join(rows, offsets, block_key)
        .selectExpr(
            "*", f"rows_before + row_number() {over(block_key, order)} AS row_no"
        )
        .drop("rows_before")
    )


def index_distinct_ids(ids: DataFrame, column: str, shards: int = 4096) -> DataFrame:
    """Add a 1-based ``row_no`` to distinct ids, in an arbitrary but deterministic order."""
    sharded = ids.selectExpr("*", f"pmod(xxhash64({column}), {shards}) AS shard")
    return add_row_numbers(sharded, ["shard"], column).drop("shard")
