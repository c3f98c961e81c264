"""Skew-tolerant joins and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.sql import alias_columns, quoted

# Bloom filter size in 64-bit words. The false positive rate is about 5% at ten million keys.
_BLOOM_FILTER_WORDS = 2**20


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    condition: str = "true",
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to a dimension with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffle. A dimension that was just grouped by the keys would reuse that partitioning,
    leaving a hot key in a single task. Adding the hash of the keys to the join prevents that reuse
    and gives the sort a numeric prefix. Spark still broadcasts a dimension it measures as small.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    predicates = [
        f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})",
        *(
            f"{left_key} {equality_op} {right_key}"
            for left_key, right_key in key_aliases.items()
        ),
        f"({condition})",
    ]
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined.drop(*key_aliases.values())


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Return the ``probe_df`` rows whose ``keys`` may be in ``build_df``, without shuffling them.

    The Bloom filter has a bounded size. It has no false negatives, even for null keys, but allows
    false positives, so an exact join must follow. ``how='anti'`` returns the remaining rows.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = build_df.groupBy(*alias_columns(_word=word_index)).agg(
        *alias_columns(_bits=f"bit_or({bitmask})")
    )
    all_bits_set = F.expr(f"{word_index} = _word AND (_bits | {bitmask}) = _bits")
    return probe_df.join(F.broadcast(bloom_filter), all_bits_set, how)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    struct_type = schema if isinstance(schema, StructType) else f"struct<{schema}>"
    return (
        spark.range(1).select(F.inline(F.array(F.lit(None).cast(struct_type)))).limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(source_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name`, prepending ``source_column`` with each row's source name."""
    return union_by_name(
        df.selectExpr(f"{quoted(name)} AS {source_column}", "*")
        for name, df in dfs.items()
    )
