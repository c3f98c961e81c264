"""Write a corpus as equal shards in uniformly random order, using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second shuffles
each bucket independently. Concatenating the buckets gives a uniform permutation of all rows, which
is then split into shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.sql import alias_columns
from earshot.llm.batches import lengths_to_bounds, find_item_indexes, struct_array
from earshot.llm.documents import unpack
from earshot.operators.joins import lookup_join
from earshot.sources.scratch import ScratchSpace

_ROW_HASH_COLUMNS = ["hash", "second_hash"]
_COPIES_PER_TASK = 1 << 14
# Memory overhead per row, in bytes.
_ROW_OVERHEAD = 64
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
    min_buckets: int = 32,
) -> DataFrame:
    """Write ``df`` as Parquet shards to ``path``, which must not exist, and read them back.

    Adds ``shard``, the partition column, and ``slot``, the row's zero-based position in its shard.
    Shard row counts differ by at most one, and each shard's files are in slot order. The order
    depends only on the data and parameters, so it is reproducible across clusters and retries.

    Nulls and empty texts get no special treatment. Duplicate rows are all kept, and each copy is
    shuffled independently. Empty input produces an empty table.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    hashed = _hash_rows(df)
    with ScratchSpace(spark) as scratch:
        hash_stats = hashed.groupBy(*_ROW_HASH_COLUMNS).agg(
            *alias_columns(copies="count(*)", size="sum(size)")
        )
        hash_stats, total_bytes = scratch.store_and_measure(
            hash_stats, "nvl(sum(size), 0)"
        )
        num_buckets = max(math.ceil(total_bytes / bucket_bytes), min_buckets)
        bucket = F.pmod(
            F.xxhash64(F.lit(seed), *_ROW_HASH_COLUMNS, "copy"), F.lit(num_buckets)
        ).cast("int")
        bucket_stats = (
            _explode_copies(hash_stats)
            .groupBy(bucket.alias("bucket"))
            .count()
            .toArrow()
        )
        row_counts = np.zeros(num_buckets, np.int64)
        row_counts[bucket_stats["bucket"].to_numpy()] = bucket_stats["count"]
        bucket_bounds = lengths_to_bounds(row_counts)
        shard_bounds = -(np.arange(num_shards + 1) * -bucket_bounds[-1] // num_shards)

        duplicate_hashes = scratch.store(
            hash_stats.filter("copies > 1").select(*_ROW_HASH_COLUMNS)
        )
        bucketed = (
            _number_duplicates(hashed.drop("size"), duplicate_hashes)
            .withColumn("bucket", bucket)
            .repartitionById(num_buckets, "bucket")
        )
        output_schema = StructType([hashed.schema["row"]]).add(
            "result", StructType().add("slot", "long").add("shard", "integer")
        )
        shuffled = unpack(
            bucketed.mapInArrow(
                lambda batches: _shuffle_bucket(
                    batches, bucket_bounds, shard_bounds, seed
                ),
                output_schema,
            )
        )
        sorted_rows = shuffled.sortWithinPartitions("shard", "slot")
        sorted_rows.write.parquet(path, partitionBy="shard", compression="zstd")
    return spark.read.schema(shuffled.schema).parquet(path)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _hash_rows(df: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct and add its estimated size and a 128-bit content hash."""
    return (
        df.select(F.struct("*").alias("row"))
        .select("row", F.to_json("row", _LOSSLESS_TIMESTAMP_OPTIONS).alias("json"))
        .select(
            "row",
            F.xxhash64("json").alias("hash"),
            F.xxhash64(F.lit(1), "json").alias("second_hash"),
            (F.octet_length("json") + _ROW_OVERHEAD).alias("size"),
        )
    )


def _number_duplicates(hashed: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among identical rows, without shuffling them to one task."""
    unique_rows, duplicate_rows = (
        lookup_join(hashed, duplicate_hashes, _ROW_HASH_COLUMNS, how)
        for how in ("anti", "semi")
    )
    copy_counts = duplicate_rows.groupBy(*_ROW_HASH_COLUMNS).agg(
        *alias_columns(row="any_value(row)", copies="count(*)")
    )
    copies = _explode_copies(copy_counts).drop("copies")
    return unique_rows.withColumn("copy", F.lit(0).cast("long")).unionByName(copies)


def _explode_copies(copy_counts: DataFrame) -> DataFrame:
    last_index = f"least(first + {_COPIES_PER_TASK}, copies) - 1"
    return (
        copy_counts.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_TASK})) AS first"
        )
        .repartition(*_ROW_HASH_COLUMNS, "first")
        .selectExpr("*", f"explode(sequence(first, {last_index})) AS copy")
        .drop("first")
    )


def _shuffle_bucket(
    batches: Iterator[pa.RecordBatch],
    bucket_bounds: np.ndarray,
    shard_bounds: np.ndarray,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    bucket = table["bucket"][0].as_py()
    # Input order is nondeterministic, so sort first to get the same permutation on a retry.
    sorted_indexes = np.lexsort(
        [table[column].to_numpy() for column in (*_ROW_HASH_COLUMNS, "copy")]
    )
    permutation = sorted_indexes[
        fisher_yates(len(table), np.random.default_rng([seed % 2**64, bucket]))
    ]
    positions = np.arange(*bucket_bounds[bucket : bucket + 2])
    if len(positions) != len(table):
        raise RuntimeError("the rows changed between the passes; store them first")
    shard_ids = find_item_indexes(shard_bounds, positions)
    result = struct_array(
        slot=positions - shard_bounds[shard_ids], shard=shard_ids.astype(np.int32)
    )
    yield from pa.table(
        {"row": table["row"].take(permutation), "result": result}
    ).to_batches(1024)
