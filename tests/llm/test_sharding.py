"""Shards contain every row exactly once, in a uniformly random, reproducible order."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from earshot.llm import queries
from earshot.llm.sharding import fisher_yates, write_shards
from tests.compare import to_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(positions: list[tuple], num_shards: int) -> None:
    counts = np.bincount([shard for shard, _ in positions], minlength=num_shards)
    assert len(counts) == num_shards and np.ptp(counts) <= 1
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(permutation_counts) == 24 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (2, random_text(0, 300_000)),
        *[(3, "same")] * 5,
    ]
    rows += [(doc_id, random_text(doc_id, 5)) for doc_id in range(4, 60)]
    docs = with_conflicting_columns(documents(spark, rows), "shard", "slot", "hash")
    docs = docs.withColumn("tags", F.create_map(F.lit("a"), "doc_id"))
    shards = write_shards(
        docs, str(tmp_path / "shards"), 3, bucket_bytes=1 << 19, min_buckets=2
    )
    assert Counter(values(shards, "doc_id", "text")) == Counter(rows)
    assert_conflicting_columns_preserved(to_records(shards))
    assert_balanced_and_contiguous(values(shards, "shard", "slot"), 3)
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_order_depends_on_seed_not_partitioning(spark, tmp_path):
    def shuffle_and_collect(name: str, num_partitions: int, seed: int) -> list[tuple]:
        df = spark.range(0, 500, 1, num_partitions).selectExpr("id % 400 AS id")
        shards = write_shards(df, str(tmp_path / name), 2, seed=seed, min_buckets=4)
        return values(shards, "shard", "slot", "id")

    assert (
        shuffle_and_collect("first", 1, 7)
        == shuffle_and_collect("again", 5, 7)
        != shuffle_and_collect("other", 1, 8)
    )


def test_duplicate_rows_are_evenly_distributed(spark, tmp_path):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS id")
    shards = write_shards(df, str(tmp_path / "shards"), 1, min_buckets=8)
    ids = np.array([row_id for _, row_id in values(shards, "slot", "id")])
    assert np.allclose((ids == -1).reshape(20, -1).mean(axis=1), 1 / 3, atol=0.04)
    assert abs(np.corrcoef(ids[ids >= 0], np.flatnonzero(ids >= 0))[0, 1]) < 0.02


def test_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    docs = documents(spark, [])
    path = str(tmp_path / "shards")
    assert not write_shards(docs, path, 8).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, path, 8)


def test_query_lists_every_document(spark, sample_dir):
    result = queries.shuffled_shards(spark, sample_dir).toArrow()
    texts = sorted(
        (row["doc_id"], row["text"].encode()) for row in stored(sample_dir, "documents")
    )
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert values(result, "doc_id", "size", "text_crc32") == expected
    assert_balanced_and_contiguous(values(result, "shard", "slot"), 8)
