"""Test suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.llm import queries, repeats
from earshot.llm.suffix_array import build_lcp_array, build_suffix_array
from earshot.sources.scratch import ScratchSpace
from tests.compare import to_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    stored,
    with_conflicting_columns,
)


def brute_force(texts: list[str], length: int) -> list[tuple[list[dict], bytes]]:
    """Return the removed spans and retained bytes for each text, processed in order."""
    seen, results = set(), []
    for text in map(str.encode, texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (window := text[start : start + length]) in seen:
                removed[start : start + length] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "stop": stop}
            for start, stop in itertools.batched(boundaries, 2)
        ]
        results.append((spans, np.frombuffer(text, np.uint8)[~removed].tobytes()))
    return results


def collect_dedup_results(docs, *args) -> list[tuple[list[dict], bytes]]:
    rows = to_records(repeats.find_repeats(docs, *args))
    assert_conflicting_columns_preserved(rows)
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"]))
    return [(row["removed"], row["kept"]) for row in rows]


@given(
    st.lists(st.sampled_from([0, 1, 2, 255])).map(bytes) | st.binary(),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "length, shard_bytes", [(1, 1 << 20), (12, 3000), (30, 1 << 20)]
)
def test_small_alphabet_matches_brute_force(spark, length, shard_bytes):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aaaab", k=rng.randint(0, 300))) for _ in range(80)]
    docs = documents(spark, enumerate(texts))
    assert collect_dedup_results(docs, length, shard_bytes) == brute_force(
        texts, length
    )


def test_finds_repeats_within_a_document_at_any_period(spark):
    rng = random.Random(0)
    units = [
        rng.randbytes(200).hex()[:period] for period in range(1, 130) for _ in range(3)
    ]
    texts = [(unit * 200)[: len(unit) + 99 + i % 3] for i, unit in enumerate(units)]
    texts = [
        rng.choice(["", random_text(seed, 9)]) + text for seed, text in enumerate(texts)
    ]
    assert collect_dedup_results(documents(spark, enumerate(texts))) == brute_force(
        texts, 100
    )


def test_edge_case_rows(spark):
    passage = random_text(1, 60)
    long_text = (
        f"{random_text(2, 100_000)} {passage} {'z' * 300_000} {random_text(2, 100)}"
    )
    texts = [
        None,
        "",
        passage[:70],
        passage[70:140],
        passage,
        long_text,
        f"again {passage}",
    ]
    rows = [*zip([-5, 0, 1, 2, 3, 4, None], texts), (3, passage)]
    expected = brute_force([text or "" for text in texts], 100)
    docs = with_conflicting_columns(
        documents(spark, rows[::-1]), "kept", "removed", "bytes"
    )
    assert collect_dedup_results(docs) == [*expected[:5], *expected[4:]]


def test_texts_with_same_id_keep_shared_passage_once(spark):
    passage = random_text(1, 60)
    results = collect_dedup_results(
        documents(spark, [(1, f"a{passage}"), (1, f"b{passage}")])
    )
    assert sorted(len(retained_bytes) for _, retained_bytes in results) == [
        1,
        1 + len(passage.encode()),
    ]


def test_hot_anchor_does_not_skew_shards(spark):
    segments = spark.range(3000).selectExpr(
        "7L anchor",
        "binary(sha2(string(id), 512)) bytes",
        "id doc",
        "0L digest",
        "0 start",
    )
    with ScratchSpace(spark) as scratch:
        sharded_df = repeats._assign_shards(segments, 100, 50_000, scratch)
        sizes = sharded_df.groupBy("shard").agg(F.sum(F.length("bytes"))).collect()
    assert max(size for _, size in sizes) < 70_000
    assert sum(size for _, size in sizes) == 3000 * 29 * 100


def test_drop_repeats_keeps_valid_utf8_and_updates_lengths(spark):
    passage = random_text(1, 60)
    # The characters adjacent to the passage share a UTF-8 byte across the two documents.
    rows = [
        (1, f"é{passage}é"),
        (2, f"<ũ{passage}è>"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    deduplicated_df = repeats.drop_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(*rows[0], len(passage) + 2), (2, "<>", 2), (4, None, None), (5, "", 0)]
    assert values(deduplicated_df, "doc_id", "text", "n_chars") == expected


def test_empty_input(spark):
    assert not collect_dedup_results(documents(spark, []))


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in stored(sample_dir, "documents")
    )
    results = brute_force([text for _, text in rows], 100)
    expected = []
    for (doc_id, text), (spans, retained_bytes) in zip(rows, results):
        size = len(text.encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append((doc_id, size, size - len(retained_bytes), len(spans), digest))
    assert values(queries.repeated_passages(spark, sample_dir)) == expected
