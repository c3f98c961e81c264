"""Test threshold-based top-k search against a brute-force reference."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from earshot.llm import definitions, queries, top_k
from tests.compare import assert_same, values
from tests.llm.corpus import make_df, run_sql, with_conflicting_columns


def make_vectors_df(spark, rows):
    vectors_df = make_df(spark, rows, vec_id="int64", vector=pa.list_(pa.int64()))
    return with_conflicting_columns(vectors_df, "score", "block")


def brute_force(query_ids, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), candidate_id)
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        )
        top_matches = enumerate(sorted(scores)[:k], 1)
        rows += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in top_matches
        ]
    return rows


@pytest.mark.parametrize(
    "lists, block_rows, spread", [(1, 4096, 1), (2, 40, 2), (7, 25, 10**9)]
)
def test_handles_ties_duplicates_and_large_values(spark, lists, block_rows, spread):
    rng = random.Random(lists)
    vectors = {
        vec_id: [rng.randint(-spread, spread) for _ in range(5)]
        for vec_id in range(-20, 200)
    }
    vectors |= dict.fromkeys(range(200, 300), [spread] * 5) | {
        300: [0] * 5,
        305: [],
        310: [1, 2],
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    result = top_k.search(queries_df, vectors_df, 7, lists=lists, block_rows=block_rows)
    assert values(result) == brute_force(
        [vec_id for vec_id in vectors if vec_id % 5 == 0], vectors, 7
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1, 0], 2: [-5, 1], 3: [2, 2]}
    invalid_rows = [
        (None, [9, 9]),
        (4, None),
        (5, [1, None]),
        (6, [2**40, 1]),
        (3, [2, 2]),
        (3, [7, 7]),
    ]
    vectors_df = make_vectors_df(spark, [*valid_vectors.items(), *invalid_rows])
    assert values(top_k.search(vectors_df, vectors_df, 20)) == brute_force(
        valid_vectors, valid_vectors, 20
    )


def test_quantize_rounds_down_and_nulls_invalid_values(spark):
    row = (1, [0.5, -0.01, math.nan, math.inf, None, 1e30])
    embeddings_df = make_df(
        spark, [row], vec_id="int64", embedding=pa.list_(pa.float32())
    )
    assert top_k.quantize(embeddings_df, 64).first().vector == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_empty_input(spark):
    empty_df = make_vectors_df(spark, [])
    vectors_df = make_vectors_df(spark, [(1, [1])])
    assert (
        not top_k.search(empty_df, vectors_df, 3).collect()
        and not top_k.search(vectors_df, empty_df, 3).collect()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(definitions.NEAREST_VECTORS_SQL, sample_dir, "embeddings")
    assert_same(queries.nearest_vectors(spark, sample_dir), expected)
