"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). A score is the
sum of its *partial* scores over a few slices of the dimensions, and each slice of each block of
candidates is a *list*.

1. Every list emits its local top entries. The k-th best of these is a safe lower bound, the
   *cutoff*.
2. The cutoff is sent to all lists. A candidate that reaches it must score at least
   ``cutoff / lists`` in some list, so each list emits only the entries that meet that threshold.
3. The missing partial scores of those entries are looked up, and the top k are returned.

All slices of a block are processed in one task, so partial scores are never shuffled, and shuffle
volume per query scales with the number of blocks plus k instead of their product.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.operators.ranking import first_per_key, top_k
from earshot.sources.scratch import ScratchSpace

_ENTRIES_SCHEMA = "query_id long, vec_id long, score long"
_SCORES_PER_BATCH = 1 << 18
_INT64_MAX = 2**63 - 1

# Takes each list's partial scores (queries x candidates), the queries and the candidate ids.
# Returns the row index, column index and total score of the entries to emit.
_Phase = Callable[[list[np.ndarray], pa.Table, np.ndarray], tuple[np.ndarray, ...]]


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    lists: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ranks start
    at 1, ties go to the smaller id, and a query never matches its own id. Both inputs are split
    into blocks of about ``block_rows`` rows, and each pair of query and candidate blocks is scored
    within one task. Neither ``block_rows`` nor ``lists`` affects the result.

    A row is skipped if its id, its vector or a component is null, or if its scores could overflow
    64 bits. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
    vector. If either input is empty, the result is empty.
    """
    scratch = ScratchSpace(queries.sparkSession)
    # Among identical vectors only the first k ids can rank; keep one extra in case of a self-match.
    pruned_candidates = top_k(
        _filter_valid_vectors(candidates), ["vector"], "vec_id", k + 1
    ).drop("rank")
    (queries, num_query_blocks), (candidates, num_blocks) = (
        scratch.store_and_measure(df, f"count(*) div {block_rows} + 1")
        for df in (_filter_valid_vectors(queries), pruned_candidates)
    )

    def run_phase(query_df: DataFrame, phase: _Phase) -> DataFrame:
        left = _assign_tiles(
            query_df, "query_block", num_query_blocks, "block", num_blocks
        )
        right = _assign_tiles(
            candidates, "block", num_blocks, "query_block", num_query_blocks
        )
        tiles = left.groupBy("query_block", "block").cogroup(
            right.groupBy("query_block", "block")
        )
        entries = tiles.applyInArrow(
            lambda q, c: _scan_tile(q, c, lists, phase), _ENTRIES_SCHEMA
        )
        return top_k(entries, ["query_id"], "score DESC, vec_id", k)

    depth = math.ceil(4 * (k + 1) / num_blocks)
    cutoffs = (
        run_phase(
            queries,
            lambda partials, *_: _resolve_scores(
                partials, _local_top_k(partials, depth)
            ),
        )
        .filter(f"rank = {k}")
        .selectExpr("query_id AS vec_id", "score", "vec_id AS last_id")
    )
    queries_with_cutoffs = queries.join(cutoffs, "vec_id", "left").selectExpr(
        "vec_id",
        "vector",
        f"nvl(score, {-_INT64_MAX}) AS cutoff",
        "nvl(last_id, 0) AS last_id",
    )
    return run_phase(queries_with_cutoffs, _select_above_cutoff).select(
        "query_id", "rank", "vec_id", "score"
    )


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, the elementwise ``floor(embedding * scale)``.

    Components that are null, non-finite or outside the 64-bit range become null.
    """
    scaled = f"{scale} * double(x)"
    component = f"if(abs({scaled}) < {float(_INT64_MAX)}, floor({scaled}), NULL)"
    return vectors.selectExpr(
        "vec_id", f"transform(embedding, x -> {component}) AS vector"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = "aggregate(vector, 0L, (sum, x) -> try_add(sum, try_multiply(x, x)))"
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    valid_df = typed_df.filter(f"vec_id IS NOT NULL AND {squared_norm} < {_INT64_MAX}")
    return first_per_key(valid_df, ["vec_id"], "vector")


def _assign_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS {block_col}",
        f"explode(sequence(0L, {num_other_blocks - 1})) AS {other_col}",
    )


def _scan_tile(
    queries: pa.Table, candidates: pa.Table, lists: int, phase: _Phase
) -> pa.Table:
    """Run a phase on one query block and one candidate block, processing queries in batches."""
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    if len(query_ids) and len(ids):
        slices = np.array_split(
            _to_matrix(queries["vector"], candidates["vector"]), lists, axis=1
        )
        batch_size = _SCORES_PER_BATCH // len(ids) + 1
        for start in range(0, len(queries), batch_size):
            batch = slice(start, min(start + batch_size, len(queries)))
            partials = [
                (part[batch] @ part[len(queries) :].T).astype(np.int64)
                for part in slices
            ]
            rows, columns, scores = phase(partials, queries[batch], ids)
            results.append(np.stack([query_ids[batch][rows], ids[columns], scores]))
    entries = np.concatenate(results, axis=1)
    return pa.table(
        list(entries[:, entries[0] != entries[1]]), ["query_id", "vec_id", "score"]
    )


def _to_matrix(*columns: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, using float64 for faster multiplication when exact."""
    vectors = pa.concat_arrays([column.combine_chunks() for column in columns])
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    return (
        matrix.astype(np.float64)
        if np.square(matrix).sum(axis=1).max() < 2**53
        else matrix
    )


def _local_top_k(partials: list[np.ndarray], depth: int) -> np.ndarray:
    """Return a mask of the top ``depth`` entries of each list, breaking ties by smaller id."""
    mask = np.zeros(partials[0].shape, bool)
    width = mask.shape[1]
    for scores in partials:
        order = np.argpartition(
            np.arange(width) / width - scores, min(depth, width) - 1, axis=1
        )
        np.put_along_axis(mask, order[:, :depth], True, axis=1)
    return mask


def _select_above_cutoff(
    partials: list[np.ndarray], queries: pa.Table, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Score the entries that meet the uniform threshold and keep those that reach the cutoff."""
    cutoffs, last_ids = (
        queries[name].to_numpy()[:, None] for name in ("cutoff", "last_id")
    )
    min_scores = cutoffs + (ids > last_ids)
    threshold = -(-min_scores // len(partials))
    rows, columns, scores = _resolve_scores(
        partials, np.any([s >= threshold for s in partials], axis=0)
    )
    meets_cutoff = scores >= min_scores[rows, columns]
    return rows[meets_cutoff], columns[meets_cutoff], scores[meets_cutoff]


def _resolve_scores(
    partials: list[np.ndarray], mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute exact scores for the entries in ``mask`` by summing their partial scores."""
    rows, columns = np.nonzero(mask)
    return rows, columns, sum(scores[rows, columns] for scores in partials)
