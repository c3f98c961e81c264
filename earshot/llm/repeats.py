"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. A corpus is too large for a
single suffix array, so windows are partitioned by content: a window's *anchor* is its minimizer,
the smallest hash of its byte n-grams of a fixed shorter length. Identical windows have the same
anchor. Consecutive windows that share an anchor are processed together as a *segment*.

1. Shuffle only the anchors to find candidates. A segment with a unique anchor has no duplicates.
2. Extract the candidate segments' bytes and deduplicate them, keeping the earliest of each.
3. Partition them by anchor into small shards, and use a suffix array and its longest common prefix
   (LCP) array to find the first occurrence of each window.
4. Mark all other candidate windows as duplicates. Shards return only first occurrences, so a
   passage with a billion copies costs its shard no more than one with two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import (
    flatten_bytes,
    map_texts,
    find_item_indexes,
    expand_ranges,
    runs,
    slice_by_size,
)
from earshot.llm.documents import DOCUMENT_KEY, pack_with_key, text_bytes, unpack
from earshot.llm.suffix_array import build_lcp_array, build_suffix_array
from earshot.operators.joins import lookup_join
from earshot.session import SHUFFLE_CLEANUP_SETTINGS, configured
from earshot.sources.scratch import ScratchSpace, materialize

_WINDOWS_SCHEMA = "doc long, digest long, start int, windows int"

# Uniform text such as "aaa..." has a single anchor, so cap segment length to keep rows small.
_MAX_WINDOWS = 1024
_SLICE_BYTES, _HASHED_AT_ONCE = 1 << 23, 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Add ``removed`` (each text's duplicate byte spans) and ``kept`` (its remaining bytes).

    A byte is removed if it is in a substring of ``min_bytes`` bytes that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same one. Spans (``start``, ``stop``)
    are maximal and use zero-based UTF-8 byte offsets. ``shard_bytes`` is the target input size of
    each suffix array; it bounds task memory and does not affect the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Null ids sort
    last, and rows with the same id and text count as one document and share its result (see
    :func:`earshot.llm.documents.pack_with_key`). Empty input produces an empty DataFrame.
    """
    return unpack(
        _deduplicate_substrings(docs, min_bytes, shard_bytes, whole_characters=False)
    )


def drop_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` and update ``n_chars`` if present.

    Spans are expanded to character boundaries. Documents whose text is entirely removed are
    dropped. Documents with no duplicate spans are returned unchanged, even with empty or null text.
    """
    text = F.col("result.kept").cast("string")
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    # Inline an array of zero or one rows, since a filter would compute the result twice.
    is_unchanged = F.size("result.removed") == 0
    output_rows = F.when(is_unchanged, F.array("row")).when(
        text != "", F.array(updated_row)
    )
    return _deduplicate_substrings(
        docs, min_bytes, shard_bytes, whole_characters=True
    ).select(F.inline(output_rows))


def _deduplicate_substrings(
    docs: DataFrame, min_bytes: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    """Return each ``row`` of ``docs`` with its deduplication ``result``."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    rows = pack_with_key(docs)
    texts = rows.select(*DOCUMENT_KEY, text_bytes("row.text").alias("bytes"))
    spark = docs.sparkSession
    # Materialize each large shuffle separately so that only one is on disk at a time.
    with ScratchSpace(spark, compression="zstd") as scratch, configured(
        spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        candidates = scratch.store(_find_candidate_segments(texts, min_bytes))
        segments = scratch.store(_extract_segment_bytes(texts, candidates, min_bytes))
        first_occurrences = (
            _assign_shards(
                _deduplicate_segments(segments), min_bytes, shard_bytes, scratch
            )
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _find_first_occurrences(shard, min_bytes), _WINDOWS_SCHEMA
            )
        )
        boundaries = materialize(_find_repeat_boundaries(candidates, first_occurrences))
    result = map_texts(
        lambda texts, boundaries: _remove_repeated_spans(
            texts, boundaries, min_bytes, whole_characters
        ),
        "removed array<struct<start int, stop int>>, kept binary",
        text_bytes("row.text"),
        F.col("edges"),
    )
    return lookup_join(rows, boundaries, DOCUMENT_KEY, "left").select(
        "row", result.alias("result")
    )


def _find_candidate_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Find each document's ``segments`` that may contain a duplicate or its first occurrence.

    Segments whose anchor recurs within a batch slice are marked as candidates locally. Only the
    first is shuffled to the anchor's partition, which limits a hot anchor to one row per slice.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_size(
                flatten_bytes(batch["bytes"])[1], _SLICE_BYTES
            ):
                yield _split_into_segments(batch[batch_slice], min_bytes)

    anchor_partition = (
        "PARTITION BY anchor, if(repeat = 2, xxhash64(doc, digest, start), 0)"
    )
    return (
        texts.mapInArrow(
            segment_batches, f"{_WINDOWS_SCHEMA}, anchor long, repeat byte"
        )
        .selectExpr("*", f"count(*) OVER ({anchor_partition}) AS company")
        .filter("repeat > 0 OR company > 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("segments"))
    )


def _split_into_segments(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Split a batch of texts into one row per segment.

    ``repeat`` is 0 if the anchor is unique in the batch. Otherwise it is 1 for the anchor's first
    segment and 2 for the rest.
    """
    data, bounds = flatten_bytes(batch["bytes"])
    run_starts, anchors, anchor_recurs = _find_anchor_runs(data, min_bytes)
    starts = np.union1d(run_starts, bounds[:-1])
    starts = starts[starts < len(data)]
    row_indexes = find_item_indexes(bounds, starts)
    stops = np.minimum(
        np.append(starts[1:], len(data)), bounds[row_indexes + 1] - min_bytes + 1
    )
    segment_counts = np.maximum(-((starts - stops) // _MAX_WINDOWS), 0)
    starts = (
        np.repeat(starts, segment_counts)
        + expand_ranges(np.zeros_like(starts), segment_counts) * _MAX_WINDOWS
    )
    row_indexes = np.repeat(row_indexes, segment_counts)
    run_indexes = find_item_indexes(run_starts, starts)

    unique_anchors = np.unique_all(anchors[run_indexes])
    repeat = np.full(len(starts), 2, np.int8)
    repeat[unique_anchors.indices] = (unique_anchors.counts > 1) | anchor_recurs[
        run_indexes[unique_anchors.indices]
    ]
    window_counts = np.minimum(np.repeat(stops, segment_counts) - starts, _MAX_WINDOWS)
    columns = _build_window_columns(
        batch, row_indexes, starts - bounds[row_indexes], window_counts
    )
    return pa.record_batch(
        {**columns, "anchor": anchors[run_indexes], "repeat": repeat}
    )


def _find_anchor_runs(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor.

    Return each run's start offset, its anchor, and whether the anchor recurs within the run. A run
    can contain the same window twice only if its anchor recurs.
    """
    ngram_bytes = max(2 * min_bytes // 5, 1)
    ngrams_per_window = min_bytes - ngram_bytes + 1
    starts, anchors, recurrences = ([np.empty(0, np.int64)] for _ in range(3))
    for offset in range(0, len(data) - min_bytes + 1, _HASHED_AT_ONCE):
        hashes = _rolling_reduce(
            data[offset : offset + _HASHED_AT_ONCE + min_bytes].astype(np.uint64),
            ngram_bytes,
            _mix_hashes,
        )
        minimizers = _rolling_reduce(hashes, ngrams_per_window, np.minimum)
        is_run_start = np.append(offset == 0, minimizers[1:] != minimizers[:-1])
        starts.append(offset + np.flatnonzero(is_run_start))
        anchors.append(minimizers[is_run_start].view(np.int64))
        recurrences.append(
            offset
            + np.flatnonzero(
                ~is_run_start[1:] & (hashes[ngrams_per_window:] == minimizers[1:])
            )
        )
    starts, anchors, recurrences = map(np.concatenate, (starts, anchors, recurrences))
    anchor_recurs = np.zeros(len(starts), bool)
    anchor_recurs[find_item_indexes(starts, recurrences)] = True
    return starts, anchors, anchor_recurs


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width in each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _extract_segment_bytes(
    texts: DataFrame, candidates: DataFrame, min_bytes: int
) -> DataFrame:
    """Return one row per candidate segment, with its ``bytes``."""
    substring_expr = (
        f"substring(bytes, s.start + 1, s.windows + {min_bytes - 1}) AS bytes"
    )
    return lookup_join(texts, candidates, DOCUMENT_KEY).selectExpr(
        *DOCUMENT_KEY,
        f"inline(transform(segments, s -> struct(s.anchor, s.start, {substring_expr})))",
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct segment."""
    first_position = F.min(F.struct(*DOCUMENT_KEY, "start")).alias("place")
    return (
        segments.groupBy("anchor", "bytes")
        .agg(first_position)
        .select("anchor", "bytes", "place.*")
    )


def _assign_shards(
    segments: DataFrame, min_bytes: int, shard_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign a ``shard`` to each segment by hashing its anchor.

    A phrase that appears in many contexts can give one anchor more data than fits in a shard.
    Segments with such a skewed anchor are exploded into windows, and each distinct window is
    partitioned by its own hash.
    """
    segments, total_bytes = scratch.store_and_measure(
        segments, "nvl(sum(length(bytes)), 0)"
    )
    skewed_anchors, num_skewed_windows = scratch.store_and_measure(
        segments.groupBy("anchor")
        .agg(F.sum(F.length("bytes")).alias("size"), F.count("*").alias("members"))
        .filter(f"size > {shard_bytes}"),
        f"nvl(sum(size - members * {min_bytes - 1}), 0)",
    )
    regular_segments, skewed_segments = (
        lookup_join(segments, skewed_anchors.select("anchor"), ["anchor"], how)
        for how in ("anti", "semi")
    )
    windows = (
        skewed_segments.selectExpr(
            "*", f"explode(sequence(0, length(bytes) - {min_bytes})) AS shift"
        )
        .withColumn("bytes", F.expr(f"substring(bytes, shift + 1, {min_bytes})"))
        .selectExpr(
            *DOCUMENT_KEY,
            "start + shift AS start",
            "xxhash64(bytes) AS anchor",
            "bytes",
        )
    )
    num_shards = (total_bytes + num_skewed_windows * min_bytes) // shard_bytes + 1
    return regular_segments.unionByName(_deduplicate_segments(windows)).selectExpr(
        f"pmod(xxhash64(anchor), {num_shards}) AS shard",
        *DOCUMENT_KEY,
        "start",
        "bytes",
    )


def _find_first_occurrences(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the runs of windows in a shard that do not duplicate an earlier window."""
    shard = shard.sort_by(
        [(column, "ascending") for column in (*DOCUMENT_KEY, "start")]
    )
    text, bounds = flatten_bytes(shard["bytes"].combine_chunks())
    is_window_start = np.zeros(len(text), bool)
    is_window_start[expand_ranges(bounds[:-1], np.diff(bounds) - min_bytes + 1)] = True

    suffixes = build_suffix_array(text, min_bytes)
    suffixes = suffixes[is_window_start[suffixes]]
    group_starts = np.flatnonzero(
        build_lcp_array(text, suffixes, min_bytes) < min_bytes
    )
    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(suffixes, group_starts)] = True

    starts, stops = runs(is_first, bounds)
    row_indexes = find_item_indexes(bounds, starts)
    doc_offsets = shard["start"].to_numpy()[row_indexes] + starts - bounds[row_indexes]
    return pa.table(
        _build_window_columns(shard, row_indexes, doc_offsets, stops - starts)
    )


def _build_window_columns(
    source: pa.Table | pa.RecordBatch,
    row_indexes: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> dict:
    key_columns = {column: source[column].take(row_indexes) for column in DOCUMENT_KEY}
    return {
        **key_columns,
        "start": starts.astype(np.int32),
        "windows": counts.astype(np.int32),
    }


def _find_repeat_boundaries(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return each document's ``edges``: the sorted starts and stops of its duplicate window runs.

    First occurrences are a subset of the candidates, so a duplicate run starts or stops at each
    offset that appears an odd number of times among the run boundaries of both inputs.
    """
    candidate_boundaries = (
        "flatten(transform(segments, s -> array(s.start, s.start + s.windows)))"
    )
    return (
        candidates.selectExpr(*DOCUMENT_KEY, f"explode({candidate_boundaries}) AS edge")
        .union(
            first_occurrences.selectExpr(
                *DOCUMENT_KEY, "explode(array(start, start + windows))"
            )
        )
        .groupBy(*DOCUMENT_KEY, "edge")
        .count()
        .filter("count % 2 = 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )


def _remove_repeated_spans(
    texts: pa.Array, boundaries: pa.Array, min_bytes: int, whole_characters: bool
) -> pa.Array:
    results = []
    for text, doc_boundaries in zip(texts.to_pylist(), boundaries.to_pylist()):
        removed_bounds = []
        for start, stop in (
            zip(doc_boundaries[::2], doc_boundaries[1::2]) if doc_boundaries else ()
        ):
            stop += min_bytes - 1
            if whole_characters:
                start = _find_character_boundary(text, start, -1)
                stop = _find_character_boundary(text, stop, 1)
            if removed_bounds and start <= removed_bounds[-1]:
                removed_bounds[-1] = stop
            else:
                removed_bounds += start, stop
        kept_spans = zip([0, *removed_bounds[1::2]], [*removed_bounds[::2], len(text)])
        results.append(
            (
                list(zip(removed_bounds[::2], removed_bounds[1::2])),
                b"".join(text[a:b] for a, b in kept_spans),
            )
        )
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    return pa.array(
        results, pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
    )


def _find_character_boundary(text: bytes, position: int, direction: int) -> int:
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += direction
    return position
