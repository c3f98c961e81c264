"""Detect documents that contain an exact or approximate copy of a benchmark item."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import map_texts
from earshot.llm.cgk import WindowIndex
from earshot.llm.documents import unpack, valid_text
from earshot.llm.words import Spans, casefolded_spans, word_spans
from earshot.sources.scratch import materialize

_MATCHES_SCHEMA = "array<struct<edits int, item_id long, start int, stop int>>"
_MATCH_TYPE = pa.struct(
    {
        "edits": pa.int32(),
        "item_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)

# Items with more words than this are searched in parts. By the pigeonhole principle, at least one
# part has no more than its proportional share of the edits.
_MAX_WINDOW_LENGTH = 128

# (text index, item or part index, start, stop), where start and stop are word offsets in the batch.
_Region = tuple[int, int, int, int]


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and search settings for benchmark leak detection.

    A passage matches an item if their word-level edit distance is at most ``max_edit_rate`` times
    the item's word count, ignoring case and punctuation. Items shorter than ``min_words`` never
    match, because common phrases are not evidence of contamination.

    Exact copies are always found. Copies with the maximum number of edits at random positions are
    found with probability ``recall``, and those with fewer edits more often. For ``samples`` see
    :class:`earshot.llm.cgk.WindowIndex`. A benchmark larger than ``block_bytes`` is searched in
    several passes to limit how much of it the driver or a task holds in memory.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    samples: int = 4
    block_bytes: int = 4 << 20

    def edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``n_words`` words."""
        return int(n_words * self.max_edit_rate + 1e-9)


class Matcher:
    """Matcher for one block of benchmark items. Items and their parts are word ranges in the block."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: pa.Array, config: SearchConfig
    ):
        self._ids = item_ids
        self._words = casefolded_spans(texts)
        self._search = config
        self._items = [
            range(*bounds) for bounds in pairwise(self._words.bounds.tolist())
        ]
        self._parts = [
            (item_idx, part)
            for item_idx, item in enumerate(self._items)
            if len(item) >= config.min_words
            for part in _split_evenly(item)
        ]
        hashes = self._words.hashes()
        self._index = WindowIndex(
            [hashes[part.start : part.stop] for _, part in self._parts],
            np.array([config.edits(len(part)) for _, part in self._parts], np.int64),
            config.recall,
            config.samples,
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's best-matching passage for every benchmark item it contains."""
        words = casefolded_spans(texts)
        best_matches = defaultdict(dict)
        for text_idx, item_idx, region in _merge_regions(
            self._around_items(words), words.bounds
        ):
            if passage := self._verify(self._items[item_idx], words, region):
                best_matches[text_idx][item_idx] = min(
                    passage, best_matches[text_idx].get(item_idx, passage)
                )

        results = [[] for _ in range(len(texts))]
        for text_idx, passages in best_matches.items():
            # Case folding can shift byte offsets, so recompute them from the original text.
            original_spans = word_spans(texts[text_idx : text_idx + 1])
            word_offset = words.bounds[text_idx]
            for item_idx, (edits, first, last) in passages.items():
                span = (
                    original_spans.starts[first - word_offset],
                    original_spans.stops[last - word_offset],
                )
                results[text_idx].append((edits, self._ids[item_idx], *span))
        return pa.array(results, pa.list_(_MATCH_TYPE))

    def _around_items(self, words: Spans) -> Iterator[_Region]:
        """Yield candidate regions for full items. A long item needs one of its parts to match first."""
        windows = self._index.candidates(words.hashes(), words.bounds)
        for text_idx, part_idx, region in _merge_regions(windows, words.bounds):
            item_idx, part = self._parts[part_idx]
            item = self._items[item_idx]
            if part == item:
                yield text_idx, item_idx, region.start, region.stop
            elif self._verify(part, words, region):
                max_edits = self._search.edits(len(item))
                left_pad = part.start - item.start + max_edits
                right_pad = item.stop - part.stop + max_edits
                yield text_idx, item_idx, region.start - left_pad, region.stop + right_pad

    def _verify(
        self, item: range, words: Spans, region: range
    ) -> tuple[int, int, int] | None:
        """Return the edit distance and first and last word index of a match in ``region``, or None."""
        max_edits = self._search.edits(len(item))
        if len(region) < len(item) - max_edits:
            return None
        item_words = self._words.spelled(item)
        region_words = words.spelled(region)
        edits, end = find_best_match_end(item_words, region_words)
        if edits > max_edits:
            return None
        _, length = find_best_match_end(
            item_words[::-1], region_words[end - 1 :: -1][: len(item) + max_edits]
        )
        return edits, region[end - length], region[end - 1]


def _split_evenly(item: range) -> list[range]:
    n_parts = math.ceil(len(item) / _MAX_WINDOW_LENGTH)
    return [
        item[len(item) * i // n_parts : len(item) * (i + 1) // n_parts]
        for i in range(n_parts)
    ]


def _merge_regions(
    regions: Iterable[_Region], bounds: np.ndarray
) -> Iterator[tuple[int, int, range]]:
    """Merge overlapping regions with the same text and pattern, and clip them to the text bounds."""
    merged = []
    for region in map(list, sorted(regions)):
        if merged and region[:2] == merged[-1][:2] and region[2] < merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], region[3])
        else:
            merged.append(region)
    for text_idx, pattern_idx, start, stop in merged:
        yield text_idx, pattern_idx, range(
            max(start, bounds[text_idx]), min(stop, bounds[text_idx + 1])
        )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses the bit-parallel dynamic programming algorithm of Myers (1999), which stores each column's
    deltas as bit vectors.
    """
    match_masks = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    high_bit = 1 << len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        eq_mask = match_masks.get(word, 0) | vert_neg
        diag_zero = ((eq_mask & vert_pos) + vert_pos ^ vert_pos) | eq_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Search each full text for ``benchmark`` (item_id, text) items and add ``matches``, best first.

    Each match has the verified edit distance (``edits``), the ``item_id``, and the passage's
    ``start`` and ``stop`` as zero-based UTF-8 byte offsets. Items are deduplicated by text, keeping
    the smallest ID.

    Documents and items with null or empty text never match. Rows are searched independently,
    including duplicates, and documents are not shuffled. Empty input produces empty output, and an
    empty benchmark produces no matches.
    """
    results = _search_benchmark(docs, benchmark, config)
    return unpack(
        results.select(
            "row", F.expr("struct(sort_array(matches) AS matches) AS result")
        )
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_leaks` finds no matches."""
    return (
        _search_benchmark(docs, benchmark, config)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    items = benchmark.groupBy(valid_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    (total_bytes,) = items.selectExpr("nvl(sum(octet_length(text)), 0)").first()
    n_blocks = total_bytes // config.block_bytes + 1
    results = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_idx in range(n_blocks):
        block = (
            items.filter(f"pmod(xxhash64(text), {n_blocks}) = {block_idx}")
            .toArrow()
            .sort_by("text")
        )
        matcher = Matcher(
            block["item_id"].to_pylist(), block["text"].combine_chunks(), config
        )
        block_matches = map_texts(
            matcher.matches, _MATCHES_SCHEMA, valid_text("row.text")
        )
        prev_results = materialize(results) if block_idx else results
        results = prev_results.withColumn("matches", F.concat("matches", block_matches))
    return results
