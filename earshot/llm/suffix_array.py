"""Suffix array construction by two-stage sorting.

See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
Suffixes are compared on their first ``depth`` bytes only, with the text zero-padded at the end.
This is sufficient to find repeats of that length, and it bounds the cost of very long repeats.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from earshot.llm.batches import lengths_to_bounds, expand_ranges

_PAIRS_PER_BATCH = 1 << 14


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the suffixes of the byte array ``text``, in lexicographic order.

    Only S-type suffixes (those smaller than their successors) are sorted directly, and they fill
    the tail of their first-byte bucket. Each remaining (L-type) suffix sorts after its successor,
    so one left-to-right induced sorting pass places it at the head of its bucket.
    """
    suffix_array = np.empty(len(text), np.int64)
    if not len(text):
        return suffix_array
    is_s_type = _smaller_than_successor(text)
    bucket_bounds = lengths_to_bounds(np.bincount(text, minlength=256))
    sorted_s_suffixes = _sort_directly(text, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(text[sorted_s_suffixes], minlength=256)
    tails = bucket_bounds[1:] - s_counts
    suffix_array[expand_ranges(tails, s_counts)] = sorted_s_suffixes

    heads = bucket_bounds[:-1].copy()
    has_l_predecessor = np.concatenate([[False], ~is_s_type])

    def induce(suffixes: np.ndarray) -> None:
        predecessors = suffixes[has_l_predecessor[suffixes]] - 1
        first_bytes = text[predecessors]
        induced_counts = np.bincount(first_bytes, minlength=256)
        suffix_array[expand_ranges(heads, induced_counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        heads[:] += induced_counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        cursor = bucket_bounds[byte]
        while cursor < heads[byte]:
            start, cursor = cursor, heads[byte]
            induce(suffix_array[start:cursor])
        induce(suffix_array[tails[byte] : bucket_bounds[byte + 1]])
    return suffix_array


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with the previous one, up to ``depth``."""
    prefixes = _prefixes(text, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _PAIRS_PER_BATCH):
        offsets = suffixes[start - 1 : start + _PAIRS_PER_BATCH]
        batch_prefixes = prefixes[offsets]
        mismatches = batch_prefixes[1:] != batch_prefixes[:-1]
        match_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )
        max_lengths = len(text) - np.maximum(offsets[1:], offsets[:-1])
        lcp[start : start + _PAIRS_PER_BATCH] = np.minimum(match_lengths, max_lengths)
    return lcp


def _smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, where the next differing byte is larger than the first.

    The end of the text compares smaller than any byte.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    next_is_larger = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(
        next_is_larger, np.diff(run_ends, prepend=-1, append=len(text) - 1)
    )


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes, presorting on the first eight bytes as a uint64 to speed up the full sort."""
    presort_keys = _prefixes(text, 8)[suffixes].view(">u8").ravel().astype(np.uint64)
    suffixes = suffixes[np.argsort(presort_keys)]
    keys = _prefixes(text, depth)[suffixes].view(f"V{depth}").ravel()
    return suffixes[np.argsort(keys, kind="stable")]


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)
