"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time.

Candidates are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64
candidates in block ``b``, one per *lane*. The distance counters for a query and block are also
bit-sliced, with one word per counter bit, so a few bitwise operations update all 64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from earshot.llm.batches import lengths_to_bounds, expand_ranges, slice_by_size

_ALL_LANES = np.uint64(2**64 - 1)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_PER_CHECK = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words; the inverse of :func:`unpack_bits`."""
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(i, j)`` within Hamming ``radius``, for ``starts[i] <= j < stops[i]``."""
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T
    )
    block_counts = np.where(starts < stops, (stops + 63) // 64 - starts // 64, 0)
    for batch in slice_by_size(lengths_to_bounds(block_counts), _BLOCKS_PER_BATCH):
        query_ids = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        block_ids = expand_ranges(starts[batch] // 64, block_counts[batch])
        skip_low = np.maximum(starts[query_ids] - 64 * block_ids, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (block_ids + 1) - stops[query_ids], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        match_indexes, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[query_ids], block_ids, lane_masks, radius
        )
        rows, lanes = np.nonzero(unpack_bits(lane_masks))
        yield query_ids[match_indexes[rows]], 64 * block_ids[
            match_indexes[rows]
        ] + lanes


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    block_ids: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and lane masks of query-block pairs with a match within ``radius``.

    Counters are initialized to overflow at distance ``radius + 1``. An overflow clears that lane's
    mask bit, and a pair is pruned once it has no active lanes.
    """
    counter_bits = max(radius.bit_length(), 2)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full_like(lane_masks, _ALL_LANES * (initial_count >> d & 1))
        for d in range(counter_bits)
    ]
    pair_indexes = np.arange(len(lane_masks))
    for first_plane in range(0, 64, 4):
        a, b, c, d = (
            planes[p][block_ids] ^ -(queries >> p & 1)
            for p in range(first_plane, first_plane + 4)
        )
        counters[0], carry_ab = _carry_save_add(counters[0], a, b)
        counters[0], carry_cd = _carry_save_add(counters[0], c, d)
        counters[1], carry = _carry_save_add(counters[1], carry_ab, carry_cd)
        for bit in range(2, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (first_plane + 4) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            pair_indexes, queries, block_ids, lane_masks, *counters = (
                values[active]
                for values in (pair_indexes, queries, block_ids, lane_masks, *counters)
            )
    return pair_indexes, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
