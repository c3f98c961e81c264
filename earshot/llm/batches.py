"""Utilities for running NumPy code over Arrow text batches with bounded memory.

A batch of texts or lists is represented as one flat array plus ``offsets``: item ``i`` spans
``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input text and should fit in the CPU cache.
SLICE_BYTES = 1 << 20


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing up to ``slice_bytes`` of whole texts per call.

    A longer text is passed alone, so peak memory depends on the longest text, not the batch size.
    """

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_size(flatten_bytes(columns[0])[1], slice_bytes):
                yield func(*(column[row_slice] for column in columns))

    return apply(F.struct(text_col, *extra_cols))


def slice_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``max_size``, or of a single oversized item."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from valid UTF-8 bytes; the inverse of :func:`flatten_bytes`."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_item_indexes(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def item_start_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first position of each item."""
    mask = np.zeros(offsets[-1] + 1, bool)
    mask[offsets] = True
    return mask[:-1]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of positions."""
    offsets = lengths_to_bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of maximal true runs in ``mask``, split at item boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
