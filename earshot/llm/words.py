"""Vectorized word tokenization of text batches for case-insensitive comparison."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.llm.batches import flatten_bytes, expand_ranges, runs, string_array

_ASCII_ALNUM_TABLE = bytes(byte < 0x80 and chr(byte).isalnum() for byte in range(256))
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Spans(NamedTuple):
    """Byte spans of words in the flattened ``data``; ``bounds`` holds each text's word offsets."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def spelled(self, word_range: range) -> list[bytes]:
        """Return the bytes of each word in ``word_range``."""
        starts, stops = (
            offsets[word_range.start : word_range.stop]
            for offsets in (self.starts, self.stops)
        )
        return [
            self.data[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each word's length and its first and last eight bytes."""
        padded = np.pad(self.data, 8)
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        lengths = (self.stops - self.starts).view(np.uint64)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        mixed = (
            (windows[self.starts + 8] << unused_bits >> unused_bits) + lengths
        ) * _HASH_MULTIPLIER
        mixed = (
            (mixed ^ mixed >> 32) + (windows[self.stops] >> unused_bits)
        ) * _HASH_MULTIPLIER
        return (mixed >> 32).astype(np.uint32)


class Words(NamedTuple):
    """Tokenized texts: each word's ``vocabulary`` index (``kinds``) and byte span in its text."""

    vocabulary: list[str]
    kinds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


def word_spans(texts: pa.Array) -> Spans:
    """Find the runs of letters, marks and digits in valid UTF-8 texts.

    Each wide character is a separate word, since languages like Chinese are written without spaces.
    """
    data, bounds = flatten_bytes(texts)
    in_word = np.frombuffer(bytearray(data).translate(_ASCII_ALNUM_TABLE), bool)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    characters, char_ids = _dictionary_encode(data, lead_offsets, lead_offsets + sizes)
    is_word_char = np.array(
        [unicodedata.category(c)[0] in "LMN" for c in characters], bool
    )[char_ids]
    is_wide = np.array(
        [unicodedata.east_asian_width(c) == "W" for c in characters], bool
    )[char_ids]
    in_word[expand_ranges(lead_offsets[is_word_char], sizes[is_word_char])] = True
    starts, stops = runs(
        in_word,
        np.concatenate(
            [bounds, lead_offsets[is_wide], (lead_offsets + sizes)[is_wide]]
        ),
    )
    return Spans(data, starts, stops, np.searchsorted(starts, bounds))


def casefolded_spans(texts: pa.Array) -> Spans:
    """Return the :func:`word_spans` of the case-folded texts; folding preserves word counts."""
    folded = map(str.casefold, texts.to_numpy(zero_copy_only=False))
    return word_spans(pa.array(list(folded), pa.large_string()))


def split_words(texts: pa.Array) -> Words:
    """Tokenize with :func:`word_spans`, with one case-folded vocabulary entry per spelling."""
    data, starts, stops, bounds = word_spans(texts)
    spellings, word_ids = _dictionary_encode(data, starts, stops)
    text_offsets = np.repeat(flatten_bytes(texts)[1][:-1], np.diff(bounds))
    vocabulary = list(map(str.casefold, spellings))
    return Words(
        vocabulary, word_ids, starts - text_offsets, stops - text_offsets, bounds
    )


def _dictionary_encode(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return the distinct strings in the spans and each span's index into that dictionary."""
    with_gaps = string_array(
        data, np.append(np.column_stack([starts, stops]), len(data))
    )
    encoded = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )
