"""SentencePiece normalization that tracks the source offset of every byte."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from earshot.llm.batches import (
    lengths_to_bounds,
    item_start_mask,
    find_item_indexes,
    expand_ranges,
    runs,
)

SPACE = ord(" ")
# The character that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class AlignedTexts:
    """Flattened texts with the ``source`` offset of each byte and of the end of each text."""

    data: np.ndarray
    bounds: np.ndarray
    source: np.ndarray
    source_ends: np.ndarray

    def without(self, positions: np.ndarray) -> AlignedTexts:
        """Return the texts without the bytes at ``positions``, which must be sorted."""
        if not len(positions):
            return self
        return AlignedTexts(
            np.delete(self.data, positions),
            self.bounds - np.searchsorted(positions, self.bounds),
            np.delete(self.source, positions),
            self.source_ends,
        )


class CharacterMap:
    """Precompiled normalization rules: a double-array trie whose values point to replacement strings."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4)
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: AlignedTexts) -> AlignedTexts:
        """Apply the replacement rules from left to right using longest-prefix matching.

        Every byte of a replacement is aligned with the start of the span it replaces.
        """
        starts, lengths, values = self._longest_prefixes(texts.data, texts.bounds)
        stops = starts + lengths
        keep_mask = np.ones(len(starts), bool)
        for match in np.flatnonzero(stops[:-1] > starts[1:]):
            if keep_mask[match]:
                keep_mask[match + 1 : np.searchsorted(starts, stops[match])] = False
        starts = starts[keep_mask]
        lengths = lengths[keep_mask]
        values = values[keep_mask]

        read_offsets = np.arange(len(texts.data))
        widths = np.ones(len(texts.data), np.int64)
        widths[expand_ranges(starts, lengths)] = 0
        widths[starts] = (
            self._terminators[np.searchsorted(self._terminators, values)] - values
        )
        read_offsets[starts] = len(texts.data) + values
        return AlignedTexts(
            np.concatenate([texts.data, self._replacements])[
                expand_ranges(read_offsets, widths)
            ],
            lengths_to_bounds(widths)[texts.bounds],
            np.repeat(texts.source, widths),
            texts.source_ends,
        )

    def _longest_prefixes(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and trie value of the longest match wherever a rule applies.

        The trie traversal is vectorized across all character positions.
        """
        lengths = np.zeros(len(data), np.int64)
        values = np.zeros(len(data), np.int64)
        at_end = np.append(item_start_mask(bounds), True)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), _child_offset(self._units[0]))
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            units = self._units[nodes ^ labels]
            nodes = nodes ^ labels ^ _child_offset(units)
            is_match = units & 0x800000FF == labels
            depth += 1
            is_terminal = is_match & (units & 0x100 > 0)
            lengths[starts[is_terminal]] = depth
            values[starts[is_terminal]] = self._units[nodes[is_terminal]] & 0x7FFFFFFF
            is_active = is_match & ~at_end[starts + depth]
            starts = starts[is_active]
            nodes = nodes[is_active]
        match_starts = np.flatnonzero(lengths)
        return match_starts, lengths[match_starts], values[match_starts]


def _child_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


@dataclass(frozen=True)
class Normalizer:
    """Text normalizer for a SentencePiece model. The output uses a plain space for ``SPACE_MARK``."""

    character_map: CharacterMap | None
    squeeze_spaces: bool
    add_first_space: bool

    def normalize(self, data: np.ndarray, bounds: np.ndarray) -> AlignedTexts:
        """Normalize a flattened batch of UTF-8 texts."""
        texts = AlignedTexts(data, bounds, _character_starts(data), bounds[1:])
        if self.character_map:
            texts = self.character_map.apply(texts)
        if self.squeeze_spaces:
            texts = _strip_ends(_replace_space_marks(_collapse_spaces(texts)))
            is_nonempty = np.diff(texts.bounds) > 0
        else:
            texts = _replace_space_marks(texts)
            is_nonempty = np.diff(bounds) > 0
        return _add_prefix_space(texts, is_nonempty) if self.add_first_space else texts


def _character_starts(data: np.ndarray) -> np.ndarray:
    starts = np.arange(len(data), dtype=np.int32)
    starts[data & 0xC0 == 0x80] = 0
    return np.maximum.accumulate(starts)


def _collapse_spaces(texts: AlignedTexts) -> AlignedTexts:
    is_space = texts.data == SPACE
    return texts.without(
        np.flatnonzero(
            is_space & (np.roll(is_space, 1) | item_start_mask(texts.bounds))
        )
    )


def _replace_space_marks(texts: AlignedTexts) -> AlignedTexts:
    lead_byte, *continuation_bytes = SPACE_MARK.encode()
    candidates = np.flatnonzero(texts.data == lead_byte)
    continuation_offsets = candidates[:, None] + [1, 2]
    is_space_mark = (texts.data[continuation_offsets] == continuation_bytes).all(axis=1)
    data = texts.data.copy()
    data[candidates[is_space_mark]] = SPACE
    replaced = AlignedTexts(data, texts.bounds, texts.source, texts.source_ends)
    return replaced.without(continuation_offsets[is_space_mark].ravel())


def _strip_ends(texts: AlignedTexts) -> AlignedTexts:
    starts, stops = runs(texts.data == SPACE, texts.bounds)
    is_trailing = np.isin(stops, texts.bounds)
    starts = starts[is_trailing]
    stops = stops[is_trailing]
    source_ends = texts.source_ends.copy()
    source_ends[find_item_indexes(texts.bounds, starts)] = texts.source[starts]
    realigned = AlignedTexts(texts.data, texts.bounds, texts.source, source_ends)
    return realigned.without(expand_ranges(starts, stops - starts))


def _add_prefix_space(texts: AlignedTexts, needs_prefix: np.ndarray) -> AlignedTexts:
    """Prepend a space with an empty source span to each text selected by ``needs_prefix``."""
    starts = texts.bounds[:-1]
    is_nonempty = np.diff(texts.bounds) > 0
    source_offsets = texts.source_ends.copy()
    source_offsets[is_nonempty] = texts.source[starts[is_nonempty]]
    return AlignedTexts(
        np.insert(texts.data, starts[needs_prefix], SPACE),
        texts.bounds + lengths_to_bounds(needs_prefix),
        np.insert(texts.source, starts[needs_prefix], source_offsets[needs_prefix]),
        texts.source_ends,
    )
