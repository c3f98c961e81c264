"""Find candidate text windows within a small word-level edit distance of an indexed item.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence.
Each step emits the current word, and a random bit determined by the step and that word decides
whether to advance. After an edit, two walks diverge and usually resynchronize, so a small edit
distance maps to a small Hamming distance, for which coordinate sampling is a locality-sensitive
hash (LSH).

Mismatches occur in bursts, so the embedding is split into *bands* of steps, and the coordinates
sampled in each band are hashed into one key. A *repetition* is a new embedding with new samples.

A window starts at every word of the text and has the length of the item it is compared with. One
walk covers all window lengths, and walks that reach the same position merge, so advancing all
windows takes only a few operations on a mask with one flag per word.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from earshot.llm.batches import (
    lengths_to_bounds,
    find_item_indexes,
    expand_ranges,
    slice_by_size,
)

_BAND_STEPS = 12
_TRIALS = 1000
_WORDS_PER_BATCH = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class _Band:
    """An LSH band: a range of embedding steps and the item keys sampled from it.

    ``filters`` holds an approximate membership filter of the items' key prefixes after each sample.
    ``offsets`` holds the position of each key's first sample within its item.
    """

    seed: int
    sampled: tuple[int, ...]
    filters: tuple[np.ndarray, ...]
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def collisions(
        self, words: np.ndarray, step_bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the key collisions for walks whose first sample is at ``positions``."""
        start_positions, keys = positions, np.uint32(0)
        for i, prefix_filter in enumerate(self.filters):
            for step in range(self.sampled[max(i - 1, 0)], self.sampled[i]):
                positions = positions + _should_advance(step_bits.take(positions), step)
            keys = _extend_hashes(keys, words.take(positions))
            active = np.flatnonzero(
                prefix_filter.take(_hash_to_slots(keys, len(prefix_filter)))
            )
            start_positions, positions, keys = (
                start_positions.take(active),
                positions.take(active),
                keys.take(active),
            )
        lower, upper = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        entries = expand_ranges(lower, upper - lower)
        positions = np.repeat(start_positions, upper - lower)
        return np.stack([self.items[entries], positions, self.offsets[entries]])


class WindowIndex:
    """An LSH index over ``items``, which are arrays of 32-bit word hashes.

    Repetitions are added until every item has a key, which guarantees that exact copies are found,
    and until trial copies with the maximum number of random ``edits`` meet the target ``recall``
    with a safety margin in every item length bucket. Each key hashes ``samples_per_key``
    coordinates; higher values reduce false positives but require more repetitions.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        edits: np.ndarray,
        recall: float,
        samples_per_key: int = 4,
        seed: int = 0,
    ):
        self._repetitions: list[list[_Band]] = []
        self._lengths = lengths = np.array([len(item) for item in items], np.int64)
        self._edits = edits
        if not items:
            return
        if not (
            0 < recall < 1
            and 2 <= samples_per_key <= min(lengths.min(), _BAND_STEPS // 2)
        ):
            raise ValueError(
                "recall must be below 1, and samples from 2 to 6 and within each item"
            )
        if (edits * samples_per_key >= lengths).any():
            raise ValueError(
                "so many edits can spoil every key: lower them or the samples"
            )
        rng = np.random.default_rng(seed)
        words = _pad_words(np.concatenate(items))
        bounds = lengths_to_bounds(lengths)
        item_ids = np.repeat(np.arange(len(items)), lengths)
        self._vocabularies = np.sort(item_ids << 32 | words[: bounds[-1]])
        length_buckets = np.unique_inverse(
            np.floor(2 * np.log2(lengths))
        ).inverse_indices
        trials = [
            (item_id, _apply_random_edits(items[item_id], edits[item_id], rng))
            for bucket in range(length_buckets.max() + 1)
            for item_id in rng.choice(np.flatnonzero(length_buckets == bucket), _TRIALS)
        ]
        unindexed = pending = np.ones(len(items), bool)
        while pending.any():
            bands = list(
                _embed(words, bounds, np.flatnonzero(pending), samples_per_key, rng)
            )
            while bands and not len(bands[-1].keys):
                bands.pop()
            self._repetitions.append(bands)
            for band in bands:
                unindexed[band.items] = False
            trials = _find_missed_trials(trials, bands)
            miss_counts = np.bincount(
                length_buckets[[item_id for item_id, _ in trials]],
                minlength=length_buckets.max() + 1,
            )
            pending = (
                unindexed
                | (miss_counts > (1 - recall) * _TRIALS * 0.75)[length_buckets]
            )

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield the text index, item index, start and stop of each window with a key collision.

        Windows are padded by the item's edit budget. Those sharing too few words with the item
        cannot match and are filtered out.
        """
        padded_words = _pad_words(words)
        matches = _concat_matches(
            band_matches
            for bands in self._repetitions
            for band_matches in _search(padded_words, bands)
        )
        items, positions, offsets = matches
        text_ids = find_item_indexes(bounds, positions)
        lengths = self._lengths[items]
        edits = self._edits[items]
        starts = np.maximum(positions - offsets - edits, bounds[text_ids])
        stops = np.minimum(positions - offsets + lengths + edits, bounds[text_ids + 1])
        windows = np.column_stack([text_ids, items, starts, stops])
        min_overlap = lengths - edits
        for batch in slice_by_size(lengths_to_bounds(stops - starts), _WORDS_PER_BATCH):
            overlap = self._shared_words(
                items[batch], words, starts[batch], stops[batch]
            )
            yield from windows[batch][overlap >= min_overlap[batch]].tolist()

    def _shared_words(
        self,
        items: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        window_sizes = stops - starts
        lookup_keys = (
            np.repeat(items, window_sizes) << 32
            | words[expand_ranges(starts, window_sizes)]
        )
        found_keys = self._vocabularies.take(
            np.searchsorted(self._vocabularies, lookup_keys), mode="clip"
        )
        return np.add.reduceat(
            found_keys == lookup_keys, lengths_to_bounds(window_sizes)[:-1]
        )


def _search(words: np.ndarray, bands: list[_Band]) -> Iterator[np.ndarray]:
    """Embed the windows starting at every word in one pass and yield each band's collisions."""
    occupied_mask, advance_mask = np.full((2, len(words)), 0x80, np.uint8)
    for band in bands:
        step_bits = _random_step_bits(words, band.seed)
        for step in range(_BAND_STEPS):
            if step == band.sampled[0] and len(band.keys):
                yield band.collisions(
                    words, step_bits, np.flatnonzero(occupied_mask[:-_BAND_STEPS] > 0)
                )
            if step % 8 == 0:
                # The top bit controls this step; doubling shifts the next bit into its place.
                shifted_bits = (step_bits >> 8 - step).astype(np.uint8)
            np.bitwise_and(occupied_mask, shifted_bits, out=advance_mask)
            occupied_mask ^= advance_mask
            occupied_mask[1:] |= advance_mask[:-1]
            shifted_bits += shifted_bits


def _embed(
    words: np.ndarray,
    bounds: np.ndarray,
    items: np.ndarray,
    samples_per_key: int,
    rng: np.random.Generator,
) -> Iterator[_Band]:
    """Embed ``items`` band by band, dropping keys that span too few words to be selective."""
    positions = bounds[items]
    while len(items):
        seed = int(rng.integers(2**32)) | 1
        sampled_steps = tuple(
            sorted(rng.choice(_BAND_STEPS, samples_per_key, replace=False).tolist())
        )
        sampled_positions = []
        for step in range(_BAND_STEPS):
            if step in sampled_steps:
                sampled_positions.append(positions)
            positions = positions + _should_advance(
                _random_step_bits(words[positions], seed), step
            )
        advance_counts = np.count_nonzero(np.diff(sampled_positions, axis=0), axis=0)
        valid_indexes = np.flatnonzero(
            (sampled_positions[-1] < bounds[items + 1])
            & (advance_counts >= samples_per_key - 2)
        )
        prefix_hashes = list(
            itertools.accumulate(
                (words[pos[valid_indexes]] for pos in sampled_positions),
                _extend_hashes,
                initial=np.uint32(0),
            )
        )[1:]
        order = np.argsort(prefix_hashes[-1])
        offsets = (sampled_positions[0] - bounds[items])[valid_indexes[order]]
        filters = tuple(map(_build_key_filter, prefix_hashes))
        yield _Band(
            seed,
            sampled_steps,
            filters,
            prefix_hashes[-1][order],
            items[valid_indexes[order]],
            offsets,
        )
        has_more_words = positions < bounds[items + 1] - 1
        items = items[has_more_words]
        positions = positions[has_more_words]


def _random_step_bits(words: np.ndarray, seed: int) -> np.ndarray:
    """Hash each word to one random bit per band step, most significant bit first."""
    return (words * np.uint32(seed) >> 16).astype(np.uint16)


def _should_advance(step_bits: np.ndarray, step: int) -> np.ndarray:
    return step_bits & 0x8000 >> step > 0


def _pad_words(words: np.ndarray) -> np.ndarray:
    """Zero-pad ``words`` so a walk can continue for one band past the last word."""
    return np.pad(words, (0, _BAND_STEPS))


def _extend_hashes(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return keys * _HASH_MULTIPLIER + words


def _hash_to_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    return keys >> 33 - num_slots.bit_length()


def _build_key_filter(keys: np.ndarray) -> np.ndarray:
    key_filter = np.zeros(16 << len(keys).bit_length(), bool)
    key_filter[_hash_to_slots(keys, len(key_filter))] = True
    return key_filter


def _apply_random_edits(
    item: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, deletions and substitutions, then append random padding words."""
    repeats = np.ones(len(item), np.int64)
    positions = rng.choice(len(item), edits, replace=False)
    edit_types = rng.integers(3, size=edits)
    repeats[positions] = edit_types
    edited = np.repeat(item, repeats)
    random_words = rng.integers(2**32, size=edits + _BAND_STEPS, dtype=np.uint32)
    edited[lengths_to_bounds(repeats)[positions[edit_types > 0]]] = random_words[
        :edits
    ][edit_types > 0]
    return np.concatenate([edited, random_words[edits:]])


def _find_missed_trials(
    trials: list[tuple[int, np.ndarray]], bands: list[_Band]
) -> list:
    """Return the trials whose edited copy does not collide with its source item in any band."""
    if not trials:
        return trials
    expected_items, edited_copies = zip(*trials)
    items, positions, _ = _concat_matches(
        _search(_pad_words(np.concatenate(edited_copies)), bands)
    )
    trial_ids = find_item_indexes(
        lengths_to_bounds([len(copy) for copy in edited_copies]), positions
    )
    matched_ids = set(trial_ids[items == np.take(expected_items, trial_ids)].tolist())
    return [
        trial for trial_id, trial in enumerate(trials) if trial_id not in matched_ids
    ]


def _concat_matches(matches: Iterator[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty((3, 0), np.int64), *matches], axis=1)
