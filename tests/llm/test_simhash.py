"""Test SimHash, bit-sliced Hamming distances and connected components against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from earshot.llm import queries, simhash
from earshot.llm.bit_planes import find_close_pairs, pack_bits
from earshot.sources.scratch import ScratchSpace
from tests.compare import to_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    random_text,
    stored,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    """Return the lowest reachable node index for each node of a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while (
        labels > (neighbor_min := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = np.minimum(labels, neighbor_min)
    return labels.tolist()


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of five cluster centres."""
    rng = np.random.default_rng(0)
    centres = rng.integers(2**64, size=5, dtype=np.uint64)
    flip_masks = pack_bits(rng.random((count, 64)) < 0.05).ravel()
    return np.unique(rng.choice(centres, count) ^ flip_masks)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 33])
def test_find_close_pairs_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(300)
    indices = np.arange(len(fingerprints))
    starts, stops = np.random.default_rng(radius).integers(
        len(indices) + 1, size=(2, len(indices))
    )
    expected_mask = (
        close(fingerprints, radius)
        & (starts[:, None] <= indices)
        & (indices < stops[:, None])
    )
    pairs = np.concatenate(
        list(find_close_pairs(fingerprints, starts, stops, radius)), axis=1
    )
    assert pairs.T.tolist() == np.argwhere(expected_mask).tolist()


@pytest.mark.parametrize("key_parts, chunk_size", [(1, 16), (2, 2048)])
def test_link_fingerprints_preserves_components_with_fewer_edges(
    spark, key_parts, chunk_size
):
    fingerprints = make_clustered_fingerprints(1500)
    signed = fingerprints.view(np.int64).tolist()
    with ScratchSpace(spark) as scratch:
        fingerprints_df = make_df(spark, zip(signed), fingerprint="int64")
        edges = values(
            simhash.link_fingerprints(
                fingerprints_df, 4, scratch, key_parts, chunk_size
            )
        )
    indices = {fingerprint: i for i, fingerprint in enumerate(signed)}
    adjacency = np.zeros((len(signed), len(signed)), bool)
    for a, b in edges:
        adjacency[indices[a], indices[b]] = adjacency[indices[b], indices[a]] = True
    assert reference_connected_components(adjacency) == reference_connected_components(
        close(fingerprints, 4)
    )
    assert adjacency.sum() < close(fingerprints, 4).sum()


def test_edge_case_rows(spark):
    long_text = random_text(0, 200_000)
    short_text = "Two\u00a0Words É"
    rows = [
        (9, None),
        (8, ""),
        (7, " \t\n"),
        (6, long_text),
        (5, f"{long_text} more"),
        (None, long_text),
    ]
    rows += [
        (4, short_text),
        (4, short_text),
        (3, "two\u00a0words\x0bÉ"),
        (2, short_text.lower()),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    components = [7, 7, 7, 5, 5, 5, 3, 3, 3, 2, None]
    expected = [
        (doc_id, reference_fingerprint(text), component)
        for (doc_id, text), component in zip(rows, components)
    ]
    result = (
        simhash.near_duplicates(docs)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in result
    ]
    assert sorted(unsigned, key=str) == sorted(expected, key=str)

    deduplicated_df = simhash.drop_near_duplicates(docs.union(docs))
    assert deduplicated_df.columns == docs.columns
    assert sorted(row["doc_id"] or 0 for row in to_records(deduplicated_df)) == [
        0,
        2,
        3,
        5,
        7,
    ]
    assert_conflicting_columns_preserved(to_records(deduplicated_df))


def test_empty_input(spark):
    assert not simhash.near_duplicates(documents(spark, [])).collect()


def test_query_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents")
    ids, texts = zip(*sorted((row["doc_id"], row["text"]) for row in rows))
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    components = [
        ids[root] for root in reference_connected_components(close(fingerprints, 4))
    ]
    expected = list(zip(ids, map("{:016x}".format, fingerprints), components))
    assert values(queries.near_duplicate_components(spark, sample_dir)) == expected


def test_bucket_key_parts_increase_with_corpus_size():
    sizes = (0, 10**9, 10**11, 10**12)
    assert [simhash.choose_key_parts(size, 4, 2048) for size in sizes] == [2, 2, 3, 4]
