"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from earshot.llm.batches import map_texts, find_item_indexes
from earshot.llm.bit_planes import unpack_bits, find_close_pairs, pack_bits
from earshot.llm.documents import DOCUMENT_KEY, pack_with_key, text_bytes
from earshot.operators.graphs import connected_components
from earshot.operators.joins import lookup_join
from earshot.operators.ranking import first_per_key
from earshot.sources.scratch import ScratchSpace, materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the binary ``text`` column as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(text, shingle_words) for text in texts.to_pylist()]
        )
        return pa.array(pack_bits(bits).ravel().view(np.int64))

    return map_texts(fingerprint_batch, "long", text)


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hash_iter = map(
        xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_HASH_SEED)
    )
    hashes = np.fromiter(hash_iter, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    **search_options: int,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest non-null id in the connected component. Null, empty and blank
    texts have fingerprint 0 and are linked like any other. Duplicate rows are all returned, and
    empty input produces an empty DataFrame. ``search_options`` are passed to
    :func:`link_fingerprints`.
    """
    fingerprinted = materialize(
        docs.select(
            "doc_id", fingerprint(text_bytes(), shingle_words).alias("fingerprint")
        )
    )
    min_ids = materialize(
        _min_per_fingerprint(
            fingerprinted, F.col("doc_id"), max_distance, search_options
        )
    )
    components = min_ids.groupBy("root").agg(F.min("least").alias("component_id"))
    component_lookup = lookup_join(min_ids, components, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprinted, component_lookup, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    **search_options: int,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`near_duplicates`.

    The row with the smallest id is kept, following the key order of
    :func:`earshot.llm.documents.pack_with_key`. The remaining columns break ties on id and text.
    """
    rows = pack_with_key(docs)
    text = text_bytes("row.text")
    fingerprinted = materialize(
        rows.select(
            *DOCUMENT_KEY, fingerprint(text, shingle_words).alias("fingerprint")
        )
    )
    min_keys = _min_per_fingerprint(
        fingerprinted, F.struct(*DOCUMENT_KEY), max_distance, search_options
    )
    canonical_keys = (
        min_keys.groupBy("root").agg(F.min("least").alias("keeper")).select("keeper.*")
    )
    rows = rows.withColumn("others", F.to_json(F.col("row").dropFields("text")))
    return (
        first_per_key(rows, DOCUMENT_KEY, "others")
        .join(canonical_keys, DOCUMENT_KEY, "semi")
        .select("row.*")
    )


def _min_per_fingerprint(
    fingerprinted: DataFrame,
    value: Column,
    max_distance: int,
    search_options: dict[str, int],
) -> DataFrame:
    """Return the minimum ``value`` (as ``least``) and component ``root`` per ``fingerprint``."""
    min_values = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    with ScratchSpace(fingerprinted.sparkSession) as scratch:
        edges = link_fingerprints(min_values, max_distance, scratch, **search_options)
        roots = materialize(connected_components(edges, scratch))
    with_roots = min_values.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    key_parts: int | None = None,
    chunk_size: int = 2048,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each connected component of near-duplicate fingerprints.

    The bits are split into ``max_distance + key_parts`` parts. Fingerprints within ``max_distance``
    bits match on at least ``key_parts`` parts, so bucketing on every combination of that many puts
    them in a common bucket. More key parts give more, smaller buckets per fingerprint without
    changing the components. The default comes from :func:`choose_key_parts`.

    Buckets larger than ``chunk_size`` are split into chunks, and each pair of chunks is processed
    independently as a *tile*. A tile emits at most one edge per member, however many pairs match.
    """
    if key_parts is None:
        key_parts = choose_key_parts(
            distinct_fingerprints.count(), max_distance, chunk_size
        )
    num_parts = max_distance + key_parts
    if not 0 < key_parts <= num_parts <= 64:
        raise ValueError("max_distance and key_parts must give from 1 to 64 parts")
    masks = [
        int(
            pack_bits(np.isin(np.arange(64) % num_parts, selected_parts)[None])
            .view(np.int64)
            .item()
        )
        for selected_parts in itertools.combinations(range(num_parts), key_parts)
    ]
    bucket_keys = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    bucketed = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_keys})) AS bucket"
    )
    oversized_buckets = scratch.store(
        bucketed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / chunk_size).alias("chunks"))
        .filter("chunks > 1")
    )
    tiles = (
        lookup_join(bucketed, oversized_buckets, ["bucket"], "left")
        .selectExpr(
            "bucket",
            "fingerprint",
            "pmod(xxhash64(fingerprint), nvl(chunks, 1)) AS own",
            "explode(sequence(0, nvl(chunks, 1) - 1)) AS other",
        )
        .groupBy("bucket", F.least("own", "other"), F.greatest("own", "other"))
        .agg(
            F.expr("collect_list(fingerprint) FILTER (WHERE own < other) AS visitors"),
            F.expr("collect_list(fingerprint) FILTER (WHERE own >= other) AS hosts"),
        )
        .selectExpr("visitors || hosts AS members", "size(visitors) AS visitors")
        .filter("size(members) > 1")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_spanning_edges(batch, max_distance) for batch in batches)

    return tiles.mapInArrow(find_edges, "a long, b long")


def choose_key_parts(num_fingerprints: int, max_distance: int, chunk_size: int) -> int:
    """Choose the number of key parts that minimises tiles per fingerprint, assuming random bits.

    The result grows with the corpus, which keeps buckets close to ``chunk_size``. It is at least 2,
    since loosely similar texts match on a single part far more often than random ones.
    """

    def estimate_tile_count(key_parts: int) -> float:
        num_parts = max_distance + key_parts
        bucket_size = num_fingerprints / 2 ** (64 * key_parts / num_parts)
        return math.comb(num_parts, key_parts) * (1 + bucket_size / chunk_size)

    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be from 0 to 62")
    return min(range(2, 65 - max_distance), key=estimate_tile_count)


def _find_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return edges spanning the near-duplicate components of each tile, using union-find.

    The left chunk (the first ``visitors`` members) is compared with the right chunk (the rest). If
    the left chunk is empty, the right chunk is compared with itself.
    """
    members = tiles["members"].flatten().to_numpy()
    bounds = tiles["members"].offsets.to_numpy() - tiles["members"].offsets[0].as_py()
    positions = np.arange(len(members))
    tile_indexes = find_item_indexes(bounds, positions)
    left_sizes = tiles["visitors"].to_numpy()[tile_indexes]
    right_starts = bounds[tile_indexes] + left_sizes
    stops = bounds[tile_indexes + 1]
    starts = np.where(
        left_sizes == 0,
        positions + 1,
        np.where(positions < right_starts, right_starts, stops),
    )

    parents = positions.copy()
    for left, right in find_close_pairs(
        members.view(np.uint64), starts, stops, max_distance
    ):
        _union(parents, left, right)
    non_roots = np.flatnonzero(parents != positions)
    return pa.record_batch(
        {"a": members[non_roots], "b": members[_find(parents, non_roots)]}
    )


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        roots_differ = left != right
        left, right = (
            np.maximum(left, right)[roots_differ],
            np.minimum(left, right)[roots_differ],
        )
        np.minimum.at(parents, left, right)


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return parents[nodes]
