"""Set similarity join using MinHash locality-sensitive hashing (LSH) to avoid comparing all pairs.

Identical sets are deduplicated first, so a set with a million duplicates is compared once. Distinct
sets become a candidate pair only if they match on an entire band of MinHash values, which requires
a large overlap however frequent the individual members are. The exact similarity is then computed
for every candidate pair.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns
from earshot.operators.joins import lookup_join
from earshot.sources.scratch import materialize

_SETS_PER_BLOCK = 500

# Use the longest band for which sets at the threshold still collide with at least this probability.
_AGREEING_BANDS, _LONGEST_BAND = 0.25, 16


def similar_sets(
    members: DataFrame, threshold: float, miss_rate: float = 1e-4
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` has a row per set ``id`` and ``member``; duplicates are ignored. The result has
    ``id``, a greater ``other_id``, the intersection and union sizes (``shared`` and ``combined``)
    and ``similarity``. ``miss_rate`` is the false negative rate for pairs exactly at the threshold.
    More similar pairs are missed less often, and identical sets are never missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    members = materialize(members.select("id", "member").distinct())
    digest = "struct(count(*), bit_xor(xxhash64(member)), bit_xor(xxhash64(1, member)))"
    sets = members.groupBy("id").agg(*alias_columns(size="count(*)", digest=digest))
    canonical_ids = sets.groupBy("digest").agg(
        *alias_columns(original="min(id)", blocks=f"ceil(count(*) / {_SETS_PER_BLOCK})")
    )
    id_mapping = materialize(
        lookup_join(sets, canonical_ids, ["digest"]).drop("digest")
    )

    distinct_sets = id_mapping.filter("id = original").select("id", "size")
    similar_pairs = _similar_distinct_pairs(
        lookup_join(members, distinct_sets, ["id"]), threshold, miss_rate
    )
    self_pairs = distinct_sets.selectExpr(
        "id", "id AS other_id", "size AS shared", "size AS combined"
    )
    return _expand_duplicate_pairs(similar_pairs.unionByName(self_pairs), id_mapping)


def candidate_pairs(
    members: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return the pairs of sets (``id`` < ``other_id``) that share an LSH bucket.

    Large buckets are salted into blocks so that no single task has to generate all of their pairs.
    """
    band_sizes = range(2, _LONGEST_BAND + 1)
    band_size = max(
        (n for n in band_sizes if threshold**n >= _AGREEING_BANDS), default=1
    )
    band_count = math.ceil(
        math.log(miss_rate, max(1 - threshold**band_size, miss_rate))
    )
    minhashes = ", ".join(
        f"min(xxhash64(hash, band, {hash_index}))" for hash_index in range(band_size)
    )
    buckets = materialize(
        members.selectExpr(
            "id", "xxhash64(member) hash", f"explode(sequence(1, {band_count})) band"
        )
        .groupBy("id", "band")
        .agg(*alias_columns(bucket=f"xxhash64({minhashes})"))
        .drop("band")
    )
    shared_buckets = buckets.groupBy("bucket").count().filter("count > 1")
    block_count = f"ceil(count / {_SETS_PER_BLOCK})"
    collisions = lookup_join(buckets, shared_buckets, ["bucket"])
    left = collisions.selectExpr(
        "id", "bucket", f"explode(sequence(0L, {block_count} - 1)) AS block"
    )
    right = collisions.selectExpr(
        "id AS other_id", "bucket", f"pmod(xxhash64(id), {block_count}) AS block"
    )
    pairs = left.join(right, ["bucket", "block"]).filter("id < other_id")
    return pairs.select("id", "other_id").distinct()


def _similar_distinct_pairs(
    members: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Find similar pairs among deduplicated sets. ``members`` must include each set's ``size``."""
    min_similarity = Fraction(str(threshold))

    def meets_threshold(intersection_size: str, union_size: str) -> str:
        return f"({intersection_size}) * {min_similarity.denominator} >= ({union_size}) * {min_similarity.numerator}"

    # Prune sets so small that one extra member fails the threshold; they only match their duplicates.
    members = materialize(members.filter(meets_threshold("size", "size + 1")))
    pairs = materialize(candidate_pairs(members, threshold, miss_rate))
    candidate_ids = pairs.selectExpr("explode(array(id, other_id)) AS id").distinct()
    sets = (
        lookup_join(members, candidate_ids, ["id"])
        .groupBy("id")
        .agg(*alias_columns(ours="collect_list(member)"))
    )
    return (
        lookup_join(
            lookup_join(pairs, sets, ["id"]),
            sets.toDF("other_id", "theirs"),
            ["other_id"],
        )
        .selectExpr(
            "*", "explode(array(bigint(size(array_intersect(ours, theirs))))) AS shared"
        )
        .selectExpr(
            "id", "other_id", "shared", "size(ours) + size(theirs) - shared AS combined"
        )
        .filter(meets_threshold("shared", "combined"))
    )


def _expand_duplicate_pairs(pairs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Expand each pair of canonical sets to all pairs of their duplicates.

    Only the final result fans out, and large duplicate groups are salted into blocks to avoid skew.
    """
    left = id_mapping.selectExpr("original AS id", "id AS a")
    right = id_mapping.selectExpr(
        "original AS other_id", "id AS b", "pmod(xxhash64(id), blocks) AS block"
    )
    blocks = id_mapping.filter("id = original").selectExpr(
        "id AS other_id", "explode(sequence(0L, blocks - 1)) AS block"
    )
    salted_pairs = lookup_join(left, lookup_join(pairs, blocks, ["other_id"]), ["id"])
    return (
        lookup_join(salted_pairs, right, ["other_id", "block"])
        .filter("id != other_id OR a < b")
        .selectExpr(
            "least(a, b) AS id",
            "greatest(a, b) AS other_id",
            "shared",
            "combined",
            "shared / combined AS similarity",
        )
    )
