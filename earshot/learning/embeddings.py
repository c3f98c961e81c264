"""Track and artist embeddings, trained only on adjacent plays within sessions.

The co-occurrence matrix is factorized by alternating least squares (ALS), which keeps both the
matrix and the embeddings distributed across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns
from earshot.operators.joins import lookup_join
from earshot.operators.ranking import index_distinct_ids
from earshot.operators.sessions import adjacent_value_pairs
from earshot.sources.scratch import ScratchSpace


@dataclass(frozen=True)
class FactorizationConfig:
    """ALS training parameters. Results depend on these values and the data, not on the cluster.

    The work is split into ``blocks``, each of which should hold no more than a few million pairs.
    """

    dimensions: int = 16
    blocks: int = 4
    iterations: int = 6
    seed: int = 1


def factorize(
    pairs: DataFrame,
    config: FactorizationConfig,
    scratch: ScratchSpace,
    nonnegative: bool = False,
) -> DataFrame:
    """Fit latent ``features`` per ``id`` from symmetric ``pairs`` of (id, other, closeness)."""
    pairs, pair_count = scratch.store_and_measure(pairs, "count(*)")
    if pair_count == 0:
        return pairs.selectExpr("id", "cast(NULL AS array<float>) AS features")
    id_index = scratch.store(index_distinct_ids(pairs.select("id").distinct(), "id"))
    other_index = id_index.selectExpr("id AS other", "row_no AS other_no")
    model = ALS(
        userCol="row_no",
        itemCol="other_no",
        ratingCol="closeness",
        implicitPrefs=True,
        nonnegative=nonnegative,
        alpha=20,
        regParam=1,
        rank=config.dimensions,
        maxIter=config.iterations,
        numUserBlocks=config.blocks,
        numItemBlocks=config.blocks,
        seed=config.seed,
    ).fit(lookup_join(lookup_join(pairs, id_index, ["id"]), other_index, ["other"]))
    factors = model.userFactors.withColumnRenamed("id", "row_no")
    return scratch.store(id_index.join(factors, "row_no").drop("row_no"))


def track_embeddings(
    plays: DataFrame, config: FactorizationConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each played track's play count and unit-length ``embedding``. Scans ``plays`` twice.

    A track never played adjacent to another has no training pairs, so its embedding is null.
    """
    pairs = (
        adjacent_value_pairs(plays, "track_id")
        .filter("track_id != '' AND other != ''")
        .groupBy(*alias_columns(id="track_id"), "other")
        .agg(*alias_columns(closeness="log1p(count(*))"))
    )
    norm = "sqrt(aggregate(features, 0D, (total, x) -> total + x * x))"
    unit_vector = "transform(features, x -> float(if(length > 0, x / length, 0)))"
    vectors = factorize(pairs, config, scratch).selectExpr("*", f"{norm} AS length")
    play_counts = (
        plays.filter("track_id != ''")
        .groupBy("track_id")
        .agg(*alias_columns(plays="count(*)"))
    )
    return play_counts.join(
        vectors.selectExpr("id track_id", f"{unit_vector} embedding"),
        "track_id",
        "left",
    )


def evaluate(embeddings: DataFrame, plays: DataFrame) -> DataFrame:
    """Compare the mean cosine similarity of same-artist track pairs with that of all pairs.

    Artists are not used in training. The sum over all pairs of unit vectors is derived from the
    squared norm of their sum, which avoids a self-join.
    """
    artists = (
        plays.groupBy("track_id")
        .agg(*alias_columns(artist_id="min(artist_id)"))
        .dropna()
    )
    cosine_template = (
        "try_divide(sum(if({0}, square - n, 0)), sum(if({0}, n * (n - 1D), 0)))"
    )
    return (
        embeddings.join(artists, "track_id")
        .selectExpr("artist_id", "posexplode(embedding) AS (axis, value)")
        .rollup("axis", "artist_id")
        .agg(*alias_columns(total="sum(value)", n="count(*)"))
        .filter("axis IS NOT NULL")
        .groupBy("artist_id")
        .agg(*alias_columns(square="sum(total * total)", n="max(n)"))
        .agg(
            *alias_columns(
                same_artist_cosine=cosine_template.format("artist_id IS NOT NULL"),
                baseline_cosine=cosine_template.format("artist_id IS NULL"),
            )
        )
    )
