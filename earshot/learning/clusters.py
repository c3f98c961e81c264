"""K-means clustering of tracks by audio features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns
from earshot.learning.sound import DIMENSIONS

Centroids = Sequence[Sequence[float]]

_SQUARED_DIFFS_EXPR = "zip_with(vector, centre, (a, b) -> (a - b) * (a - b))"
_DISTANCE_EXPR = (
    f"sqrt(aggregate({_SQUARED_DIFFS_EXPR}, 0D, (total, square) -> total + square))"
)


def fit_centroids(track_vectors: DataFrame, k: int = 8, seed: int = 1) -> Centroids:
    """Fit centroids for ``k`` non-empty clusters, or one per distinct vector if there are fewer."""
    if track_vectors.isEmpty():
        return []
    features = track_vectors.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=k, seed=seed, tol=1e-3).fit(features)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # With few distinct vectors, k-means can leave clusters empty. Reseed from the farthest point.
    while True:
        clusters = (
            assign_clusters(track_vectors, centroids)
            .groupBy("cluster_id")
            .agg(*alias_columns(reach="max(distance)"))
            .collect()
        )
        centroids = [centroids[cluster.cluster_id] for cluster in sorted(clusters)]
        if len(centroids) == k or not any(cluster.reach for cluster in clusters):
            return centroids
        centroids.append(
            assign_clusters(track_vectors, centroids)
            .orderBy("distance", ascending=False)
            .first()
            .vector
        )


def assign_clusters(track_vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the zero-based ``cluster_id`` of the nearest centroid and the ``distance`` to it."""
    literals = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    nearest = f"""array_min(transform(cast(array({literals}) AS array<array<double>>),
        (centre, place) -> struct({_DISTANCE_EXPR} AS distance, place AS cluster_id)))"""
    return track_vectors.selectExpr("*", f"inline(array({nearest}))")


def compute_cluster_means(assignments: DataFrame) -> DataFrame:
    """Compute the mean vector (``centre``) and track count of each cluster."""
    means = ", ".join(f"avg(vector[{axis}])" for axis in range(DIMENSIONS))
    return assignments.groupBy("cluster_id").agg(
        *alias_columns(centre=f"array({means})", tracks="count(*)")
    )


def collect_centroids(means: DataFrame) -> Centroids:
    """Collect :func:`compute_cluster_means` output as centroids for :func:`assign_clusters`."""
    return [
        cluster.centre
        for cluster in sorted(means.select("cluster_id", "centre").collect())
    ]


def distances_to_means(assignments: DataFrame, means: DataFrame) -> DataFrame:
    """Return each track's cluster, distance to the cluster mean, and mood."""
    return assignments.join(means, "cluster_id").selectExpr(
        "track_id", "cluster_id", f"{_DISTANCE_EXPR} AS distance", "mood"
    )
