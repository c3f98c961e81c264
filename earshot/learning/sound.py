"""Build eight-dimensional audio feature vectors and use them to find similar tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.audio import classify_mood, normalize_tempo
from earshot.functions.sql import alias_exprs
from earshot.learning.neighbours import nearest_neighbours

_UNIT_INTERVAL_FEATURES = (
    "danceability",
    "energy",
    "valence",
    "acousticness",
    "instrumentalness",
    "speechiness",
    "liveness",
)
FEATURES = (*_UNIT_INTERVAL_FEATURES, "tempo")
DIMENSIONS = len(FEATURES)

# In eight dimensions, this gives over 99% recall at a fraction of the cost of an exact search.
DEFAULT_REACH = 0.6


def build_audio_vectors(features: DataFrame) -> DataFrame:
    """Return the ``vector`` and ``mood`` of tracks whose features are all non-null and in range."""
    range_checks = [f"{feature} BETWEEN 0 AND 1" for feature in _UNIT_INTERVAL_FEATURES]
    valid_features = features.filter(
        " AND ".join(["track_id IS NOT NULL", "tempo >= 0", *range_checks])
    )
    # Adding zero normalizes -0.0 to 0.0, so equal vectors have the same hash.
    elements_sql = ", ".join(
        f"{expr} + 0D" for expr in (*_UNIT_INTERVAL_FEATURES, normalize_tempo("tempo"))
    )
    return valid_features.selectExpr(
        "track_id", *alias_exprs(vector=f"array({elements_sql})", mood=classify_mood())
    )


def find_similar_tracks(
    audio_vectors: DataFrame, k: int = 10, reach: float = DEFAULT_REACH
) -> DataFrame:
    """Find each track's ``k`` nearest neighbours, excluding itself.

    ``audio_vectors`` is the output of :func:`build_audio_vectors` and is read twice. Distances are
    always exact. A ``reach`` of 1 also makes the neighbour search exact.
    """
    points = audio_vectors.selectExpr(
        "track_id AS id", "vector", "true AS is_candidate"
    )
    neighbours = nearest_neighbours(points, k, reach)
    return neighbours.toDF("track_id", "rank", "similar_track_id", "distance")
