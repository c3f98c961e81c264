"""Artist genre classification by weighted k-nearest neighbours on audio features.

Artists are excluded from their own neighbours, so every prediction is leave-one-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns
from earshot.learning.neighbours import nearest_neighbours
from earshot.learning.sound import DIMENSIONS
from earshot.operators.joins import lookup_join, union_by_name
from earshot.operators.ranking import first_per_key
from earshot.sources.scratch import materialize


def predict_genres(
    plays: DataFrame,
    track_vectors: DataFrame,
    genres: DataFrame,
    num_neighbours: int = 20,
) -> DataFrame:
    """Return the ``predicted_genre`` of each played artist with a track in ``track_vectors``."""
    mean_exprs = ", ".join(f"avg(vector[{axis}])" for axis in range(DIMENSIONS))
    labelled = genres.select("artist_id").distinct().selectExpr("*", "true AS labelled")
    artists = materialize(
        lookup_join(
            plays.select("artist_id", "track_id").distinct(),
            track_vectors,
            ["track_id"],
        )
        .filter("artist_id IS NOT NULL")
        .groupBy("artist_id")
        .agg(*alias_columns(tracks="count(*)", vector=f"array({mean_exprs})"))
        .join(labelled, "artist_id", "left")
        .fillna({"labelled": False})
    )
    points = artists.selectExpr("artist_id AS id", "vector", "labelled AS is_candidate")
    neighbours = nearest_neighbours(points, num_neighbours).withColumnRenamed(
        "neighbour", "artist_id"
    )
    # Closer neighbours get more weight. Integer weights keep ties independent of summation order.
    votes = (
        lookup_join(neighbours, genres, ["artist_id"])
        .groupBy("id", "genre")
        .agg(*alias_columns(votes="sum(1000000 DIV (rank + 2))"))
    )
    top_genres = first_per_key(votes, ["id"], "votes DESC, genre")
    return artists.drop("vector").join(
        top_genres.selectExpr("id AS artist_id", "genre AS predicted_genre"),
        "artist_id",
        "left",
    )


def evaluate(predictions: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute accuracy on labelled artists for the model and a majority-class baseline."""
    genre_counts = (
        genres.join(predictions, "artist_id")
        .groupBy("genre")
        .agg(
            *alias_columns(holders="count(*)", hits="count_if(genre = predicted_genre)")
        )
    )
    return union_by_name([genre_counts, predictions.select("labelled")]).agg(
        *alias_columns(
            labelled_artists="count_if(labelled)",
            accuracy="try_divide(sum(hits), count_if(labelled))",
            baseline_accuracy="try_divide(max(holders), count_if(labelled))",
        )
    )
