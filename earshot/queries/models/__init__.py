"""Machine learning queries over plays and audio features."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.learning import sound
from earshot.learning.embeddings import FactorizationConfig
from earshot.plans import training
from earshot.queries.readers import read_features, read_genres, read_plays
from earshot.sources.scratch import materialize
from earshot.sources.warehouse import Warehouse

TRAINING_END = datetime(2024, 4, 1, tzinfo=UTC)
FORECAST_START = date(2024, 4, 15)


def similar_tracks(
    spark: SparkSession, data_dir: str, k: int = 10, reach: float = sound.DEFAULT_REACH
) -> DataFrame:
    """Find the nearest neighbours in feature space for each track with complete audio features."""
    return sound.find_similar_tracks(
        materialize(_read_sound_vectors(spark, data_dir)), k, reach
    )


def track_sound_clusters(
    spark: SparkSession, data_dir: str, k: int = 8, root: str | None = None
) -> DataFrame:
    """Cluster tracks by audio features, as a finer-grained alternative to the five fixed moods."""
    return training.cluster_tracks(
        Warehouse.at(spark, root), _read_sound_vectors(spark, data_dir), k
    )


def missing_mood_estimates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate each played track's mood, so tracks without features need not default to neutral."""
    plays = read_plays(spark, data_dir, "artist_id", "album_id")
    features = read_features(spark, data_dir, "energy", "valence")
    return training.estimate_moods(Warehouse.at(spark, root), plays, features)


def artist_genre_prediction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict each artist's genre from their tracks' audio features to fill in missing labels."""
    return training.predict_genres(
        Warehouse.at(spark, root),
        read_plays(spark, data_dir, "artist_id"),
        _read_sound_vectors(spark, data_dir),
        read_genres(spark, data_dir),
    )


def artist_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_END,
    count: int = 10,
    dimensions: int = FactorizationConfig.dimensions,
    blocks: int = FactorizationConfig.blocks,
    root: str | None = None,
) -> DataFrame:
    """Recommend new artists to each listener and flag those the listener played later."""
    plays = read_plays(spark, data_dir, "artist_id")
    config = FactorizationConfig(dimensions, blocks)
    return training.recommend_artists(
        Warehouse.at(spark, root), plays, cutoff, count, config
    )


def listening_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    root: str | None = None,
) -> DataFrame:
    """Return each listener's forecast and actual daily play counts for one week."""
    plays = read_plays(spark, data_dir)
    return training.forecast_listening(Warehouse.at(spark, root), plays, start)


def session_track_embeddings(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = FactorizationConfig.dimensions,
    blocks: int = FactorizationConfig.blocks,
    root: str | None = None,
) -> DataFrame:
    """Learn embeddings from session co-occurrence to compare tracks without audio features."""
    plays = read_plays(spark, data_dir, "artist_id")
    config = FactorizationConfig(dimensions, blocks)
    return training.embed_tracks(Warehouse.at(spark, root), plays, config)


def _read_sound_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sound.build_audio_vectors(read_features(spark, data_dir, *sound.FEATURES))
