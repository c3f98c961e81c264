"""Readers for the staged inputs used by most queries.

Inputs are staged from the raw tables in ``data_dir``, parsing only the requested fields. If
``data_dir`` points to a warehouse instead, its staged tables are read without any parsing. Prefer
this when running many reports over a large history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import staging
from earshot.operators.enrich import AUDIO_COLUMNS, enrich_plays
from earshot.operators.genres import genres_by_artist
from earshot.plans.serving import current_staging
from earshot.sources.inputs import has_table, read_table
from earshot.sources.warehouse import Warehouse


def read_raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw plays and raw features tables."""
    return read_table(spark, data_dir, "raw_plays"), read_table(
        spark, data_dir, "raw_features"
    )


def read_plays(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read staged plays with their key columns and the given payload ``fields``."""
    if staged_tables := _read_stored_staging(spark, data_dir):
        columns = (*staging.PLAY_KEY, *staging.PLAY_PAYLOAD.only(*fields).columns)
        return staged_tables["staged_plays"].selectExpr(*columns)
    return staging.stage_play_fields(read_table(spark, data_dir, "raw_plays"), *fields)


def read_features(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read staged audio features with the track ID and at least ``fields`` (all by default)."""
    if staged_tables := _read_stored_staging(spark, data_dir):
        return staged_tables["staged_features"]
    raw = read_table(spark, data_dir, "raw_features")
    return (
        staging.stage_feature_fields(raw, *fields)
        if fields
        else staging.stage_features(raw)
    )


def read_enriched(
    spark: SparkSession, data_dir: str, *fields: str, zone: str = "UTC"
) -> DataFrame:
    """Read plays with energy, valence, mood, calendar fields and extra play or audio ``fields``."""
    audio_fields = [name for name in fields if name in AUDIO_COLUMNS]
    plays = read_plays(
        spark, data_dir, *(name for name in fields if name not in audio_fields)
    )
    return enrich_plays(
        plays, read_features(spark, data_dir, "energy", "valence", *audio_fields), zone
    )


def read_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct (artist, genre) pairs."""
    return genres_by_artist(read_table(spark, data_dir, "artist_genres"))


def _read_stored_staging(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    is_input_dir = has_table(spark, data_dir, "raw_plays")
    return {} if is_input_dir else current_staging(Warehouse(spark, data_dir))
