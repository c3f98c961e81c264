"""Data quality queries: standard checks, invalid values, duplicate plays and feature revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import load_audit, marts, quality, staging
from earshot.operators.enrich import enrich_plays
from earshot.operators.joins import union_with_source
from earshot.operators.quality import STAGING_CHECKS
from earshot.plans import upkeep
from earshot.queries.readers import read_features, read_plays, read_raw
from earshot.sources.inputs import read_table
from earshot.sources.scratch import materialize
from earshot.sources.warehouse import Warehouse

_IN_RANGE = STAGING_CHECKS["staged_features"].in_range


def quality_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the seven checks on the staged tables and write the failing row count for each."""
    staged_tables = {
        "staged_plays": read_plays(spark, data_dir),
        "staged_features": read_features(spark, data_dir, *_IN_RANGE),
    }
    return upkeep.check_quality(Warehouse.at(spark, root), staged_tables)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null in a required column of the staged tables."""
    raw_plays, raw_features = read_raw(spark, data_dir)
    staged_tables = {
        "staged_plays": staging.dedup_plays(staging.with_play_key(raw_plays)),
        "staged_features": staging.stage_feature_fields(raw_features),
    }
    violations = {
        model: quality.check_not_null(df, STAGING_CHECKS[model].not_null)
        for model, df in staged_tables.items()
    }
    return union_with_source("model", violations).selectExpr(
        "model", "column_name", "listener_id", "played_at_text", "track_id", "loaded_at"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the staged features and in the marts, where renames can cause them."""
    features = materialize(read_features(spark, data_dir))
    metadata_fields = (
        "track_name",
        "artist_id",
        "artist_name",
        "album_name",
        "duration_ms",
        "explicit",
    )
    plays = read_plays(spark, data_dir, *metadata_fields, "popularity")
    enriched = materialize(enrich_plays(plays, features))
    artists = marts.artist_stats(enriched)
    tracks = marts.track_stats(enriched)
    duplicates = {
        "artist_stats": quality.check_unique(
            artists, "artist_id", within=marts.LISTENER_KEY
        ),
        "track_stats": quality.check_unique(
            tracks, "track_id", within=marts.LISTENER_KEY
        ),
        "staged_features": quality.check_unique(features, "track_id"),
    }
    return union_with_source("model", duplicates)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged danceability, energy and valence values outside the range [0, 1]."""
    violations = quality.check_range(
        read_features(spark, data_dir, *_IN_RANGE), _IN_RANGE
    )
    return violations.selectExpr("track_id", "column_name", "bad_value", "loaded_at")


def quarantine_bad_casts(
    spark: SparkSession, data_dir: str, strict: bool = False, root: str | None = None
) -> DataFrame:
    """Quarantine raw rows with cast failures and summarize the invalid values."""
    raw_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("raw_plays", "raw_features")
    }
    quarantined = upkeep.quarantine(Warehouse.at(spark, root), raw_tables, strict)
    return quality.summarize_cast_failures(union_with_source("raw_table", quarantined))


def double_counted_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate plays that staging misses because loads formatted a timestamp differently."""
    return load_audit.double_counted_plays(read_plays(spark, data_dir, "duration_ms"))


def feature_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with revised energy or valence and count the past plays whose mood changed."""
    raw_features = read_table(spark, data_dir, "raw_features")
    feature_versions = staging.with_feature_key(raw_features, "energy", "valence")
    return load_audit.feature_revision_impact(
        feature_versions, read_plays(spark, data_dir)
    )
