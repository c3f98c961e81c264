"""Raw table ingestion and load audit queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import flatten, load_audit, raw, staging
from earshot.operators.joins import union_with_source
from earshot.operators.pages import DAILY_ITEM_CAP
from earshot.parallel import map_concurrently
from earshot.plans import upkeep
from earshot.plans.catalogue import sync_catalogue
from earshot.queries.readers import read_plays, read_raw
from earshot.sources.inputs import RAW_ROW_SCHEMA, read_table
from earshot.sources.scratch import ScratchSpace, materialize
from earshot.sources.warehouse import Warehouse

LOAD_AND_RETRY_TIMES = (
    datetime(2024, 5, 2, 7, 0, tzinfo=UTC),
    datetime(2024, 5, 2, 7, 5, tzinfo=UTC),
)

# Maps each raw table loaded from API pages to its input table and flatten function.
_EXTRACTS = {
    "raw_plays": ("play_pages", flatten.flatten_plays),
    "raw_features": ("feature_pages", flatten.flatten_features),
    "raw_playlists": ("playlist_pages", flatten.flatten_playlists),
    "raw_playlist_items": ("playlist_item_pages", flatten.flatten_playlist_tracks),
}


def catalogue_sync(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest track and artist metadata from API pages and return the latest record for each."""
    pages = (
        read_table(spark, data_dir, name)
        for name in ("play_pages", "playlist_item_pages")
    )
    return union_with_source("kind", sync_catalogue(Warehouse.at(spark, root), *pages))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load and how many of them are still the latest version."""
    plays, features = read_raw(spark, data_dir)
    keyed_features = staging.with_feature_key(features)
    counts = {
        "raw_plays": load_audit.load_counts(
            staging.with_play_key(plays), plays, staging.PLAY_KEY
        ),
        "raw_features": load_audit.load_counts(
            keyed_features, features, staging.FEATURE_KEY
        ),
    }
    return union_with_source("raw_table", counts)


def late_arrival_report(
    spark: SparkSession,
    data_dir: str,
    late_after_hours: float = load_audit.LATE_AFTER_HOURS,
) -> DataFrame:
    """Count new, duplicate and late plays per load date to size the incremental lookback window."""
    keyed_plays = staging.with_play_key(read_table(spark, data_dir, "raw_plays"))
    return load_audit.late_arrival_report(keyed_plays, late_after_hours)


def pull_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each new pull's overlap with the stored plays and flag possible coverage gaps."""
    pulled_plays = flatten.flatten_plays(read_table(spark, data_dir, "play_pages"))
    return load_audit.pull_coverage_gaps(
        pulled_plays, materialize(read_plays(spark, data_dir))
    )


def compact_raw_plays(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the raw plays without superseded versions and report the savings per play date."""
    raw_plays = read_table(spark, data_dir, "raw_plays")
    compacted = upkeep.compact_raw_plays(Warehouse.at(spark, root), raw_plays)
    return load_audit.compaction_report(compacted)
