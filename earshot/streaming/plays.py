"""Streaming jobs that ingest, deduplicate and enrich plays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_exprs
from earshot.operators import staging
from earshot.operators.enrich import enrich_plays
from earshot.operators.flatten import play_records
from earshot.operators.pages import PLAYS
from earshot.operators.sessions import filter_timed_plays
from earshot.operators.staging import PLAY_KEY, STAGED_PLAY_COLUMNS
from earshot.plans.loading import land
from earshot.sources.inputs import SCHEMAS
from earshot.sources.warehouse import Warehouse
from earshot.streaming import sinks
from earshot.streaming.repeats import thin_repeats

_DEDUPLICATED = "deduplicated_plays"
_ENRICHED = "enriched_deliveries"


def ingest_pages(warehouse: Warehouse, pages: DataFrame) -> sinks.Stream:
    """Load all items from incoming pages into ``raw_plays`` and quarantine malformed pages.

    Pagination is not replayed: a stream cannot tell when a pull ends, so pages load independently.
    """

    def land_batch(batch_df: DataFrame, run: str) -> None:
        land(warehouse, batch_df, play_records(batch_df), PLAYS, run)

    return sinks.to_handler(warehouse, "ingest_pages", pages, land_batch)


def deduplicate_play_stream(raw_plays: DataFrame, *fields: str) -> DataFrame:
    """Return the key, load time and ``fields`` from the first delivery of each timestamped play.

    Duplicates can arrive months late, so keys never expire. The state holds only the key and is
    partitioned by play rather than by listener.
    """
    deliveries = filter_timed_plays(staging.with_play_key(raw_plays, *fields)).drop(
        "batch_id", "raw_data"
    )
    return thin_repeats(deliveries, PLAY_KEY).dropDuplicates(list(PLAY_KEY))


def deduplicate_plays(warehouse: Warehouse, raw_plays: DataFrame) -> sinks.Stream:
    """Write deduplicated plays and quarantine each distinct delivery without a valid timestamp.

    There is no watermark: duplicates are detected at any delay and late loads are never dropped.
    """
    dedup_key = [*PLAY_KEY, "untimed_delivery"]
    deduped_df = thin_repeats(
        _parse_and_tag_deliveries(raw_plays), dedup_key
    ).dropDuplicates(dedup_key)
    return sinks.to_files(
        warehouse, _DEDUPLICATED, deduped_df, partition_by=["set_aside"]
    )


def deduplicated_plays(warehouse: Warehouse) -> DataFrame:
    """Read the valid plays written by :func:`deduplicate_plays`."""
    return (
        _read_deduplicated(warehouse)
        .filter("NOT set_aside")
        .selectExpr(*STAGED_PLAY_COLUMNS)
    )


def read_untimed_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read the raw rows quarantined by :func:`deduplicate_plays`."""
    quarantined_df = _read_deduplicated(warehouse).filter("set_aside")
    return quarantined_df.selectExpr("listener_id", "raw_data", "loaded_at", "batch_id")


def enrich_deliveries(
    warehouse: Warehouse, raw_plays: DataFrame, features: DataFrame
) -> sinks.Stream:
    """Write every delivery, including duplicates, with ``features``, mood and calendar fields."""
    deliveries = staging.type_plays(raw_plays).drop("raw_data")
    return sinks.to_files(warehouse, _ENRICHED, enrich_plays(deliveries, features))


def enriched_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read the rows written by :func:`enrich_deliveries`."""
    return sinks.read_files(warehouse, _ENRICHED)


def _parse_and_tag_deliveries(raw_plays: DataFrame) -> DataFrame:
    """Parse deliveries. Only rows flagged for quarantine keep their payload and get a hash key."""
    return staging.type_plays(raw_plays).selectExpr(
        *STAGED_PLAY_COLUMNS,
        "batch_id",
        *alias_exprs(
            raw_data="if(played_at IS NULL, raw_data, NULL)",
            untimed_delivery="if(played_at IS NULL, xxhash64(loaded_at, batch_id, raw_data), NULL)",
            set_aside="played_at IS NULL",
        ),
    )


def _read_deduplicated(warehouse: Warehouse) -> DataFrame:
    schema = _parse_and_tag_deliveries(
        warehouse.spark.createDataFrame([], SCHEMAS["raw_plays"])
    ).schema
    return sinks.read_files(warehouse, _DEDUPLICATED, schema)
