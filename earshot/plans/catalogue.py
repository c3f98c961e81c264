"""Catalogue sync: land the tracks and artists from API pages and refresh their current attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.operators import catalogue, flatten, raw
from earshot.operators.pages import PLAYLIST_ITEMS, PLAYS
from earshot.parallel import map_concurrently, run_concurrently
from earshot.plans.loading import set_aside_unreadable
from earshot.sources.inputs import RAW_ROW_SCHEMA
from earshot.sources.scratch import ScratchSpace
from earshot.sources.warehouse import Warehouse

_ENTITY_TYPES = {
    "track": (catalogue.track_sightings, catalogue.TRACK_PAYLOAD),
    "artist": (catalogue.artist_sightings, catalogue.ARTIST_PAYLOAD),
}


def sync_catalogue(
    warehouse: Warehouse, play_pages: DataFrame, item_pages: DataFrame
) -> dict[str, DataFrame]:
    """Append records to ``raw_<type>s``, then overwrite and return ``current_<type>s`` per entity type.

    Current attributes depend only on distinct records, so resyncing the same pages does not change them.
    """

    def sync_entity(entity_type: str) -> DataFrame:
        extract_records, payload_schema = _ENTITY_TYPES[entity_type]
        raw_table = warehouse[f"raw_{entity_type}s"]
        raw_table.append(
            raw.to_raw_rows(extract_records(tracks), f"raw_{entity_type}s")
        )
        current = catalogue.get_latest_attributes(
            raw_table.read(RAW_ROW_SCHEMA), payload_schema
        )
        return warehouse[f"current_{entity_type}s"].replace(current)

    with ScratchSpace(warehouse.spark) as scratch:
        tracks, *_ = run_concurrently(
            warehouse.spark,
            lambda: scratch.store(flatten.extract_tracks(play_pages, item_pages)),
            lambda: set_aside_unreadable(warehouse, play_pages, PLAYS),
            lambda: set_aside_unreadable(warehouse, item_pages, PLAYLIST_ITEMS),
        )
        return map_concurrently(warehouse.spark, _ENTITY_TYPES, sync_entity)
