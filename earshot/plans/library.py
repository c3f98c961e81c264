"""Playlist sync: land playlists and their entries, and maintain each listener's current library."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from earshot.operators import flatten, playlists
from earshot.operators.pages import PLAYLIST_ITEMS, PLAYLISTS
from earshot.parallel import run_concurrently
from earshot.plans.loading import land
from earshot.sources.scratch import ScratchSpace
from earshot.sources.warehouse import Table, Warehouse


class Library(NamedTuple):
    """Playlists and their entries from each listener's latest pull."""

    playlists: DataFrame
    entries: DataFrame


def sync_playlists(
    warehouse: Warehouse, playlist_pages: DataFrame, item_pages: DataFrame
) -> Library:
    """Land the pages and update the stored library.

    A listener's newer pull fully replaces the older one, regardless of the order they are synced in.
    Listeners without a new pull are unchanged.
    """
    spark = warehouse.spark
    with ScratchSpace(spark) as scratch:
        playlists_df, entries_df = run_concurrently(
            spark,
            lambda: scratch.store(flatten.flatten_playlists(playlist_pages)),
            lambda: scratch.store(flatten.flatten_playlist_tracks(item_pages)),
        )
        library, *_ = run_concurrently(
            spark,
            lambda: _merge_library(warehouse, playlists_df, entries_df),
            lambda: land(warehouse, playlist_pages, playlists_df, PLAYLISTS),
            lambda: land(warehouse, item_pages, entries_df, PLAYLIST_ITEMS),
        )
    return library


def _merge_library(
    warehouse: Warehouse, playlists_df: DataFrame, entries_df: DataFrame
) -> Library:
    pulls_table = warehouse["current_pulls"]
    playlists_table = warehouse["current_playlists"]
    entries_table = warehouse["current_entries"]

    candidate_pulls = _union_with_stored(
        playlists.get_latest_pulls(playlists_df), pulls_table
    )
    latest_pulls = pulls_table.replace(playlists.get_latest_pulls(candidate_pulls))
    playlists_df = _union_with_stored(playlists_df, playlists_table)
    current_df = playlists_table.replace(
        playlists.current_playlists(playlists_df, latest_pulls)
    )
    if entries_table.runs():
        entry_key = [*PLAYLIST_ITEMS.page_key, "position"]
        entries_df = _union_with_stored(entries_df, entries_table).dropDuplicates(
            entry_key
        )
    return Library(
        current_df,
        entries_table.replace(playlists.current_entries(entries_df, current_df)),
    )


def _union_with_stored(df: DataFrame, table: Table) -> DataFrame:
    return df.unionByName(table.read(df.schema)) if table.runs() else df
