"""Playlist ingestion and analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.totals import AVERAGED_FEATURES
from earshot.operators import overlap, playlists
from earshot.plans.library import sync_playlists
from earshot.queries import extraction
from earshot.queries.readers import read_features, read_plays
from earshot.sources.inputs import read_table
from earshot.sources.scratch import materialize
from earshot.sources.warehouse import Warehouse


def playlist_sync(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest playlist pages, write each listener's current library and return its playlists."""
    library = sync_playlists(
        Warehouse.at(spark, root),
        read_table(spark, data_dir, "playlist_pages"),
        read_table(spark, data_dir, "playlist_item_pages"),
    )
    return playlists.library_summary(*library)


def playlist_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean audio features and dominant mood of each current playlist."""
    entries = _read_current_entries(spark, data_dir)
    return playlists.playlist_audio_profile(
        entries, read_features(spark, data_dir, *AVERAGED_FEATURES)
    )


def playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks added to or removed from each playlist between consecutive pulls."""
    entries = extraction.flatten_playlist_tracks(spark, data_dir).selectExpr(
        *playlists.PLAYLIST_KEY, "pull_id", "track_id", "extracted_at"
    )
    return playlists.playlist_changes(materialize(entries))


def playlist_play_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each listener's plays that are of tracks saved in their playlists."""
    saved_tracks = materialize(
        playlists.saved_tracks(_read_current_entries(spark, data_dir))
    )
    return playlists.playlist_play_share(read_plays(spark, data_dir), saved_tracks)


def similar_playlists(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find playlist pairs whose track sets meet the Jaccard similarity ``threshold``."""
    entries = extraction.flatten_playlist_tracks(spark, data_dir)
    members = entries.selectExpr("playlist_id AS id", "track_id AS member")
    return overlap.similar_sets(members, threshold).toDF(
        "playlist_id", "other_playlist_id", "shared_tracks", "all_tracks", "similarity"
    )


def _read_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = materialize(extraction.flatten_playlists(spark, data_dir))
    current = playlists.current_playlists(
        snapshots, playlists.get_latest_pulls(snapshots)
    )
    return playlists.current_entries(
        extraction.flatten_playlist_tracks(spark, data_dir), current
    )
