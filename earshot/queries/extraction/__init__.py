"""Queries that scan and flatten saved API pages, and serve requests from the stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import flatten, pages, requests, staging
from earshot.queries.readers import read_features, read_plays
from earshot.sources.inputs import read_table
from earshot.sources.scratch import ScratchSpace
from earshot.sources.warehouse import Warehouse

RANGE_END = datetime(2024, 4, 28, tzinfo=UTC)


def scan_play_pages(
    spark: SparkSession, data_dir: str, max_items: int | None = pages.DAILY_ITEM_CAP
) -> DataFrame:
    """Identify the saved pages reached by paginating backward through a listener's recent plays."""
    return pages.scan_play_pages(read_table(spark, data_dir, "play_pages"), max_items)


def scan_offset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the saved pages reached by paginating a listener's playlists and their items."""
    return pages.scan_library_pages(
        read_table(spark, data_dir, "playlist_pages"),
        read_table(spark, data_dir, "playlist_item_pages"),
    )


def unreadable_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty, truncated and error responses saved per collection and day."""
    tables = {
        pages.PLAYS: "play_pages",
        pages.FEATURES: "feature_pages",
        pages.PLAYLISTS: "playlist_pages",
        pages.PLAYLIST_ITEMS: "playlist_item_pages",
    }
    return pages.unreadable_page_report(
        {
            collection: read_table(spark, data_dir, name)
            for collection, name in tables.items()
        }
    )


def flatten_plays(
    spark: SparkSession, data_dir: str, max_items: int | None = pages.DAILY_ITEM_CAP
) -> DataFrame:
    """Return one flat record per extracted play, with its primary artist and all its credits."""
    records = flatten.flatten_plays(
        read_table(spark, data_dir, "play_pages"), max_items
    )
    return flatten.concat_credits(records)


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat record per track found in an audio-feature response."""
    return flatten.flatten_features(read_table(spark, data_dir, "feature_pages"))


def flatten_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat record per listed playlist, with its owner and flags."""
    return flatten.flatten_playlists(read_table(spark, data_dir, "playlist_pages"))


def flatten_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat record per playlist item that is a valid track, at its original position."""
    return flatten.flatten_playlist_tracks(
        read_table(spark, data_dir, "playlist_item_pages")
    )


def distinct_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of all played tracks, for fetching audio features."""
    raw_plays = read_table(spark, data_dir, "raw_plays")
    return requests.distinct_track_ids(
        staging.PLAY_PAYLOAD.only("track_id").typed(raw_plays)
    )


def distinct_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of all primary and featured artists, for fetching artist details."""
    credits = staging.extract_credit_lists(read_table(spark, data_dir, "raw_plays"))
    return requests.distinct_artist_ids(credits)


def feature_request_batches(
    spark: SparkSession,
    data_dir: str,
    size: int = requests.MAX_REQUEST_IDS,
    root: str | None = None,
) -> DataFrame:
    """Write a manifest that splits the played track IDs into full batches for feature requests."""
    with ScratchSpace(spark) as scratch:
        batches = requests.batch_ids(
            scratch.store(distinct_track_ids(spark, data_dir)), size
        )
        return Warehouse.at(spark, root)["feature_requests"].replace(batches)


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored audio features for newly extracted tracks, to avoid fetching them again."""
    new_plays = flatten.flatten_plays(read_table(spark, data_dir, "play_pages"))
    track_ids = requests.distinct_track_ids(new_plays)
    return requests.lookup_features(read_features(spark, data_dir), track_ids)


def tracks_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played tracks that have no audio features, with their play and listener counts."""
    plays = read_plays(spark, data_dir)
    features = read_features(spark, data_dir, "track_id")
    return requests.tracks_missing_features(plays, features)


def plays_in_cursor_range(
    spark: SparkSession,
    data_dir: str,
    after: int | None = 1_709_251_200_000,
    before: int | None = 1_711_929_600_000,
    limit: int = 80,
) -> DataFrame:
    """Return a page of each listener's latest plays between two cursors (default: March 2024)."""
    plays = read_plays(spark, data_dir, "track_name", "artist_name")
    return requests.plays_in_cursor_range(plays, after, before, limit)


def top_artists_in_range(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RANGE_END,
    days: int = 30,
    limit: int = 50,
) -> DataFrame:
    """Return each listener's most-played artists in the lookback window ending at ``as_of``."""
    plays = read_plays(spark, data_dir, "artist_id", "artist_name")
    return requests.top_artists_in_range(plays, as_of, days, limit)


def top_tracks_in_range(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RANGE_END,
    days: int = 30,
    limit: int = 50,
) -> DataFrame:
    """Return each listener's most-played tracks in the lookback window ending at ``as_of``."""
    plays = read_plays(spark, data_dir, "track_name")
    return requests.top_tracks_in_range(plays, as_of, days, limit)
