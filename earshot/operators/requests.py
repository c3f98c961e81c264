"""Build request id lists for the extractor and serve API-style queries from stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from earshot.functions.dates import as_utc, instant
from earshot.functions.sql import alias_columns
from earshot.operators.ranking import index_distinct_ids, top_k

# API limits: plays per response and ids per audio features request.
MAX_PAGE_SIZE = 50
MAX_REQUEST_IDS = 100


def distinct_track_ids(plays: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty track ids to request features for."""
    return plays.filter("track_id != ''").select("track_id").distinct()


def distinct_artist_ids(credits: DataFrame) -> DataFrame:
    """Return distinct ids from ``artist_ids``, including featured artists; nulls yield one row."""
    return credits.selectExpr("explode(artist_ids) AS artist_id").distinct()


def batch_ids(track_ids: DataFrame, batch_size: int = MAX_REQUEST_IDS) -> DataFrame:
    """Split distinct track ids into numbered request batches. Only the last may be partial."""
    return (
        index_distinct_ids(track_ids, "track_id")
        .groupBy(*alias_columns(batch_no=f"(row_no - 1) DIV {batch_size} + 1"))
        .agg(
            *alias_columns(
                id_count="int(count(*))",
                track_ids="array_join(sort_array(collect_list(track_id)), ',')",
            )
        )
    )


def lookup_features(catalogue: DataFrame, track_ids: DataFrame) -> DataFrame:
    """Return the catalogue rows for distinct ``track_ids``. Unmatched ids are dropped."""
    return catalogue.join(track_ids, "track_id")


def tracks_missing_features(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Return the played tracks that are missing from ``features``, with their play statistics."""
    track_stats = (
        plays.filter("track_id != ''")
        .groupBy("track_id")
        .agg(
            *alias_columns(
                plays="count(*)",
                listeners="count(DISTINCT listener_id)",
                last_played_at="max(played_at)",
            )
        )
    )
    # An anti join would be pushed below the aggregation, where popular tracks would cause skew.
    known_ids = (
        features.select("track_id").distinct().selectExpr("track_id", "true AS known")
    )
    return (
        track_stats.join(known_ids, "track_id", "left")
        .filter("known IS NULL")
        .drop("known")
    )


def plays_in_cursor_range(
    plays: DataFrame,
    after: int | None = None,
    before: int | None = None,
    limit: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Return each listener's latest plays strictly between two epoch-millisecond cursors.

    A cursor of 0 or ``None`` leaves that side unbounded. ``limit`` is capped at ``MAX_PAGE_SIZE``.
    """
    plays = plays.filter("played_at IS NOT NULL")
    if after:
        plays = plays.filter(f"played_at > timestamp_millis({after:d})")
    if before:
        plays = plays.filter(f"played_at < timestamp_millis({before:d})")
    newest_first = "played_at DESC, track_id, played_at_text"
    return top_k(
        plays, ["listener_id"], newest_first, min(limit, MAX_PAGE_SIZE)
    ).selectExpr(
        "listener_id", "rank", "played_at", "track_id", "track_name", "artist_name"
    )


def top_artists_in_range(
    plays: DataFrame, as_of: datetime, days: int = 30, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return each listener's most-played artists in the ``days`` up to and including ``as_of``."""
    return _top_k_in_range(plays, "artist", as_of, days, limit)


def top_tracks_in_range(
    plays: DataFrame, as_of: datetime, days: int = 30, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return each listener's most-played tracks in the ``days`` up to and including ``as_of``."""
    return _top_k_in_range(plays, "track", as_of, days, limit)


def _top_k_in_range(
    plays: DataFrame, entity: str, as_of: datetime, days: int, limit: int
) -> DataFrame:
    id_column = f"{entity}_id"
    name_column = f"{entity}_name"
    start = as_utc(as_of) - timedelta(days=days)
    play_counts = (
        plays.filter(f"played_at > {instant(start)} AND played_at <= {instant(as_of)}")
        .filter(f"{id_column} IS NOT NULL")
        .groupBy("listener_id", id_column)
        .agg(*alias_columns(**{name_column: f"min({name_column})"}, plays="count(*)"))
    )
    ranked = top_k(play_counts, ["listener_id"], f"plays DESC, {id_column}", limit)
    return ranked.selectExpr("listener_id", "rank", id_column, name_column, "plays")
