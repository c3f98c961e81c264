"""Flatten nested API pages into records.

Defaults apply only to missing keys: an explicit null stays null, and a null parent counts as
missing. Fields with a default are therefore read as variants, which distinguish the two cases; all
others are read as strings and then cast. Every record keeps lineage columns for its source page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.casts import cast_string, to_bigint, to_instant
from earshot.functions.payloads import variant_or_default
from earshot.functions.sql import alias_exprs
from earshot.operators import pages as paging
from earshot.operators.joins import union_by_name
from earshot.operators.pages import FEATURES, PLAYLIST_ITEMS, PLAYLISTS, PLAYS

_TRACK_SCHEMA = "id string, name string, duration_ms string, artists array<struct<id string, name string>>"

# The first credit is the track's primary artist.
_PRIMARY_ARTIST_EXPRS = {
    "artist_id": "get(item.track.artists, 0).id",
    "artist_name": "get(item.track.artists, 0).name",
}

_PLAY_ITEM_SCHEMA = f"""played_at string, track struct<
    {_TRACK_SCHEMA}, uri string, explicit variant, popularity variant, preview_url string,
    album struct<id string, name string, release_date string>>"""
_PLAY_RECORD_EXPRS = {
    "played_at": "item.played_at",
    "track_id": "item.track.id",
    "track_name": "item.track.name",
    "track_uri": "item.track.uri",
    "duration_ms": to_bigint("item.track.duration_ms"),
    "explicit": variant_or_default("item.track.explicit", "boolean", "false"),
    "popularity": variant_or_default("item.track.popularity", "bigint", "0"),
    "album_id": "item.track.album.id",
    "album_name": "item.track.album.name",
    "album_release_date": "item.track.album.release_date",
    **_PRIMARY_ARTIST_EXPRS,
    "artist_ids": "coalesce(item.track.artists.id, array())",
    "artist_names": "coalesce(item.track.artists.name, array())",
    "preview_url": "item.track.preview_url",
}

# The fields of an audio feature response and their SQL types.
_FEATURE_TYPES = {
    "danceability": "double",
    "energy": "double",
    "key": "bigint",
    "loudness": "double",
    "mode": "bigint",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "duration_ms": "bigint",
    "time_signature": "bigint",
}
_FEATURE_ITEM_SCHEMA = ", ".join(f"{key} string" for key in ["id", *_FEATURE_TYPES])
_FEATURE_RECORD_EXPRS = {
    "track_id": "item.id",
    **{
        key: cast_string(f"item.{key}", sql_type)
        for key, sql_type in _FEATURE_TYPES.items()
    },
}

_PLAYLIST_ITEM_SCHEMA = """id string, name string, description variant,
    owner struct<id string, display_name variant>, public variant, collaborative variant,
    tracks struct<total string>, snapshot_id string"""
_PLAYLIST_RECORD_EXPRS = {
    "playlist_id": "item.id",
    "name": "item.name",
    "description": variant_or_default("item.description", "string", "''"),
    "owner_id": "item.owner.id",
    "owner_name": variant_or_default("item.owner.display_name", "string", "''"),
    "public": variant_or_default("item.public", "boolean", "false"),
    "collaborative": variant_or_default("item.collaborative", "boolean", "false"),
    "total_tracks": to_bigint("item.tracks.total"),
    "snapshot_id": "item.snapshot_id",
}

_ENTRY_ITEM_SCHEMA = f"""added_at string, added_by struct<id string>,
    track struct<{_TRACK_SCHEMA}, album struct<name string>>"""
_ENTRY_RECORD_EXPRS = {
    "position": "bigint(page_offset) + item_index",
    "track_id": "item.track.id",
    "track_name": "item.track.name",
    **_PRIMARY_ARTIST_EXPRS,
    "album_name": "item.track.album.name",
    "duration_ms": to_bigint("item.track.duration_ms"),
    "added_at": to_instant("item.added_at"),
    "added_by": "item.added_by.id",
}


def play_records(pages: DataFrame) -> DataFrame:
    """Return one flat play record per item of every input page. Supports streaming.

    ``played_at`` stays a string because staging uses the raw value to identify the play.
    """
    return paging.explode_page_items(pages, PLAYS, _PLAY_ITEM_SCHEMA).selectExpr(
        *PLAYS.page_key,
        "item_index",
        *alias_exprs(**_PLAY_RECORD_EXPRS),
        "extracted_at",
    )


def flatten_plays(
    pages: DataFrame, max_items: int | None = paging.DAILY_ITEM_CAP
) -> DataFrame:
    """Return play records from the pages accepted by each pull's pagination scan."""
    scans = paging.scan_play_pages(pages, max_items)
    return play_records(paging.accepted_pages(pages, scans, PLAYS))


def flatten_features(pages: DataFrame) -> DataFrame:
    """Return one record per track in each response, skipping the nulls sent for unknown tracks."""
    return (
        paging.explode_page_items(
            pages.dropDuplicates(FEATURES.page_key), FEATURES, _FEATURE_ITEM_SCHEMA
        )
        .filter("item IS NOT NULL")
        .selectExpr(
            *FEATURES.page_key,
            "item_index",
            *alias_exprs(**_FEATURE_RECORD_EXPRS),
            "extracted_at",
        )
    )


def flatten_playlists(pages: DataFrame) -> DataFrame:
    """Return one record per playlist on each accepted page."""
    return _extract_accepted_items(pages, PLAYLISTS, _PLAYLIST_ITEM_SCHEMA).selectExpr(
        *PLAYLISTS.page_key,
        "item_index",
        *alias_exprs(**_PLAYLIST_RECORD_EXPRS),
        "extracted_at",
    )


def flatten_playlist_tracks(pages: DataFrame) -> DataFrame:
    """Return one record per entry with a track id; skipped entries leave gaps in ``position``."""
    return (
        _extract_accepted_items(pages, PLAYLIST_ITEMS, _ENTRY_ITEM_SCHEMA)
        .selectExpr(
            *PLAYLIST_ITEMS.page_key,
            *alias_exprs(**_ENTRY_RECORD_EXPRS),
            "extracted_at",
        )
        .filter("track_id != ''")
    )


def extract_tracks(play_pages: DataFrame, item_pages: DataFrame) -> DataFrame:
    """Extract the track, with all its ``artists``, from each accepted play and playlist entry."""
    item_schema = f"track struct<{_TRACK_SCHEMA}, album struct<name string>>"
    accepted_play_pages = paging.accepted_pages(
        play_pages, paging.scan_play_pages(play_pages), PLAYS
    )
    play_items = paging.explode_page_items(accepted_play_pages, PLAYS, item_schema)
    playlist_items = _extract_accepted_items(
        item_pages, PLAYLIST_ITEMS, item_schema
    ).filter("item.track.id != ''")
    return union_by_name([play_items, playlist_items]).selectExpr(
        "item.track.id",
        "item.track.name",
        *alias_exprs(
            **{
                name: _ENTRY_RECORD_EXPRS[name]
                for name in ("album_name", "duration_ms")
            }
        ),
        "item.track.artists",
        "extracted_at",
    )


def concat_credits(records: DataFrame) -> DataFrame:
    """Convert the artist arrays to pipe-delimited strings for consumers without array support."""
    array_columns = ("artist_ids", "artist_names")
    return records.selectExpr(
        *(
            f"array_join({c}, '|', '') AS {c}" if c in array_columns else c
            for c in records.columns
        )
    )


def _extract_accepted_items(
    pages: DataFrame, spec: paging.PaginationSpec, schema: str
) -> DataFrame:
    scans = paging.scan_offset_pages(pages, spec)
    return paging.explode_page_items(
        paging.accepted_pages(pages, scans, spec), spec, schema
    )
