"""Playlist libraries: current state, changes between pulls, audio profiles and play share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.audio import classify_mood
from earshot.functions.sql import alias_exprs, alias_columns, over
from earshot.functions.totals import AUDIO_MEASURES, SUM_PLAYS, sum_minutes
from earshot.operators.joins import lookup_join
from earshot.operators.marts import LISTENER_KEY
from earshot.operators.pages import PULL_KEY
from earshot.operators.ranking import first_per_key

PLAYLIST_KEY = ("listener_id", "playlist_id")
_PLAYLIST_PULL_KEY = (*PLAYLIST_KEY, "pull_id")


def get_latest_pulls(playlists: DataFrame) -> DataFrame:
    """Return the most recently extracted pull for each listener."""
    pulls = playlists.selectExpr(*PULL_KEY, "extracted_at")
    return first_per_key(pulls, LISTENER_KEY, "extracted_at DESC, pull_id DESC")


def current_playlists(playlists: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the playlists in :func:`get_latest_pulls`, keeping the first occurrence of each."""
    latest = lookup_join(
        playlists.filter("playlist_id IS NOT NULL"),
        pulls.selectExpr(*PULL_KEY),
        PULL_KEY,
    )
    return first_per_key(latest, PLAYLIST_KEY, "page_offset, item_index")


def current_entries(entries: DataFrame, playlists: DataFrame) -> DataFrame:
    """Return the entries of the current ``playlists`` that came from the same pull."""
    return lookup_join(
        entries, playlists.selectExpr(*_PLAYLIST_PULL_KEY), _PLAYLIST_PULL_KEY
    )


def library_summary(playlists: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each current playlist's metadata with the count and duration of its stored entries."""
    entry_totals = entries.groupBy(*PLAYLIST_KEY).agg(
        *alias_columns(stored_entries="count(*)", total_minutes=sum_minutes())
    )
    return (
        playlists.selectExpr(*_PLAYLIST_PULL_KEY, "name", "snapshot_id", "total_tracks")
        .join(entry_totals, list(PLAYLIST_KEY), "left")
        .fillna({"stored_entries": 0})
    )


def playlist_audio_profile(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Compute mean audio features and dominant mood per playlist, without deduplicating tracks."""
    flagged_features = features.selectExpr("*", "true AS has_features")
    return (
        lookup_join(entries, flagged_features, ["track_id"], "left")
        .selectExpr("*", f"{classify_mood()} AS mood")
        .groupBy(*PLAYLIST_KEY)
        .agg(
            *alias_columns(
                entries_with_features="count(has_features)",
                unique_artists="count(DISTINCT artist_id)",
                **SUM_PLAYS,
            )
        )
        .selectExpr(
            *PLAYLIST_KEY,
            *alias_exprs(entries="plays"),
            "entries_with_features",
            "unique_artists",
            *alias_exprs(**AUDIO_MEASURES),
        )
    )


def playlist_changes(entries: DataFrame) -> DataFrame:
    """Return the tracks whose entry count changed since the playlist's previous pull.

    ``entries`` is read twice. Each entry is emitted as "after" for its own pull and as "before" for
    the next, so one aggregation compares all pulls and the window sorts only one row per pull.
    """
    pull_window = over(PLAYLIST_KEY, "pulled_at, pull_id")
    pulls = (
        entries.groupBy(*_PLAYLIST_PULL_KEY)
        .agg(*alias_columns(pulled_at="max(extracted_at)"))
        .selectExpr(
            *_PLAYLIST_PULL_KEY,
            *alias_exprs(
                earlier=f"lag(pull_id) {pull_window}",
                later=f"lead(pull_id) {pull_window}",
            ),
        )
    )
    before_after_expr = """stack(2, pull_id, earlier, false, later, pull_id, true)
        AS (pull_id, previous_pull_id, is_before)"""
    return (
        lookup_join(entries, pulls, _PLAYLIST_PULL_KEY)
        .selectExpr(*PLAYLIST_KEY, "track_id", before_after_expr)
        .filter("pull_id IS NOT NULL AND previous_pull_id IS NOT NULL")
        .groupBy(*_PLAYLIST_PULL_KEY, "track_id", "previous_pull_id")
        .agg(
            *alias_columns(
                entries_before="count_if(is_before)",
                entries_after="count_if(NOT is_before)",
            )
        )
        .filter("entries_before != entries_after")
        .selectExpr(
            "*", "if(entries_after > entries_before, 'added', 'removed') AS change"
        )
    )


def saved_tracks(entries: DataFrame) -> DataFrame:
    """Return the distinct tracks in each listener's playlists and when each was first added."""
    return entries.groupBy(*LISTENER_KEY, "track_id").agg(
        *alias_columns(saved_at="min(added_at)")
    )


def playlist_play_share(plays: DataFrame, saved: DataFrame) -> DataFrame:
    """Compute the share of each listener's plays that are saved tracks. ``saved`` is read twice."""
    saved_lookup = saved.selectExpr("*", "track_id AS saved_id")
    play_counts = (
        lookup_join(plays, saved_lookup, [*LISTENER_KEY, "track_id"], "left")
        .groupBy(*LISTENER_KEY)
        .agg(
            *alias_columns(
                plays="count(*)",
                saved_plays="count(saved_id)",
                plays_after_saving="count_if(played_at >= saved_at)",
                played_tracks="count(DISTINCT saved_id)",
            )
        )
    )
    saved_counts = saved.groupBy(*LISTENER_KEY).agg(
        *alias_columns(kept_tracks="count(*)")
    )
    return play_counts.join(saved_counts, list(LISTENER_KEY), "left").selectExpr(
        *LISTENER_KEY,
        "plays",
        "saved_plays",
        "plays_after_saving",
        *alias_exprs(
            saved_share="saved_plays / plays",
            saved_tracks="coalesce(kept_tracks, 0)",
            unplayed_saved_tracks="coalesce(kept_tracks, 0) - played_tracks",
        ),
    )
