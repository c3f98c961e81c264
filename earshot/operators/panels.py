"""Per-listener dashboard panels built from the marts. All sort orders are deterministic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from earshot.functions.audio import normalize_tempo
from earshot.functions.sql import alias_columns
from earshot.functions.totals import MS_PER_MINUTE
from earshot.operators.joins import union_with_source
from earshot.operators.marts import LISTENER_KEY
from earshot.operators.ranking import first_per_key, top_k

_ARTIST_ORDER = "total_plays DESC, artist_id, artist_name"
_TRACK_ORDER = """play_count DESC, track_id, first_played_at, track_name, artist_name, album_name,
    duration_ms, is_explicit"""

# Maps each axis label of the artist radar chart to its SQL expression.
_RADAR = {
    "Danceability": "avg_danceability",
    "Energy": "avg_energy",
    "Valence": "avg_valence",
    "Tempo (norm)": normalize_tempo("avg_tempo"),
}


def _top_k_per_listener(
    mart: DataFrame, order: str, limit: int, *columns: str
) -> DataFrame:
    return top_k(mart, LISTENER_KEY, order, limit).selectExpr(
        *LISTENER_KEY, "rank", *columns
    )


def recent_days(daily: DataFrame, limit: int = 90) -> DataFrame:
    """Return the latest active days for the timeline. Inactive days don't count toward ``limit``."""
    columns = [column for column in daily.columns if column not in LISTENER_KEY]
    return _top_k_per_listener(
        daily.filter("play_date IS NOT NULL"), "play_date DESC", limit, *columns
    )


def timeline_kpis(timeline: DataFrame) -> DataFrame:
    """Compute daily averages over :func:`recent_days`, rounded half-to-even to integers.

    Minutes are summed as whole milliseconds so that floating-point error can't affect rounding ties.
    """
    total_ms = f"sum(rint(total_minutes * {MS_PER_MINUTE}))"
    avg_minutes = f"try_divide({total_ms}, count(total_minutes) * {MS_PER_MINUTE})"
    return timeline.groupBy(*LISTENER_KEY).agg(
        *alias_columns(
            avg_daily_minutes=f"bigint(rint({avg_minutes}))",
            avg_tracks_per_day="bigint(rint(avg(tracks_played)))",
            avg_artists_per_day="bigint(rint(avg(unique_artists)))",
            days_tracked="count(*)",
        )
    )


def top_artists(artists: DataFrame, limit: int = 20) -> DataFrame:
    """Return each listener's top rows from the artist mart by play count."""
    metrics = ("total_plays", "unique_tracks", "total_minutes", "avg_energy")
    return _top_k_per_listener(
        artists, _ARTIST_ORDER, limit, "artist_id", "artist_name", *metrics
    )


def top_tracks(tracks: DataFrame, limit: int = 20) -> DataFrame:
    """Return each listener's top rows from the track mart by play count."""
    metrics = ("play_count", "mood", "energy", "valence")
    return _top_k_per_listener(
        tracks, _TRACK_ORDER, limit, "track_id", "track_name", "artist_name", *metrics
    )


def track_mood_map(tracks: DataFrame, limit: int = 500) -> DataFrame:
    """Return the most-played tracks with non-null energy for the energy vs. valence scatter plot."""
    with_energy = tracks.filter("energy IS NOT NULL")
    metrics = ("energy", "valence", "danceability", "play_count", "mood")
    return _top_k_per_listener(
        with_energy,
        _TRACK_ORDER,
        limit,
        "track_id",
        "track_name",
        "artist_name",
        *metrics,
    )


def artist_audio_profile(artists: DataFrame, limit: int = 20) -> DataFrame:
    """Return four radar chart values per top artist, keeping the best-ranked artist per name."""
    named_artists = top_k(artists, LISTENER_KEY, _ARTIST_ORDER, limit).filter(
        "artist_name IS NOT NULL"
    )
    axes = ", ".join(f"'{label}', {expr}" for label, expr in _RADAR.items())
    return (
        first_per_key(
            named_artists.drop("rank"), [*LISTENER_KEY, "artist_name"], _ARTIST_ORDER
        )
        .selectExpr("*", f"stack({len(_RADAR)}, {axes}) AS (category, value)")
        .selectExpr(*LISTENER_KEY, "artist_name", "category", "artist_id", "value")
    )


def recent_sessions(sessions: DataFrame, limit: int = 20) -> DataFrame:
    """Return each listener's latest sessions with their start time, length, mood and artists."""
    columns = (
        "session_start",
        "tracks_played",
        "total_minutes",
        "dominant_mood",
        "artists",
    )
    return _top_k_per_listener(
        sessions, "session_start DESC", limit, "session_id", *columns
    )


def build_overview(listeners: DataFrame, panels: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize ``panels`` as row counts and headline values for each listener in ``listeners``."""

    def row_count_expr(panel: str) -> str:
        return f"count_if(panel = '{panel}')"

    def top_value_expr(panel: str, column: str) -> str:
        return f"max({column}) FILTER (WHERE panel = '{panel}' AND rank = 1)"

    return (
        union_with_source(
            "panel", {"listeners": listeners.select(*LISTENER_KEY), **panels}
        )
        .groupBy(*LISTENER_KEY)
        .agg(
            *alias_columns(
                timeline_rows=row_count_expr("recent_days"),
                artist_rows=row_count_expr("top_artists"),
                track_rows=row_count_expr("top_tracks"),
                mood_map_rows=row_count_expr("track_mood_map"),
                profile_rows=row_count_expr("artist_audio_profile"),
                session_rows=row_count_expr("recent_sessions"),
                avg_daily_minutes="max(avg_daily_minutes)",
                top_artist_name=top_value_expr("top_artists", "artist_name"),
                top_track_name=top_value_expr("top_tracks", "track_name"),
                last_session_start=top_value_expr("recent_sessions", "session_start"),
            )
        )
    )
