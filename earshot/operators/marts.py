"""The artist, track and daily marts, built from enriched plays.

``keys`` sets the aggregation grain: per listener by default, or across all listeners if empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_exprs, alias_columns, over
from earshot.functions.totals import (
    AUDIO_MEASURES,
    SUM_PLAYS,
    SUM_TOTALS,
    TOTAL_MINUTES,
    TOTALS_INPUT_COLUMNS,
    sum_minutes,
)
from earshot.operators.joins import apply_bloom_filter, union_with_source

LISTENER_KEY = ("listener_id",)
LISTENER_DAY_KEY = (*LISTENER_KEY, "play_date")

ARTIST_MEASURES = {
    "total_plays": "count(*)",
    "unique_tracks": "count(DISTINCT track_id)",
    "days_listened": "count(DISTINCT play_date)",
    "total_minutes": sum_minutes(),
    "avg_danceability": "avg(danceability)",
    "avg_energy": "avg(energy)",
    "avg_valence": "avg(valence)",
    "avg_tempo": "avg(tempo)",
    "avg_track_popularity": "avg(popularity)",
    "first_listened_at": "min(played_at)",
    "last_listened_at": "max(played_at)",
}

TRACK_ATTRIBUTES = (
    "track_id",
    "track_name",
    "artist_name",
    "album_name",
    "duration_ms",
    "is_explicit",
    "danceability",
    "energy",
    "valence",
    "tempo",
    "acousticness",
    "instrumentalness",
    "mood",
)

# The columns of enriched plays that the daily mart needs.
DAILY_INPUT_COLUMNS = (
    *LISTENER_DAY_KEY,
    "play_hour",
    "track_id",
    "artist_id",
    "artist_name",
    *TOTALS_INPUT_COLUMNS,
)

# Sort key: latest play first, null timestamps last, ties broken by ascending artist name.
LATEST_NAME_FIRST = """struct(
    played_at IS NULL, -unix_micros(played_at), artist_name IS NULL, artist_name)"""


def drop_null_keys(plays: DataFrame, key: str) -> DataFrame:
    """Exclude plays with a null ``key`` from a dimension; daily and session facts still count them."""
    return plays.filter(f"{key} IS NOT NULL")


def by_artist(plays: DataFrame, keys: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Drop plays with a null ``artist_id`` and repartition by ``keys`` and ``artist_id``.

    Listener-artist groups are too small to benefit from partial aggregation, so the plays are
    shuffled once and downstream steps reuse the partitioning.
    """
    return drop_null_keys(plays, "artist_id").repartition(*keys, "artist_id")


def _aggregate_artist_measures(
    plays: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    **extra_measures: str,
) -> DataFrame:
    """Aggregate any ``extra_measures``, followed by ``ARTIST_MEASURES``, by ``group_keys``.

    Two distinct counts would expand each play into three rows and shuffle them twice. That only
    pays off for distributing large cross-listener groups; per listener, distinct days are counted
    with ``dense_rank`` instead.
    """
    measures = {**extra_measures, **ARTIST_MEASURES}
    if "listener_id" in keys:
        day_number = (
            f"dense_rank() {over(group_keys, 'play_date NULLS LAST')} AS day_number"
        )
        plays = by_artist(plays, keys).selectExpr("*", day_number)
        measures["days_listened"] = "max(nvl2(play_date, day_number, 0L))"
    return (
        drop_null_keys(plays, "artist_id")
        .groupBy(*group_keys)
        .agg(*alias_columns(**measures))
    )


def artist_stats(plays: DataFrame, keys: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Compute plays, tracks, days, minutes and mean audio features per primary artist ID and name."""
    return _aggregate_artist_measures(plays, keys, [*keys, "artist_id", "artist_name"])


def artist_totals(plays: DataFrame, keys: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Compute :func:`artist_stats`, merging a renamed artist into one row with the latest name."""
    latest_name = f"min({LATEST_NAME_FIRST}).artist_name"
    return _aggregate_artist_measures(
        plays, keys, [*keys, "artist_id"], artist_name=latest_name
    )


def track_stats(plays: DataFrame, keys: Sequence[str] = LISTENER_KEY) -> DataFrame:
    """Compute play count and first and last play time per combination of ``TRACK_ATTRIBUTES``."""
    return (
        drop_null_keys(plays, "track_id")
        .groupBy(*keys, *TRACK_ATTRIBUTES)
        .agg(
            *alias_columns(
                play_count="count(*)",
                first_played_at="min(played_at)",
                last_played_at="max(played_at)",
            )
        )
    )


def merge_artist_name_variants(artists: DataFrame, plays: DataFrame) -> DataFrame:
    """Derive :func:`artist_totals` for ``plays`` from their stored :func:`artist_stats`.

    An artist with one name has the same row in both, so only renamed artists need re-aggregating.
    """
    key = [*LISTENER_KEY, "artist_id"]
    renamed_artists = (
        artists.groupBy(*key).agg(*alias_columns(names="count(*)")).filter("names > 1")
    )
    recomputed_totals = artist_totals(apply_bloom_filter(plays, renamed_artists, key))
    return recomputed_totals.unionByName(
        apply_bloom_filter(artists, renamed_artists, key, "anti")
    )


def daily_listening(
    plays: DataFrame, keys: Sequence[str] = LISTENER_KEY, with_hours: bool = False
) -> DataFrame:
    """Compute plays, minutes, mean audio features, dominant mood and top artist per active day.

    Plays with a null timestamp are grouped under a null date. When aggregating across listeners,
    the result also includes a distinct listener count.
    """
    day = [*keys, "play_date"]
    listener_measure = {} if "listener_id" in keys else {"listeners": "listener_id"}
    counted = {
        **listener_measure,
        "unique_tracks": "track_id",
        "unique_artists": "artist_id",
    }
    daily_totals = (
        _aggregate_large_days if listener_measure else _aggregate_small_days
    )(plays, day, counted)
    return daily_totals.selectExpr(
        *day,
        *listener_measure,
        *alias_exprs(tracks_played="plays"),
        "unique_tracks",
        "unique_artists",
        *alias_exprs(total_minutes=TOTAL_MINUTES, **AUDIO_MEASURES),
        "top_artist",
        *(["first_hour", "last_hour"] if with_hours else []),
    )


def _aggregate_small_days(
    plays: DataFrame, day: Sequence[str], counted: dict[str, str]
) -> DataFrame:
    """Compute daily totals and distinct counts for groups too small to gain from pre-aggregation.

    The plays are shuffled once, and distinct values are counted with ``dense_rank`` within each day.
    """
    rank_exprs = {
        name: f"nvl2({column}, dense_rank() {over(day, f'{column} NULLS LAST')}, 0L)"
        for name, column in counted.items()
    }
    return (
        plays.repartition(*day)
        .selectExpr(
            "*",
            *alias_exprs(
                **rank_exprs, name_plays=f"count(*) {over([*day, 'artist_name'])}"
            ),
        )
        .groupBy(*day)
        .agg(
            *alias_columns(
                **{name: f"max({name})" for name in counted},
                **SUM_PLAYS,
                top_artist=_top_artist("name_plays"),
                first_hour="min(play_hour)",
                last_hour="max(play_hour)",
            )
        )
    )


def _aggregate_large_days(
    plays: DataFrame, day: Sequence[str], counted: dict[str, str]
) -> DataFrame:
    """Compute daily totals and distinct counts for groups too large for a single task.

    One pass pre-aggregates each day by every ``counted`` column and by artist name, distributing it
    across tasks. The partial aggregates are then reduced to one row per day without collecting sets.
    """
    group_columns = [*counted.values(), "artist_name"]
    partial_aggs = plays.groupingSets(
        [[*day, column] for column in group_columns], *day, *group_columns
    ).agg(
        *alias_columns(
            by_name="grouping(artist_name) = 0",
            first_hour="min(play_hour)",
            last_hour="max(play_hour)",
            **SUM_PLAYS,
        )
    )
    return partial_aggs.groupBy(*day).agg(
        *alias_columns(
            **{name: f"count({column})" for name, column in counted.items()},
            **{
                name: f"{total} FILTER (WHERE by_name)"
                for name, total in SUM_TOTALS.items()
            },
            top_artist=_top_artist("plays"),
            first_hour="min(first_hour)",
            last_hour="max(last_hour)",
        )
    )


def _top_artist(plays: str) -> str:
    most_played = f"min_by(artist_name, struct(-{plays}, artist_name))"
    return f"{most_played} FILTER (WHERE artist_name IS NOT NULL)"


def mart_totals(
    artists: DataFrame, tracks: DataFrame, days: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Total each listener's rows, plays and minutes in each of the four marts for reconciliation."""
    measures_by_mart = {
        "artist_stats": artists.selectExpr(
            *LISTENER_KEY, "total_plays AS plays", "total_minutes"
        ),
        "track_stats": tracks.selectExpr(*LISTENER_KEY, "play_count AS plays"),
        "daily_listening": days.selectExpr(
            *LISTENER_KEY, "tracks_played AS plays", "total_minutes"
        ),
        "listening_sessions": sessions.selectExpr(
            *LISTENER_KEY, "tracks_played AS plays", "total_minutes"
        ),
    }
    return (
        union_with_source("mart", measures_by_mart)
        .groupBy(*LISTENER_KEY, "mart")
        .agg(
            *alias_columns(
                row_count="count(*)", plays="sum(plays)", minutes="sum(total_minutes)"
            )
        )
    )


def count_rows_per_listener(**tables: DataFrame) -> DataFrame:
    """Count rows per listener, with one output column for each table."""
    unioned = union_with_source(
        "source", {name: table.select(*LISTENER_KEY) for name, table in tables.items()}
    )
    counts = {name: f"count_if(source = '{name}')" for name in tables}
    return unioned.groupBy(*LISTENER_KEY).agg(*alias_columns(**counts))
