"""Genre trends over time for each listener. Genres come from a list supplied per artist."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.dates import truncate_to_period
from earshot.functions.sql import CUMULATIVE_FRAME, alias_columns, over
from earshot.operators.joins import lookup_join
from earshot.operators.marts import LISTENER_KEY
from earshot.operators.ranking import first_per_key
from earshot.operators.sessions import filter_timed_plays

# Share changes below this are treated as floating-point error.
_FLOAT_TOLERANCE = 1e-12

_GRAINS = ("week", "month")


def genres_by_artist(genre_lists: DataFrame) -> DataFrame:
    """Explode genre lists into distinct (artist_id, genre) pairs, dropping null or empty genres."""
    pairs = genre_lists.selectExpr("artist_id", "explode(genres) AS genre")
    return pairs.filter("genre != ''").distinct()


def genre_evolution(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute weekly and monthly genre shares and their period-over-period change.

    Each play is split evenly among its genres. A genre played only in the previous period gets a
    row with share 0, provided the listener has other genre plays in the current period.
    """
    period_key = [*LISTENER_KEY, "grain", "period_start"]
    stack_args = ", ".join(
        f"'{grain}', {truncate_to_period('played_at', grain)}" for grain in _GRAINS
    )
    artist_plays = (
        filter_timed_plays(plays)
        .selectExpr(
            *LISTENER_KEY,
            "artist_id",
            f"stack(2, {stack_args}) AS (grain, period_start)",
        )
        .groupBy(*period_key, "artist_id")
        .agg(*alias_columns(plays="count(*)"))
    )
    weights = genres.selectExpr("*", f"count(*) {over(['artist_id'])} AS genre_count")
    shares = (
        lookup_join(artist_plays, weights, ["artist_id"])
        .groupBy(*period_key, "genre")
        .agg(*alias_columns(weighted_plays="sum(plays / genre_count)"))
        .selectExpr(
            "*",
            f"weighted_plays / rint(sum(weighted_plays) {over(period_key)}) AS share",
        )
    )
    # Emit each share twice: for its own period, and as previous_share for the next period.
    share_rows_expr = """stack(2,
        period_start, weighted_plays, share, 0D,
        if(grain = 'week', period_start + 7, add_months(period_start, 1)), 0D, 0D, share
    ) AS (period_start, weighted_plays, share, previous_share)"""
    change = "share - previous_share"
    return (
        shares.selectExpr(*LISTENER_KEY, "grain", "genre", share_rows_expr)
        .groupBy(*period_key, "genre")
        .agg(
            *alias_columns(
                **{
                    c: f"sum({c})"
                    for c in ("weighted_plays", "share", "previous_share")
                }
            )
        )
        .selectExpr("*", f"max(share) {over(period_key)} > 0 AS active")
        .filter("active")
        .drop("active")
        .selectExpr(
            "*", f"if(abs({change}) < {_FLOAT_TOLERANCE}, 0D, {change}) AS share_change"
        )
    )


def top_genre_history(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listener's weekly top genre.

    Inactive weeks do not close the current version.
    """
    week_key = [*LISTENER_KEY, "week_start"]
    artist_plays = (
        filter_timed_plays(plays)
        .groupBy(
            *LISTENER_KEY,
            *alias_columns(week_start=truncate_to_period("played_at", "week")),
            "artist_id",
        )
        .agg(*alias_columns(plays="count(*)"))
    )
    genre_plays = (
        lookup_join(artist_plays, genres, ["artist_id"])
        .groupBy(*week_key, "genre")
        .agg(*alias_columns(plays="sum(plays)"))
    )
    return (
        first_per_key(genre_plays, week_key, "plays DESC, genre")
        .selectExpr(
            "*", f"genre != lag(genre) {over(LISTENER_KEY, 'week_start')} AS shifts"
        )
        .selectExpr(
            "*",
            f"count_if(shifts) {over(LISTENER_KEY, 'week_start', CUMULATIVE_FRAME)} AS version",
        )
        .groupBy(*LISTENER_KEY, "version", "genre")
        .agg(*alias_columns(valid_from="min(week_start)", active_weeks="count(*)"))
        .selectExpr(
            *LISTENER_KEY,
            "valid_from",
            f"lead(valid_from) {over(LISTENER_KEY, 'valid_from')} AS valid_to",
            "genre",
            "active_weeks",
        )
    )
