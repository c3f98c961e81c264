"""Per-listener metrics for listening volume and regularity.

Plays are pre-aggregated to slots, days or months, so each per-listener window is bounded by the
number of calendar periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.dates import extract_date, truncate_to_period, time_bucket
from earshot.functions.sql import alias_exprs, alias_columns, over
from earshot.functions.totals import MS_PER_MINUTE, sum_minutes
from earshot.operators import sessions
from earshot.operators.marts import LISTENER_KEY
from earshot.operators.sessions import (
    DEFAULT_RULE,
    PLAY_ORDER,
    SessionRule,
    filter_timed_plays,
)


def lifetime_totals(plays: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compute plays, distinct artists, hours and sessions per listener. Scans ``plays`` twice."""
    totals = plays.groupBy(*LISTENER_KEY).agg(
        *alias_columns(
            total_plays="count(*)",
            unique_artists="count(DISTINCT artist_id)",
            total_hours=f"sum(double(duration_ms)) / {60 * MS_PER_MINUTE}",
        )
    )
    session_counts = (
        sessions.session_slots(sessions.to_point_spans(plays), rule)
        .groupBy(*LISTENER_KEY)
        .agg(*alias_columns(sessions="max(session_id)"))
    )
    return totals.join(session_counts, list(LISTENER_KEY), "left").fillna(
        {"sessions": 0}
    )


def listening_streaks(plays: DataFrame) -> DataFrame:
    """Return each streak of consecutive listening days and the count of inactive days before it."""
    day_window = over(LISTENER_KEY, "play_date")
    streak_window = over(LISTENER_KEY, "streak_start")
    return (
        filter_timed_plays(plays)
        .groupBy(*LISTENER_KEY, *alias_columns(play_date=extract_date("played_at")))
        .agg(*alias_columns(plays="count(*)", duration_ms="sum(double(duration_ms))"))
        .selectExpr("*", f"unix_date(play_date) - row_number() {day_window} AS streak")
        .groupBy(*LISTENER_KEY, "streak")
        .agg(
            *alias_columns(
                streak_start="min(play_date)",
                streak_end="max(play_date)",
                days="count(*)",
                plays="sum(plays)",
                total_minutes=sum_minutes(),
            )
        )
        .drop("streak")
        .selectExpr(
            "*",
            f"datediff(streak_start, lag(streak_end) {streak_window}) - 1L AS silent_days_before",
        )
    )


def artist_discovery(plays: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped artists per listener and month."""
    is_consecutive_month = "(previous_month <=> add_months(month_start, -1))"
    artist_window = over([*LISTENER_KEY, "artist_id"], "month_start")
    month_window = over(LISTENER_KEY, "month_start")
    monthly_stats = (
        filter_timed_plays(plays)
        .filter("artist_id IS NOT NULL")
        .groupBy(
            *LISTENER_KEY,
            "artist_id",
            *alias_columns(month_start=truncate_to_period("played_at", "month")),
        )
        .agg(*alias_columns(plays="count(*)"))
        .selectExpr("*", f"lag(month_start) {artist_window} AS previous_month")
        .groupBy(*LISTENER_KEY, "month_start")
        .agg(
            *alias_columns(
                artists="count(*)",
                new_artists="count_if(previous_month IS NULL)",
                kept_artists=f"count_if({is_consecutive_month})",
                new_play_share="sum(if(previous_month IS NULL, plays, 0)) / sum(plays)",
            )
        )
        .selectExpr("*", f"lag(month_start) {month_window} AS previous_month")
    )
    return monthly_stats.selectExpr(
        *LISTENER_KEY,
        "month_start",
        "artists",
        "new_artists",
        "kept_artists",
        *alias_exprs(
            returning_artists="artists - new_artists - kept_artists",
            dropped_artists=f"if({is_consecutive_month}, lag(artists) {month_window} - kept_artists, 0)",
        ),
        "new_play_share",
    )


def listened_time(plays: DataFrame) -> DataFrame:
    """Compute actual minutes listened per listener and day, truncating a play when the next starts.

    The window over plays is partitioned by listener and hour. The last play of each hour is then
    resolved on the hourly aggregates, using the first play of the listener's next active hour.
    """
    hour_window = over(LISTENER_KEY, "hour")
    next_in_hour = f"lead(played_at) {over(['hour', *LISTENER_KEY], PLAY_ORDER)}"
    hourly_stats = (
        filter_timed_plays(plays)
        .selectExpr(
            "*",
            f"{time_bucket('played_at', 60)} AS hour",
            "duration_ms * 1e3 AS length",
        )
        .selectExpr("*", f"unix_micros({next_in_hour}) - unix_micros(played_at) AS gap")
        .groupBy("hour", *LISTENER_KEY)
        .agg(
            *alias_columns(
                first_at="min(played_at)",
                last_at="max(played_at)",
                plays="count(*)",
                duration_ms="sum(double(duration_ms))",
                cut_short="count_if(gap < length)",
                unheard="sum(greatest(length - gap, 0))",
                last_length="max(if(gap IS NULL, length, NULL))",
            )
        )
        .selectExpr("*", f"lead(first_at) {hour_window} AS next_at")
        .selectExpr("*", "unix_micros(next_at) - unix_micros(last_at) AS last_gap")
    )
    skipped_ms = "(unheard + greatest(last_length - last_gap, 0)) / 1e3"
    return hourly_stats.groupBy(
        *LISTENER_KEY, *alias_columns(play_date=extract_date("first_at"))
    ).agg(
        *alias_columns(
            plays="sum(plays)",
            cut_short_plays="sum(cut_short) + count_if(last_gap < last_length)",
            full_minutes=sum_minutes(),
            heard_minutes=sum_minutes(f"duration_ms - {skipped_ms}"),
        )
    )
