"""Maintain exact listening sessions from a stream with arbitrarily late plays.

Each session is stored as a span with additive totals, so new plays can be merged in without reading
its earlier plays. A late play reopens adjacent closed sessions and may merge them into one.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.dates import truncate_to_period
from earshot.functions.sql import alias_columns
from earshot.operators import sessions
from earshot.operators.enrich import add_audio
from earshot.operators.joins import lookup_join, union_by_name
from earshot.operators.marts import LISTENER_KEY
from earshot.operators.sessions import DEFAULT_RULE, SessionRule
from earshot.sources.scratch import ScratchSpace
from earshot.sources.upserts import KeyedTable
from earshot.sources.warehouse import Warehouse, new_run_id
from earshot.streaming import sinks
from earshot.streaming.plays import deduplicate_play_stream

# The key includes every lookup column, so filters on them are pushed down to the file scan.
_KEY = ("first_at", "last_at", "listener_id", "closed")

_EXTENT_AGGREGATES = {
    "first_new": "min(unix_seconds(played_at))",
    "last_new": "max(unix_seconds(played_at))",
}


def keep_sessions(
    warehouse: Warehouse,
    raw_plays: DataFrame,
    features: DataFrame,
    rule: SessionRule = DEFAULT_RULE,
    patience: timedelta = timedelta(hours=48),
) -> sinks.Stream:
    """Merge each new play into the stored sessions.

    A session closes once the load time passes its inactivity gap plus a ``patience`` grace period.
    """
    plays = deduplicate_play_stream(raw_plays, "artist_name", "duration_ms")

    def merge_batch(batch_df: DataFrame, run: str) -> None:
        _upsert_sessions(
            _sessions_table(warehouse), batch_df, features, rule, patience, run
        )

    return sinks.to_stored_handler(warehouse, "keep_sessions", plays, merge_batch)


def close_sessions(warehouse: Warehouse) -> None:
    """Close all open sessions. Call this after the stream has ended."""
    table = _sessions_table(warehouse)
    open_sessions = table.read().filter("NOT closed")
    table.upsert(
        open_sessions.withColumn("closed", F.lit(True)),
        new_run_id(),
        deleted=open_sessions,
    )


def read_sessions(warehouse: Warehouse, closed: bool = True) -> DataFrame:
    """Read the closed or open sessions, identified by start time rather than a sequential ID."""
    spans = _sessions_table(warehouse).read().filter(f"closed = {closed}")
    return sessions.summarize_sessions(spans, LISTENER_KEY)


def _sessions_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse["streamed_sessions"], _KEY)


def _upsert_sessions(
    target: KeyedTable,
    plays: DataFrame,
    features: DataFrame,
    rule: SessionRule,
    patience: timedelta,
    run: str,
) -> None:
    """Merge ``plays`` with nearby sessions, close expired sessions and upsert the result."""
    time_ranges = (
        plays.groupBy(*alias_columns(month=truncate_to_period("played_at", "month")))
        .agg(*alias_columns(**_EXTENT_AGGREGATES, now="max(unix_seconds(loaded_at))"))
        .drop("month")
        .collect()
    )
    now = max((bounds.now for bounds in time_ranges), default=0)
    is_expired = rule.starts_session(
        "last_at", f"timestamp_seconds({now - patience.total_seconds()})"
    )
    new_spans = sessions.play_spans(add_audio(plays, features))
    spans = [new_spans.selectExpr("*", "boolean(NULL) AS closed")]
    if target.table.runs():
        listener_ranges = plays.groupBy(*LISTENER_KEY).agg(
            *alias_columns(**_EXTENT_AGGREGATES)
        )
        is_affected = f"{_within_gap_expr(*_EXTENT_AGGREGATES, rule)} OR (NOT closed AND {is_expired})"

        def filter_affected(df: DataFrame) -> DataFrame:
            candidates = filter_merge_candidates(
                df, [bounds[:2] for bounds in time_ranges], rule
            )
            return (
                lookup_join(candidates, listener_ranges, LISTENER_KEY, "left")
                .filter(is_affected)
                .drop(*_EXTENT_AGGREGATES)
            )

        spans.append(target.read(filter_affected))
    with ScratchSpace(plays.sparkSession) as scratch:
        spans = scratch.store(union_by_name(spans))
        merged_df = sessions.merge_spans(spans, rule).drop("session_id")
        replaced_keys = spans.filter("closed IS NOT NULL").select(*_KEY)
        target.upsert(
            merged_df.selectExpr("*", f"{is_expired} AS closed"),
            run,
            deleted=replaced_keys,
        )


def filter_merge_candidates(
    spans: DataFrame,
    time_ranges: Iterable[tuple[int, int]],
    rule: SessionRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the sessions that are open or could merge with a play in one of ``time_ranges``.

    Ranges are in epoch seconds. Columns are compared only to constants, which allows file skipping.
    """
    return spans.filter(
        " OR ".join(
            [
                "closed = false",
                *(_within_gap_expr(*bounds, rule) for bounds in time_ranges),
            ]
        )
    )


def _within_gap_expr(start: int | str, end: int | str, rule: SessionRule) -> str:
    padding = 60 * (rule.gap_minutes + 2)
    lower = f"timestamp_seconds({start} - {padding}L)"
    upper = f"timestamp_seconds({end} + {padding}L)"
    return f"(last_at >= {lower} AND first_at <= {upper})"
