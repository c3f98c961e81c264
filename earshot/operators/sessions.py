"""Gap-based sessionization of plays.

Sorting all of a listener's plays in one task would not scale under data skew. Instead, time is
bucketed into *slots* as long as the inactivity gap. A session cannot break within a slot, so session
boundaries depend only on each slot's first and last play. With the default gap, a listener has at
most 48 slots per day regardless of play volume.

Summaries are built from *spans*: time intervals with additive measures. Both a single play and a
whole session are spans, so new plays can be merged into stored sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from earshot.functions.dates import extract_date, extract_hour, time_bucket
from earshot.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    alias_exprs,
    alias_columns,
    over,
)
from earshot.functions.totals import (
    PLAY_TOTALS,
    AUDIO_MEASURES,
    SUM_TOTALS,
    TOTAL_MINUTES,
    TOTALS_INPUT_COLUMNS,
)
from earshot.operators.joins import lookup_join
from earshot.operators.staging import PLAY_KEY

GAP_MODES = ("boundary", "elapsed")
PLAY_ORDER = "played_at, track_id, played_at_text"
SLOT_KEY = ("listener_id", "slot")
SESSION_KEY = ("listener_id", "session_id")

# Enriched play columns required to build a session summary.
SUMMARY_INPUT = (*PLAY_KEY, "artist_name", *TOTALS_INPUT_COLUMNS)

_SPAN_MEASURES = {"lowest_hour": "min(lowest_hour)", **SUM_TOTALS}
_SPAN_EXTENT = {"first_at": "min(first_at)", "last_at": "max(last_at)"}


@dataclass(frozen=True)
class SessionRule:
    """A new session starts when consecutive plays are more than ``gap_minutes`` apart.

    Mode ``'boundary'`` truncates both timestamps to the minute; ``'elapsed'`` uses the exact gap.
    """

    gap_minutes: int = 30
    mode: str = "boundary"

    def __post_init__(self):
        if self.gap_minutes < 1 or self.mode not in GAP_MODES:
            raise ValueError(
                f"need a gap of a minute or more and a mode in {GAP_MODES}: {self}"
            )

    def slot(self, time_col: str) -> str:
        """Return a SQL expression for the slot containing ``time_col``."""
        return time_bucket(time_col, self.gap_minutes)

    def starts_session(self, prev_time_col: str, time_col: str) -> str:
        """Return a SQL predicate for whether the gap since the previous play starts a session."""
        if self.mode == "boundary":
            gap_expr = f"{time_bucket(time_col, 1)} - {time_bucket(prev_time_col, 1)}"
        else:
            gap_expr = (
                f"(unix_micros({time_col}) - unix_micros({prev_time_col})) / 60e6"
            )
        return f"coalesce({gap_expr} > {self.gap_minutes}, true)"


DEFAULT_RULE = SessionRule()


def filter_timed_plays(plays: DataFrame) -> DataFrame:
    """Drop plays with a null timestamp, which cannot be assigned to a session."""
    return plays.filter("played_at IS NOT NULL")


def to_point_spans(plays: DataFrame) -> DataFrame:
    """Convert timestamped plays to zero-length spans by adding ``first_at`` and ``last_at``."""
    return filter_timed_plays(plays).selectExpr(
        "*", "played_at AS first_at", "played_at AS last_at"
    )


def occupied_slots(spans: DataFrame, rule: SessionRule, **measures: str) -> DataFrame:
    """Aggregate spans by listener and starting slot, adding the latest end time of earlier slots."""
    preceding_window = over(["listener_id"], "slot", PRECEDING_ROWS_FRAME)
    return (
        spans.groupBy("listener_id", *alias_columns(slot=rule.slot("first_at")))
        .agg(*alias_columns(**_SPAN_EXTENT, **measures))
        .selectExpr("*", f"max(last_at) {preceding_window} AS previous_at")
    )


def session_slots(
    spans: DataFrame, rule: SessionRule = DEFAULT_RULE, **measures: str
) -> DataFrame:
    """Return :func:`occupied_slots` with a ``session_id``, numbered from 1 per listener."""
    start_count_expr = f"count_if({rule.starts_session('previous_at', 'first_at')})"
    return occupied_slots(spans, rule, **measures).selectExpr(
        "*",
        f"{start_count_expr} {over(['listener_id'], 'slot', CUMULATIVE_FRAME)} AS session_id",
    )


def assign_session_ids(plays: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return timestamped plays with ``prev_played_at``, ``is_new_session`` and ``session_id``.

    Scans ``plays`` twice.
    """
    slots = session_slots(to_point_spans(plays), rule).selectExpr(
        *SLOT_KEY, "previous_at", "session_id"
    )
    plays_with_slot = filter_timed_plays(plays).selectExpr(
        "*", f"{rule.slot('played_at')} AS slot"
    )
    prev_time_expr = (
        f"coalesce(lag(played_at) {over(SLOT_KEY, PLAY_ORDER)}, previous_at)"
    )
    return (
        plays_with_slot.join(slots, list(SLOT_KEY))
        .selectExpr("*", f"{prev_time_expr} AS prev_played_at")
        .selectExpr(
            *plays.columns,
            "prev_played_at",
            *alias_exprs(
                is_new_session=f"int({rule.starts_session('prev_played_at', 'played_at')})"
            ),
            "session_id",
        )
    )


def transitions(
    plays: DataFrame,
    columns: Sequence[str],
    rule: SessionRule = DEFAULT_RULE,
    slots_per_bucket: int = 4,
) -> DataFrame:
    """Return plays that continue a session, with ``previous_<column>`` from the preceding play.

    The window is partitioned by short time buckets. Plays within the inactivity gap of a bucket's end
    are replicated into the next bucket, so one pass and one shuffle find every consecutive pair.
    """
    if slots_per_bucket < 1:
        raise ValueError("a bucket must hold at least one slot")
    bucket_minutes = rule.gap_minutes * slots_per_bucket
    first_bucket = time_bucket("played_at", bucket_minutes)
    last_bucket = f"floor(({time_bucket('played_at', 1)} + {rule.gap_minutes}) / {bucket_minutes})"
    window = over(["bucket", "listener_id"], PLAY_ORDER)
    lag_exprs = {
        f"previous_{name}": f"lag({name}) {window}" for name in ("played_at", *columns)
    }
    return (
        filter_timed_plays(plays)
        .selectExpr(
            "*",
            f"posexplode(sequence({first_bucket}, {last_bucket})) AS (copy, bucket)",
        )
        .selectExpr("*", *alias_exprs(**lag_exprs))
        .filter(
            f"copy = 0 AND NOT {rule.starts_session('previous_played_at', 'played_at')}"
        )
        .drop("copy", "bucket")
    )


def adjacent_value_pairs(
    plays: DataFrame, column: str, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return (``column``, ``other``) pairs in both directions for each value change in a session."""
    prev_col = f"previous_{column}"
    pairs_expr = (
        f"stack(2, {column}, {prev_col}, {prev_col}, {column}) AS ({column}, other)"
    )
    changes = transitions(plays, [column], rule).filter(f"{column} != {prev_col}")
    return changes.selectExpr("listener_id", pairs_expr)


def play_totals(plays: DataFrame, **extra_exprs: str) -> DataFrame:
    """Convert each timestamped, enriched play to a span with time bounds and totals."""
    total_exprs = alias_exprs(
        lowest_hour=extract_hour("played_at"), **PLAY_TOTALS, **extra_exprs
    )
    return to_point_spans(plays).selectExpr(
        "listener_id", "first_at", "last_at", *total_exprs
    )


def play_spans(plays: DataFrame) -> DataFrame:
    """Return :func:`play_totals` with ``debuts``, an array of the first play per artist name."""
    return play_totals(plays, debuts=f"array(struct({PLAY_ORDER}, artist_name))")


def session_totals(spans: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Aggregate ``spans`` into per-session time bounds and totals in a single pass."""
    slots = session_slots(spans, rule, **_SPAN_MEASURES)
    return slots.groupBy(*SESSION_KEY).agg(
        *alias_columns(**_SPAN_EXTENT, **_SPAN_MEASURES)
    )


def session_artists(spans: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return ``debuts`` in play order for each session with a non-null artist name.

    Names are deduplicated before ``collect_list``, so no intermediate array exceeds the final size.
    """
    slots = session_slots(spans, rule).selectExpr(*SLOT_KEY, "session_id")
    artist_plays = spans.selectExpr(
        "listener_id", *alias_exprs(slot=rule.slot("first_at"), debut="explode(debuts)")
    ).filter("debut.artist_name IS NOT NULL")
    return (
        lookup_join(artist_plays, slots, SLOT_KEY)
        .groupBy(*SESSION_KEY, "debut.artist_name")
        .agg(*alias_columns(debut="min(debut)"))
        .groupBy(*SESSION_KEY)
        .agg(*alias_columns(debuts="sort_array(collect_list(debut))"))
    )


def merge_spans(spans: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Merge spans into one span per session, with its ``session_id``. Scans ``spans`` three times."""
    return session_totals(spans, rule).join(
        session_artists(spans, rule), list(SESSION_KEY), "left"
    )


def daily_spans(plays: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return one span per session and day, with its distinct artist ``names`` in play order."""
    day_key = ["listener_id", "day"]
    start_count_expr = f"count_if({rule.starts_session('previous_at', 'played_at')})"
    window = over(day_key, PLAY_ORDER)
    return (
        filter_timed_plays(plays)
        .selectExpr("*", f"{time_bucket('played_at', 24 * 60)} AS day")
        .selectExpr("*", f"lag(played_at) {window} AS previous_at")
        .selectExpr(
            *day_key,
            "artist_name",
            *alias_exprs(
                part=f"{start_count_expr} {over(day_key, PLAY_ORDER, CUMULATIVE_FRAME)}",
                place=f"row_number() {window}",
                first_at="played_at",
                last_at="played_at",
                lowest_hour=extract_hour("played_at"),
                **PLAY_TOTALS,
            ),
        )
        .transform(_aggregate_spans, [*day_key, "part"])
        .selectExpr(
            "listener_id", *_SPAN_EXTENT, *_SPAN_MEASURES, "debuts.artist_name AS names"
        )
    )


def join_daily_spans(spans: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Assign session IDs to :func:`daily_spans`, merging spans that continue past midnight."""
    window = over(["listener_id"], "first_at")
    running_window = over(["listener_id"], "first_at", CUMULATIVE_FRAME)
    # Exploding yields a row per name. Keep totals only on a span's first row to avoid double counting.
    measure_exprs = {name: f"if(position > 0, NULL, {name})" for name in _SPAN_MEASURES}
    return (
        spans.selectExpr("*", f"lag(last_at) {window} AS previous_at")
        .selectExpr(
            "*",
            f"count_if({rule.starts_session('previous_at', 'first_at')}) {running_window} AS session_id",
            f"sum(size(names)) {running_window} - size(names) AS names_before",
        )
        .selectExpr("*", "posexplode_outer(names) AS (position, artist_name)")
        .selectExpr("*", "names_before + position AS place")
        .selectExpr(
            *SESSION_KEY,
            *_SPAN_EXTENT,
            "artist_name",
            "place",
            *alias_exprs(**measure_exprs),
        )
        .transform(_aggregate_spans, SESSION_KEY)
    )


def _aggregate_spans(spans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate to one span per key, deduplicating artists before collecting ``debuts`` by ``place``."""
    agg_cols = alias_columns(**_SPAN_EXTENT, **_SPAN_MEASURES)
    first_play_expr = "if(artist_name IS NOT NULL, struct(place, artist_name), NULL)"
    return (
        spans.groupBy(*key, "artist_name")
        .agg(*agg_cols, *alias_columns(place="min(place)"))
        .groupBy(*key)
        .agg(
            *agg_cols,
            *alias_columns(debuts=f"sort_array(collect_list({first_play_expr}))"),
        )
    )


def summarize_sessions(spans: DataFrame, key: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Select the session mart columns. Expects one span per session."""
    return spans.selectExpr(
        *key,
        *alias_exprs(
            session_start="first_at",
            session_end="last_at",
            tracks_played="plays",
            total_minutes=TOTAL_MINUTES,
            **AUDIO_MEASURES,
            artists="concat_ws(', ', debuts.artist_name)",
            session_date=extract_date("first_at"),
            session_start_hour="lowest_hour",
            first_play_hour=extract_hour("first_at"),
        ),
    )


def listening_sessions(plays: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Build the session mart. Plays are shuffled once by listener and day; after that, only spans are.

    ``session_start_hour`` is the minimum hour of any play, so 0 for a session that crosses midnight;
    ``first_play_hour`` is the hour at which the session began.
    """
    return summarize_sessions(join_daily_spans(daily_spans(plays, rule), rule))


def compare_rules(plays: DataFrame, rules: Sequence[SessionRule]) -> DataFrame:
    """Compute session counts and sizes per listener for each rule in a single pass."""
    min_gap_rule = min(rules, key=lambda rule: rule.gap_minutes)
    rule_structs = ", ".join(
        f"""struct('{rule.mode}' AS gap_mode, {rule.gap_minutes} AS gap_minutes,
            {rule.starts_session("previous_at", "first_at")} AS starts)"""
        for rule in rules
    )
    group_cols = ["listener_id", "gap_mode", "gap_minutes"]
    return (
        occupied_slots(to_point_spans(plays), min_gap_rule, plays="count(*)")
        .selectExpr(*SLOT_KEY, "plays", f"inline(array({rule_structs}))")
        .selectExpr(
            "*",
            f"count_if(starts) {over(group_cols, 'slot', CUMULATIVE_FRAME)} AS session_id",
        )
        .groupBy(*group_cols, "session_id")
        .agg(*alias_columns(plays="sum(plays)"))
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                sessions="count(*)",
                single_play_sessions="count_if(plays = 1)",
                largest_session_plays="max(plays)",
            )
        )
    )
