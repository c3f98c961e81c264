"""Change detection for incremental loads, so that only the affected mart rows are recomputed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.dates import time_bucket
from earshot.functions.sql import alias_exprs, alias_columns, over
from earshot.operators.enrich import AUDIO_COLUMNS
from earshot.operators.history import ARTIST_SNAPSHOT
from earshot.operators.joins import lookup_join, apply_bloom_filter, union_by_name
from earshot.operators.marts import LISTENER_DAY_KEY, LISTENER_KEY
from earshot.operators.sessions import (
    DEFAULT_RULE,
    SESSION_KEY,
    SessionRule,
    to_point_spans,
    session_slots,
)
from earshot.operators.staging import LOAD_ORDER, PLAY_PAYLOAD

_LISTENER_DAY_KEY = (*LISTENER_KEY, "day")


def semi_join_filter(
    columns: Sequence[str], lookup: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that applies a null-safe semi join against ``lookup`` on ``columns``."""
    lookup_keys = lookup.select(*columns).distinct()

    def apply_filter(df: DataFrame) -> DataFrame:
        return lookup_join(
            apply_bloom_filter(df, lookup, columns),
            lookup_keys,
            columns,
            "semi",
            null_safe=True,
        )

    return apply_filter


def get_upsert_candidates(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows (``new``) loaded no earlier than their ``stored`` match (``old``), if any.

    Pairs from the same batch are flagged as ``tied``. Stored payloads, which make up most of the
    data, are not read.
    """
    new, old = (
        df.selectExpr(*key, f"struct(*) AS {name}")
        for name, df in {"new": incoming, "old": stored.drop("raw_data")}.items()
    )
    new_version, old_version = (
        f"struct({side}.loaded_at, {side}.batch_id)" for side in ("new", "old")
    )
    return (
        lookup_join(new, old, key, "left", null_safe=True)
        .filter(f"old IS NULL OR {new_version} >= {old_version}")
        .selectExpr("*", f"old IS NOT NULL AND {new_version} = {old_version} AS tied")
    )


def resolve_ties(tied: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep ``tied`` :func:`get_upsert_candidates` rows whose payload sorts after the stored one."""
    tiebreaker = "struct(new.raw_data) > struct(raw_data)"
    stored_payloads = stored.select(*key, "raw_data")
    return lookup_join(
        tied, stored_payloads, key, "semi", null_safe=True, condition=tiebreaker
    )


def find_affected_plays(
    play_changes: DataFrame, feature_changes: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return the mart keys of changed plays and of ``plays`` whose audio features changed.

    Each change has a ``sign``: 1 for an inserted row and -1 for a deleted one. Most incoming rows
    duplicate existing data, in which case the two cancel out.
    """

    def compute_net_changes(changes: DataFrame, *columns: str) -> DataFrame:
        return (
            changes.groupBy(*columns)
            .agg(*alias_columns(sign="sum(sign)"))
            .filter("sign != 0")
        )

    keys = [*LISTENER_DAY_KEY, "played_at", "track_id", "artist_id"]
    changed_plays = compute_net_changes(
        play_changes, *LISTENER_DAY_KEY, "played_at_text", *PLAY_PAYLOAD.columns
    )
    changed_tracks = compute_net_changes(
        feature_changes, "track_id", *AUDIO_COLUMNS
    ).select("track_id")
    return changed_plays.select(keys).union(
        lookup_join(plays, changed_tracks, ["track_id"], "semi").select(keys)
    )


def with_first_run(
    days: DataFrame, stored: DataFrame | None, run_number: int
) -> DataFrame:
    """Add ``first_run`` from the ``stored`` row for the same day, defaulting to ``run_number``."""
    return _with_run_number(days, stored, run_number, "first_run", LISTENER_DAY_KEY)


def with_changed_run(
    artists: DataFrame, stored: DataFrame | None, run_number: int
) -> DataFrame:
    """Add ``changed_run``: the ``stored`` value if the totals are unchanged, else ``run_number``."""
    join_key = [*ARTIST_SNAPSHOT.key, "artist_name", *ARTIST_SNAPSHOT.tracked]
    return _with_run_number(artists, stored, run_number, "changed_run", join_key)


def _with_run_number(
    df: DataFrame,
    stored: DataFrame | None,
    run_number: int,
    column: str,
    join_key: Sequence[str],
) -> DataFrame:
    if stored is None:
        return df.withColumn(column, F.lit(run_number))
    joined = lookup_join(
        df, stored.selectExpr(*join_key, column), join_key, "left", null_safe=True
    )
    return joined.fillna({column: run_number})


def find_changed_sessions(
    stored: DataFrame, affected_plays: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the id and time span of each session that differs from the ``stored`` one with that id.

    Plays are never deleted, so sessions can be derived from the stored spans and the timestamps of
    ``affected_plays`` alone. A session is flagged as ``touched`` if it contains an affected play;
    otherwise it is only renumbered. ``last_id`` and ``last_stored_id`` are the listener's new and
    previous session counts.

    Sessions that closed before a listener's first affected play are unchanged. They are collapsed
    into one row before sorting, and later ids are offset by the ``skipped`` count.
    """
    point_spans = to_point_spans(affected_plays).select(
        *LISTENER_KEY, "first_at", "last_at"
    )
    earliest_changes = point_spans.groupBy(*LISTENER_KEY).agg(
        *alias_columns(touched_at="min(first_at)")
    )
    closed_before_change = rule.starts_session("session_end", "touched_at")
    stored_spans = (
        lookup_join(stored, earliest_changes, LISTENER_KEY)
        .groupBy(
            *LISTENER_KEY,
            *alias_columns(part=f"if({closed_before_change}, 0, session_id)"),
        )
        .agg(
            *alias_columns(
                first_at="min(session_start)",
                last_at="max(session_end)",
                stored_id="max(session_id)",
                skipped="count(*) - 1",
            )
        )
    )
    agg_exprs = {"stored_id": "max(stored_id)", "skipped": "nvl(sum(skipped), 0)"}
    return (
        session_slots(
            union_by_name([stored_spans, point_spans]),
            rule,
            **agg_exprs,
            touched="any(stored_id IS NULL)",
        )
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                session_start="min(first_at)",
                session_end="max(last_at)",
                touched="any(touched)",
                **agg_exprs,
            )
        )
        .withColumn(
            "session_id", F.expr(f"session_id + sum(skipped) {over(LISTENER_KEY)}")
        )
        .selectExpr(
            "*",
            *alias_exprs(
                last_id=f"max(session_id) {over(LISTENER_KEY)}",
                last_stored_id=f"max(stored_id) {over(LISTENER_KEY)}",
                first_day=_day_bucket_expr("session_start"),
                last_day=_day_bucket_expr("session_end"),
            ),
        )
        .filter("touched OR session_id != stored_id")
    )


def filter_plays_in_changed_sessions(plays: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep plays in the ``touched`` sessions from :func:`find_changed_sessions`, joining by day."""
    day_expr = "explode(sequence(first_day, last_day)) AS day"
    spans = changes.filter("touched").selectExpr(
        *LISTENER_KEY, "session_start", "session_end", day_expr
    )
    in_session = "session_start <= played_at AND played_at <= session_end"
    candidates = apply_bloom_filter(_with_day(plays), spans, _LISTENER_DAY_KEY)
    return lookup_join(
        candidates, spans, _LISTENER_DAY_KEY, "semi", condition=in_session
    ).drop("day")


def apply_session_changes(
    recomputed: DataFrame, stored: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return full rows, with updated ids, for the sessions from :func:`find_changed_sessions`.

    Sessions flagged as ``touched`` come from ``recomputed``; the rest come from ``stored``.
    """
    join_key = [*LISTENER_KEY, "session_start"]

    def reassign_ids(sessions: DataFrame, condition: str) -> DataFrame:
        new_ids = changes.filter(condition).select(*join_key, "session_id")
        return (
            sessions.drop("session_id")
            .join(new_ids, join_key)
            .selectExpr(*sessions.columns)
        )

    return reassign_ids(recomputed, "touched").unionByName(
        reassign_ids(stored, "NOT touched")
    )


def find_obsolete_session_ids(changes: DataFrame) -> DataFrame:
    """Return the stored ids above each listener's new maximum, left over when sessions merge."""
    last_sessions = changes.filter("last_stored_id > last_id AND session_id = last_id")
    return last_sessions.selectExpr(
        *LISTENER_KEY, "explode(sequence(last_id + 1, last_stored_id)) AS session_id"
    )


def _day_bucket_expr(timestamp_column: str) -> str:
    return time_bucket(timestamp_column, 24 * 60)


def _with_day(plays: DataFrame) -> DataFrame:
    return plays.selectExpr("*", f"{_day_bucket_expr('played_at')} AS day")
