"""Load audit reports: row counts, duplicates, late arrivals, revisions and coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earshot.functions.audio import classify_mood
from earshot.functions.casts import to_instant
from earshot.functions.dates import extract_date
from earshot.functions.sql import alias_exprs, alias_columns
from earshot.functions.totals import MS_PER_MINUTE
from earshot.operators.joins import lookup_join
from earshot.operators.ranking import first_per_key
from earshot.operators.staging import LOAD_ORDER, PLAY_KEY

LATE_AFTER_HOURS = 48


def delay_hours(loaded_at: str = "loaded_at") -> str:
    """Return SQL for the hours from a play to its load; negative if ``played_at`` is later."""
    return f"(unix_micros({loaded_at}) - unix_micros(played_at)) / 3600e6"


def load_counts(deliveries: DataFrame, raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each batch's ``raw`` rows and the keys whose latest delivery is in that batch.

    The row count needs no payload, and the key count needs only the key parsed in ``deliveries``.
    """
    batch_stats = raw.groupBy("batch_id").agg(
        *alias_columns(
            row_count="count(*)",
            first_loaded_at="min(loaded_at)",
            last_loaded_at="max(loaded_at)",
        )
    )
    current_counts = (
        first_per_key(deliveries, key, "loaded_at DESC, batch_id DESC")
        .groupBy("batch_id")
        .agg(*alias_columns(current_rows="count(*)"))
    )
    return batch_stats.join(current_counts, "batch_id", "left").selectExpr(
        "batch_id",
        "row_count",
        *alias_exprs(current_rows="coalesce(current_rows, 0)"),
        "first_loaded_at",
        "last_loaded_at",
    )


def double_counted_plays(plays: DataFrame) -> DataFrame:
    """Find staged plays that deduplication missed because their timestamp formats differ."""
    extra_ms = "sum(double(duration_ms)) - max(duration_ms)"
    return (
        plays.filter("played_at IS NOT NULL")
        .groupBy("listener_id", "played_at", "track_id")
        .agg(
            *alias_columns(
                spellings="count(*)",
                first_text="min(played_at_text)",
                last_text="max(played_at_text)",
                extra_minutes=f"({extra_ms}) / {MS_PER_MINUTE}",
            )
        )
        .filter("spellings > 1")
    )


def late_arrival_report(
    deliveries: DataFrame, late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Count new plays, duplicate deliveries and plays over ``late_after_hours`` late per load date.

    Grouping sets produce the per-play and per-date rows together, so payloads are read only once.
    """
    dated = deliveries.selectExpr("*", f"{extract_date('loaded_at')} AS delivery_date")
    partial_aggs = dated.groupingSets(
        [PLAY_KEY, ["delivery_date"]], *PLAY_KEY, "delivery_date"
    ).agg(
        *alias_columns(
            is_play="grouping(delivery_date) = 1",
            deliveries="count(*)",
            first_loaded_at="min(loaded_at)",
        )
    )
    delivery_count = "sum(if(is_play, 0, deliveries))"
    delay = delay_hours("first_loaded_at")
    return partial_aggs.groupBy(
        *alias_columns(load_date=extract_date("first_loaded_at"))
    ).agg(
        *alias_columns(
            delivered_rows=delivery_count,
            new_plays="count_if(is_play)",
            repeat_rows=f"{delivery_count} - count_if(is_play)",
            late_plays=f"count_if({delay} > {late_after_hours})",
            max_delay_hours=f"max({delay})",
        )
    )


def feature_revision_impact(deliveries: DataFrame, plays: DataFrame) -> DataFrame:
    """Find tracks whose energy or valence changed since first load and count reclassified plays."""
    load_order = f"struct({', '.join(LOAD_ORDER)})"
    first_features = "struct(energy AS first_energy, valence AS first_valence)"
    revised_tracks = (
        deliveries.filter("track_id IS NOT NULL")
        .groupBy("track_id")
        .agg(
            *alias_columns(
                first=f"min_by({first_features}, {load_order})",
                current=f"max_by(struct(energy, valence), {load_order})",
            )
        )
        .select("track_id", "first.*", "current.*")
        .filter("NOT (first_energy <=> energy AND first_valence <=> valence)")
    )
    play_counts = plays.groupBy("track_id").agg(*alias_columns(play_count="count(*)"))
    first_mood = classify_mood("first_valence", "first_energy")
    mood = classify_mood()
    return revised_tracks.join(play_counts, "track_id", "left").selectExpr(
        *revised_tracks.columns,
        *alias_exprs(
            first_mood=first_mood,
            mood=mood,
            plays="coalesce(play_count, 0)",
            reclassified_plays=f"if({first_mood} = {mood}, 0, coalesce(play_count, 0))",
        ),
    )


def pull_coverage_gaps(pulled_plays: DataFrame, stored_plays: DataFrame) -> DataFrame:
    """Measure each pull's overlap with ``stored_plays``, which is scanned twice.

    A pull that starts after the listener's latest stored play may have missed plays in between.
    """
    join_keys = ["listener_id", "played_at_text", "track_id"]
    joined = lookup_join(
        pulled_plays.selectExpr(
            "listener_id", "pull_id", "played_at AS played_at_text", "track_id"
        ),
        stored_plays.selectExpr(*join_keys, "true AS is_stored"),
        join_keys,
        "left",
        null_safe=True,
    )
    pull_stats = joined.groupBy("listener_id", "pull_id").agg(
        *alias_columns(
            pulled_plays="count(*)",
            stored_plays="count(is_stored)",
            oldest_pulled_at=f"min({to_instant('played_at_text')})",
        )
    )
    high_watermarks = stored_plays.groupBy("listener_id").agg(
        *alias_columns(newest_stored_at="max(played_at)")
    )
    return lookup_join(pull_stats, high_watermarks, ["listener_id"], "left").selectExpr(
        "*", "coalesce(oldest_pulled_at > newest_stored_at, false) AS possible_gap"
    )


def compaction_report(compacted: DataFrame) -> DataFrame:
    """Report row counts before and after log compaction for each play date."""
    return compacted.groupBy("play_date").agg(
        *alias_columns(
            rows_before="sum(deliveries)",
            rows_after="count(*)",
            listeners="count(DISTINCT listener_id)",
            oldest_loaded_at="min(loaded_at)",
        )
    )
