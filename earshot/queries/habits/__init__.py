"""Per-listener mood and listening habit queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import habits, moods, sessions
from earshot.queries.readers import read_enriched, read_plays
from earshot.sources.scratch import materialize


def lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's all-time plays, distinct artists, hours and sessions."""
    plays = read_plays(spark, data_dir, "artist_id", "duration_ms")
    return habits.lifetime_totals(materialize(plays.drop("played_at_text", "track_id")))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listener's streaks of consecutive listening days and the gaps between them."""
    return habits.listening_streaks(read_plays(spark, data_dir, "duration_ms"))


def listened_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual minutes listened per listener and day; the marts use full track durations."""
    return habits.listened_time(read_plays(spark, data_dir, "duration_ms"))


def artist_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned artists per listener and month."""
    return habits.artist_discovery(read_plays(spark, data_dir, "artist_id"))


def session_gap_comparison(
    spark: SparkSession, data_dir: str, gaps: Sequence[int] = (15, 30, 60)
) -> DataFrame:
    """Compare each listener's sessions across inactivity thresholds and gap measurement modes."""
    rules = [
        sessions.SessionRule(gap, mode) for gap in gaps for mode in sessions.GAP_MODES
    ]
    return sessions.compare_rules(read_plays(spark, data_dir), rules)


def mood_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mood's percentage of a listener's plays."""
    return moods.mood_share(read_enriched(spark, data_dir))


def mood_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each listener's moods by day of week and hour of day."""
    return moods.mood_by_time(read_enriched(spark, data_dir))


def mood_heatmap(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Bin all of each listener's plays by energy and valence."""
    return moods.mood_heatmap(read_enriched(spark, data_dir), bins)


def mood_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mood-to-mood transition frequencies within each listener's sessions."""
    return moods.mood_transitions(read_enriched(spark, data_dir))


def overall_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's play-weighted mean of six audio features."""
    return moods.overall_audio_profile(
        read_enriched(spark, data_dir, *moods.PROFILE_FEATURES)
    )
