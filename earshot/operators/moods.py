"""Per-listener mood and audio feature metrics, computed over all enriched plays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns, over
from earshot.operators.marts import LISTENER_KEY
from earshot.operators.sessions import (
    DEFAULT_RULE,
    SessionRule,
    filter_timed_plays,
    transitions,
)

PROFILE_FEATURES = (
    "energy",
    "danceability",
    "valence",
    "acousticness",
    "speechiness",
    "instrumentalness",
)


def mood_share(plays: DataFrame) -> DataFrame:
    """Compute each mood's percentage of a listener's plays."""
    return (
        plays.groupBy(*LISTENER_KEY, "mood")
        .agg(*alias_columns(plays="count(*)"))
        .selectExpr(
            "*", f"100 * plays / sum(plays) {over(LISTENER_KEY)} AS play_percent"
        )
    )


def mood_by_time(plays: DataFrame) -> DataFrame:
    """Compute play count and mean energy and valence per listener, day of week, hour and mood."""
    return (
        filter_timed_plays(plays)
        .groupBy(*LISTENER_KEY, "play_day_of_week", "play_hour", "mood")
        .agg(
            *alias_columns(
                plays="count(*)", avg_energy="avg(energy)", avg_valence="avg(valence)"
            )
        )
    )


def mood_heatmap(plays: DataFrame, bins: int = 10) -> DataFrame:
    """Bin each listener's plays by energy and valence; a value of exactly 1 falls in the last bin."""
    bin_exprs = {
        f"{axis}_bin": f"int(least(floor({axis} * {bins}), {bins - 1}))"
        for axis in ("energy", "valence")
    }
    return (
        plays.filter("energy BETWEEN 0 AND 1 AND valence BETWEEN 0 AND 1")
        .groupBy(*LISTENER_KEY, *alias_columns(**bin_exprs))
        .agg(*alias_columns(plays="count(*)", tracks="count(DISTINCT track_id)"))
        .selectExpr("*", f"plays / sum(plays) {over(LISTENER_KEY)} AS share")
    )


def overall_audio_profile(plays: DataFrame) -> DataFrame:
    """Compute each listener's play-weighted mean of six audio features."""
    means = {f"avg_{feature}": f"avg({feature})" for feature in PROFILE_FEATURES}
    return plays.groupBy(*LISTENER_KEY).agg(*alias_columns(plays="count(*)", **means))


def mood_transitions(plays: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compute each listener's mood transition counts and probabilities within sessions."""
    from_mood_window = over([*LISTENER_KEY, "from_mood"])
    return (
        transitions(plays, ["mood"], rule)
        .groupBy(
            *LISTENER_KEY, *alias_columns(from_mood="previous_mood", to_mood="mood")
        )
        .agg(*alias_columns(transitions="count(*)"))
        .selectExpr(
            "*", f"transitions / sum(transitions) {from_mood_window} AS probability"
        )
    )
