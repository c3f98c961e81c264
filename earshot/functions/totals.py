"""Additive listening measures.

Means are stored as a sum and a count, and the dominant mood as one counter per mood. Any group
then reduces to a few partial aggregates that can be merged map-side, across stages and across runs.
"""

from __future__ import annotations

from earshot.functions.audio import MOODS

MS_PER_MINUTE = 60_000

AVERAGED_FEATURES = ("energy", "valence", "danceability", "tempo")

# Enriched play columns required to compute the totals.
TOTALS_INPUT_COLUMNS = ("duration_ms", *AVERAGED_FEATURES, "mood")

# The totals of a single enriched play.
PLAY_TOTALS = {
    "plays": "1L",
    "duration_sum": "double(duration_ms)",
    **{f"{feature}_sum": feature for feature in AVERAGED_FEATURES},
    **{
        f"{feature}_count": f"bigint({feature} IS NOT NULL)"
        for feature in AVERAGED_FEATURES
    },
    **{f"{mood}_plays": f"bigint(mood = '{mood}')" for mood in MOODS},
}

# Aggregate expressions for computing totals from plays and for merging partial totals.
SUM_PLAYS = {name: f"sum({value})" for name, value in PLAY_TOTALS.items()}
SUM_TOTALS = {name: f"sum({name})" for name in PLAY_TOTALS}


def dominant_mood() -> str:
    """Return the mood with the highest play count, breaking ties alphabetically."""
    counters = ", ".join(f"{mood}_plays" for mood in MOODS)
    branches = " ".join(f"WHEN {mood}_plays THEN '{mood}'" for mood in MOODS)
    return f"CASE greatest({counters}) {branches} END"


# Published measures derived from the totals.
AUDIO_MEASURES = {
    **{
        f"avg_{feature}": f"try_divide({feature}_sum, {feature}_count)"
        for feature in AVERAGED_FEATURES
    },
    "dominant_mood": dominant_mood(),
}
TOTAL_MINUTES = f"duration_sum / {MS_PER_MINUTE}"


def sum_minutes(milliseconds: str = "duration_ms") -> str:
    """Sum milliseconds and convert to minutes. Doubles keep integer sums exact without overflow."""
    return f"sum(double({milliseconds})) / {MS_PER_MINUTE}"
