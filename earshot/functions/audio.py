"""Expressions derived from a track's audio features."""

from __future__ import annotations

# In alphabetical order, which is also the tie-breaking order.
MOODS = ("angry", "happy", "neutral", "peaceful", "sad")

# Energy and valence thresholds: low is below LOW, and high is at or above HIGH.
LOW, HIGH = 0.4, 0.6

# The tempo, in beats per minute, that maps to 1 on the scale of the other features.
MAX_TEMPO = 200


def classify_mood(valence: str = "valence", energy: str = "energy") -> str:
    """Classify mood by valence and energy; ``'neutral'`` if no rule matches or either is null."""
    return f"""CASE
        WHEN {valence} >= {HIGH} AND {energy} >= {HIGH} THEN 'happy'
        WHEN {valence} >= {HIGH} AND {energy} < {HIGH} THEN 'peaceful'
        WHEN {valence} < {LOW} AND {energy} >= {HIGH} THEN 'angry'
        WHEN {valence} < {LOW} AND {energy} < {LOW} THEN 'sad'
        ELSE 'neutral' END"""


def normalize_tempo(tempo: str) -> str:
    """Scale tempo to the range of the other features, capped at 1. Nulls are preserved."""
    return f"if({tempo} > {MAX_TEMPO}, 1D, {tempo} / {MAX_TEMPO})"
