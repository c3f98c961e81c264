"""Enrich plays with audio features, mood and calendar fields. All functions support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.audio import classify_mood
from earshot.functions.dates import extract_date, extract_hour
from earshot.operators.joins import lookup_join

AUDIO_COLUMNS = (
    "danceability",
    "energy",
    "valence",
    "tempo",
    "acousticness",
    "instrumentalness",
    "speechiness",
    "liveness",
    "loudness",
)


def add_audio(
    df: DataFrame, features: DataFrame, on: Sequence[str] = ("track_id",)
) -> DataFrame:
    """Left join the audio columns in ``features`` and add mood; unmatched tracks are neutral."""
    audio_columns = [column for column in AUDIO_COLUMNS if column in features.columns]
    joined = lookup_join(df, features.selectExpr(*on, *audio_columns), on, "left")
    return joined.selectExpr("*", f"{classify_mood()} AS mood")


def add_calendar_parts(plays: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Set the date, hour and day of the week (Sunday is 0) of each play in ``time_zone``."""
    date_expr = extract_date("played_at", time_zone)
    calendar_exprs = {
        "play_date": date_expr,
        "play_hour": extract_hour("played_at", time_zone),
        "play_day_of_week": f"dayofweek({date_expr}) - 1",
    }
    return plays.withColumns(
        {name: F.expr(expr) for name, expr in calendar_exprs.items()}
    )


def enrich_plays(
    plays: DataFrame, features: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Return one row per play, with its track's staged features, mood and calendar fields."""
    return add_calendar_parts(add_audio(plays, features), time_zone)
