"""Build the current record for each track and artist from all of their observations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns
from earshot.operators.staging import PayloadSchema

TRACK_PAYLOAD = PayloadSchema(
    {
        "id": "string",
        "name": "string",
        "album_name": "string",
        "duration_ms": "bigint",
        "artist_id": "string",
    }
)
ARTIST_PAYLOAD = TRACK_PAYLOAD.only("id", "name")


def track_sightings(tracks: DataFrame) -> DataFrame:
    """Return a flat record for each track object that has an id."""
    records = tracks.selectExpr("*", "get(artists, 0).id AS artist_id").drop("artists")
    return records.filter("id != ''")


def artist_sightings(tracks: DataFrame) -> DataFrame:
    """Return a flat record for each artist credit that has an id, even if its track has none."""
    return tracks.selectExpr("inline(artists)", "extracted_at").filter("id != ''")


def get_latest_attributes(raw: DataFrame, payload: PayloadSchema) -> DataFrame:
    """Return each id's latest non-null field values, distinct name count and first/last seen times.

    Ties on ``loaded_at`` go to the smallest value.
    """
    latest_exprs = {
        field: f"""min_by({field}, struct(-unix_micros(loaded_at), {field}))
            FILTER (WHERE {field} IS NOT NULL)"""
        for field in payload.columns
        if field != "id"
    }
    seen_at_exprs = {
        "first_seen_at": "min(loaded_at)",
        "last_seen_at": "max(loaded_at)",
    }
    return (
        payload.typed(raw)
        .filter("id != ''")
        .groupBy("id")
        .agg(
            *alias_columns(
                **latest_exprs, known_names="count(DISTINCT name)", **seen_at_exprs
            )
        )
    )
