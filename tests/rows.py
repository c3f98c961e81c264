"""Row builders for the input tables. All content is synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from earshot.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

UNIT_INTERVAL_FEATURES = (
    "danceability",
    "energy",
    "valence",
    "acousticness",
    "instrumentalness",
    "speechiness",
    "liveness",
)


def utc(text: str) -> datetime:
    """Parse an ISO timestamp with no offset as a naive UTC datetime, as used in query results."""
    return datetime.fromisoformat(text)


def _make_raw_row(payload: dict | str, loaded: str, batch: str | None) -> dict:
    raw_data = (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )
    return {
        "raw_data": raw_data,
        "loaded_at": utc(loaded).replace(tzinfo=UTC),
        "batch_id": batch or f"batch {loaded}",
    }


def raw_play(payload: dict | str, listener=1, loaded="2024-04-20", batch=None) -> dict:
    """Build a ``raw_plays`` row with exactly the given payload."""
    return {"listener_id": listener, **_make_raw_row(payload, loaded, batch)}


def raw_features(payload: dict | str, loaded="2024-01-01", batch=None) -> dict:
    """Build a ``raw_features`` row with exactly the given payload."""
    return _make_raw_row(payload, loaded, batch)


def play(
    at, track="t", artist="a", listener=1, loaded="2024-04-20", batch=None, **fields
) -> dict:
    """Build a three-minute play. A time-only ``at`` such as ``'10:00:00'`` is on 2024-01-01 UTC."""
    if at and at[2:3] == ":":
        at = f"2024-01-01T{at}Z"
    payload = {
        "played_at": at,
        "track_id": track,
        "artist_id": artist,
        "artist_name": artist,
    }
    return raw_play(
        {**payload, "duration_ms": 180_000, **fields}, listener, loaded, batch
    )


def sound(track, loaded="2024-01-01", batch=None, **fields) -> dict:
    """Build a track's audio features row, with mid-range values unless overridden."""
    payload = {
        "track_id": track,
        **dict.fromkeys(UNIT_INTERVAL_FEATURES, 0.5),
        "tempo": 100,
        **fields,
    }
    return raw_features(payload, loaded, batch)


def make_page(
    body, place=0, pull="p", listener=1, playlist="l", extracted="2024-04-29T07:00"
) -> dict:
    """Build a row for any page table; ``place`` is the page number or offset."""
    return {
        "listener_id": listener,
        "pull_id": pull,
        "playlist_id": playlist,
        "page_no": place,
        "page_offset": place,
        "extracted_at": utc(extracted).replace(tzinfo=UTC),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def write_table(path: Path, name: str, rows: Sequence[dict]) -> None:
    """Write ``rows`` as one Parquet file with the schema of the input table ``name``."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``output_dir``; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)
