"""Parse and deduplicate raw JSON deliveries into typed rows, one per play and one per track."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from earshot.functions.casts import cast_string, to_instant
from earshot.functions.dates import extract_date, instant, truncate_to_period
from earshot.functions.payloads import is_json_object, parse_json_fields
from earshot.functions.sql import alias_exprs, alias_columns, over
from earshot.operators.ranking import first_per_key

# Payload fields parsed during staging, with their SQL types.
PLAY_FIELDS = {
    "played_at": "timestamp",
    "track_id": "string",
    "track_name": "string",
    "duration_ms": "bigint",
    "explicit": "boolean",
    "popularity": "bigint",
    "album_id": "string",
    "album_name": "string",
    "artist_id": "string",
    "artist_name": "string",
}
FEATURE_FIELDS = {
    "track_id": "string",
    "danceability": "double",
    "energy": "double",
    "key": "bigint",
    "loudness": "double",
    "mode": "bigint",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "time_signature": "bigint",
}
_COLUMN_RENAMES = {"explicit": "is_explicit", "key": "musical_key"}

# A play is identified by its listener, raw timestamp string and track. The parsed timestamp is
# redundant, but it lets time filters be pushed down below the deduplication and is cheap to sort.
PLAY_KEY = ("played_at", "listener_id", "played_at_text", "track_id")
FEATURE_KEY = ("track_id",)
_KEY_FIELDS = ("played_at", "track_id")

# Among deliveries with the same key, the one that sorts highest on these columns is current.
LOAD_ORDER = ("loaded_at", "batch_id", "raw_data")
_LATEST_FIRST = ", ".join(f"{column} DESC" for column in LOAD_ORDER)


@dataclass(frozen=True)
class PayloadSchema:
    """Field names and SQL types for one type of raw record."""

    fields: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        return [_COLUMN_RENAMES.get(key, key) for key in self.fields]

    def only(self, *keys: str) -> PayloadSchema:
        """Return a schema pruned to ``keys``, which is cheaper to parse."""
        return PayloadSchema({key: self.fields[key] for key in keys})

    def typed(self, raw_df: DataFrame, strict: bool = False) -> DataFrame:
        """Add a typed column and a ``<key>_text`` column to ``raw_df`` for each field.

        A value that cannot be cast becomes null, or fails the job if ``strict`` is set.
        """
        text_df = extract_payload_text(raw_df, list(self.fields))
        if strict:
            errors_expr = self._reasons()
            message = f"'bad raw value: ' || to_json({errors_expr})"
            text_df = text_df.filter(
                f"assert_true(size({errors_expr}) = 0, {message}) IS NULL"
            )
        casts = [
            cast_string(f"{key}_text", sql_type)
            for key, sql_type in self.fields.items()
        ]
        return text_df.selectExpr(
            "*", *(f"{expr} AS {name}" for expr, name in zip(casts, self.columns))
        )

    def bad_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that fail strict validation, unchanged, with a ``reasons`` array."""
        # A filter on a plain alias would be pushed down and evaluate every cast twice.
        validated = extract_payload_text(raw_df, list(self.fields)).selectExpr(
            *raw_df.columns, f"explode(array({self._reasons()})) AS reasons"
        )
        return validated.filter("size(reasons) > 0")

    def _reasons(self) -> str:
        """Build a SQL array of (field, bad_value) for failed casts and non-object payloads."""
        cast_checks = [
            f"""CASE WHEN {key}_text IS NOT NULL AND {cast_string(f"{key}_text", sql_type)} IS NULL
                THEN struct('{key}' AS field, {key}_text AS bad_value) END"""
            for key, sql_type in self.fields.items()
            if sql_type != "string"
        ]
        all_fields_null = (
            f"coalesce({', '.join(f'{key}_text' for key in self.fields)}) IS NULL"
        )
        object_check = f"""CASE WHEN {all_fields_null} AND NOT {is_json_object("raw_data")}
            THEN struct('raw_data' AS field, string(NULL) AS bad_value) END"""
        return f"array_compact(array({', '.join([object_check, *cast_checks])}))"


PLAY_PAYLOAD = PayloadSchema(PLAY_FIELDS)
FEATURE_PAYLOAD = PayloadSchema(FEATURE_FIELDS)

STAGED_PLAY_COLUMNS = (
    "listener_id",
    "played_at_text",
    *PLAY_PAYLOAD.columns,
    "loaded_at",
)
STAGED_FEATURE_COLUMNS = (*FEATURE_PAYLOAD.columns, "loaded_at")


def extract_payload_text(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``<key>_text`` for each top-level key; all are null if the payload is not an object."""
    schema = ", ".join(f"{key} string" for key in keys)
    aliases = ", ".join(f"{key}_text" for key in keys)
    return raw_df.selectExpr(
        "*", f"{parse_json_fields('raw_data', schema)} AS ({aliases})"
    )


def type_plays(raw_plays: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw plays into typed columns without deduplicating. Supports streaming input."""
    return PLAY_PAYLOAD.typed(raw_plays, strict).selectExpr(
        *STAGED_PLAY_COLUMNS, *LOAD_ORDER[1:]
    )


def parse_features(raw_features: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw audio features into typed columns without deduplicating. Supports streaming input."""
    parsed = FEATURE_PAYLOAD.typed(raw_features, strict)
    return parsed.selectExpr(*STAGED_FEATURE_COLUMNS, *LOAD_ORDER[1:])


def dedup_plays(deliveries: DataFrame) -> DataFrame:
    """Keep the latest delivery per play. Equal timestamps in different formats are distinct plays."""
    return first_per_key(deliveries, PLAY_KEY, _LATEST_FIRST)


def dedup_features(deliveries: DataFrame) -> DataFrame:
    """Keep the latest delivery per track. Rows with a null track ID collapse into one."""
    return first_per_key(deliveries, FEATURE_KEY, _LATEST_FIRST)


def deduplicate_by_latest_load(deliveries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one delivery from each key's latest load, without sorting or shuffling raw payloads.

    A row is flagged ``disputed`` if that load has conflicting values for the key. Only those rows
    need the raw payload as a tiebreaker.
    """
    parsed = deliveries.drop("raw_data")
    value_struct = f"struct({', '.join(c for c in parsed.columns if c not in (*key, *LOAD_ORDER))})"
    repartitioned, partition_cols = _repartition_by_track(parsed, key)
    window = over(partition_cols, "loaded_at DESC, batch_id DESC")
    return (
        repartitioned.selectExpr(
            *parsed.columns,
            f"row_number() {window} AS rank",
            f"min({value_struct}) {window} != max({value_struct}) {window} AS disputed",
        )
        .filter("rank = 1")
        .drop("rank")
    )


def _repartition_by_track(
    deliveries: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``deliveries`` repartitioned for windows over ``key``, and the window partition columns.

    Rows for the same track share most of their text, so colocating them improves shuffle compression.
    To limit skew, a track's plays are salted by month, and plays without a track by their full key.
    """
    month_expr = (
        truncate_to_period("played_at", "month") if "played_at" in key else "NULL"
    )
    salt_expr = (
        f"if(track_id != '', hash({month_expr}), hash({', '.join(key)})) AS spread"
    )
    partition_cols = [
        "track_id",
        "spread",
        *(column for column in key if column != "track_id"),
    ]
    sorted_df = deliveries.selectExpr("*", salt_expr).sortWithinPartitions(
        *partition_cols
    )
    return sorted_df.repartition("track_id", "spread"), partition_cols


def stage_plays(raw_plays: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed row per play, with all values taken from its latest delivery."""
    return dedup_plays(type_plays(raw_plays, strict)).drop(*LOAD_ORDER[1:])


def stage_features(raw_features: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed row per track, with all values taken from its latest delivery."""
    return dedup_features(parse_features(raw_features, strict)).drop(*LOAD_ORDER[1:])


def stage_play_fields(raw_plays: DataFrame, *fields: str) -> DataFrame:
    """Stage plays with only the key columns and the given payload ``fields``.

    All deliveries of a play share its key, so without ``fields`` a ``distinct`` on the key is enough.
    This avoids sorting and shuffling full payloads to find the latest delivery.
    """
    deliveries = with_play_key(raw_plays, *fields)
    if not fields:
        return deliveries.selectExpr(*PLAY_KEY).distinct()
    return dedup_plays(deliveries).drop(*LOAD_ORDER)


def stage_feature_fields(raw_features: DataFrame, *fields: str) -> DataFrame:
    """Stage features, parsing only the track ID and the given payload ``fields``."""
    return dedup_features(with_feature_key(raw_features, *fields)).drop(*LOAD_ORDER[1:])


def with_feature_key(raw_features: DataFrame, *fields: str) -> DataFrame:
    """Parse the track ID and the given ``fields`` from each raw row."""
    payload_schema = FEATURE_PAYLOAD.only(*FEATURE_KEY, *fields)
    return payload_schema.typed(raw_features).selectExpr(
        *payload_schema.columns, *LOAD_ORDER
    )


def with_play_key(raw_plays: DataFrame, *fields: str) -> DataFrame:
    """Parse the play key and the given ``fields`` from each raw row."""
    parsed = PLAY_PAYLOAD.only(*_KEY_FIELDS, *fields).typed(raw_plays)
    return parsed.selectExpr(
        *PLAY_KEY, *PLAY_PAYLOAD.only(*fields).columns, *LOAD_ORDER
    )


def deduplicate_raw_plays(raw_plays: DataFrame) -> DataFrame:
    """Return the latest raw row per play, with its ``play_date`` and a ``deliveries`` count."""
    return (
        with_play_key(raw_plays)
        .groupBy(*PLAY_KEY)
        .agg(
            *alias_columns(
                kept=f"max(struct({', '.join(LOAD_ORDER)}))", deliveries="count(*)"
            )
        )
        .selectExpr(
            "listener_id",
            "kept.raw_data",
            "kept.loaded_at",
            "kept.batch_id",
            "deliveries",
            f"{extract_date('played_at')} AS play_date",
        )
    )


def delivery_versions(
    deliveries: DataFrame, key: Sequence[str], cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return deliveries that were the latest loaded strictly before any of the sorted ``cutoffs``.

    Each version is valid from the zero-based cutoff index ``first`` (inclusive) to ``after`` (exclusive).
    After a single shuffle, deliveries are deduplicated per key and interval between cutoffs.
    """
    first_index = f"size(filter(array({', '.join(map(instant, cutoffs))}), stamp -> stamp <= loaded_at))"
    before_last_cutoff = deliveries.filter(f"loaded_at < {instant(cutoffs[-1])}")
    repartitioned, partition_cols = _repartition_by_track(before_last_cutoff, key)
    return (
        repartitioned.selectExpr("*", f"{first_index} AS first")
        .transform(first_per_key, [*partition_cols, "first"], _LATEST_FIRST)
        .selectExpr(
            "*",
            f"lead(first, 1, {len(cutoffs)}) {over(partition_cols, 'first')} AS after",
        )
        .drop(*LOAD_ORDER, "spread")
    )


def extract_credit_lists(raw_plays: DataFrame) -> DataFrame:
    """Extract ``artist_ids`` from each delivery, or null if the payload has no such array."""
    return raw_plays.selectExpr(
        parse_json_fields("raw_data", "artist_ids array<string>")
    )


def stage_credits(raw_plays: DataFrame) -> DataFrame:
    """Return each play's key with the ``artist_ids`` array from its latest delivery."""
    parse_expr = parse_json_fields(
        "raw_data", "played_at string, track_id string, artist_ids array<string>"
    )
    deliveries = raw_plays.selectExpr(
        "*", f"{parse_expr} AS (played_at_text, track_id, artist_ids)"
    )
    deliveries = deliveries.selectExpr(
        "*", f"{to_instant('played_at_text')} AS played_at"
    )
    return dedup_plays(deliveries).selectExpr(*PLAY_KEY, "artist_ids")


def artist_credits(raw_plays: DataFrame) -> DataFrame:
    """Return each track's credited artists and their positions, from its latest delivery."""
    schema = "track_id string, artist_ids array<string>, artist_names array<string>"
    deliveries = raw_plays.selectExpr(
        "*", parse_json_fields("raw_data", schema)
    ).filter("track_id != ''")
    return (
        first_per_key(deliveries, ["track_id"], _LATEST_FIRST)
        .selectExpr("*", "posexplode(artist_ids) AS (position, artist_id)")
        .selectExpr(
            "track_id",
            "position",
            "artist_id",
            *alias_exprs(
                artist_name="get(artist_names, position)", is_primary="position = 0"
            ),
        )
    )
