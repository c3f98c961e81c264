"""Raw layer: flat records stored in full as JSON payloads, with their load metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.dates import to_local_time
from earshot.functions.payloads import parse, parse_json_fields
from earshot.functions.sql import alias_exprs, alias_columns, quoted
from earshot.operators.joins import lookup_join
from earshot.operators.pages import PLAYS, PULL_KEY
from earshot.operators.staging import extract_payload_text

# Extra columns each raw table stores alongside the payload. Catalogue tables have none.
RAW_TABLES = {
    "raw_plays": ("listener_id",),
    "raw_playlists": ("listener_id",),
    "raw_playlist_items": ("listener_id",),
    "raw_features": (),
    "raw_tracks": (),
    "raw_artists": (),
}

# By default Spark drops nulls, truncates timestamps to milliseconds and uses the session time zone.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def to_raw_rows(
    records: DataFrame, table: str, loaded_at: str = "extracted_at"
) -> DataFrame:
    """Serialize ``records`` as raw table rows, using the ``loaded_at`` expression as the load time.

    The batch id combines the table name and load time, e.g. ``RAW_PLAYS_20240131_070000``.
    """
    options = ", ".join(
        f"{quoted(key)}, {quoted(value)}" for key, value in _JSON_OPTIONS.items()
    )
    timestamp_suffix = f"translate(string({to_local_time(loaded_at)}), ' -:', '_')"
    return records.selectExpr(
        *RAW_TABLES[table],
        *alias_exprs(
            raw_data=f"to_json(struct(*), map({options}))",
            loaded_at=loaded_at,
            batch_id=f"'{table.upper()}_' || {timestamp_suffix}",
        ),
    )


def extract_lineage(landed: DataFrame) -> DataFrame:
    """Extract the listener, pull, track and batch ids from raw rows landed from pages."""
    return extract_payload_text(
        landed, ["listener_id", "pull_id", "track_id"]
    ).selectExpr(
        *alias_exprs(
            listener_id="bigint(listener_id_text)",
            pull_id="pull_id_text",
            track_id="track_id_text",
        ),
        "batch_id",
    )


def exclude_landed_records(
    records: DataFrame, landed: DataFrame, partitioned_by_page: bool = False
) -> DataFrame:
    """Drop the ``records`` whose source page item is already in the ``landed`` raw rows.

    Set ``partitioned_by_page`` for records from pagination replay, which are partitioned by a
    non-null page key. They are joined on that key to avoid shuffling them.
    """
    item_key_schema = "listener_id bigint, pull_id string, page_no int, item_index int"
    landed_keys = landed.selectExpr(parse_json_fields("raw_data", item_key_schema))
    if not partitioned_by_page:
        return lookup_join(
            records, landed_keys.distinct(), landed_keys.columns, "anti", null_safe=True
        )
    page_items = landed_keys.groupBy(*PLAYS.page_key).agg(
        *alias_columns(landed_items="collect_set(item_index)")
    )
    return (
        records.join(page_items, PLAYS.page_key, "left")
        .filter("landed_items IS NULL OR NOT array_contains(landed_items, item_index)")
        .select(*records.columns)
    )


def filter_features_by_pulled_tracks(
    features: DataFrame, plays: DataFrame
) -> DataFrame:
    """Keep the feature records whose track appears in the ``plays`` of the same pull."""
    join_key = [*PULL_KEY, "track_id"]
    return lookup_join(
        features,
        plays.filter("track_id != ''").select(join_key).distinct(),
        join_key,
        "semi",
    )


def pull_counts(pages: DataFrame, plays: DataFrame, features: DataFrame) -> DataFrame:
    """Return row counts and batch ids of raw ``plays`` and ``features`` per pull in ``pages``."""
    pulls = pages.selectExpr(*PULL_KEY).dropna().distinct()
    for name, landed in {"plays": plays, "features": features}.items():
        metrics = {f"{name}_count": "count(*)", f"{name}_batch_id": "min(batch_id)"}
        pulls = pulls.join(
            extract_lineage(landed).groupBy(*PULL_KEY).agg(*alias_columns(**metrics)),
            [*PULL_KEY],
            "left",
        )
    count_columns = ["plays_count", "features_count"]
    return pulls.fillna(0, count_columns).selectExpr(
        *PULL_KEY, *count_columns, "plays_batch_id", "features_batch_id"
    )


def describe_batches(raw: DataFrame) -> DataFrame:
    """Return each batch's load time, row count and number of null payload fields."""
    payload_values = f"map_values({parse('raw_data', 'map<string, string>')})"
    return raw.groupBy("raw_table", "batch_id").agg(
        *alias_columns(
            loaded_at="min(loaded_at)",
            row_count="count(*)",
            null_fields=f"sum(size(filter({payload_values}, value -> value IS NULL)))",
        )
    )


def landed_play_items(landed: DataFrame) -> DataFrame:
    """Return the distinct page items per batch of raw plays, with their row count as ``copies``."""
    item_schema = """pull_id string, page_no int, item_index int, played_at string, track_id string,
        artist_id string, explicit boolean, popularity bigint"""
    items = landed.selectExpr(
        "listener_id", parse_json_fields("raw_data", item_schema), "batch_id"
    )
    return items.groupBy(*items.columns).agg(*alias_columns(copies="count(*)"))
