"""Maintain exact daily totals per listener from a stream with arbitrarily late plays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.operators.enrich import add_calendar_parts, enrich_plays
from earshot.operators.marts import (
    DAILY_INPUT_COLUMNS,
    LISTENER_DAY_KEY,
    daily_listening,
)
from earshot.operators.revisions import semi_join_filter
from earshot.operators.staging import PLAY_KEY
from earshot.sources.upserts import KeyedTable, collect_days_expr
from earshot.sources.warehouse import Warehouse
from earshot.streaming import sinks
from earshot.streaming.plays import deduplicate_play_stream


def streamed_days(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by :func:`keep_daily_totals`."""
    return KeyedTable(warehouse["streamed_days"], LISTENER_DAY_KEY)


def keep_daily_totals(
    warehouse: Warehouse, raw_plays: DataFrame, features: DataFrame
) -> sinks.Stream:
    """Store new plays and upsert the totals for the affected days.

    Affected days are recomputed from their stored plays. This keeps the data distributed, whereas
    exact distinct counts in streaming state would put all of a hot key's daily tracks in one row.
    """
    plays_table = KeyedTable(
        warehouse["streamed_day_plays"], PLAY_KEY, date="play_date"
    )

    def upsert_daily_totals(batch_df: DataFrame, run: str) -> None:
        columns = dict.fromkeys([*PLAY_KEY, *DAILY_INPUT_COLUMNS])
        plays_table.upsert(enrich_plays(batch_df, features).select(*columns), run)
        new_plays = add_calendar_parts(batch_df)
        (affected_days,) = new_plays.selectExpr(collect_days_expr("play_date")).first()
        plays = plays_table.read(
            semi_join_filter(LISTENER_DAY_KEY, new_plays), affected_days
        )
        streamed_days(warehouse).upsert(daily_listening(plays), run)

    plays = deduplicate_play_stream(
        raw_plays, "artist_id", "artist_name", "duration_ms"
    )
    return sinks.to_stored_handler(
        warehouse, "keep_daily_totals", plays, upsert_daily_totals
    )
