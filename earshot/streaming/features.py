"""Maintain a table of each track's current audio features from a stream of loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns
from earshot.operators import staging
from earshot.operators.staging import FEATURE_KEY, LOAD_ORDER
from earshot.sources.upserts import KeyedTable
from earshot.sources.warehouse import Warehouse
from earshot.streaming import sinks


def current_features(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by :func:`upsert_features`."""
    return KeyedTable(warehouse["current_features"], FEATURE_KEY)


def upsert_features(warehouse: Warehouse, raw_features: DataFrame) -> sinks.Stream:
    """Upsert each micro-batch of track features so the table always matches batch staging.

    The state holds each track's latest record by load order, so late older loads have no effect.
    """
    latest_df = (
        staging.with_feature_key(raw_features)
        .groupBy(*FEATURE_KEY)
        .agg(*alias_columns(delivery=f"max(struct({', '.join(LOAD_ORDER)}))"))
        .select("delivery.*")
    )
    staged_df = staging.parse_features(latest_df).drop(*LOAD_ORDER[1:])
    upsert = current_features(warehouse).upsert
    return sinks.to_stored_handler(
        warehouse, "upsert_features", staged_df, upsert, mode="update"
    )
