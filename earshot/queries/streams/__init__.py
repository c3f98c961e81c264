"""Streaming jobs backfilled from the data directory.

Each query replays a table in several batches (``arrivals``). For each batch, the job resumes from
its checkpoint, processes the new data and stops.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import raw
from earshot.queries.readers import read_features
from earshot.sources.inputs import SCHEMAS
from earshot.sources.warehouse import Warehouse
from earshot.streaming import daily, features, plays, sessions


def _store_staged_features(
    warehouse: Warehouse, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    return warehouse, warehouse["staged_features"].replace(
        read_features(warehouse.spark, data_dir)
    )
