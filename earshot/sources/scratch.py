"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Unlike a cache, a materialized table survives executor loss, truncates lineage, lets each reader
prune columns, and gives the optimizer an accurate size for choosing join strategies.
"""

from __future__ import annotations

import itertools
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from earshot.sources.files import TemporaryFolder

# Codec for stored and intermediate tables. It compresses their IDs and JSON far better than Snappy.
COMPRESSION = "zstd"

# These tables are read once or twice, so dictionary encoding and statistics are not worth the cost.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in Spark's own warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )


class ScratchSpace(TemporaryFolder):
    """A directory for intermediate tables, deleted when its ``with`` block or application exits."""

    def __init__(self, spark: SparkSession, compression: str = COMPRESSION):
        super().__init__(spark, get_scratch_root(spark))
        self._spark = spark
        self._compression = compression
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error) -> None:
        self.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back."""
        path = f"{self.location}/{next(self._numbers)}"
        df.write.options(**_FAST_WRITE_OPTIONS).parquet(
            path, compression=self._compression
        )
        return self._spark.read.schema(df.schema).parquet(path)

    def store_and_measure(self, df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
        """Call :meth:`store` and also return the value of ``agg_expr`` observed while writing."""
        observation = Observation()
        stored_df = self.store(df.observe(observation, F.expr(f"{agg_expr} AS value")))
        return stored_df, observation.get["value"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage so a lazy plan can reuse it without recomputation."""
    return ScratchSpace(df.sparkSession).store(df)
