"""Streaming sinks and helpers for running streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.session import configured
from earshot.sources.scratch import ScratchSpace
from earshot.sources.warehouse import Schema, Warehouse

# Takes a micro-batch and a run ID that stays the same when the batch is replayed.
BatchHandler = Callable[[DataFrame, str], object]

# Defaults, unless set on the session: keep state on disk rather than on the heap, checkpoint only
# the changelog, and merge session windows before the shuffle to reduce skew from hot listeners.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Spark cannot coalesce small state partitions, so their count is configured separately.
STATE_PARTITIONS_SETTING = "spark.earshot.state.partitions"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Stream:
    """A streaming job that is ready to run from its checkpoint.

    ``state_partitions`` defaults to ``STATE_PARTITIONS_SETTING``, then to the session's shuffle
    partitions if set, then to the default parallelism. The first run fixes the value for the
    lifetime of the checkpoint.
    """

    spark: SparkSession
    writer: DataStreamWriter

    def start(
        self, interval: str, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger ``interval``, such as ``'1 minute'``."""
        return self._start(
            self.writer.trigger(processingTime=interval), state_partitions
        )

    def drain(self, state_partitions: int | None = None) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self._start(
            self.writer.trigger(availableNow=True), state_partitions
        ).awaitTermination()

    def _start(
        self, writer: DataStreamWriter, state_partitions: int | None
    ) -> StreamingQuery:
        """Start the query with temporary session config overrides, which it copies at startup."""
        with _START_LOCK:
            conf = self.spark.conf.getAll
            overrides = {
                key: value for key, value in _STATE_SETTINGS.items() if key not in conf
            }
            default_partitions = conf.get(
                _SHUFFLE_PARTITIONS_SETTING, self.spark.sparkContext.defaultParallelism
            )
            overrides[_SHUFFLE_PARTITIONS_SETTING] = str(
                state_partitions
                or conf.get(STATE_PARTITIONS_SETTING, default_partitions)
            )
            with configured(self.spark, overrides):
                return writer.start()


def to_files(
    warehouse: Warehouse, name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> Stream:
    """Append a stream to the Parquet folder ``name`` with exactly-once semantics."""
    writer = (
        _checkpointed_writer(warehouse, name, df)
        .format("parquet")
        .option("path", warehouse[name].path)
    )
    return Stream(df.sparkSession, writer.partitionBy(*partition_by))


def read_files(warehouse: Warehouse, name: str, schema: Schema = None) -> DataFrame:
    """Read the rows committed by :func:`to_files`."""
    return warehouse.spark.read.load(warehouse[name].path, "parquet", schema)


def to_handler(
    warehouse: Warehouse, name: str, df: DataFrame, handler: BatchHandler
) -> Stream:
    """Pass each micro-batch of a stateless stream to ``handler``."""
    writer = _checkpointed_writer(warehouse, name, df)
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"{name}-{batch_id}")
    )
    return Stream(df.sparkSession, writer)


def to_stored_handler(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    handler: BatchHandler,
    mode: str = "append",
) -> Stream:
    """Materialize each micro-batch of a stateful stream and pass the result to ``handler``.

    This updates the state exactly once, however often the handler reads the batch. It also lets the
    handler's joins use adaptive query execution, which Spark disables inside a stateful stream.
    """

    def materialize_and_handle(batch_df: DataFrame, run: str) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            handler(scratch.store(batch_df), run)

    stream = to_handler(warehouse, name, df, materialize_and_handle)
    return Stream(stream.spark, stream.writer.outputMode(mode))


def _checkpointed_writer(
    warehouse: Warehouse, name: str, df: DataFrame
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
    )
