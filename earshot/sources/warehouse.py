"""Versioned tables stored as plain Parquet folders under one root.

Each write goes to a new folder, ``<root>/<table>/<number>.<mode>.<run>.<attempt>``, which becomes
visible only once Spark has committed it. A table consists of its latest ``replace`` and every later
``append``. As a result, a failed job leaves the previous contents readable, a table can be rebuilt
from itself, and writes are idempotent per ``run`` ID.

Only one writer per table is supported at a time. This module never deletes data:
:meth:`Table.superseded` lists the folders that the storage retention policy may remove.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.functions.dates import as_utc
from earshot.operators.joins import create_empty_df
from earshot.sources import files
from earshot.sources.scratch import COMPRESSION, ScratchSpace

Schema = StructType | str | None

_RUN_ID_FORMAT = "%Y%m%dT%H%M%S%f"


def format_run_id(timestamp: datetime) -> str:
    """Format ``timestamp`` as a run ID, in UTC."""
    return as_utc(timestamp).strftime(_RUN_ID_FORMAT)


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex[:16]


class _Write(NamedTuple):
    number: int
    mode: str
    run: str
    folder: str


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Reads that supply a schema treat a missing table as empty."""

    spark: SparkSession
    path: str

    def append(
        self, df: DataFrame, run: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the written rows."""
        return self._write(df, "append", run, partition_by)

    def replace(
        self, df: DataFrame, run: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(df, "replace", run, partition_by)

    def read(self, schema: Schema = None) -> DataFrame:
        """Read the table's current contents."""
        return self.scan(self.folders(), schema)

    def read_run(self, run: str, schema: Schema = None) -> DataFrame:
        """Read the rows written by ``run``."""
        return self.scan(
            [write.folder for write in self._writes() if write.run == run], schema
        )

    def appended_since(self, version: int) -> DataFrame:
        """Read the rows appended after write number ``version``, including any since replaced."""
        later_writes = [write for write in self._writes() if write.number > version]
        folders = [write.folder for write in later_writes if write.mode == "append"]
        return self.scan(folders) if folders else self.read().limit(0)

    def is_traceable(self, version: int) -> bool:
        """Return whether the table existed at ``version`` and all later writes are retained."""
        later_writes = [write for write in self._writes() if write.number > version]
        return version > 0 and version + len(later_writes) == self.write_count()

    def scan(self, folders: list[str], schema: Schema = None) -> DataFrame:
        """Read the given folders of the table."""
        if folders:
            # Without this option, Spark rejects partitions under multiple root paths.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            return reader.load(folders, "parquet", schema)
        if schema is None:
            raise FileNotFoundError(f"nothing to read in {self.path}")
        return create_empty_df(self.spark, schema)

    def written_at(self, run: str) -> int:
        """Return the commit time of ``run`` in epoch milliseconds."""
        (folder,) = (write.folder for write in self._writes() if write.run == run)
        return files.modified_at(self.spark, f"{folder}/_SUCCESS")

    def runs(self) -> list[str]:
        """List the committed run IDs, oldest first. Empty if the table does not exist."""
        return [write.run for write in self._writes()]

    def write_count(self) -> int:
        """Return the number of writes, including those whose superseded folders were deleted."""
        return max((write.number for write in self._writes()), default=0)

    def folders(self) -> list[str]:
        """List the folders holding the current contents, for use with any Parquet reader."""
        current = []
        for write in self._writes():
            if write.mode == "replace":
                current.clear()
            current.append(write.folder)
        return current

    def superseded(self) -> list[str]:
        """List the folders whose contents have been replaced."""
        return sorted({write.folder for write in self._writes()} - set(self.folders()))

    def _writes(self) -> list[_Write]:
        writes = []
        for name in files.list_committed_folders(self.spark, self.path):
            number, mode, run, _attempt = name.split(".")
            writes.append(_Write(int(number), mode, run, f"{self.path}/{name}"))
        return writes

    def _write(
        self,
        df: DataFrame,
        mode: str,
        run: str | None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        run = run or new_run_id()
        if not re.fullmatch(r"[\w-]+", run):
            raise ValueError(
                f"a run name takes only letters, digits, '_' and '-': {run!r}"
            )
        writes = self._writes()
        folder = next((write.folder for write in writes if write.run == run), None)
        if folder is None:
            number = writes[-1].number + 1 if writes else 1
            folder = f"{self.path}/{number:09d}.{mode}.{run}.{uuid.uuid4().hex[:8]}"
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                folder, partitionBy=list(partition_by) or None, compression=COMPRESSION
            )
        written_df = self.scan([folder], df.schema)
        if partition_by and not written_df.inputFiles():
            # An empty partitioned write creates no data files, but schema inference needs one.
            written_df.limit(0).write.parquet(folder, "append")
        return written_df


@dataclass(frozen=True)
class Warehouse:
    """A root location shared by the readers and writers of a set of tables."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, defaulting to an empty, application-scoped one."""
        return cls(spark, root or ScratchSpace(spark).location)

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")
