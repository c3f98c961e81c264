"""File system operations not covered by the DataFrame API, for any storage Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.joins import create_empty_df

FILE_METADATA_SCHEMA = "path string, length bigint, modified bigint"

_CLEANUP: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def modified_at(spark: SparkSession, location: str) -> int:
    """Return the modification time of the file at ``location`` in epoch milliseconds."""
    file_system, path = _resolve(spark, location)
    return file_system.getFileStatus(path).getModificationTime()


def list_file_metadata(spark: SparkSession, locations: list[str]) -> DataFrame:
    """List data files recursively as ``FILE_METADATA_SCHEMA`` rows, without opening them."""
    if not locations:
        return create_empty_df(spark, FILE_METADATA_SCHEMA)
    files_df = spark.read.load(locations, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the directories in ``parent`` that have a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve(spark, f"{parent}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the temporary directories created within a ``with`` block on exit.

    Results may read lazily from these directories, so they must be consumed inside the block.
    Applications that run many queries should wrap each one in its own block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP.reset, _CLEANUP.set(cleanup))
        yield


class TemporaryFolder:
    """A new directory in ``parent``, deleted on application or :func:`temporary_tables` exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/earshot-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
        if cleanup := _CLEANUP.get():
            cleanup.callback(self.remove)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
