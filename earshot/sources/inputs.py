"""Input table schemas and readers.

A data directory stores each table as ``<name>.parquet`` or as JSON Lines in ``<name>.jsonl``.
Either may be a single file or a directory of files.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from earshot.operators.joins import create_empty_df, union_by_name
from earshot.sources import files

RAW_ROW_SCHEMA = "raw_data string, loaded_at timestamp, batch_id string"
_PULL_SCHEMA = "listener_id bigint, pull_id string"
_RESPONSE_SCHEMA = "extracted_at timestamp, body string"

SCHEMAS = {
    "raw_plays": f"listener_id bigint, {RAW_ROW_SCHEMA}",
    "raw_features": RAW_ROW_SCHEMA,
    "play_pages": f"{_PULL_SCHEMA}, page_no int, {_RESPONSE_SCHEMA}",
    "feature_pages": f"{_PULL_SCHEMA}, page_no int, {_RESPONSE_SCHEMA}",
    "playlist_pages": f"{_PULL_SCHEMA}, page_offset int, {_RESPONSE_SCHEMA}",
    "playlist_item_pages": f"{_PULL_SCHEMA}, playlist_id string, page_offset int, {_RESPONSE_SCHEMA}",
    "artist_genres": "artist_id string, genres array<string>",
}

# Maps file extensions to Spark formats, in order of preference.
_FORMATS = {"parquet": "parquet", "jsonl": "json"}

# Set this for inputs that Spark cannot split finely enough, such as one row group or a gzip file.
# The input is then repartitioned into this many partitions before its JSON is parsed.
INPUT_PARTITIONS_SETTING = "spark.earshot.input.partitions"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir`` in either format."""
    return any(
        files.exists(spark, f"{data_dir}/{name}.{extension}") for extension in _FORMATS
    )


def locate_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Return the path and file format of a table in ``data_dir``."""
    for extension, file_format in _FORMATS.items():
        if files.exists(spark, path := f"{data_dir}/{name}.{extension}"):
            return path, file_format
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.jsonl")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet if available, falling back to JSON Lines."""
    path, file_format = locate_table(spark, data_dir, name)
    return _repartition_input(_load(spark.read, path, name, file_format), file_format)


def read_files(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read specific files or directories of an input table, or of stored tables with its schema."""
    path_groups = defaultdict(list)
    for path in paths:
        match = re.match(rf"(.*/{name}\.({'|'.join(_FORMATS)}))(/|$)", path)
        table_path, extension, is_dir = match.groups() if match else ("", "parquet", "")
        path_groups[is_dir and table_path, _FORMATS[extension]].append(path)
    dfs = []
    for (base_path, file_format), group_paths in path_groups.items():
        # Partition discovery must start at the table root to find all partition columns.
        reader = spark.read.option("basePath", base_path) if base_path else spark.read
        dfs.append(
            _repartition_input(
                _load(reader, group_paths, name, file_format), file_format
            )
        )
    return union_by_name(dfs) if dfs else create_empty_df(spark, SCHEMAS[name])


def read_stream(
    spark: SparkSession, source_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream a table from the ``'parquet'`` or ``'json'`` files arriving in ``source_dir``."""
    return _load(spark.readStream, source_dir, name, file_format)


def _repartition_input(df: DataFrame, file_format: str) -> DataFrame:
    num_partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_SETTING, None)
    if not num_partitions:
        return df
    partition_columns = ["_metadata.row_index"] if file_format == "parquet" else []
    return df.repartition(int(num_partitions), *partition_columns)


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    name: str,
    file_format: str,
) -> DataFrame:
    """Read with the declared schema. In JSON Lines, a payload may be a nested object or a string.

    In page tables, a corrupt record becomes a page with the raw line as its body, so it is
    quarantined with the other unparseable pages. In all other tables it fails the read.
    """
    schema = SCHEMAS[name]
    if file_format != "json":
        return reader.load(path, file_format, schema)
    reader = reader.option("timeZone", "UTC")
    if not schema.endswith(_RESPONSE_SCHEMA):
        return reader.json(path, schema, mode="FAILFAST")
    pages = reader.json(
        path, f"{schema}, line string", columnNameOfCorruptRecord="line"
    )
    return pages.withColumn("body", F.coalesce("line", "body")).drop("line")
