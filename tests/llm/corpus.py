"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "result",
    "doc",
    "digest",
    "edges",
    "rank",
    "bucket",
    "copy",
    "root",
    "odd.name",
)


def random_text(
    seed: int, num_words: int, syllables: str = "ka to ri mu sen pol é ßa wi dro ne gu"
) -> str:
    """Generate random words, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given column names and Arrow types."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(table)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs and add ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(make_df(spark, rows, doc_id="int64", text="string"))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows: Iterable[dict]) -> None:
    """Assert that an operator left ``CONFLICTING_COLUMNS`` unchanged."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def stored(data_dir: str, name: str) -> list[dict]:
    """Read table ``name`` from ``data_dir`` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, name: str) -> pa.Table:
    """Run ``sql`` in DuckDB against table ``name`` in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
