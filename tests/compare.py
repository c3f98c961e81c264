"""Helpers for running the SQL definitions in DuckDB and comparing results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.queries.definitions import build_definition_sql
from earshot.sources.inputs import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def run_definition(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition of ``name`` in DuckDB."""
    return run_sql(build_definition_sql(name), data_dir)


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert ``data`` to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Convert ``data`` to a list of dictionaries."""
    return to_arrow_table(data).to_pylist()


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return ``columns`` (default: all) as sorted tuples, nulls first and floats compared last."""
    table = to_arrow_table(data.select(list(columns)) if columns else data)
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [
            (
                (False, 0)
                if row[i] is None
                else (True, round(row[i], 6) if is_float[i] else row[i])
            )
            for i in column_order
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    columns: Sequence[str] = (),
) -> None:
    """Assert that columns, types and rows match, with a tolerance for float summation order."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    if columns:
        actual = actual.select(list(columns))
        expected = expected.select(list(columns))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(values(actual), values(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan of ``df`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
