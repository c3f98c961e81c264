"""Data quality checks. Each returns its violations instead of raising, and passes if it has none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns, quoted
from earshot.operators.joins import union_with_source


@dataclass(frozen=True)
class TableChecks:
    """Data quality constraints for one table. ``unique`` and ``in_range`` ignore nulls."""

    not_null: Sequence[str] = ()
    unique: str | None = None
    in_range: Sequence[str] = ()
    bounds: tuple[float, float] = (0, 1)


STAGING_CHECKS = {
    "staged_plays": TableChecks(not_null=("track_id", "played_at")),
    "staged_features": TableChecks(
        not_null=("track_id",),
        unique="track_id",
        in_range=("danceability", "energy", "valence"),
    ),
}


def _out_of_range_expr(column: str, bounds: tuple[float, float]) -> str:
    return f"{column} NOT BETWEEN {bounds[0]} AND {bounds[1]}"


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the failing column in ``column_name``."""
    null_column_exprs = ", ".join(
        f"if({column} IS NULL, {quoted(column)}, NULL)" for column in columns
    )
    return df.filter(" OR ".join(f"{column} IS NULL" for column in columns)).selectExpr(
        f"explode(array_compact(array({null_column_exprs}))) AS column_name", "*"
    )


def check_unique(df: DataFrame, column: str, within: Sequence[str] = ()) -> DataFrame:
    """Return the duplicate non-null values of ``column`` in each ``within`` group."""
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*within, *alias_columns(key_value=column))
        .agg(*alias_columns(row_count="count(*)"))
        .filter("row_count > 1")
        .selectExpr(f"{quoted(column)} AS column_name", "*")
    )


def check_range(
    df: DataFrame, columns: Sequence[str], bounds: tuple[float, float] = (0, 1)
) -> DataFrame:
    """Return values outside the inclusive ``bounds``, unpivoted to ``column_name``, ``bad_value``."""
    id_columns = [column for column in df.columns if column not in columns]
    unpivoted = df.unpivot(id_columns, list(columns), "column_name", "bad_value")
    return unpivoted.filter(_out_of_range_expr("bad_value", bounds))


def summarize_cast_failures(quarantined: DataFrame) -> DataFrame:
    """Count cast failures by raw table, field and value, with their first and last load times."""
    return (
        quarantined.selectExpr("raw_table", "loaded_at", "inline(reasons)")
        .groupBy("raw_table", "field", "bad_value")
        .agg(
            *alias_columns(
                row_count="count(*)",
                first_loaded_at="min(loaded_at)",
                last_loaded_at="max(loaded_at)",
            )
        )
    )


def quality_report(
    tables: Mapping[str, DataFrame], checks: Mapping[str, TableChecks] = STAGING_CHECKS
) -> DataFrame:
    """Return one row per check with its failure count, scanning each table once."""
    results = {name: _count_failures(df, checks[name]) for name, df in tables.items()}
    return union_with_source("model", results)


def _count_failures(df: DataFrame, checks: TableChecks) -> DataFrame:
    violations = {
        **{(column, "not_null"): f"{column} IS NULL" for column in checks.not_null},
        **{
            (name, "accepted_range"): _out_of_range_expr(name, checks.bounds)
            for name in checks.in_range
        },
    }
    count_exprs = {
        f"{name}_{column}": f"count_if({expr})"
        for (column, name), expr in violations.items()
    }
    total_exprs = {
        check: f"sum({alias})" for check, alias in zip(violations, count_exprs)
    }
    group_columns = [checks.unique] if checks.unique else []
    for column in group_columns:
        total_exprs[column, "unique"] = (
            f"count_if({column} IS NOT NULL AND group_rows > 1)"
        )
    result_structs = ", ".join(
        f"""struct({quoted(column)} AS column_name, {quoted(name)} AS check_name,
            coalesce({total}, 0) AS failures)"""
        for (column, name), total in total_exprs.items()
    )
    return (
        df.groupBy(*group_columns)
        .agg(*alias_columns(group_rows="count(*)", **count_exprs))
        .agg(
            *alias_columns(
                results=f"array({result_structs})",
                rows_checked="coalesce(sum(group_rows), 0)",
            )
        )
        .selectExpr("inline(results)", "rows_checked")
        .selectExpr("*", "failures = 0 AS passed")
    )
