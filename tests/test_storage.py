"""Tests for table storage, upserts and scratch space."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from earshot.parallel import run_concurrently
from earshot.sources import files
from earshot.sources.scratch import ScratchSpace
from earshot.sources.upserts import KeyedTable
from tests.compare import values


def ids(df) -> list[int]:
    return [row_id for (row_id,) in values(df, "id")]


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, warehouse):
    table = warehouse["numbers"]
    table.append(spark.range(2))
    table.replace(spark.range(2, 3))
    table.append(spark.range(3, 4))
    assert ids(table.read()) == [2, 3]
    assert ids(spark.read.parquet(*table.superseded())) == [0, 1]

    for path in table.superseded():
        shutil.rmtree(path)
    assert (ids(table.read()), table.write_count()) == ([2, 3], 3)


def test_missing_table_reads_as_empty_only_with_schema(warehouse):
    assert warehouse["missing"].read("id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse["missing"].read()


def test_append_is_idempotent_per_run(spark, warehouse):
    table = warehouse["numbers"]
    table.append(spark.range(1), run="monday")
    assert ids(table.append(spark.range(5), run="monday")) == [0]
    assert (table.runs(), ids(table.read())) == (["monday"], [0])
    with pytest.raises(ValueError):
        table.append(spark.range(1), run="../elsewhere")


def test_failed_write_leaves_table_readable_and_can_be_retried(spark, warehouse):
    table = warehouse["numbers"]
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter("assert_true(id < 8) IS NULL"), run="next")
    assert ids(table.read()) == [0, 1]
    table.replace(table.read().selectExpr("id + 1 AS id"), run="next")
    assert ids(table.read()) == [1, 2]


def test_upserts_match_dict_semantics_across_compactions(spark, warehouse):
    def make_df(pairs: dict):
        rows_sql = ", ".join(
            f"(int({key or 'NULL'}), '{value}')" for key, value in pairs.items()
        )
        return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS rows (key, value)")

    steps = [
        ({1: "a", 2: "a", None: "a"}, [9]),
        ({2: "b", None: "b"}, [1, 2]),
        ({3: "c"}, [None]),
        ({1: "d"}, [3]),
    ]
    table, expected = KeyedTable(warehouse["pairs"], ["key"], rewrite_every=2), {}
    for i, (upserts, deletes) in enumerate(steps):
        table.upsert(
            make_df(upserts), f"step-{i}", deleted=make_df(dict.fromkeys(deletes))
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert values(table.read()) == values(make_df(expected))
        assert len(table.table.folders()) <= 2


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "theirs").touch()
    with ScratchSpace(session) as scratch:
        assert ids(scratch.store(session.range(2))) == [0, 1]
        assert Path(scratch.location).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_temporary_tables_cleans_up_only_scratch_space_created_in_scope(spark):
    outer = ScratchSpace(spark)
    with files.temporary_tables():
        inner = run_concurrently(
            spark, lambda: ScratchSpace(spark), lambda: ScratchSpace(spark)
        )
    exists = [
        files.exists(spark, scratch.location)
        for scratch in (outer, *inner, ScratchSpace(spark))
    ]
    assert exists == [True, False, False, True]
