"""Each pipeline stage removes only the test cases it is responsible for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from earshot.sources.warehouse import Warehouse
from tests.compare import to_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    random_text,
)
from tests.llm.test_toxicity import insulting

PASSAGE = random_text(1000, 60)
ITEM = random_text(1001, 30)

CLEAN_DOCS = [(seed, random_text(seed, 80)) for seed in range(100)]
TOXIC_DOCS = [(seed, insulting(seed)) for seed in range(100, 150)]
EDGE_CASE_DOCS = [
    (200, random_text(200, 3000)),
    (201, random_text(200, 3001)),
    (202, CLEAN_DOCS[0][1]),
    CLEAN_DOCS[1],
    (203, f"{random_text(203, 99)}\n{PASSAGE}\n"),
    (204, f"{random_text(204, 99)} {PASSAGE}"),
    (205, f"{random_text(205, 99)} {ITEM}"),
    (206, None),
    (207, ""),
    (None, random_text(208, 200_000)),
]


def write_corpus(spark, output_dir, rows) -> str:
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(140) if rows]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": make_df(spark, labels, doc_id="int64", toxic="int32"),
        "benchmark": make_df(
            spark, [(1, ITEM)] if rows else [], item_id="int64", text="string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_stages_drop_expected_rows_and_are_skipped_on_rerun(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(
        spark, tmp_path / "data", CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS
    )
    warehouse = Warehouse(spark, str(tmp_path / "work"))
    result = to_records(corpus_pipeline.run(spark, data_dir, warehouse.root))

    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = warehouse[name].read()
        assert output_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append(sorted(row.doc_id for row in dropped_df.collect()))
        input_df = output_df
    assert dropped_ids == [list(range(100, 150)), [1, 201, 202, 207], [], [205]]

    expected_texts = dict(CLEAN_DOCS + EDGE_CASE_DOCS) | {
        204: f"{random_text(204, 99)} "
    }
    assert all(row["text"] == expected_texts[row["doc_id"]] for row in result)
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) for row in result
    )
    assert len(result) == 105
    assert_conflicting_columns_preserved(result)

    failing_stages = [
        (name, lambda *_: pytest.fail("run twice"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, data_dir, warehouse.root).count() == 105


def test_empty_tables(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect()
