"""Prepare training tokens from raw documents: filter toxicity, deduplicate and decontaminate.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR WORK_DIR``. Each stage is written to its own
directory, so an interrupted run resumes after its last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import decontamination, queries, repeats, simhash, tokenizer, toxicity
from earshot.session import SHUFFLE_CLEANUP_SETTINGS, configured, get_spark
from earshot.sources.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Exact duplicates form such a group, as do all null, empty and blank texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of at least 100 bytes, dropping documents left empty."""
    return repeats.drop_repeats(docs, min_bytes=100)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_leaks(docs, queries.read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding ``ids``, ``offsets``, ``n_tokens`` and a ``round_trips`` flag.

    A null or empty text has no tokens and passes the round-trip check.
    """
    encoded = tokenizer.encode(docs, tokenizer.load(), round_trip=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    new_columns = {"n_tokens": F.size("ids").cast("long"), "round_trips": round_trips}
    return encoded.withColumns(new_columns).drop("decoded")


# Every stage preserves extra columns and returns empty output for empty input. Only the second
# drops null or empty texts and duplicate rows.
STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    Stages already completed in ``work_dir`` are skipped. Without a ``work_dir``, the stage tables
    exist only for the lifetime of the application.
    """
    warehouse = Warehouse.at(spark, work_dir)
    docs = queries.read(spark, sf_dir, "documents")
    with configured(spark, SHUFFLE_CLEANUP_SETTINGS):
        for name, stage in STAGES:
            table = warehouse[name]
            docs = (
                table.read()
                if table.runs()
                else table.replace(stage(spark, docs, sf_dir))
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("work_dir", help="the folder for each stage's result")
    arguments = parser.parse_args()
    tokens = run(get_spark(), arguments.data_dir, arguments.work_dir)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
