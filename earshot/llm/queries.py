"""Queries that run each operator on a full table in a data directory and return a compact report.

A data directory contains ``documents``, ``labels``, ``benchmark``, ``conversations``,
``embeddings`` and ``pages``, each as ``<name>.parquet``. A query needs only the tables it reads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.sql import alias_exprs
from earshot.llm import (
    decontamination,
    language,
    repeats,
    sharding,
    simhash,
    tokenizer,
    top_k,
    toxicity,
    url_filter,
)
from earshot.sources.scratch import ScratchSpace

# Default URL filter rules, as (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_digests(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of both results."""
    docs = read(spark, data_dir, "documents")
    encoded = tokenizer.encode(docs, tokenizer.load(model), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        *alias_exprs(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(concat_ws(',', cast(ids AS array<string>)), 256)",
            decoded_sha256="sha2(decoded, 256)",
            covered_bytes="bigint(element_at(offsets, -1) - offsets[0])",
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and the location of its best match."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        *alias_exprs(
            contaminated="size(matches) > 0",
            n_items="size(matches)",
            closest_item="get(matches, 0).item_id",
            edits="get(matches, 0).edits",
            start="get(matches, 0).start",
            stop="get(matches, 0).stop",
        ),
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` quantized embeddings by inner product for IDs divisible by ``query_every``."""
    vectors = top_k.quantize(read(spark, data_dir, "embeddings"), scale)
    return top_k.search(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 8,
    seed: int = 0,
    path: str | None = None,
) -> DataFrame:
    """Write the documents to ``path`` as shuffled shards, and report each one's shard and slot."""
    path = path or f"{ScratchSpace(spark).location}/shards"
    sharded_docs = sharding.write_shards(
        read(spark, data_dir, "documents"), path, shards, seed=seed
    )
    return sharded_docs.selectExpr(
        "doc_id",
        "bigint(octet_length(nvl(text, ''))) + 1 AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Report each document's duplicate byte and span counts, and a digest of its deduplicated text."""
    return repeats.find_repeats(
        read(spark, data_dir, "documents"), min_bytes
    ).selectExpr(
        "doc_id",
        *alias_exprs(
            n_bytes="bigint(octet_length(nvl(text, '')))",
            n_removed="aggregate(removed, 0L, (sum, span) -> sum + span.stop - span.start)",
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then report the predicted language and margin for all."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    return language.identify_language(
        docs, language.train(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("margin").alias("score"),
        F.col("language").alias("lang_accepted"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Iterable[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, rules)
    ).drop("url")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on four fifths of the labelled documents."""
    labels = read(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return toxicity.train(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and toxic spans."""
    scored = toxicity.score(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.to_json("spans").alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest ID in its near-duplicate component."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
