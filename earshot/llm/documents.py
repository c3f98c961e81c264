"""Shared conventions and helpers for document tables with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key used to identify and sort documents.
DOCUMENT_KEY = ["doc", "digest"]

_MAX_ID = 2**63 - 1


def text_bytes(column: str = "text") -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def valid_text(column: str = "text") -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Add ``DOCUMENT_KEY`` and pack the input columns into a ``row`` struct to avoid name collisions.

    Documents sort by ID, nulls last. A hash of the text distinguishes and orders documents that
    share an ID. Rows with the same ID and text are treated as one document.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64(text_bytes()).alias("digest"),
        F.struct("*").alias("row"),
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the ``result`` struct to ``df`` as a column, evaluating the struct once."""
    return unpack(df.select(F.struct("*").alias("row"), result.alias("result")))


def unpack(packed: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``result`` structs, preferring ``result`` fields on name collisions."""
    result_fields = {name.lower() for name in packed.schema["result"].dataType.names}
    passthrough_fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_fields
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in passthrough_fields), "result.*"
    )
