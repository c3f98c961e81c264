"""Sampling of labelled texts with a size limit that is independent of corpus size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.sql import PRECEDING_ROWS_FRAME, over


def sample_per_label(df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample up to ``max_bytes`` of distinct ``text`` per ``label``, with byte offset ``place``.

    Texts are selected in hash order, so the sample is deterministic. Texts large enough to dominate
    the sample sort last, and the one that crosses the limit is truncated. Downsample ``df`` first,
    since each label's rows are sorted in a single task.
    """
    order_by = f"octet_length(text) > {max_bytes // 16}, xxhash64(text), text"
    byte_offset = f"nvl(sum(octet_length(text) + 1) {over(['label'], order_by, PRECEDING_ROWS_FRAME)}, 0)"
    truncated_text = (
        f"make_valid_utf8(string(substring(binary(text), 1, {max_bytes} - place)))"
    )
    return (
        df.select("label", "text")
        .distinct()
        .selectExpr("*", f"{byte_offset} AS place")
        .filter(f"place < {max_bytes}")
        .selectExpr("label", "place", f"{truncated_text} AS text")
    )
