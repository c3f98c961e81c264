"""Format conversations as training examples with rendered text, token IDs and a loss mask."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.functions.sql import PRECEDING_ROWS_FRAME, alias_exprs, alias_columns, over
from earshot.llm.batches import (
    lengths_to_bounds,
    flatten_bytes,
    list_array,
    map_texts,
    expand_ranges,
    struct_array,
)
from earshot.llm.documents import valid_text, with_struct_fields
from earshot.llm.tokenizer import Tokenizer, Tokens
from earshot.operators.joins import lookup_join
from earshot.sources.scratch import materialize

_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_REPORT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as three lines: ``begin`` plus the role, the text, and ``end``.

    Both markers must be control tokens of the tokenizer. Markers and ``reserved`` strings in the
    text are escaped by inserting a backslash after their first character, even if backslashes are
    already there. Other backslashes are unchanged. The escaping is reversible and prevents text
    from injecting a fake turn. Roles are URL-encoded for the same reason.
    """

    begin: str = "<s>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<unk>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[0] for control in self._controls()}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:])
            for c in self._controls()
        ):
            raise ValueError(
                "no backslash, and no first character, may recur in control strings"
            )

    def head(self, role: Column) -> Column:
        """Return the prefix rendered before a turn's text."""
        return F.concat(F.lit(f"{self.begin} "), F.url_encode(role), F.lit("\n"))

    @property
    def tail(self) -> str:
        """The suffix rendered after a turn's text."""
        return f"\n{self.end}\n"

    def escape(self, text: Column) -> Column:
        """Escape the control strings in ``text``."""
        may_need_escape = reduce(
            or_, map(text.contains, sorted({c[0] for c in self._controls()}))
        )
        escaped = F.regexp_replace(text, self._after_openers(r"(?=\\*{})"), r"\\")
        return F.when(may_need_escape, escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        unescaped = F.regexp_replace(text, self._after_openers(r"\\(?=\\*{})"), "")
        return F.when(text.contains("\\"), unescaped).otherwise(text)

    def parse(self, rendered: Column) -> Column:
        """Parse a rendered conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(lines: Column) -> Column:
            role = F.url_decode(lines[0])
            text = self.unescape(lines[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.split(
            F.replace(rendered, F.lit(f"{self.begin} ")), re.escape(self.tail)
        )
        lines = F.transform(
            F.array_remove(turns, ""), lambda turn: F.split(turn, "\n", 2)
        )
        return F.transform(lines, parse_turn)

    def _controls(self) -> tuple[str, ...]:
        return (self.begin, self.end, *self.reserved)

    def _after_openers(self, suffix_pattern: str) -> str:
        return "|".join(
            f"(?<={re.escape(control[0])}){suffix_pattern.format(re.escape(control[1:]))}"
            for control in self._controls()
        )


def format_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    *,
    learn_from: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render and tokenize ``turns`` (conv_id, turn, role, text), dropping any other columns.

    Returns ``conv_id``, ``part``, the rendered ``text``, its ``ids`` and ``offsets`` as in
    :func:`earshot.llm.tokenizer.encode`, and ``loss_mask``, which is true for the text tokens of
    the roles in ``learn_from``. Each conversation is tokenized as one string, as the model will see
    it, and the mask is derived from the offsets. Only the template's own markers become control IDs.

    A conversation with at most ``turns_per_part`` turns produces one row, regardless of numbering.
    A longer one is split into ``n_parts`` rows of up to that many turns, which are numbered from 0
    and tokenized independently.

    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("number"),
        F.coalesce("role", F.lit("")).alias("role"),
        template.escape(valid_text()).alias("body"),
    )
    parts = (
        _assign_parts(turns.select("conv_id", turn.alias("turn")), turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )

    def render_turn(turn: Column) -> Column:
        return F.concat(template.head(turn.role), turn.body, F.lit(template.tail))

    def build_turn_layout(turn: Column) -> Column:
        return F.struct(
            F.octet_length(template.head(turn.role)).alias("head"),
            F.octet_length(turn.body).alias("body"),
            turn.role.isin(*learn_from).alias("learned"),
        )

    rendered_parts = parts.select(
        "conv_id",
        "part",
        "n_parts",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.transform("turns", build_turn_layout).alias("layout"),
    )
    encoded = map_texts(
        lambda texts, layouts: _encode(texts, layouts, tokenizer, template),
        "ids array<int>, offsets array<int>, loss_mask array<boolean>",
        F.col("text"),
        F.col("layout"),
    )
    return with_struct_fields(rendered_parts, encoded).drop("layout")


def _assign_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Split conversations into parts of ``part_size`` turns, adding ``part`` and ``n_parts``.

    Only long conversations are sorted. They are range-partitioned into *blocks*, so a conversation
    can span many tasks even if all its rows are identical. A turn's rank is its position in its
    block plus the number of the conversation's turns in the preceding blocks.
    """
    long_conv_ids = materialize(
        turns.groupBy("conv_id").count().where(f"count > {part_size}").drop("count")
    )
    short_convs, long_convs = (
        lookup_join(turns, long_conv_ids, ["conv_id"], how, null_safe=True)
        for how in ("anti", "semi")
    )
    sorted_turns = materialize(
        long_convs.withColumn("origin", F.spark_partition_id())
        .repartitionByRange("conv_id", "turn", "origin")
        .sortWithinPartitions("conv_id", "turn")
        .selectExpr(
            "conv_id",
            "turn",
            *alias_exprs(
                block="spark_partition_id()", place="monotonically_increasing_id()"
            ),
        )
    )
    preceding_turns = (
        f"nvl(sum(turns) {over(['conv_id'], 'block', PRECEDING_ROWS_FRAME)}, 0)"
    )
    n_parts = f"(sum(turns) {over(['conv_id'])} - 1) div {part_size} + 1"
    block_offsets = materialize(
        sorted_turns.groupBy("conv_id", "block")
        .agg(*alias_columns(turns="count(*)", start="min(place)"))
        .selectExpr(
            "conv_id",
            "block",
            *alias_exprs(shift=f"{preceding_turns} - start", n_parts=n_parts),
        )
    )
    ranked = lookup_join(
        sorted_turns, block_offsets, ["conv_id", "block"], null_safe=True
    )
    return short_convs.selectExpr("*", "0L AS part", "1L AS n_parts").unionByName(
        ranked.selectExpr(
            "conv_id", "turn", f"(place + shift) div {part_size} AS part", "n_parts"
        )
    )


def _encode(
    texts: pa.Array, layouts: pa.Array, tokenizer: Tokenizer, template: ChatTemplate
) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    tokens = tokenizer.encode(data, bounds)
    head_lengths, body_lengths, is_target = (
        np.asarray(field) for field in layouts.flatten().flatten()
    )
    turn_starts = lengths_to_bounds(
        head_lengths + body_lengths + len(template.tail.encode())
    )[:-1]
    body_starts = turn_starts + head_lengths
    body_stops = body_starts + body_lengths

    loss_mask = np.zeros(len(tokens.ids), bool)
    loss_mask[
        expand_ranges(
            *_find_token_ranges(tokens, body_starts[is_target], body_stops[is_target])
        )
    ] = True

    ids = tokens.ids.copy()
    keep_mask = np.ones(len(tokens.ids), bool)
    for marker, starts in (
        (template.begin, turn_starts),
        (template.end, body_stops + 1),
    ):
        token_starts, counts = _find_token_ranges(
            tokens, starts, starts + len(marker.encode())
        )
        ids[token_starts] = tokenizer.control_ids[marker]
        keep_mask[expand_ranges(token_starts + 1, counts - 1)] = False
    tokens = Tokens(
        ids[keep_mask],
        tokens.starts[keep_mask],
        lengths_to_bounds(keep_mask)[tokens.bounds],
        bounds[1:],
    )
    return struct_array(
        ids=list_array(tokens.ids, tokens.bounds),
        offsets=tokens.offsets(bounds),
        loss_mask=list_array(loss_mask[keep_mask], tokens.bounds),
    )


def _find_token_ranges(
    tokens: Tokens, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the first token index and the token count of each byte span by binary search."""
    token_starts, token_stops = indexes = np.searchsorted(
        tokens.starts, [starts, stops]
    )
    if (tokens.starts.take(indexes, mode="clip") != [starts, stops]).any():
        raise ValueError(
            "a token crosses the edge of a turn: the tokenizer must keep line breaks"
        )
    return token_starts, token_stops - token_starts


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract and unescape the text selected by a formatted row's loss mask, using token offsets."""
    passages = F.expr("""
        transform(
          array(filter(offsets, (_, i) ->
            nvl(get(loss_mask, i), false) != nvl(get(loss_mask, i - 1), false))),
          edges -> transform(
            filter(edges, (_, i) -> i % 2 = 0),
            (start, i) -> string(substring(binary(text), start + 1, edges[2 * i + 1] - start)))
        )[0]
    """)
    return F.array_join(
        F.transform(passages, lambda passage: template.unescape(passage)), ""
    )


def summarize_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and digests for checking the integrity of formatted rows.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and
    ``loss_sha256`` covers the output of :func:`extract_loss_text`. Only multi-part conversations
    are shuffled, so that their parts can be hashed incrementally in order.
    """
    turns = F.col("turns")
    lines = F.transform(
        turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    parts = formatted.withColumns(
        {"turns": template.parse(F.col("text")), "learned": extract_loss_text(template)}
    ).select(
        F.col("conv_id").cast("long"),
        "part",
        "n_parts",
        F.array_join(lines, "").cast("binary").alias("turns_sha256"),
        F.col("learned").cast("binary").alias("loss_sha256"),
        F.size(turns).alias("n_turns"),
        F.length("learned").alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
        F.size("ids").alias("n_tokens"),
        F.size(F.array_remove("loss_mask", False)).alias("loss_tokens"),
    )
    single_part = parts.where("n_parts = 1").withColumns(
        {name: F.sha2(name, 256) for name in _DIGEST_COLUMNS}
    )
    multi_part = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select(*_REPORT_SCHEMA.names)
        .mapInArrow(_digest_batches, from_arrow_schema(_REPORT_SCHEMA))
    )
    return single_part.select(*_REPORT_SCHEMA.names).unionByName(multi_part)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    conversations = itertools.groupby(parts, lambda part: part.pop("conv_id"))
    for rows in itertools.batched(
        itertools.starmap(_digest_conversation, conversations), 4096
    ):
        yield pa.RecordBatch.from_pylist(list(rows), _REPORT_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    digests = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
    totals = {}
    for part in parts:
        for name, digest in digests.items():
            digest.update(part.pop(name))
        totals = {name: totals.get(name, 0) + count for name, count in part.items()}
    return {
        "conv_id": conv_id,
        **totals,
        **{name: d.hexdigest() for name, d in digests.items()},
    }
