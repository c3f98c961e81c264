"""SentencePiece encoding and decoding, with token byte offsets into the original text."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from earshot.llm.batches import (
    lengths_to_bounds,
    item_start_mask,
    flatten_bytes,
    list_array,
    map_texts,
    string_array,
    struct_array,
)
from earshot.llm.documents import valid_text, with_struct_fields
from earshot.llm.normalizer import (
    SPACE,
    SPACE_MARK,
    AlignedTexts,
    CharacterMap,
    Normalizer,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is segmented once per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 2 << 20


class Tokens(NamedTuple):
    """Tokens of flattened texts. Each spans the source bytes from its start to the next token's."""

    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    source_ends: np.ndarray

    def offsets(self, text_bounds: np.ndarray) -> pa.Array:
        """Return the token start offsets within each text, followed by the last token's end."""
        token_offsets = np.insert(self.starts, self.bounds[1:], self.source_ends)
        counts = np.diff(self.bounds) + 1
        token_offsets -= np.repeat(text_bounds[:-1].astype(np.int32), counts)
        return list_array(token_offsets, lengths_to_bounds(counts))


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece model, serialised with tasks so executors do not need the model file.

    The ``normalizer`` normalises texts and tracks their alignment to the source. The ``segmenter``,
    a copy of the model with normalisation disabled, then splits the result into pieces. ``widths``
    holds the byte length of each piece.
    """

    normalizer: Normalizer
    segmenter: SentencePieceProcessor
    decoder: SentencePieceProcessor
    widths: np.ndarray
    control_ids: Mapping[str, int]
    merges_within_words: bool

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> Tokens:
        """Encode flattened UTF-8 texts and map the pieces to source offsets using the alignment."""
        texts = self.normalizer.normalize(data, bounds)
        word_bounds = self._cuts(texts)
        words = string_array(texts.data, word_bounds).dictionary_encode()
        ids, widths = (
            lists.take(words.indices) for lists in self._segment(words.dictionary)
        )
        return Tokens(
            ids.values.to_numpy(),
            texts.source[lengths_to_bounds(widths.values.to_numpy())[:-1]],
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, texts.bounds)],
            texts.source_ends,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. All ids must be in the vocabulary."""
        texts = (
            self.decoder.decode(row.values.to_numpy().tolist()) or "" for row in ids
        )
        return pa.array(texts, pa.string(), size=len(ids))

    def _cuts(self, texts: AlignedTexts) -> np.ndarray:
        """Return the boundaries of the spans that can be segmented independently."""
        is_span_start = item_start_mask(texts.bounds)
        if self.merges_within_words:
            is_space = texts.data == SPACE
            is_span_start[1:] |= is_space[1:] & ~is_space[:-1]
        return np.append(np.flatnonzero(is_span_start), len(is_span_start))

    def _segment(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and byte lengths of each word's pieces."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            self.segmenter.encode(words, num_threads=1), pa.list_(pa.int32())
        )
        flat_ids = ids.values.to_numpy()
        if self.decoder.unk_id() in flat_ids:
            pieces = pa.array(
                self.segmenter.encode(words, out_type=str, num_threads=1)
            ).values
            widths = pc.binary_length(pc.replace_substring(pieces, SPACE_MARK, " "))
        else:
            widths = self.widths[flat_ids]
        return ids, list_array(widths, ids.offsets)


def load(path: str | None = None) -> Tokenizer:
    """Load the model at ``path``, which defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    proto = ModelProto.FromString(model_bytes)
    spec, pieces = proto.normalizer_spec, proto.pieces
    if proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise ValueError("the model must mark spaces, and at the start of words")
    if spec.precompiled_charsmap and any(
        piece.type == piece.USER_DEFINED for piece in pieces
    ):
        raise ValueError(
            "user-defined symbols are not supported together with a character map"
        )

    normalizer = Normalizer(
        CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None,
        spec.remove_extra_whitespaces,
        spec.add_dummy_prefix,
    )
    spec.precompiled_charsmap = b""
    spec.remove_extra_whitespaces = spec.add_dummy_prefix = False
    surfaces = [
        "?" if p.type == p.BYTE else p.piece.replace(SPACE_MARK, " ") for p in pieces
    ]
    has_multiword_pieces = any(" " in surface.lstrip(" ") for surface in surfaces)
    return Tokenizer(
        normalizer,
        SentencePieceProcessor(model_proto=proto.SerializeToString()),
        SentencePieceProcessor(model_proto=model_bytes),
        np.array([len(surface.encode()) for surface in surfaces], np.int32),
        {p.piece: piece_id for piece_id, p in enumerate(pieces) if p.type == p.CONTROL},
        proto.trainer_spec.model_type == TrainerSpec.BPE and not has_multiword_pieces,
    )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, round_trip: bool = False
) -> DataFrame:
    """Add token ``ids`` and ``offsets`` for each text, without truncation or BOS/EOS tokens.

    Token ``i`` covers the zero-based UTF-8 byte range ``[offsets[i], offsets[i + 1])``. When
    several tokens share a source character, the last covers it and the others have empty ranges.
    Leading and trailing bytes removed by normalisation belong to no token. With ``round_trip``,
    the same pass also decodes the ids into a ``decoded`` column.

    Null or empty text produces no ids, and invalid UTF-8 is read as U+FFFD. Every row, including
    duplicates, is encoded independently with no shuffle. Empty input produces an empty DataFrame.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(texts)
        tokens = tokenizer.encode(data, bounds)
        ids = list_array(tokens.ids, tokens.bounds)
        decoded = {"decoded": tokenizer.decode(ids)} if round_trip else {}
        return struct_array(ids=ids, offsets=tokens.offsets(bounds), **decoded)

    output_schema = (
        "ids array<int>, offsets array<int>" + ", decoded string" * round_trip
    )
    return with_struct_fields(
        docs,
        map_texts(encode_batch, output_schema, valid_text(), slice_bytes=_SLICE_BYTES),
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null list is treated as empty. Null and out-of-vocabulary ids map to the unknown token.
    """

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    id_or_unk = f"if(0 <= id AND id < {len(tokenizer.widths)}, id, {tokenizer.decoder.unk_id()})"
    ids = F.expr(f"transform(coalesce(ids, array()), id -> {id_or_unk})")
    return encoded.withColumn("decoded", decode_batch(ids))
