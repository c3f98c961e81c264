"""Encoding matches SentencePiece, and token offsets map back to the source text."""

from __future__ import annotations

import hashlib
from importlib import resources

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from earshot.llm import queries, tokenizer
from earshot.llm.batches import flatten_bytes, list_array
from tests.compare import to_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    random_text,
    stored,
    with_conflicting_columns,
)

# Plain fragments mixed with ones that normalisation composes, expands, deletes or collapses.
FRAGMENTS = [*"ae  \t\n\r\0▁ﬁ①Ａ\u0301\u0323\u00a0\u200b㎏¨ｶﾞ가😀𒀀\ufffd"]
FRAGMENTS += ["the", "<s>", "\u1100\u1161"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(
    scope="module", params=["plain", "mapped", "squeezed", "unknowns", "unigram"]
)
def variant(request, model_path, tmp_path_factory):
    """Return our tokenizer and the SentencePiece reference for each model configuration."""
    with open(model_path, "rb") as file:
        proto = ModelProto.FromString(file.read())
    if request.param != "plain":
        rules = resources.files("sentencepiece") / "package_data" / "nmt_nfkc_cf.bin"
        proto.normalizer_spec.precompiled_charsmap = rules.read_bytes()
        proto.normalizer_spec.remove_extra_whitespaces = request.param != "mapped"
    if request.param == "unknowns":
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    if request.param == "unigram":
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    path = tmp_path_factory.mktemp("model") / "variant.model"
    path.write_bytes(proto.SerializeToString())
    return tokenizer.load(str(path)), SentencePieceProcessor(model_file=str(path))


@given(texts=TEXTS)
def test_ids_and_offsets_match_sentencepiece(variant, texts):
    model, reference = variant
    data, bounds = flatten_bytes(pa.array(texts))
    tokens = model.encode(data, bounds)
    ids = list_array(tokens.ids, tokens.bounds)
    offsets = tokens.offsets(bounds)
    for text, token_ids, token_offsets in zip(
        texts, ids.to_pylist(), offsets.to_pylist()
    ):
        pieces = reference.encode(text, return_type="proto").pieces
        assert token_ids == [piece.id for piece in pieces]
        assert token_offsets[1:] == [piece.end for piece in pieces]
        # SentencePiece counts deleted leading characters as part of the first token.
        assert not reference.normalize(
            text.encode()[: token_offsets[0]].decode()
        ).strip("▁")


def test_edge_case_rows_round_trip(spark, model, model_path):
    rows = [
        (1, None),
        (2, ""),
        (3, " a  b "),
        (3, " a  b "),
        (None, "é😀"),
        (4, random_text(0, 400_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "Decoded")
    result = to_records(tokenizer.encode(docs, model, round_trip=True))
    reference = SentencePieceProcessor(model_file=model_path)
    assert [(row["doc_id"], row["text"]) for row in result] == rows
    assert_conflicting_columns_preserved(result)
    for row in result:
        text = row["text"] or ""
        assert row["ids"] == reference.encode(text) and row["decoded"] == text
        assert (row["offsets"][0], row["offsets"][-1]) == (0, len(text.encode()))


def test_replaces_invalid_utf8_bytes(spark, model):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert tokenizer.encode(docs, model, round_trip=True).first().decoded == "a\ufffdb"


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, model):
    hello_ids = model.decoder.encode("hello")
    rows = [(None,), ([],), (hello_ids,), ([None],), ([10**6],)]
    decoded_df = tokenizer.decode(make_df(spark, rows, ids=pa.list_(pa.int64())), model)
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "hello",
        " ⁇ ",
        " ⁇ ",
    ]


def test_empty_input(spark, model):
    assert not tokenizer.decode(
        tokenizer.encode(documents(spark, []), model), model
    ).collect()


def test_query_digests_match_sentencepiece(spark, sample_dir, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = []
    for row in stored(sample_dir, "documents"):
        ids = reference.encode(row["text"])
        texts = ",".join(map(str, ids)), reference.decode(ids)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert values(queries.token_digests(spark, sample_dir)) == sorted(expected)
