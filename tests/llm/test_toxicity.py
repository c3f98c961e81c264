"""Test the CRF against exhaustive enumeration and the toxicity tagger on held-out text."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import crf, queries, toxicity
from earshot.llm.words import split_words
from earshot.sources.scratch import ScratchSpace
from tests.compare import to_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    random_text,
    stored,
    with_conflicting_columns,
)

# A made-up insult.
INSULT = "vile blorgface"

BOUNDS = np.array([0, 1, 1, 6, 13])


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="int64", toxic="int32")


def insulting(seed: int) -> str:
    return f"{random_text(seed, 30)} {INSULT} {random_text(seed + 5000, 30)}"


@pytest.fixture(scope="module")
def tagger(spark) -> toxicity.ToxicityModel:
    texts = [
        insulting(seed) if seed % 4 == 0 else random_text(seed, 60)
        for seed in range(200)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(200)]
    docs = documents(
        spark, [*enumerate(texts), (200, None), (None, "no id"), (0, texts[0])]
    )
    edge_case_labels = [(0, 0), (1, None), (None, 1), (200, 0), (999, 1)]
    return toxicity.train(
        with_conflicting_columns(docs, "label", "toxic"),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_marginals_and_likelihood_match_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(0, 3, 13)
    transitions = rng.normal(0, 2, (2, 2))
    tags = rng.random(13) < 0.5
    marginals, loss = [], 0
    for start, stop in itertools.pairwise(BOUNDS):
        tag_sequences = np.array(
            list(itertools.product([0, 1], repeat=stop - start)), int
        )
        previous_tags = np.pad(tag_sequences, [(0, 0), (1, 0)])[:, :-1]
        scores = tag_sequences @ emissions[start:stop] + transitions[
            previous_tags, tag_sequences
        ].sum(axis=1)
        probabilities = np.exp(scores) / np.exp(scores).sum()
        marginals.extend(probabilities @ tag_sequences)
        loss -= np.log(
            probabilities[(tag_sequences == tags[start:stop]).all(axis=1)].item()
        )
    assert np.allclose(crf.marginals(emissions, transitions, BOUNDS), marginals)
    assert np.isclose(crf.log_loss(emissions, transitions, BOUNDS, tags)[0], loss)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    params = rng.normal(size=17)
    tags = rng.random(13) < 0.5

    def evaluate(params: np.ndarray) -> tuple:
        return crf.log_loss(params[:13], params[13:].reshape(2, 2), BOUNDS, tags)

    numerical_grad = [
        (evaluate(params + step)[0] - evaluate(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(17)
    ]
    assert np.allclose(np.append(*evaluate(params)[1:]), numerical_grad, atol=1e-6)


def test_duplicated_toxic_text_does_not_mislabel_benign_words(spark):
    toxic_texts = [
        *map(insulting, range(30)),
        *(f"{insulting(0)} harmless word {n}" for n in range(50)),
    ]
    texts = [
        *(random_text(seed, 60) for seed in range(100, 200)),
        *toxic_texts,
        f"{insulting(1)} village",
    ]
    words = split_words(pa.array(texts))
    labels = np.arange(len(texts)) >= 100
    sample_df = make_df(spark, zip(labels, texts), label="bool", text="string")
    with ScratchSpace(spark) as scratch:
        tags = toxicity.label_tokens(
            words, labels, toxicity.find_cues(sample_df, scratch)
        )
    tagged_words = {words.vocabulary[word_id] for word_id in words.kinds[tags]}
    assert tagged_words - {"word"} == set(INSULT.split())


def test_scores_and_spans_for_edge_case_rows(spark, tagger):
    uppercase_text = f"Él: {INSULT.upper()}!"
    long_text = " ".join([random_text(0, 150_000), *map(insulting, range(2000))])
    rows = [
        (1, None),
        (2, ""),
        (3, random_text(999, 200_000)),
        (4, uppercase_text),
        (4, uppercase_text),
        (None, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "spans")
    result = to_records(toxicity.score(docs, tagger))
    assert_conflicting_columns_preserved(result)
    assert [round(row["score"]) for row in result] == [0, 0, 0, 1, 1, 1]
    assert [len(row["spans"]) for row in result] == [0, 0, 0, 1, 1, 2000]
    assert result[3]["spans"] == [{"start": 5, "stop": 5 + len(INSULT)}]
    non_toxic_df = toxicity.drop_toxic(docs, tagger)
    assert non_toxic_df.columns == docs.columns and values(non_toxic_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, [(1, insulting(0)), (2, random_text(0, 50_000))])
    assert (
        toxicity.drop_toxic(
            docs, toxicity.train(docs, make_labels_df(spark, labels))
        ).count()
        == 2
    )


def test_empty_input(spark, tagger):
    assert not toxicity.score(documents(spark, []), tagger).collect()


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {row["doc_id"]: row["toxic"] for row in stored(sample_dir, "labels")}
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1 for row in rows
    )
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= min_recall
