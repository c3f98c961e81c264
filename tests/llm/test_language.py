"""Tests for language identification: held-out accuracy and rejection of low-confidence texts."""

from __future__ import annotations

import zlib

import pytest

from earshot.llm import language, queries
from tests.compare import to_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    random_text,
    stored,
    with_conflicting_columns,
)

# Syllables for two synthetic languages.
SYLLABLES = {"hard": "kra tok pri gut dak brek stu", "soft": "lia mio sé hui nao ël ya"}


def labelled(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, lang="string", text="string"), "label", "used"
    )


@pytest.fixture(scope="module")
def languages(spark) -> language.LanguageModel:
    rows = [
        (name, random_text(seed, 200, SYLLABLES[name]))
        for name in SYLLABLES
        for seed in range(30)
    ]
    edge_cases = [
        (None, "no label"),
        ("none", None),
        ("digits", "123"),
        *[("soft", "lia lia")] * 500,
    ]
    return language.train(
        labelled(spark, [*rows, *edge_cases]), dictionary_bytes=20_000
    )


def test_trains_only_on_labelled_texts_with_letters(languages):
    assert [(name, len(text)) for name, text in languages.dictionaries.items()] == [
        ("soft", 20_000),
        ("hard", 20_000),
    ]


def test_handles_edge_case_rows(spark, languages):
    hard_text, soft_text = (
        random_text(99, 300, syllables) for syllables in SYLLABLES.values()
    )
    long_text = f"{hard_text} {random_text(5, 300_000, SYLLABLES['soft'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, hard_text.upper()),
        (4, soft_text),
        (4, soft_text),
    ]
    rows.append((None, long_text))
    result = to_records(
        language.identify_language(
            with_conflicting_columns(documents(spark, rows), "margin"), languages
        )
    )
    assert_conflicting_columns_preserved(result)
    assert [row["language"] for row in result] == ["und"] * 3 + ["hard"] + ["soft"] * 3
    assert [row["margin"] > 0 for row in result] == [False] * 3 + [True] * 4


def test_rejects_mixed_and_unknown_languages(spark, languages):
    mixed = " ".join(
        random_text(99, 900, syllables)[:4000] for syllables in SYLLABLES.values()
    )
    docs_df = documents(spark, [(1, mixed), (2, random_text(0, 50, "жу ко ми"))])
    mixed, unknown = language.identify_language(
        docs_df, languages, min_margin=0.1
    ).collect()
    assert mixed.closest in SYLLABLES and mixed.language == "und"
    assert (unknown.closest, unknown.margin, unknown.language) == ("soft", 0, "und")


def test_handles_empty_input_and_empty_model(spark, languages):
    assert not language.identify_language(documents(spark, []), languages).collect()
    empty_model = language.train(labelled(spark, []))
    predictions_df = language.identify_language(
        documents(spark, [(1, "words")]), empty_model
    )
    assert values(predictions_df, "closest", "margin", "language") == [
        ("und", 0, "und")
    ]


def test_train_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language.train(
            labelled(spark, [(name, "text") for name in "abc"]), max_languages=2
        )


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98
