"""Tests that benchmark leak detection meets its target recall without false positives."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm import queries
from earshot.llm.decontamination import (
    Matcher,
    SearchConfig,
    find_best_match_end,
    drop_leaks,
    find_leaks,
)
from earshot.llm.words import split_words
from tests.compare import to_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_df,
    random_text,
    stored,
    with_conflicting_columns,
)

ITEMS = [
    random_text(100 + length, length) for length in (5, 6, 9, 15, 16, 24, 40, 75, 300)
]


def reference_edit_distances(item, text) -> list[int]:
    """Return, per end position in ``text``, the minimum edit distance of a passage to ``item``."""
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(item: str, num_edits: int, rng: random.Random) -> str:
    words = item.split()
    for pos in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[pos : pos + 1] = rng.choice([[], ["other"], ["other", words[pos]]])
    return " ".join(words)


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, item_id="int64", text="string")


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd"))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    distances = reference_edit_distances(item, text)
    assert find_best_match_end(item, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_split_words_ignores_case_and_punctuation_across_scripts():
    words = split_words(pa.array(["Straße,x2 “É”—y", "", "中文 e\u0301"]))
    actual = [words.vocabulary[word_id] for word_id in words.kinds]
    assert actual == ["strasse", "x2", "é", "y", "中", "文", "e\u0301"]
    assert words.bounds.tolist() == [0, 4, 4, 7] and words.starts[4:].tolist() == [
        0,
        3,
        7,
    ]


@pytest.mark.parametrize("recall", [0.95, 0.99])
def test_meets_target_recall_at_max_edits(recall):
    rng = random.Random(0)
    matcher = Matcher(range(len(ITEMS)), pa.array(ITEMS), SearchConfig(recall=recall))
    expected_ids = [item_id for item_id in range(len(ITEMS)) for _ in range(150)]
    edited_items = (
        apply_random_edits(ITEMS[item], len(ITEMS[item].split()) // 5, rng)
        for item in expected_ids
    )
    texts = [
        f"{random_text(n, 20)} {edited} {random_text(n + 1, 20)}"
        for n, edited in enumerate(edited_items, 999)
    ]
    results = matcher.matches(pa.array(texts)).to_pylist()
    hits = [
        [match["item_id"] for match in doc_matches] == [item]
        for doc_matches, item in zip(results, expected_ids)
    ]
    assert sum(hits) / len(hits) >= recall
    for text, matches in list(zip(texts, results))[::15]:
        for match in matches:
            item = ITEMS[match["item_id"]].split()
            passage = text.encode()[match["start"] : match["stop"]].decode()
            assert match["edits"] == min(reference_edit_distances(item, text.split()))
            assert match["edits"] == reference_edit_distances(item, passage.split())[-1]


def test_matches_all_exact_copies_and_no_dissimilar_texts():
    items = [random_text(seed, 5 + seed % 40) for seed in range(400)]
    matcher = Matcher(range(400), pa.array(items), SearchConfig())
    for item_id, matches in enumerate(matcher.matches(pa.array(items)).to_pylist()):
        assert [(match["item_id"], match["edits"]) for match in matches] == [
            (item_id, 0)
        ]
    dissimilar_texts = [
        " ".join(item.split()[offset::2]) for item in items for offset in (0, 1)
    ]
    assert not len(matcher.matches(pa.array(dissimilar_texts)).flatten())


@pytest.mark.parametrize("block_bytes", [400_000, 1 << 20])
def test_handles_edge_case_rows(spark, block_bytes):
    head, tail = ITEMS[6][:130], ITEMS[6][130:]
    reformatted = ITEMS[3].upper().replace(" ", "!!\n")
    rows = [
        (1, None),
        (2, ""),
        (3, head),
        (4, tail),
        (5, "so it is"),
        (6, reformatted),
        (6, reformatted),
    ]
    rows.append((None, f"{random_text(7, 300_000)} {ITEMS[8]} {ITEMS[0]}"))
    items = [
        *enumerate(ITEMS),
        (20, ITEMS[3]),
        (21, None),
        (22, ""),
        (None, "so it is"),
    ]
    items.append((23, random_text(8, 100_000)))
    docs_df = with_conflicting_columns(documents(spark, rows), "matches")
    benchmark_df = make_benchmark_df(spark, items)
    result = to_records(
        find_leaks(docs_df, benchmark_df, SearchConfig(block_bytes=block_bytes))
    )
    assert_conflicting_columns_preserved(result)
    actual = {
        row["doc_id"]: [match["item_id"] for match in row["matches"]] for row in result
    }
    assert len(result) == len(rows)
    assert actual == {**dict.fromkeys(range(1, 6), []), 6: [3], None: [0, 8]}
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and values(clean_df, "doc_id", "text") == rows[:5]
    )


def test_handles_empty_documents_and_empty_benchmark(spark):
    assert not find_leaks(
        documents(spark, []), make_benchmark_df(spark, enumerate(ITEMS))
    ).collect()
    assert (
        drop_leaks(
            documents(spark, enumerate(ITEMS)), make_benchmark_df(spark, [])
        ).count()
        == 9
    )


def test_benchmark_leaks_flags_only_contaminated_documents(spark, sample_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"[^\W_]+", row["text"].casefold()))

    items = [normalize_text(row) for row in stored(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row) for row in stored(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    actual = values(
        queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
    )
    assert actual == sorted(expected) and any(
        contaminated for _, contaminated in actual
    )
