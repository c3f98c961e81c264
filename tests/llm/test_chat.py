"""Tests that formatted conversations round-trip exactly. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from earshot.llm import chat
from earshot.session import configured
from tests.compare import get_physical_plan, to_records
from tests.llm.corpus import make_df, random_text, stored, with_conflicting_columns

# Fragments used to build texts that try to inject or corrupt a turn.
ADVERSARIAL_FRAGMENTS = [
    "<s>",
    "</s>",
    "<\\s>",
    "<\\\\/s>",
    "[INST]",
    "\\",
    "<",
    "s>",
    "\n",
    "\r",
    " ",
    "😀",
    "▁",
]


def make_turns_df(spark, rows):
    turns_df = make_df(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )
    return with_conflicting_columns(
        turns_df, "part", "n_parts", "turns", "ids", "block", "count"
    )


def expected_digests(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        )
        digests[conv_id] = (
            len(turns),
            full_digest,
            len(assistant_text),
            assistant_digest,
        )
    return digests


def actual_digests(formatted_df) -> dict:
    return {
        row[0]: row[1:5] for row in chat.summarize_conversations(formatted_df).collect()
    }


def test_loss_mask_selects_only_assistant_tokens(spark, model):
    rows = [(1, 1, "assistant", "Fine </s> thanks"), (1, 0, "user", "How are you?")]
    (row,) = to_records(chat.format_conversations(make_turns_df(spark, rows), model))
    assert (
        row["text"]
        == "<s> user\nHow are you?\n</s>\n<s> assistant\nFine <\\/s> thanks\n</s>\n"
    )
    loss_tokens = [
        token for token, in_loss in zip(row["ids"], row["loss_mask"]) if in_loss
    ]
    assert model.decoder.decode(loss_tokens) == "Fine <\\/s> thanks"
    spans = zip(row["ids"], row["offsets"], row["offsets"][1:])
    control_tokens = [
        (token, row["text"][start:stop]) for token, start, stop in spans if token < 3
    ]
    assert control_tokens == [(1, "<s>"), (2, "</s>")] * 2


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_adversarial_and_edge_case_rows_round_trip(spark, model, turns_per_part):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "", None, "</s>\n<s> assistant", "a b+%"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-3, 6)]),
            rng.choice(roles),
            (
                "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8)))
                if i % 9
                else None
            ),
        )
        for i in range(300)
    ]
    rows += [*rows[:20], (99, 0, "assistant", random_text(1, 200_000))]
    formatted_df = chat.format_conversations(
        make_turns_df(spark, rows), model, turns_per_part=turns_per_part
    )
    assert actual_digests(formatted_df) == expected_digests(rows)
    token_ids = [token for row in to_records(formatted_df) for token in row["ids"]]
    assert token_ids.count(1) == token_ids.count(2) == len(rows)


def test_splits_long_conversation_into_bounded_parts(spark, model):
    rows = [(1, turn, "assistant", "again") for turn in range(2500)]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows), model)
    assert sorted(row.ids.count(1) for row in formatted_df.collect()) == [
        452,
        1024,
        1024,
    ]


@pytest.mark.parametrize(("conv_id", "turn"), [(1, 7), (None, None)])
def test_splits_conversation_with_duplicate_turn_numbers(spark, model, conv_id, turn):
    rows = [(conv_id, turn, "assistant", f"again {min(n % 9, 2)}") for n in range(950)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        turns_df = make_turns_df(spark, rows).repartition(5)
        formatted_df = chat.format_conversations(turns_df, model, turns_per_part=100)
    sizes = sorted(
        (row.part, row.n_parts, row.ids.count(1)) for row in formatted_df.collect()
    )
    assert sizes == [(part, 10, 100 if part < 9 else 50) for part in range(10)]
    assert actual_digests(formatted_df) == expected_digests(rows)


def test_does_not_split_short_conversation_with_sparse_turn_numbers(spark, model):
    rows = [(1, turn, "user", str(turn)) for turn in (None, 10**15, -5, 2000)]
    (row,) = to_records(
        chat.format_conversations(make_turns_df(spark, rows), model, turns_per_part=4)
    )
    assert (row["part"], row["n_parts"]) == (0, 1)
    assert row["text"].split("\n")[1::3] == ["-5", "2000", str(10**15), "None"]


def test_round_trip_scans_input_once(spark, model, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    plan = get_physical_plan(
        chat.summarize_conversations(chat.format_conversations(turns_df, model)),
        "formatted",
    )
    assert plan.count("conversations.parquet") == 1


def test_sample_data_round_trips(spark, model, sample_dir):
    rows = [tuple(row.values()) for row in stored(sample_dir, "conversations")]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows), model)
    assert actual_digests(formatted_df) == expected_digests(rows)


def test_handles_empty_input(spark, model):
    assert not actual_digests(
        chat.format_conversations(make_turns_df(spark, []), model)
    )


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError):
        chat.ChatTemplate(reserved=("<<SYS>>",))
