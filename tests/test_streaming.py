"""Compare streaming and batch results, with out-of-order rows and a restart after each file."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.compute as pc
import pytest
from earshot.queries.readers import read_features
from earshot.sources.inputs import read_stream
from earshot.sources.scratch import materialize
from earshot.streaming import daily, features, plays, sessions
from tests.compare import assert_same, run_definition, to_records, values
from tests.odd_tables import generate_edge_case_tables
from tests.rows import make_page, play, write_table

PLAY_COLUMNS = ("listener_id", "played_at_text", "track_id", "played_at")
AUDIO_COLUMNS = (
    "avg_energy",
    "avg_valence",
    "avg_danceability",
    "avg_tempo",
    "dominant_mood",
)


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Provide a function that writes rows to a new input file and returns the input stream."""
    input_dir = tmp_path_factory.mktemp("inbox")

    def write_batch(table_name: str, rows: list[dict]):
        write_table(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table_name, rows
        )
        return read_stream(spark, str(input_dir), table_name)

    return write_batch


@pytest.fixture(scope="module")
def known_features(spark, odd_dir):
    return materialize(read_features(spark, odd_dir))


@pytest.fixture(scope="module")
def agreeing_arrivals(odd_dir) -> list[list[dict]]:
    """Batch the edge-case plays out of order; duplicates are exact so results are deterministic."""
    rows = to_records(
        run_definition("current_play_deliveries", odd_dir).sort_by("raw_data")
    )
    return [rows[0::3], rows[1::3] + rows[0::6], rows[2::3] + rows[0::5]]


def delete_last_commit(warehouse) -> None:
    """Simulate a crash between writing the last batch's output and committing its checkpoint."""
    (commits_dir,) = Path(warehouse.root).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_commit.name}*"):
        path.unlink()


def drop_null_timestamps(table, column: str = "played_at"):
    return table.filter(pc.field(column).is_valid())


def test_ingest_quarantines_unreadable_pages_and_is_idempotent_on_replay(
    warehouse, deliver
):
    pages_df = deliver("play_pages", [make_page({"items": [{}]}), make_page(None, 1)])
    plays.ingest_pages(warehouse, pages_df).drain()
    delete_last_commit(warehouse)
    plays.ingest_pages(
        warehouse, deliver("play_pages", [make_page({"items": [{}, {}]}, 2)])
    ).drain()
    assert warehouse["raw_plays"].read().count() == 3
    assert values(warehouse["unreadable_plays"].read(), "page_no", "reason") == [
        (1, "no body")
    ]


def test_deduplication_keeps_state_across_restarts_and_accepts_late_data(
    spark, warehouse, deliver
):
    original_conf = spark.conf.getAll
    bad_row = play("today", loaded="2024-01-02")
    for rows in (
        [play("10:00:00", popularity=1, loaded="2024-01-02"), bad_row],
        [play("10:05:00", popularity=2, loaded="2024-06-01")],
        [play("10:00:00", popularity=3, loaded="2024-06-02")],
        [play("09:00:00", popularity=4, loaded="2024-01-01")],
    ):
        plays.deduplicate_plays(warehouse, deliver("raw_plays", rows)).drain(2)
    stored_rows = values(plays.deduplicated_plays(warehouse), "popularity")
    assert [popularity for (popularity,) in stored_rows] == [1, 2, 4]
    assert values(plays.read_untimed_deliveries(warehouse), "raw_data") == [
        (bad_row["raw_data"],)
    ]
    assert spark.conf.getAll == original_conf


def test_features_match_batch_with_out_of_order_loads(odd_dir, warehouse, deliver):
    rows = generate_edge_case_tables()["raw_features"]
    for offset in range(3):
        features.upsert_features(
            warehouse, deliver("raw_features", rows[offset::3])
        ).drain(2)
        delete_last_commit(warehouse)
    assert_same(
        features.current_features(warehouse).read(),
        run_definition("staged_features", odd_dir),
    )


def test_daily_totals_match_batch_with_out_of_order_plays(
    odd_dir, warehouse, deliver, known_features, agreeing_arrivals
):
    for rows in agreeing_arrivals:
        daily.keep_daily_totals(
            warehouse, deliver("raw_plays", rows), known_features
        ).drain(2)
        delete_last_commit(warehouse)
    expected = drop_null_timestamps(
        run_definition("daily_listening", odd_dir), "play_date"
    )
    assert_same(daily.streamed_days(warehouse).read(), expected)


def test_sessions_match_batch_with_out_of_order_plays(
    odd_dir, warehouse, deliver, known_features, agreeing_arrivals
):
    for rows in agreeing_arrivals:
        sessions.keep_sessions(
            warehouse, deliver("raw_plays", rows), known_features
        ).drain(2)
        delete_last_commit(warehouse)
    sessions.close_sessions(warehouse)
    expected = run_definition("listening_sessions", odd_dir).drop_columns("session_id")
    assert_same(sessions.read_sessions(warehouse), expected)
    assert sessions.read_sessions(warehouse, closed=False).isEmpty()


def test_sessions_close_as_time_advances_and_late_play_merges_closed_sessions(
    warehouse, deliver, known_features
):
    def ingest_and_get_sizes(*rows: dict) -> list[list[tuple]]:
        sessions.keep_sessions(
            warehouse, deliver("raw_plays", rows), known_features
        ).drain(2)
        session_dfs = (
            sessions.read_sessions(warehouse, closed) for closed in (True, False)
        )
        return [values(df, "listener_id", "tracks_played") for df in session_dfs]

    initial_plays = [
        play(time, loaded="2024-01-02") for time in ("10:00:00", "11:00:00")
    ]
    assert ingest_and_get_sizes(*initial_plays) == [[], [(1, 1), (1, 1)]]
    other_listener_play = play("2024-01-09T10:00:00Z", listener=2, loaded="2024-01-10")
    assert ingest_and_get_sizes(other_listener_play) == [[(1, 1), (1, 1)], [(2, 1)]]
    assert ingest_and_get_sizes(play("10:30:00", loaded="2024-01-10")) == [
        [(1, 3)],
        [(2, 1)],
    ]
