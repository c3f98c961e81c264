"""Tests for the SCD Type 2 artist snapshot job."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import PySparkException

from earshot.plans.snapshots import snapshot_artists, read_history, superseded
from earshot.queries import history
from tests.compare import assert_same, run_definition, get_physical_plan, values
from tests.rows import play, utc


@pytest.fixture
def snapshot(spark, warehouse):
    """Return a function that snapshots (artist, plays, energy) rows on a day in January 2024."""

    def run_snapshot(day: int, *rows: str):
        totals_df = spark.sql(
            f"""SELECT 1L AS listener_id, string(artist) AS artist_id, total_plays, avg_energy,
                1 AS unique_tracks, double(NULL) AS total_minutes
            FROM VALUES {", ".join(rows)} AS totals (artist, total_plays, avg_energy)"""
        )
        snapshot_artists(warehouse, totals_df, utc(f"2024-01-{day:02d}"))

    return run_snapshot


def read_history_versions(warehouse) -> list[tuple]:
    columns = ("artist_id", "total_plays", "avg_energy", "valid_from", "valid_to")
    return [
        (*row, valid_from.day, valid_to and valid_to.day)
        for *row, valid_from, valid_to in values(read_history(warehouse), *columns)
    ]


def test_only_tracked_changes_create_versions_and_missing_keys_stay_current(
    snapshot, warehouse
):
    snapshot(1, "('a', 1, 10)")
    snapshot(1, "('a', 1, 10)")
    snapshot(2, "('a', 1, 20)")
    assert read_history_versions(warehouse) == [("a", 1, 10, 1, None)]
    snapshot(3, "('a', 2, 30)")
    snapshot(4, "('b', 1, 40)")
    assert read_history_versions(warehouse) == [
        ("a", 1, 10, 1, 3),
        ("a", 2, 30, 3, None),
        ("b", 1, 40, 4, None),
    ]
    assert len(set(values(read_history(warehouse), "scd_id"))) == 3


@pytest.mark.parametrize(
    ("day", "rows", "complaint"),
    [
        (9, ["(NULL, 1, 10)"], "null or repeated"),
        (9, ["('b', 1, 10)", "('b', 1, 10)"], "null or repeated"),
        (5, ["('a', 2, 10)"], "not later than the open version"),
        (4, ["('a', 2, 10)"], "not later than the open version"),
    ],
)
def test_rejected_snapshot_leaves_history_unchanged(
    snapshot, warehouse, day, rows, complaint
):
    snapshot(5, "('a', 1, 10)")
    with pytest.raises(PySparkException, match=complaint):
        snapshot(day, *rows)
    assert read_history_versions(warehouse) == [("a", 1, 10, 5, None)]


def test_backfill_resumes_from_any_snapshot_and_writes_closed_versions_once(
    spark, odd_dir, warehouse
):
    for snapshot_count in (1, 2, 3, 4, 4):
        timestamps = history.MONTHLY_STAMPS[:snapshot_count]
        history.artist_snapshot(spark, odd_dir, timestamps, root=warehouse.root)
    expected = run_definition("artist_snapshot", odd_dir)
    closed_count = (
        warehouse["artist_history"].read().filter("valid_to IS NOT NULL").count()
    )
    assert closed_count == expected.num_rows - expected["valid_to"].null_count > 0

    for path in superseded(warehouse):
        shutil.rmtree(path)
    assert_same(read_history(warehouse), expected)


def test_reports_and_sql_read_persisted_history(spark, data, warehouse):
    loads = {
        "10:00:00": ("a", "01"),
        "11:00:00": ("b", "03"),
        "2024-04-01T00:00:00Z": ("b", "04"),
    }
    plays = [
        play(ts, artist=artist, loaded=f"2024-{month}-09")
        for ts, (artist, month) in loads.items()
    ]
    data_dir = data(raw_plays=plays)
    lookup_df = history.artist_history_lookup(spark, data_dir, root=warehouse.root)
    assert values(lookup_df, "artist_id", "known_plays") == [
        ("a", None),
        ("b", None),
        ("b", 1),
    ]

    changes_df = history.taste_changes(spark, warehouse.root)
    assert "from_json" not in get_physical_plan(changes_df)
    assert values(changes_df, "artist_id", "plays_change") == [
        ("a", None),
        ("b", None),
        ("b", 1),
    ]
    ranks_df = history.query_artist_history(spark, warehouse.root)
    assert values(ranks_df, "artist_id", "rank", "past_rank") == [
        ("a", 2, 1),
        ("b", 1, None),
    ]
