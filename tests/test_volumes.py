"""Tests for the jobs' shuffle volume and storage footprint. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot.operators import history, marts, sessions
from earshot.operators.joins import apply_bloom_filter
from earshot.plans import incremental, merging
from earshot.queries.marts import enriched_plays
from earshot.session import configured
from earshot.sources.inputs import read_table
from earshot.sources.upserts import KeyedTable
from tests.compare import get_physical_plan, values
from tests.rows import play, utc

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_merge_breaks_ties_by_greatest_payload_without_storing_payloads(
    data, warehouse
):
    def make_play(tiebreaker: str, popularity: int) -> dict:
        return play("10:00:00", unstaged=tiebreaker, popularity=popularity)

    loads = [
        [make_play("m", 2), make_play("c", 9)],
        [make_play("d", 8)],
        [make_play("z", 1)],
    ]
    for rows, expected in zip(loads, [2, 2, 1]):
        merging.stage_new_loads(warehouse, data(raw_plays=rows))
        assert values(
            merging.read_staged_tables(warehouse)["staged_plays"], "popularity"
        ) == [(expected,)]
    parquet_files = Path(warehouse.root).rglob("*.parquet")
    assert not any("raw_data" in pq.read_schema(file).names for file in parquet_files)


def test_bloom_filter_has_no_false_negatives_and_semi_anti_are_complementary(spark):
    df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = df.filter("id % 50 = 0")
    candidates, unmatched = (
        values(apply_bloom_filter(df, keys_df, ["key"], how), "id")
        for how in ("semi", "anti")
    )
    assert set(values(keys_df, "id")) <= set(candidates) and len(candidates) < 110
    assert sorted(candidates + unmatched) == values(df, "id")


def test_read_after_upsert_avoids_shuffling_most_base_rows(spark, warehouse):
    table = KeyedTable(warehouse["numbers"], ["id"])
    table.upsert(spark.range(100).selectExpr("id", "0 AS value"), "base")
    table.upsert(
        spark.range(1).selectExpr("id", "1 AS value"), "next", deleted=spark.range(2)
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert "Exchange" not in get_physical_plan(table.read()).split("FileScan")[0]
        assert values(table.read()) == [(0, 1), *((i, 0) for i in range(2, 100))]


def test_rebuild_merges_renamed_artists_and_uses_zstd_compression(data, warehouse):
    plays = [
        play("10:00:00"),
        play("11:00:00", artist_name="new"),
        play("12:00:00", artist="b"),
    ]
    merging.stage_new_loads(warehouse, data(raw_plays=plays))
    incremental.rebuild_marts(warehouse)
    totals_df = warehouse[incremental.ARTIST_TOTALS_TABLE].read()
    columns = (
        "artist_id",
        "artist_name",
        "total_plays",
        "unique_tracks",
        "days_listened",
    )
    assert values(totals_df, *columns) == [("a", "new", 2, 1, 1), ("b", "b", 1, 1, 1)]
    metadata = map(pq.read_metadata, Path(warehouse.root).rglob("*.parquet"))
    assert {
        meta.row_group(0).column(0).compression for meta in metadata if meta.num_rows
    } == {"ZSTD"}


@pytest.fixture
def enriched(spark, data, warehouse):
    """Store one listener's plays: a session spanning midnight, a later one and a null timestamp."""
    artist_by_time = {
        "23:50:00": "b",
        "2024-01-02T00:05:00Z": "a",
        "2024-01-02T00:10:00Z": "b",
        None: "b",
    }
    plays = [
        play(played_at, artist=artist) for played_at, artist in artist_by_time.items()
    ]
    data_dir = data(raw_plays=[*plays, play("2024-01-02T09:00:00Z", None, None)])
    return warehouse["enriched"].append(enriched_plays(spark, data_dir))


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


@pytest.mark.parametrize("build", [marts.artist_stats, marts.artist_totals])
def test_artist_aggregations_shuffle_once(enriched, build):
    assert count_shuffles(build(enriched)) == 1
    columns = ("artist_id", "total_plays", "unique_tracks", "days_listened")
    assert values(build(enriched), *columns) == [("a", 1, 1, 1), ("b", 3, 1, 2)]


def test_daily_listening_shuffles_once(enriched):
    daily_df = marts.daily_listening(enriched)
    assert count_shuffles(daily_df) == 1
    columns = ("tracks_played", "unique_tracks", "unique_artists", "top_artist")
    assert values(daily_df, *columns) == [
        (1, 1, 1, "b"),
        (1, 1, 1, "b"),
        (3, 1, 2, "a"),
    ]


def test_sessionization_shuffles_plays_once_and_spans_once(enriched):
    df = sessions.listening_sessions(enriched)
    assert count_shuffles(df) == 2
    assert values(df, "session_id", "tracks_played", "artists") == [
        (1, 3, "b, a"),
        (2, 1, ""),
    ]


def test_preaggregation_shuffles_once_by_track_and_once_by_artist(spark, data):
    plays = [
        play("10:00:00", artist=artist, loaded=f"2024-0{month}-15")
        for month, artist in enumerate("ab", 1)
    ]
    raw_df = read_table(spark, data(raw_plays=plays), "raw_plays")
    counts_df = history.preaggregate_artist_plays(
        raw_df, [utc("2024-02-01"), utc("2024-03-01")]
    )
    assert count_shuffles(counts_df) == 2
    columns = ("artist_id", "first", "after", "plays")
    assert values(counts_df.filter("by_track"), *columns) == [
        ("a", 0, 1, 1),
        ("b", 1, 2, 1),
    ]
