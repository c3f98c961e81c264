"""Tests for warehouse state after batch jobs, including interrupted runs and reruns."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot.operators import staging
from earshot.plans import upkeep
from earshot.plans.refresh import STEPS, Loaded, backfill, refresh
from earshot.plans.serving import query_marts
from earshot.plans.snapshots import read_history
from earshot.queries import catalogue, dashboard, marts, playlists
from earshot.sources.inputs import read_table
from tests.compare import assert_same, run_definition, to_records, values
from tests.odd_tables import generate_edge_case_tables
from tests.rows import make_page, play, utc
from tests.test_incremental import MART_QUERY_NAMES


def test_refresh_resumed_after_each_step_matches_reference(
    spark, odd_dir, data, warehouse
):
    for step in [*STEPS, None]:
        load_counts = refresh(warehouse, odd_dir, utc("2024-05-02"), stop_after=step)

    expected = [
        run_definition(name, odd_dir).num_rows
        for name in ("flatten_plays", "landed_features")
    ]
    landed = {
        name: to_records(warehouse[name].read())
        for name in ("raw_plays", "raw_features")
    }
    assert load_counts == Loaded(*expected) == Loaded(*map(len, landed.values()))
    combined_dir = data(
        **{
            name: generate_edge_case_tables()[name] + rows
            for name, rows in landed.items()
        }
    )
    for table, name in {**MART_QUERY_NAMES, "quality_report": "quality_report"}.items():
        assert_same(warehouse[table].read(), run_definition(name, combined_dir))
    for view in ("staged_plays", "staged_features"):
        assert_same(spark.table(view), run_definition(view, combined_dir))
    assert not warehouse["quality_report"].read().filter("NOT passed").isEmpty()
    assert len(warehouse["artist_history"].runs()) == 1


def test_daily_refresh_parses_existing_raw_rows_once(
    spark, data, warehouse, monkeypatch
):
    parsed_dfs, type_plays = [], staging.type_plays
    monkeypatch.setattr(
        staging, "type_plays", lambda df: parsed_dfs.append(df) or type_plays(df)
    )
    data_dir = data(
        raw_plays=[play("10:00:00")] * 5, play_pages=[make_page({"items": [{}]})]
    )
    catalogue()["daily_refresh"](spark, data_dir, root=warehouse.root)
    assert [df.count() for df in parsed_dfs] == [5, 1]


def test_daily_runs_store_each_play_once_and_keep_it_queryable(data, warehouse):
    data_dir = data(raw_plays=[play("10:00:00"), play("11:00:00")])
    for day in ("2024-05-01", "2024-05-02"):
        refresh(warehouse, data_dir, utc(day))
    file_metadata = map(pq.read_metadata, Path(warehouse.root).rglob("*.parquet"))
    assert (
        sum(meta.num_rows for meta in file_metadata if "played_at" in meta.schema.names)
        == 2
    )
    assert values(
        query_marts(warehouse, "SELECT count(*) AS plays FROM staged_plays")
    ) == [(2,)]


def test_initial_snapshot_excludes_already_landed_pages(spark, data, warehouse):
    item = {
        "played_at": "2024-04-30T10:00:00Z",
        "track": {"id": "t", "artists": [{"id": "a"}]},
    }
    data_dir = data(
        raw_plays=[play("10:00:00")], play_pages=[make_page({"items": [item]})]
    )
    refresh(warehouse, data_dir, utc("2024-05-02"), stop_after="land_features")
    catalogue()["daily_refresh"](spark, data_dir, root=warehouse.root)
    history = values(read_history(warehouse), "total_plays", "valid_to")
    assert history == [(1, utc("2024-05-02")), (2, None)]


@pytest.mark.parametrize("rebuild", [True, False])
def test_daily_runs_build_warehouse_from_api_pages_only(
    tmp_path_factory, warehouse, rebuild
):
    for day, times in [("2024-05-01", ["10:00"]), ("2024-05-02", ["10:00", "10:20"])]:
        track = {"id": "t", "artists": [{"id": "a"}]}
        items = [
            {"played_at": f"2024-04-30T{time}:00Z", "track": track} for time in times
        ]
        data_dir = tmp_path_factory.mktemp("pages")
        page = make_page({"items": items}, pull=day, extracted=day)
        (data_dir / "play_pages.jsonl").write_text(
            json.dumps(page, default=lambda t: t.isoformat())
        )
        (data_dir / "feature_pages.jsonl").touch()
        assert refresh(warehouse, str(data_dir), utc(day), rebuild=rebuild) == Loaded(
            len(times), 0
        )
    history = values(read_history(warehouse), "total_plays", "valid_to")
    assert history == [(1, utc("2024-05-02")), (2, None)]


def test_rebuild_replaces_marts_and_panels_and_partial_build_is_not_served(
    spark, data, warehouse
):
    for listener in (1, 2):
        data_dir = data(raw_plays=[play("10:00:00", listener=listener)])
        dashboard.dashboard_refresh(spark, data_dir, root=warehouse.root)
    assert values(warehouse["panel_top_artists"].read(), "listener_id") == [(2,)]

    warehouse["dim_artists"].replace(
        warehouse["dim_artists"].read().limit(0), run="unfinished"
    )
    query = "SELECT listener_id FROM dim_artists WHERE artist_name = :name"
    assert values(query_marts(warehouse, query, name="a")) == [(2,)]


def test_reports_can_read_warehouse_instead_of_raw_tables(spark, odd_dir, warehouse):
    marts.build_marts(spark, odd_dir, root=warehouse.root)
    for name in (
        "local_daily_listening",
        "check_unique",
        "mood_transitions",
        "listened_time",
    ):
        assert_same(
            catalogue()[name](spark, warehouse.root), run_definition(name, odd_dir)
        )


def test_compaction_preserves_staged_plays_and_is_idempotent(spark, odd_dir, warehouse):
    compacted_df = upkeep.compact_raw_plays(
        warehouse, read_table(spark, odd_dir, "raw_plays")
    )
    assert_same(
        staging.stage_plays(compacted_df), run_definition("staged_plays", odd_dir)
    )

    upkeep.compact_raw_plays(warehouse, compacted_df)
    table = warehouse["compacted_raw_plays"]
    assert_same(
        table.read(), compacted_df, ["listener_id", "raw_data", "loaded_at", "batch_id"]
    )
    assert Path(*table.folders(), "play_date=2024-03-01").is_dir()


def test_playlist_library_reflects_latest_pull_regardless_of_sync_order(
    spark, data, warehouse
):
    def sync(listener: int, day: str, playlist: str) -> list[tuple]:
        pull = {
            "listener": listener,
            "pull": day,
            "extracted": day,
            "playlist": playlist,
        }
        data_dir = data(
            playlist_pages=[
                make_page({"items": [{"id": playlist}]}, **pull),
                make_page(None, 50, **pull),
            ],
            playlist_item_pages=[
                make_page({"items": [{"track": {"id": "t"}}] * 2}, **pull)
            ],
        )
        library_df = playlists.playlist_sync(spark, data_dir, root=warehouse.root)
        return values(library_df, "playlist_id", "stored_entries")

    sync(2, "2024-01-01", "kept")
    sync(1, "2024-02-01", "gone")
    expected = [("kept", 2), ("new", 2)]
    assert sync(1, "2024-03-01", "new") == expected
    assert sync(1, "2024-03-01", "new") == expected
    assert sync(1, "2024-01-01", "stale") == expected
    assert warehouse["raw_playlist_items"].read().count() == 10
    assert warehouse["unreadable_playlists"].read().count() == 5


def test_backfill_loads_records_beyond_max_items_exactly_once(data, warehouse):
    def make_item(minute: int) -> dict:
        return {
            "played_at": f"2024-01-01T10:0{minute}:00Z",
            "track": {"id": f"t{minute // 2}"},
        }

    features = [{"id": track, "energy": 1} for track in ("t0", "t1", "unplayed")]
    data_dir = data(
        play_pages=[
            make_page({"items": [make_item(n)], "cursors": {"before": "1"}}, n)
            for n in range(3)
        ],
        feature_pages=[make_page({"audio_features": features})],
    )
    assert refresh(
        warehouse, data_dir, utc("2024-05-02"), "land_features", 1
    ) == Loaded(1, 1)
    assert backfill(warehouse, data_dir, max_items=2) == Loaded(1, 0)
    assert backfill(warehouse, data_dir, rebuild=False) == Loaded(1, 1)
    assert backfill(warehouse, data_dir, rebuild=False) == Loaded(0, 0)
    query = "SELECT track_id, play_count, energy FROM dim_tracks"
    assert values(query_marts(warehouse, query)) == [("t0", 2, 1), ("t1", 1, 1)]


def test_catalogue_sync_keeps_latest_non_null_value_per_field(spark, data, warehouse):
    def sync(day: str, *tracks: dict) -> list[tuple]:
        pages = [
            make_page({"items": [{"track": track} for track in tracks]}, extracted=day)
        ]
        data_dir = data(play_pages=[*pages, make_page(None, 1)])
        return values(
            catalogue()["catalogue_sync"](spark, data_dir, root=warehouse.root)
        )

    guest_track = {"artists": [{"id": ""}, {"id": "g", "name": "Guest"}]}
    sync(
        "2024-02-01",
        {"id": "t", "name": "Newer"},
        {"id": "t", "name": "New"},
        guest_track,
    )
    old_track = {"id": "t", "name": "Old", "duration_ms": 5, "artists": [{"id": "g"}]}
    seen_range = utc("2024-01-01"), utc("2024-02-01")
    expected = [
        ("artist", "g", "Guest", None, None, None, 1, *seen_range),
        ("track", "t", "New", None, 5, "g", 3, *seen_range),
    ]
    assert sync("2024-01-01", old_track) == sync("2024-01-01", old_track) == expected
    assert warehouse["unreadable_plays"].read().count() == 3
