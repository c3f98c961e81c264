"""Tests that incremental marts match a full rebuild in any load order and write only changes."""

from __future__ import annotations

import shutil

from earshot.plans import incremental, merging, serving
from earshot.plans.dashboard import refresh_dashboard
from earshot.plans.marts import MARTS
from earshot.sources.inputs import read_table
from tests.compare import assert_same, run_definition, values
from tests.odd_tables import generate_edge_case_tables
from tests.rows import play, sound, utc, write_table

MART_QUERY_NAMES = dict(
    zip(MARTS, ["artist_stats", "track_stats", "daily_listening", "listening_sessions"])
)


def assert_marts_match_reference(marts: dict, data_dir: str) -> None:
    for table, name in MART_QUERY_NAMES.items():
        assert_same(
            marts[table].drop("first_run", "changed_run"),
            run_definition(name, data_dir),
        )


def merge(warehouse, data_dir: str, mart_names=MARTS) -> dict:
    merging.stage_new_loads(warehouse, data_dir)
    return incremental.upsert_marts(warehouse, mart_names)


def test_merged_marts_match_full_rebuild_after_each_run(data, warehouse):
    initial = [
        play(time, loaded="2024-01-02") for time in ("06:00:00", "10:00:00", "11:00:00")
    ]
    other_listener_play = {"at": "20:00:00", "track": "other", "listener": 2}
    loads = {
        "2024-01-03": (
            [*initial, play(**other_listener_play, loaded="2024-01-02")],
            [sound("t", "2024-01-02"), sound("other", "2024-01-02")],
        ),
        # A late-arriving play merges two sessions. Redelivering unchanged records is a no-op.
        "2024-01-04": (
            [
                play("10:30:00", "late", "b", loaded="2024-01-03"),
                play(None, loaded="2024-01-03"),
                play(**other_listener_play, loaded="2024-01-03"),
            ],
            [sound("other", "2024-01-03")],
        ),
        # A new first session shifts all session IDs. Reloaded plays change a duration and an artist.
        "2024-01-05": (
            [
                play("01:00:00", loaded="2024-01-04"),
                play("11:00:00", duration_ms=1, loaded="2024-01-04"),
                play("10:30:00", "late", "c", loaded="2024-01-04"),
            ],
            [],
        ),
        # New and updated audio features affect plays loaded in earlier runs.
        "2024-01-06": (
            [],
            [sound("late", "2024-01-05", energy=1), sound("t", "2024-01-05", tempo=9)],
        ),
    }
    data_dir = data(
        raw_plays=[row for plays, _ in loads.values() for row in plays],
        raw_features=[row for _, features in loads.values() for row in features],
    )
    cumulative_plays, cumulative_features = [], []
    for cutoff, (plays, features) in loads.items():
        cumulative_plays += plays
        cumulative_features += features
        cumulative_dir = data(
            raw_plays=cumulative_plays, raw_features=cumulative_features
        )
        for _ in ("run", "repeat"):
            merging.stage_new_loads(warehouse, data_dir, utc(cutoff))
            marts = incremental.upsert_marts(warehouse, MARTS)
        assert_marts_match_reference(marts, cumulative_dir)

    daily_df = marts["fct_daily_listening"]
    artists_df = marts["dim_artists"]
    assert values(daily_df, "listener_id", "first_run") == [(1, 1), (1, 2), (2, 1)]
    assert values(artists_df, "artist_id", "changed_run") == [
        ("a", 1),
        ("a", 3),
        ("c", 3),
    ]
    for name in MARTS:
        assert len(warehouse[f"merged_{name}"].runs()) == len(loads)
        assert warehouse[f"merged_{name}"].read().filter("listener_id = 2").count() == 1
    assert_marts_match_reference(incremental.rebuild_marts(warehouse), cumulative_dir)


def test_out_of_order_edge_case_rows_match_full_rebuild(odd_dir, data, warehouse):
    for batch in range(3):
        tables = {
            name: generate_edge_case_tables()[name][batch::3]
            for name in ("raw_plays", "raw_features")
        }
        marts = merge(warehouse, data(**tables))
    assert_marts_match_reference(marts, odd_dir)
    for name, staged_df in merging.read_staged_tables(warehouse).items():
        assert_same(staged_df, run_definition(name, odd_dir))


def test_overwritten_file_is_reprocessed(tmp_path, warehouse):
    data_dir = tmp_path / "a folder with 100% odd name"
    data_dir.mkdir()
    for times in (["10:00:00"], ["10:00:00", "09:00:00"]):
        write_table(data_dir / "raw_plays.parquet", "raw_plays", map(play, times))
        merging.stage_new_loads(warehouse, str(data_dir))
    assert merging.read_staged_tables(warehouse)["staged_plays"].count() == 2


def test_mart_is_rebuilt_when_unprocessed_changes_were_vacuumed(data, warehouse):
    merge(warehouse, data(raw_plays=[play("10:00:00")]), ["dim_artists"])
    merging.stage_new_loads(warehouse, data(raw_plays=[play("10:00:00", artist="b")]))
    plays = merging.merged_plays(warehouse)
    plays.replace(plays.read(), "folded")
    for path in plays.table.superseded():
        shutil.rmtree(path)
    marts = incremental.upsert_marts(warehouse, ["dim_artists"])
    assert values(marts["dim_artists"], "artist_id", "changed_run") == [("b", 2)]


def test_sql_and_dashboard_read_latest_marts(data, warehouse):
    query = "SELECT total_plays, (SELECT count(*) FROM staged_plays) FROM dim_artists"
    merge(warehouse, data(raw_plays=[play("10:00:00")]))
    assert values(serving.query_marts(warehouse, query)) == [(1, 1)]

    merging.stage_new_loads(warehouse, data(raw_plays=[play("10:01:00")]))
    incremental.rebuild_marts(warehouse)
    assert values(serving.query_marts(warehouse, query)) == [(2, 2)]

    merge(warehouse, data(raw_plays=[play("10:02:00")]))
    assert values(serving.query_marts(warehouse, query)) == [(3, 3)]
    assert values(refresh_dashboard(warehouse)["recent_sessions"], "tracks_played") == [
        (3,)
    ]
