"""Scalability checks on the queries' physical plans."""

from __future__ import annotations

import re
from datetime import date

import pytest

from earshot.operators import revisions
from earshot.operators.enrich import add_audio
from earshot.operators.ranking import first_per_key, index_distinct_ids
from earshot.queries import catalogue
from earshot.sources.upserts import KeyedTable, collect_days_expr
from earshot.streaming.sessions import filter_merge_candidates
from tests.compare import get_physical_plan, values

# Queries that build a single lazy plan, mapped to the number of tables whose JSON they must parse.
SINGLE_PASS_SCAN_COUNTS = {
    "staged_plays": 1,
    "enriched_plays": 2,
    "top_artists": 2,
    "top_tracks": 2,
    "timeline_kpis": 2,
    "overall_daily_listening": 2,
    "mood_transitions": 2,
    "approx_session_quantiles": 2,
    "session_gap_comparison": 1,
    "listened_time": 1,
    "genre_evolution": 1,
    "weekly_artist_chart": 1,
    "late_arrival_report": 1,
    "scan_play_pages": 1,
}


@pytest.mark.parametrize(("name", "tables"), SINGLE_PASS_SCAN_COUNTS.items())
def test_plan_parses_json_once_and_avoids_unscalable_operators(
    spark, sample_dir, name, tables
):
    plan = get_physical_plan(catalogue()[name](spark, sample_dir))
    assert plan.count("from_json(") == tables
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|collect_", plan)


def test_deduplication_and_top_n_apply_partial_limits_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(catalogue()["top_tracks_in_range"](spark, sample_dir))
    assert re.findall(r"row_number\(\), (\d+), Partial", plan) == ["50", "1"]


def test_time_range_filter_is_applied_before_deduplication(spark, sample_dir):
    plan = get_physical_plan(catalogue()["plays_in_cursor_range"](spark, sample_dir))
    assert "Filter" in plan.split("1, Partial")[-1]


def test_payloads_are_not_shuffled_when_only_keys_are_needed(spark, sample_dir):
    plan = get_physical_plan(catalogue()["session_gap_comparison"](spark, sample_dir))
    assert "raw_data" not in plan.split("from_json(")[0]


def test_page_bodies_are_sorted_only_after_pagination_filter(spark, sample_dir):
    plan = get_physical_plan(catalogue()["flatten_plays"](spark, sample_dir))
    after_join, before_join = plan.split("LeftSemi")
    assert "first(body" in after_join and "first(body" not in before_join


def test_merge_reads_stored_payloads_only_to_break_ties(spark, warehouse):
    def make_deliveries(*rows: str):
        return spark.sql(
            f"VALUES {', '.join(rows)} AS t(id, loaded_at, batch_id, raw_data)"
        )

    stored_df = warehouse["stored"].append(
        make_deliveries(*(f"({n}, 5, 'b', 'm')" for n in range(5)))
    )
    earlier = "(0, 4, 'z', 'z')"
    later = "(1, 5, 'c', 'a')"
    unseen = "(9, NULL, NULL, NULL)"
    tied = "(2, 5, 'b', 'a')", "(3, 5, 'b', 'm')", "(4, 5, 'b', 'z')"
    incoming_df = make_deliveries(earlier, later, unseen, *tied)
    candidates_df = revisions.get_upsert_candidates(incoming_df, stored_df, ["id"])
    (read_schema,) = re.findall(
        "ReadSchema: .*", get_physical_plan(candidates_df, "formatted")
    )
    assert "raw_data" not in read_schema
    assert values(candidates_df.filter("NOT tied"), "id") == [(1,), (9,)]
    assert values(
        revisions.resolve_ties(candidates_df.filter("tied"), stored_df, ["id"]), "id"
    ) == [(4,)]


def test_skew_join_splits_hot_track_across_tasks(spark):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "shuffle.partitions": "64",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    ids_df = session.range(60_000, numPartitions=4)
    plays_df = ids_df.selectExpr("id AS play", "if(id % 3 = 0, 0, id) AS track_id")
    features_df = ids_df.selectExpr("id AS track_id", "id AS energy", "0 AS valence")
    by_mood = add_audio(
        plays_df, first_per_key(features_df, ["track_id"], "energy")
    ).groupBy("mood")
    totals_df = by_mood.sum("play")
    assert sum(total for _, total in totals_df.collect()) == sum(range(60_000))
    assert "skew=true" in get_physical_plan(totals_df)


def test_id_index_is_contiguous_across_shards(spark):
    indexed_df = index_distinct_ids(spark.range(1000), "id", shards=7)
    assert values(indexed_df, "row_no") == [(i,) for i in range(1, 1001)]


def test_read_prunes_partitions_by_date_and_sorts_only_changes(spark, warehouse):
    df = spark.range(100).selectExpr(
        "id", "DATE '2024-01-01' + int(nullif(id, 0)) AS day"
    )
    table = KeyedTable(warehouse["days"], ["id"], date="day")
    table.upsert(df, "base")
    table.upsert(df.filter("id % 10 = 0"), "changes")
    (days,) = (
        df.filter("id IN (0, 40, 41)").selectExpr(collect_days_expr("day")).first()
    )
    filtered_df = table.read(days=days)
    assert values(filtered_df) == [
        (0, None),
        (40, date(2024, 2, 10)),
        (41, date(2024, 2, 11)),
    ]

    plan = get_physical_plan(table.read(days=days), "formatted")
    assert (
        len(re.findall(r"PartitionFilters: .*202402", plan))
        == plan.count("Location:")
        == 3
    )
    assert len(re.findall(r"PushedFilters: .*2024-02-11", plan)) == 3
    after_base_scan = get_physical_plan(table.read()).split("FileScan")[0]
    assert "LeftAnti" in after_base_scan and "Window" not in after_base_scan


def test_streaming_session_lookup_pushes_down_filters(spark, warehouse):
    spans_df = spark.sql("SELECT now() AS first_at, now() AS last_at, true AS closed")
    candidates_df = filter_merge_candidates(
        warehouse["spans"].append(spans_df), [(0, 9)]
    )
    (filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(candidates_df, "formatted")
    )
    assert all(column in filters for column in spans_df.columns)
