"""Tests for pagination, record flattening, and building or serving API requests from tables."""

from __future__ import annotations

import json

import pytest

from earshot.operators.flatten import play_records
from earshot.queries import extraction
from earshot.sources.inputs import read_table
from tests.compare import to_records, values
from tests.rows import make_page, play, raw_play, utc


def make_plays_page(
    size: int, page_no: int, pull: str = "p", before: str | None = "17"
) -> dict:
    items = [
        {"played_at": f"{page_no}-{index}", "track": {"id": "t"}}
        for index in range(size)
    ]
    return make_page({"items": items, "cursors": {"before": before}}, page_no, pull)


@pytest.mark.parametrize(("cap", "expected"), [(120, 150), (100, 100), (None, 250)])
def test_max_items_does_not_truncate_pages(spark, data, cap, expected):
    data_dir = data(
        play_pages=[make_plays_page(50, page_no) for page_no in range(5)] * 2
    )
    assert extraction.flatten_plays(spark, data_dir, max_items=cap).count() == expected


def test_pagination_stops_at_gap_empty_page_or_missing_cursor(spark, data):
    pages = [
        *(make_plays_page(2, i, "hole") for i in (0, 2)),
        *(make_plays_page(size, i, "empty") for i, size in enumerate((2, 0, 2))),
        *(
            make_plays_page(2, i, "cursor", cursor)
            for i, cursor in enumerate(("17", None, "17"))
        ),
        *(make_plays_page(2, i, "no start") for i in (-1, 1)),
    ]
    accepted_df = extraction.scan_play_pages(spark, data(play_pages=pages)).filter(
        "accepted"
    )
    expected = [("cursor", 0), ("cursor", 1), ("empty", 0), ("hole", 0)]
    assert values(accepted_df, "pull_id", "page_no") == expected


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(spark, data):
    artists = [{"id": "a", "name": None}, {"id": None, "name": "Guest"}]
    tracks = [
        {"artists": artists},
        {"popularity": None, "explicit": None, "artists": []},
        None,
    ]
    data_dir = data(
        play_pages=[make_page({"items": [{"track": track} for track in tracks]})]
    )
    columns = (
        "item_index",
        "popularity",
        "explicit",
        "artist_id",
        "artist_ids",
        "artist_names",
    )
    assert values(extraction.flatten_plays(spark, data_dir), *columns) == [
        (0, 0, False, "a", "a|", "|Guest"),
        (1, None, None, None, "", ""),
        (2, 0, False, None, "", ""),
    ]


@pytest.mark.parametrize(
    "odd", ['{"x": 1, "x": 2}', "7", '{"track": {"artists": ["Ash"]}}']
)
def test_malformed_item_does_not_affect_other_items(spark, data, odd):
    body = '{"items": [' + odd + ', {"track": {"id": "t"}}]}'
    flattened_df = extraction.flatten_plays(spark, data(play_pages=[make_page(body)]))
    assert values(flattened_df, "item_index", "track_id") == [(0, None), (1, "t")]


def test_page_with_trailing_text_is_unreadable(spark, data):
    # Synthetic corrupt responses. The malformed item in the second triggers the slower parser.
    bodies = ['{"items": [{}]}<html>', '{"items": [7, {}]} {}']
    data_dir = data(play_pages=[make_page(body, pull=body) for body in bodies])
    scanned_df = extraction.scan_play_pages(spark, data_dir)
    assert values(scanned_df, "item_count", "accepted") == [(0, False)] * 2
    report_df = extraction.unreadable_page_report(spark, data_dir)
    assert values(report_df, "reason", "pages") == [("not JSON", 2)]
    assert play_records(read_table(spark, data_dir, "play_pages")).isEmpty()


def test_json_truncated_at_any_position_is_unreadable(spark, data):
    def make_truncations(payload: dict) -> list[str]:
        """Return every proper prefix of the serialised JSON as synthetic corrupt input."""
        text = json.dumps(payload)
        return [text[:length] for length in range(len(text))]

    body = {
        "items": [{"track": {"id": "t", "popularity": 1}}],
        "cursors": {"before": "17"},
    }
    pages = [make_page(text, pull=text) for text in make_truncations(body)]
    plays = map(
        raw_play, make_truncations({"track_id": "t", "artist_ids": ["a"], "other": "x"})
    )
    data_dir = data(play_pages=pages, raw_plays=plays)
    assert values(extraction.unreadable_page_report(spark, data_dir), "pages") == [
        (len(pages),)
    ]
    assert play_records(read_table(spark, data_dir, "play_pages")).isEmpty()
    assert extraction.distinct_track_ids(spark, data_dir).isEmpty()
    assert extraction.distinct_artist_ids(spark, data_dir).isEmpty()


def test_skipped_entries_leave_gaps_in_playlist_positions(spark, data):
    tracks = [{"id": "x"}, None, {"id": ""}, {"id": "x"}]
    pages = [
        make_page({"items": [{"track": None}], "total": 104}),
        make_page(
            {"items": [{"track": track} for track in tracks], "total": 104}, place=100
        ),
    ]
    entries_df = extraction.flatten_playlist_tracks(
        spark, data(playlist_item_pages=pages)
    )
    assert values(entries_df, "position") == [(100,), (103,)]


def test_feature_requests_fill_batches_and_include_each_id_once(spark, data, warehouse):
    ids = [f"track_{i}" for i in range(250)]
    data_dir = data(
        raw_plays=[play("10:00:00", track) for track in [*ids, *ids[:9], None, ""]]
    )
    extraction.feature_request_batches(spark, data_dir, root=warehouse.root)
    manifest = values(warehouse["feature_requests"].read())
    assert [(batch_no, size) for batch_no, size, _ in manifest] == [
        (1, 100),
        (2, 100),
        (3, 50),
    ]
    assert sorted(
        ",".join(batch_ids for *_, batch_ids in manifest).split(",")
    ) == sorted(ids)


def test_cursors_are_exclusive_and_optional_and_limit_is_capped_at_page_size(
    spark, data
):
    data_dir = data(
        raw_plays=[play(f"1970-01-01T00:00:{second:02d}Z") for second in range(60)]
    )

    def get_play_seconds(**params) -> list[int]:
        plays_df = extraction.plays_in_cursor_range(spark, data_dir, **params)
        return [
            played_at.second for _, played_at in values(plays_df, "rank", "played_at")
        ]

    assert get_play_seconds(after=1000, before=4000) == [3, 2]
    assert get_play_seconds(after=0, before=2000) == [1, 0]
    assert get_play_seconds(after=None, before=0, limit=500) == list(range(59, 9, -1))


def test_trailing_window_includes_end_and_excludes_start(spark, data):
    data_dir = data(
        raw_plays=[play(f"2024-01-0{day}T00:00:00Z", f"t{day}") for day in range(1, 6)]
    )
    df = extraction.top_tracks_in_range(
        spark, data_dir, as_of=utc("2024-01-04"), days=3, limit=5
    )
    assert values(df, "rank", "track_id") == [(1, "t2"), (2, "t3"), (3, "t4")]
