"""Tests for type casting, deduplication and enrichment of raw rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from earshot.functions.casts import cast_string
from earshot.functions.sql import quoted
from earshot.plans import upkeep
from earshot.queries import marts, quality
from tests.compare import to_records, values
from tests.rows import play, raw_features, raw_play, sound, utc

CONVERSION_CASES = {
    "timestamp": {
        "2024-01-01T10:00:00.123456Z": utc("2024-01-01T10:00:00.123456"),
        "2024-01-01T23:30:00-02:00": utc("2024-01-02T01:30"),
        "2024-01-01T10:00+0530": utc("2024-01-01T04:30"),
        "2024-01-01T10:00:00": utc("2024-01-01T10:00"),
        "2024-01-01": utc("2024-01-01T00:00"),
        "2024-02-30T10:00:00Z": None,
        "12:30": None,
        "2024": None,
        "now": None,
        "": None,
    },
    "bigint": {
        "7": 7,
        "-7": -7,
        "7.0": 7,
        "1.2E3": 1200,
        "1e30": None,
        "n/a": None,
        "": None,
    },
    "double": {
        **{"1e-05": 1e-05, "-.5": -0.5},
        **dict.fromkeys(
            ["NaN", "-Infinity", "1e999", "loud", "1d", "0.5f", "0x1p-1", "1.2.3"]
        ),
    },
    "boolean": {"true": True, "false": False, "yes": None, "1": None},
}


@pytest.mark.parametrize("sql_type", CONVERSION_CASES)
def test_cast_string_returns_typed_value_or_null(spark, sql_type):
    cases = CONVERSION_CASES[sql_type]
    df = spark.sql(f"SELECT explode(array({', '.join(map(quoted, cases))})) AS text")
    assert dict(values(df.selectExpr("text", cast_string("text", sql_type)))) == cases


def test_deduplication_keeps_entire_latest_record(spark, data):
    deliveries = [
        play("10:00:00", "time", popularity=10, loaded="2024-01-02", batch="z"),
        play("10:00:00", "time", popularity=None, loaded="2024-01-03", batch="a"),
        play("10:00:00", "batch", popularity=9, batch="a"),
        play("10:00:00", "batch", popularity=1, batch="b"),
        play("10:00:00", "text", popularity=10),
        play("10:00:00", "text", popularity=9),
    ]
    df = marts.staged_plays(spark, data(raw_plays=deliveries * 2))
    assert values(df, "track_id", "popularity") == [
        ("batch", 1),
        ("text", 9),
        ("time", None),
    ]


def test_unquoted_nan_nulls_one_field_but_single_quotes_invalidate_payload(spark, data):
    # Synthetic malformed payloads.
    payloads = [
        '{"track_id": "t", "energy": NaN, "tempo": 90}',
        "{'track_id': 'u', 'tempo': 90}",
    ]
    df = marts.staged_features(spark, data(raw_features=map(raw_features, payloads)))
    assert values(df, "track_id", "energy", "tempo") == [
        (None, None, None),
        ("t", None, 90),
    ]


def test_payload_with_trailing_content_is_invalid_json(spark, data):
    # Synthetic malformed payloads.
    valid_json = '{"track_id": "t"}'
    suffixes = [" junk", valid_json, f",{valid_json}", "}", "]", ",", '],"ended":true}']
    payloads = [f" {valid_json}\n", *(valid_json + suffix for suffix in suffixes)]
    data_dir = data(
        raw_plays=[raw_play(text, listener) for listener, text in enumerate(payloads)]
    )
    staged_rows = values(marts.staged_plays(spark, data_dir), "listener_id", "track_id")
    assert [track for _, track in staged_rows] == ["t", *[None] * 7]
    report_df = quality.quarantine_bad_casts(spark, data_dir)
    assert [row[1] for row in values(report_df)] == ["raw_data"] and 7 in values(
        report_df
    )[0]


def test_same_timestamp_in_two_formats_is_reported_but_not_deduplicated(spark, data):
    data_dir = data(raw_plays=[play("10:00:00"), play("10:00:00.000")])
    assert marts.staged_plays(spark, data_dir).count() == 2
    double_counted_df = quality.double_counted_plays(spark, data_dir)
    assert values(double_counted_df, "spellings", "extra_minutes") == [(2, 3)]


def test_mood_classification_at_thresholds(spark, data):
    moods = {
        (0.8, 0.7): "happy",
        (0.6, 0.6): "happy",
        (0.6, 0.59): "peaceful",
        (0.39, 0.6): "angry",
        (0.2, 0.3): "sad",
        (0.39, 0.39): "sad",
        (0.4, 0.9): "neutral",
        (0.39, 0.4): "neutral",
        (0.9, None): "neutral",
        ("NaN", 0.9): "neutral",
    }
    data_dir = data(
        raw_plays=[play("10:00:00", str(case)) for case in [*moods, "unknown"]],
        raw_features=[
            sound(str(case), valence=case[0], energy=case[1]) for case in moods
        ],
    )
    expected = {str(case): mood for case, mood in moods.items()} | {
        "unknown": "neutral"
    }
    assert (
        dict(values(marts.enriched_plays(spark, data_dir), "track_id", "mood"))
        == expected
    )


def test_calendar_fields_are_in_utc_and_sunday_is_zero(spark, data):
    enriched_df = marts.enriched_plays(
        spark, data(raw_plays=[play("2024-01-06T23:30:00-02:00")])
    )
    columns = ("play_date", "play_hour", "play_day_of_week")
    assert values(enriched_df, *columns) == [(date(2024, 1, 7), 1, 0)]


def test_strict_staging_raises_only_on_invalid_values(spark, data):
    valid_rows = [play("10:00:00", duration_ms="180000", popularity=None)]
    assert (
        marts.staged_plays(spark, data(raw_plays=valid_rows), strict=True).count() == 1
    )
    invalid_dir = data(raw_plays=[*valid_rows, play("10:05:00", duration_ms="long")])
    with pytest.raises(PySparkException, match="duration_ms.*long"):
        marts.staged_plays(spark, invalid_dir, strict=True).count()


def test_strict_quarantine_stores_invalid_rows_unchanged_before_raising(
    spark, data, warehouse
):
    two_bad_casts = play("soon", explicit="unrated")
    non_object = raw_play("[]")
    data_dir = data(
        raw_plays=[play("10:00:00"), raw_play("{}"), two_bad_casts, non_object]
    )
    with pytest.raises(upkeep.BadRawValue):
        quality.quarantine_bad_casts(spark, data_dir, strict=True, root=warehouse.root)
    stored = to_records(warehouse["quarantined_raw_plays"].read())
    assert {
        row["raw_data"]: [reason["field"] for reason in row["reasons"]]
        for row in stored
    } == {
        two_bad_casts["raw_data"]: ["played_at", "explicit"],
        non_object["raw_data"]: ["raw_data"],
    }
