"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import date

import pytest

from earshot.cli import main, parse_parameters
from earshot.queries import catalogue, habits, marts, models
from earshot.streaming import daily
from tests.compare import values
from tests.rows import make_page, play


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(catalogue())


def test_parameters_are_cast_to_type_of_default():
    assert parse_parameters(habits.session_gap_comparison, ["gaps=5,10"]) == {
        "gaps": (5, 10)
    }
    assert parse_parameters(marts.staged_plays, ["strict=true"]) == {"strict": True}
    parameters = parse_parameters(
        models.listening_forecast, ["start=2024-02-05", "root=/x"]
    )
    assert parameters == {"start": date(2024, 2, 5), "root": "/x"}
    with pytest.raises(SystemExit, match="takes strict"):
        parse_parameters(marts.staged_plays, ["lenient=true"])
    with pytest.raises(SystemExit, match="not 'very'"):
        parse_parameters(marts.staged_plays, ["strict=very"])


def test_error_message_names_missing_table(warehouse):
    with pytest.raises(SystemExit, match="raw_plays.parquet"):
        main(["query", "staged_plays", "--data", warehouse.root])
    with pytest.raises(SystemExit, match="no marts"):
        main(["dashboard", "--warehouse", warehouse.root])


def test_query_writes_result_to_output_dir(spark, data, tmp_path):
    data_dir = data(raw_plays=[play("10:00:00", artist, artist) for artist in "abc"])
    output = str(tmp_path / "result")
    main(
        [
            "query",
            "top_artists",
            "--data",
            data_dir,
            "--set",
            "limit=2",
            "--output",
            output,
        ]
    )
    assert values(spark.read.parquet(output), "artist_id") == [("a",), ("b",)]


def test_jobs_share_one_warehouse(data, warehouse, tmp_path, capsys):
    page = make_page({"items": [{"played_at": "2024-01-01T10:05:00Z"}]})
    data_dir = data(raw_plays=[play("10:00:00", artist="Ash")], play_pages=[page])
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "load.json").write_text(
        json.dumps(play("12:00:00"), default=lambda t: t.isoformat())
    )
    for command in (
        ["refresh", "--data", data_dir, "--as-of", "2024-05-02", "--max-items", "null"],
        ["merge", "--data", data_dir],
        ["backfill", "--data", data_dir, "--max-items", "500", "--upsert"],
        ["sync-catalogue", "--data", data_dir],
        ["sync-playlists", "--data", data_dir],
        ["dashboard"],
        ["sql", "SELECT artists FROM fct_listening_sessions"],
        ["stream", "daily", "--inbox", str(inbox), "--format", "json"],
        ["close", "--inbox", str(inbox), "--format", "json"],
    ):
        main([*command, "--warehouse", warehouse.root])

    stdout = capsys.readouterr().out
    assert "loaded 1 plays and 0 audio features" in stdout and "Ash" in stdout
    merged_tables = ("merged_fct_listening_sessions", "merged_fct_daily_listening")
    for table in ("panel_recent_sessions", *merged_tables):
        assert values(warehouse[table].read(), "tracks_played") == [(2,)]
    assert values(daily.streamed_days(warehouse).read(), "tracks_played") == [(1,)]
