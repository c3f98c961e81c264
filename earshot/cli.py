"""Command-line interface: ``python -m earshot <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.pages import DAILY_ITEM_CAP
from earshot.plans import dashboard, incremental, library, merging, refresh, serving
from earshot.plans.catalogue import sync_catalogue
from earshot.queries import catalogue
from earshot.session import get_spark
from earshot.sources.inputs import read_stream, read_table
from earshot.sources.warehouse import Warehouse
from earshot.streaming import daily, features, live, plays, sessions

Options = argparse.Namespace

# Stream name -> (input table, job, whether the job needs the warehouse's staged features).
_STREAMING_JOBS = {
    "ingest": ("play_pages", plays.ingest_pages, False),
    "dedup": ("raw_plays", plays.deduplicate_plays, False),
    "features": ("raw_features", features.upsert_features, False),
    "enrich": ("raw_plays", plays.enrich_deliveries, True),
    "daily": ("raw_plays", daily.keep_daily_totals, True),
    "sessions": ("raw_plays", sessions.keep_sessions, True),
}

# Options shared by several commands.
_CLI_OPTIONS = {
    "--data": {"required": True, "help": "the folder with the input tables"},
    "--warehouse": {"required": True, "help": "the root of the stored tables"},
    "--inbox": {"required": True, "help": "the folder in which files arrive"},
    "--format": {
        "default": "parquet",
        "choices": ("parquet", "json"),
        "help": "of those files",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--max-items": {
        "type": json.loads,
        "help": "how far to walk each pull; null for to its end",
    },
    "--upsert": {
        "action": "store_true",
        "help": "upsert the marts instead of replacing them",
    },
}


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in catalogue().items():
        print(f"{name:26}{_get_docstring_summary(query)}")


def run_query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query."""
    query = catalogue()[options.name]
    _write_or_show(
        query(spark, options.data, **parse_parameters(query, options.set)),
        options.output,
    )


def run_refresh(spark: SparkSession, options: Options) -> None:
    """Run or resume the daily job."""
    warehouse = Warehouse(spark, options.warehouse)
    load_args = options.max_items, not options.upsert
    _print_load_summary(
        refresh.refresh(
            warehouse, options.data, options.as_of, options.stop_after, *load_args
        )
    )


def run_backfill(spark: SparkSession, options: Options) -> None:
    """Backfill saved API items skipped under a lower item cap, and update the marts."""
    warehouse = Warehouse(spark, options.warehouse)
    _print_load_summary(
        refresh.backfill(
            warehouse, options.data, None, options.max_items, not options.upsert
        )
    )


def run_merge(spark: SparkSession, options: Options) -> None:
    """Merge new loads into the marts."""
    warehouse = Warehouse(spark, options.warehouse)
    merging.stage_new_loads(warehouse, options.data, options.until)
    if options.rebuild:
        incremental.rebuild_marts(warehouse)
    else:
        incremental.upsert_marts(warehouse)


def run_catalogue(spark: SparkSession, options: Options) -> None:
    """Ingest tracks and artists from API pages and update their metadata."""
    tables = ("play_pages", "playlist_item_pages")
    pages = [read_table(spark, options.data, name) for name in tables]
    sync_catalogue(Warehouse(spark, options.warehouse), *pages)


def run_sync(spark: SparkSession, options: Options) -> None:
    """Ingest playlist pages and update each listener's library."""
    tables = ("playlist_pages", "playlist_item_pages")
    pages = [read_table(spark, options.data, name) for name in tables]
    library.sync_playlists(Warehouse(spark, options.warehouse), *pages)


def run_dashboard(spark: SparkSession, options: Options) -> None:
    """Refresh the dashboard panels from the latest marts."""
    dashboard.refresh_dashboard(Warehouse(spark, options.warehouse))


def run_sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL query against the stored marts and artist history."""
    _write_or_show(
        serving.query_marts(Warehouse(spark, options.warehouse), options.text),
        options.output,
    )


def run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the files in an inbox directory."""
    table, job, needs_features = _STREAMING_JOBS[options.name]
    warehouse = Warehouse(spark, options.warehouse)
    feature_args = [serving.current_features(warehouse)] if needs_features else []
    stream = job(
        warehouse,
        read_stream(spark, options.inbox, table, options.format),
        *feature_args,
    )
    if options.every:
        stream.start(options.every).awaitTermination()
    else:
        stream.drain()


def run_close(spark: SparkSession, options: Options) -> None:
    """Finalize days and sessions older than the watermark, and audit late-arriving plays."""
    finalizer = live.PromptClosing(Warehouse(spark, options.warehouse))
    finalizer.gate(
        read_stream(spark, options.inbox, "raw_plays", options.format)
    ).drain()
    finalizer.close_due()
    print(
        f"{finalizer.diverted_plays().count()} deliveries so far were left to merge or refresh"
    )
    _write_or_show(finalizer.audit().filter("needs_rebuild"), options.output)


def parse_parameters(query: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into query keyword arguments, inferring types from defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
    }
    parameters = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} takes {', '.join(defaults) or 'no parameters'}"
            )
        try:
            parameters[name] = _parse_parameter_value(defaults[name], raw_value)
        except ValueError:
            raise SystemExit(
                f"{name} takes a value like {defaults[name]}, not {raw_value!r}"
            ) from None
    return parameters


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    if options.run is list_queries:
        list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or get_spark(), options)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "earshot", description="A music listening warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *shared_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for option in shared_options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
        return subparser

    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    add_command("list", list_queries)
    query_parser = add_command("query", run_query, "--data", "--output")
    query_parser.add_argument(
        "name", choices=catalogue(), metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    refresh_parser = add_command(
        "refresh", run_refresh, "--data", "--warehouse", "--max-items", "--upsert"
    )
    refresh_parser.set_defaults(max_items=DAILY_ITEM_CAP)
    refresh_parser.add_argument(
        "--as-of",
        required=True,
        help="the run's stamp; repeat it to resume",
        **time_kwargs,
    )
    refresh_parser.add_argument("--stop-after", choices=refresh.STEPS)
    add_command(
        "backfill", run_backfill, "--data", "--warehouse", "--max-items", "--upsert"
    )
    merge_parser = add_command("merge", run_merge, "--data", "--warehouse")
    merge_parser.add_argument(
        "--until", help="take only the loads before this time", **time_kwargs
    )
    merge_parser.add_argument(
        "--rebuild", action="store_true", help="replace the four marts instead"
    )
    add_command("sync-playlists", run_sync, "--data", "--warehouse")
    add_command("sync-catalogue", run_catalogue, "--data", "--warehouse")
    add_command("dashboard", run_dashboard, "--warehouse")
    add_command("sql", run_sql, "--warehouse", "--output").add_argument("text")
    stream_parser = add_command(
        "stream", run_stream, "--inbox", "--format", "--warehouse"
    )
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    add_command("close", run_close, "--inbox", "--format", "--warehouse", "--output")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_parameter_value(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_parameter_value(default[0], part) for part in raw_value.split(",")
        )
    if isinstance(default, date):
        return type(default).fromisoformat(raw_value)
    is_numeric = isinstance(default, int | float) or (
        default is None and raw_value.isdigit()
    )
    return json.loads(raw_value) if is_numeric else raw_value


def _print_load_summary(counts: refresh.Loaded) -> None:
    print(f"loaded {counts.plays} plays and {counts.features} audio features")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
