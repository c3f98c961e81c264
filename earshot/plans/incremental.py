"""Incremental mart updates.

After :func:`earshot.plans.merging.stage_new_loads`, each mart recomputes only the rows affected by
the merged loads. The result matches a full rebuild.

Each write's run ID encodes the staged tables' watermark. The watermark is therefore committed
atomically with the rows, the next run resumes from it, and reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from earshot.operators import marts, revisions
from earshot.operators.enrich import enrich_plays
from earshot.operators.joins import lookup_join
from earshot.operators.marts import LISTENER_DAY_KEY, LISTENER_KEY
from earshot.operators.sessions import SESSION_KEY, listening_sessions
from earshot.parallel import map_concurrently
from earshot.plans.marts import MART_INPUT, register_views, store_marts
from earshot.plans.merging import merged_features, merged_plays, read_staged_tables
from earshot.sources.scratch import ScratchSpace
from earshot.sources.upserts import KeyedTable, collect_days_expr
from earshot.sources.warehouse import Warehouse, new_run_id

# Source table for the snapshot: per-artist totals, aggregated across name variants.
ARTIST_TOTALS_TABLE = "artist_totals"

_ARTIST_KEY = (*LISTENER_KEY, "artist_id")


class _Watermark(NamedTuple):
    """Write counts of the staged plays and features tables."""

    plays: int
    features: int


class _ChangeSet(NamedTuple):
    """Before and after images of the plays changed since a watermark, and the affected days."""

    plays: DataFrame
    days: list[int]


@dataclass(frozen=True)
class _MartUpdate:
    """Context for one mart update. A full refresh is required if ``touched`` is ``None``."""

    mart: KeyedTable
    number: int
    run: str
    plays: KeyedTable
    features: DataFrame
    touched: _ChangeSet | None
    scratch: ScratchSpace

    def enriched(self, *filters) -> DataFrame:
        return enrich_plays(self.plays.read(*filters), self.features)


@dataclass(frozen=True)
class _GroupedMart:
    """A mart whose rows each aggregate plays from one ``group``. Affected groups are fully recomputed.

    ``stamp`` adds run audit columns, given the new rows, the existing rows and the run number.
    """

    key: Sequence[str]
    group: Sequence[str]
    build: Callable[[DataFrame], DataFrame]
    stamp: Callable[[DataFrame, DataFrame | None, int], DataFrame] = lambda df, *_: df
    date: str | None = None

    def update(self, context: _MartUpdate) -> None:
        if context.touched is None:
            updates = self.stamp(self.build(context.enriched()), None, context.number)
            context.mart.replace(updates, context.run)
            return
        changed_plays, days = context.touched
        filters = revisions.semi_join_filter(self.group, changed_plays), (
            days if self.date else None
        )
        existing = context.mart.read(*filters)
        updates = self.stamp(
            self.build(context.enriched(*filters)), existing, context.number
        )
        obsolete_keys = None
        # A play's date never changes, but a redelivery can move it out of any other kind of group.
        if not self.date:
            updates = context.scratch.store(updates)
            obsolete_keys = lookup_join(
                existing.select(*self.key), updates, self.key, "anti", null_safe=True
            )
        context.mart.upsert(updates, context.run, deleted=obsolete_keys)


class _SessionMart:
    """The session mart. Only sessions with a new, changed or revised play are recomputed.

    If a late-arriving play adds a session or merges two, the listener's later sessions are renumbered
    and obsolete IDs are deleted.
    """

    key, date = SESSION_KEY, None

    def update(self, context: _MartUpdate) -> None:
        mart, scratch = context.mart, context.scratch

        def build_sessions(*filters) -> DataFrame:
            return listening_sessions(context.enriched(*filters))

        if context.touched is None:
            mart.replace(build_sessions(), context.run)
            return
        existing = mart.read(
            revisions.semi_join_filter(LISTENER_KEY, context.touched.plays)
        )
        changes, day_ranges = scratch.store_and_measure(
            revisions.find_changed_sessions(existing, context.touched.plays),
            "collect_set(if(touched, struct(first_day, last_day), NULL))",
        )
        days = {
            day
            for first_day, last_day in day_ranges
            for day in range(first_day, last_day + 1)
        }
        recomputed = build_sessions(
            lambda plays: revisions.filter_plays_in_changed_sessions(plays, changes),
            days,
        )
        updates = revisions.apply_session_changes(recomputed, existing, changes)
        mart.upsert(
            updates, context.run, deleted=revisions.find_obsolete_session_ids(changes)
        )


# Incremental update strategies for the four marts and the artist totals.
INCREMENTAL_MARTS = {
    "dim_artists": _GroupedMart(
        (*_ARTIST_KEY, "artist_name"),
        _ARTIST_KEY,
        marts.artist_stats,
        revisions.with_changed_run,
    ),
    "dim_tracks": _GroupedMart(
        (*LISTENER_KEY, *marts.TRACK_ATTRIBUTES),
        (*LISTENER_KEY, "track_id"),
        marts.track_stats,
    ),
    "fct_daily_listening": _GroupedMart(
        LISTENER_DAY_KEY,
        LISTENER_DAY_KEY,
        marts.daily_listening,
        revisions.with_first_run,
        date="play_date",
    ),
    "fct_listening_sessions": _SessionMart(),
    ARTIST_TOTALS_TABLE: _GroupedMart(_ARTIST_KEY, _ARTIST_KEY, marts.artist_totals),
}


def get_incremental_mart(warehouse: Warehouse, name: str) -> KeyedTable:
    """Return the table that :func:`upsert_marts` maintains for one of the ``INCREMENTAL_MARTS``."""
    return KeyedTable(
        warehouse[f"merged_{name}"],
        INCREMENTAL_MARTS[name].key,
        INCREMENTAL_MARTS[name].date,
    )


def upsert_marts(
    warehouse: Warehouse, names: Iterable[str] = INCREMENTAL_MARTS
) -> dict[str, DataFrame]:
    """Incrementally update the named marts from the staged loads, and return them.

    Each mart numbers its runs from 1. The daily mart's ``first_run`` is the run that inserted a row;
    the artist mart's ``changed_run`` is the run that last changed its plays, tracks or minutes.
    """
    plays = merged_plays(warehouse)
    features = merged_features(warehouse)
    current_watermark = _Watermark(
        plays.table.write_count(), features.table.write_count()
    )
    if not all(current_watermark):
        raise FileNotFoundError(f"no loads have been staged in {warehouse.root}")
    tables = {name: get_incremental_mart(warehouse, name) for name in names}
    last_runs = {name: _get_last_run(table) for name, table in tables.items()}
    stale_marts = [
        name
        for name, (_, watermark) in last_runs.items()
        if watermark != current_watermark
    ]
    with ScratchSpace(warehouse.spark) as scratch:
        watermarks = {last_runs[name][1] for name in stale_marts}
        changes = {
            watermark: _get_changes_since(plays, features, watermark, scratch)
            for watermark in watermarks
        }
        features_df = features.read()

        def update_mart(name: str) -> None:
            run_number, watermark = last_runs[name]
            run_id = "-".join(map(str, [run_number + 1, *current_watermark]))
            context = _MartUpdate(
                tables[name],
                run_number + 1,
                run_id,
                plays,
                features_df,
                changes[watermark],
                scratch,
            )
            INCREMENTAL_MARTS[name].update(context)

        map_concurrently(warehouse.spark, stale_marts, update_mart)
    return {name: table.read() for name, table in tables.items()}


def rebuild_marts(
    warehouse: Warehouse, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Rebuild all four marts and ``ARTIST_TOTALS_TABLE`` from the staged loads, and return the marts.

    The raw history is not reparsed. Plays are enriched once and materialized only for the duration of
    the build, so a daily run does not add another copy to the warehouse.
    """
    staged_tables = read_staged_tables(warehouse)
    run_id = run_id or new_run_id()
    with ScratchSpace(warehouse.spark) as scratch:
        plays = scratch.store(enrich_plays(*staged_tables.values()).select(*MART_INPUT))
        mart_dfs = store_marts(warehouse, plays, run_id)
        warehouse[ARTIST_TOTALS_TABLE].replace(
            marts.merge_artist_name_variants(mart_dfs["dim_artists"], plays), run_id
        )
    register_views(staged_tables | mart_dfs)
    return mart_dfs


def _get_last_run(mart: KeyedTable) -> tuple[int, _Watermark]:
    run_ids = [run_id for run_id in mart.table.runs() if run_id[0].isdigit()]
    run_number, *write_counts = (
        map(int, run_ids[-1].split("-")) if run_ids else (0, 0, 0)
    )
    return run_number, _Watermark(*write_counts)


def _get_changes_since(
    plays: KeyedTable,
    features: KeyedTable,
    watermark: _Watermark,
    scratch: ScratchSpace,
) -> _ChangeSet | None:
    """Return changes since ``watermark``, or ``None`` if everything changed or history was purged."""
    if not (
        plays.table.is_traceable(watermark.plays)
        and features.table.is_traceable(watermark.features)
    ):
        return None
    affected_plays = revisions.find_affected_plays(
        plays.changes_since(watermark.plays),
        features.changes_since(watermark.features),
        plays.table.read(),
    )
    return _ChangeSet(
        *scratch.store_and_measure(affected_plays, collect_days_expr("play_date"))
    )
