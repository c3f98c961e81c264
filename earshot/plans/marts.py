"""Full build of the four marts from the raw tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from earshot.operators import marts, sessions, staging
from earshot.operators.enrich import enrich_plays
from earshot.parallel import map_concurrently
from earshot.sources.warehouse import Warehouse, new_run_id

# Maps each mart table to the operator that builds it from enriched plays.
MARTS = {
    "dim_artists": marts.artist_stats,
    "dim_tracks": marts.track_stats,
    "fct_daily_listening": marts.daily_listening,
    "fct_listening_sessions": sessions.listening_sessions,
}

# Enriched play columns required by at least one mart.
MART_INPUT = sorted(
    {
        *marts.DAILY_INPUT_COLUMNS,
        *marts.TRACK_ATTRIBUTES,
        *sessions.SUMMARY_INPUT,
        "popularity",
    }
)

# Temp views are session-scoped, so threads serving different warehouses must serialize access.
VIEWS_LOCK = threading.RLock()


def build_marts(
    warehouse: Warehouse,
    raw_plays: DataFrame,
    raw_features: DataFrame,
    run_id: str | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Stage all raw rows, overwrite the marts and return them. ``strict`` fails on invalid values.

    The inputs are computed and joined once; all marts read the materialized result. The marts,
    ``staged_plays`` and ``staged_features`` are registered as temp views.
    """
    run_id = run_id or new_run_id()
    plays = staging.stage_plays(raw_plays, strict)
    features = staging.stage_features(raw_features, strict)
    features = warehouse["staged_features"].replace(features, run_id)
    plays = warehouse["enriched_plays"].replace(enrich_plays(plays, features), run_id)
    mart_dfs = store_marts(warehouse, plays, run_id)
    register_views({**_staging_views(plays, features), **mart_dfs})
    return mart_dfs


def store_marts(
    warehouse: Warehouse,
    plays: DataFrame,
    run_id: str,
    builders: Mapping[str, Callable[[DataFrame], DataFrame]] = MARTS,
) -> dict[str, DataFrame]:
    """Build each mart from the materialized, enriched ``plays`` and overwrite its table."""
    return map_concurrently(
        warehouse.spark,
        builders,
        lambda name: warehouse[name].replace(builders[name](plays), run_id),
    )


def read_build_staging(warehouse: Warehouse, run_id: str) -> dict[str, DataFrame]:
    """Read the staged plays and features written by the given run."""
    staged_dfs = (
        warehouse[name].read_run(run_id)
        for name in ("enriched_plays", "staged_features")
    )
    return _staging_views(*staged_dfs)


def latest_build(warehouse: Warehouse) -> str | None:
    """Return the latest run ID that completed all four marts and so gives a consistent snapshot."""
    run_ids, *other_run_ids = (warehouse[name].runs() for name in MARTS)
    return next(
        (
            run_id
            for run_id in reversed(run_ids)
            if all(run_id in ids for ids in other_run_ids)
        ),
        None,
    )


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register ``tables`` as temp views in their Spark session."""
    with VIEWS_LOCK:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)


def _staging_views(
    enriched_plays: DataFrame, features: DataFrame
) -> dict[str, DataFrame]:
    plays = enriched_plays.selectExpr(*staging.STAGED_PLAY_COLUMNS)
    return {"staged_plays": plays, "staged_features": features}
