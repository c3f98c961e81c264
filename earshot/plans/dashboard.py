"""Precompute the dashboard panels for every listener and store them for serving."""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.operators import panels
from earshot.parallel import map_concurrently
from earshot.plans.marts import MARTS
from earshot.plans.serving import current_marts
from earshot.sources.warehouse import Warehouse


def refresh_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild every ``panel_<name>`` table from the current marts, and return the panels."""
    marts = current_marts(warehouse)
    if missing := [name for name in MARTS if name not in marts]:
        raise FileNotFoundError(f"no marts {', '.join(missing)} in {warehouse.root}")
    timeline = panels.recent_days(marts["fct_daily_listening"])
    panel_dfs = {
        "recent_days": timeline,
        "timeline_kpis": panels.timeline_kpis(timeline),
        "top_artists": panels.top_artists(marts["dim_artists"]),
        "top_tracks": panels.top_tracks(marts["dim_tracks"]),
        "track_mood_map": panels.track_mood_map(marts["dim_tracks"]),
        "artist_audio_profile": panels.artist_audio_profile(marts["dim_artists"]),
        "recent_sessions": panels.recent_sessions(marts["fct_listening_sessions"]),
    }
    return map_concurrently(
        warehouse.spark,
        panel_dfs,
        lambda name: warehouse[f"panel_{name}"].replace(panel_dfs[name]),
    )
