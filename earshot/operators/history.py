"""SCD Type 2 history: row versions per key, each valid from ``valid_from`` until ``valid_to``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from earshot.functions.dates import instant
from earshot.functions.sql import PRECEDING_ROWS_FRAME, alias_exprs, alias_columns, over
from earshot.functions.totals import TOTAL_MINUTES
from earshot.operators import staging
from earshot.operators.enrich import add_calendar_parts
from earshot.operators.joins import lookup_join, union_by_name
from earshot.operators.marts import LATEST_NAME_FIRST, by_artist
from earshot.operators.ranking import top_k


@dataclass(frozen=True)
class SnapshotConfig:
    """The key of an SCD2 table and the tracked columns whose changes create a new version.

    Changes to untracked columns are ignored, so a version keeps its initial values. A key deleted
    from the source keeps its open version.
    """

    key: Sequence[str]
    tracked: Sequence[str]

    def validity(
        self, valid_from: str, valid_to: str = "timestamp(NULL)"
    ) -> dict[str, str]:
        """Return SQL expressions for a version's SCD2 metadata columns."""
        version_key = (
            f"struct({', '.join(self.key)}, unix_micros({valid_from}) AS valid_from)"
        )
        return {
            "scd_id": f"md5(to_json({version_key}))",
            "updated_at": valid_from,
            "valid_from": valid_from,
            "valid_to": valid_to,
        }


ARTIST_SNAPSHOT = SnapshotConfig(
    key=("listener_id", "artist_id"),
    tracked=("total_plays", "unique_tracks", "total_minutes"),
)

_RANGE_KEY = (*ARTIST_SNAPSHOT.key, "first", "after")
_DISTINCT_COUNT_COLUMNS = ("track_id", "play_date")
_AVERAGED_FEATURES = ("danceability", "energy", "valence", "tempo")


def snapshot_scd2(
    history: DataFrame | None,
    current: DataFrame,
    config: SnapshotConfig,
    as_of: datetime,
) -> DataFrame:
    """Merge ``current`` into the SCD2 history at ``as_of``; ``history`` is ``None`` on the first run.

    Evaluating the result fails on a null or duplicate key, or on a change whose timestamp is not
    later than the version it would close. These checks run within the merge and need no extra pass.
    """
    key, as_of_sql = list(config.key), instant(as_of)
    candidates = _validate_keys(current, key).selectExpr(
        "*", *alias_exprs(**config.validity(as_of_sql))
    )
    if history is None:
        return candidates
    history = history.selectExpr(*candidates.columns)
    joined = (
        history.filter("valid_to IS NULL")
        .selectExpr(*key, "struct(*) AS old")
        .join(candidates.selectExpr(*key, "struct(*) AS new"), key, "full")
    )
    is_unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in config.tracked
    )
    old_columns = ", ".join(
        f"old.{column}" for column in candidates.columns if column != "valid_to"
    )
    versions = f"""CASE
        WHEN old IS NULL THEN array(new)
        WHEN new IS NULL OR ({is_unchanged}) THEN array(old)
        WHEN old.valid_from < {as_of_sql} THEN array(struct({old_columns}, {as_of_sql} AS valid_to), new)
        ELSE raise_error('change is not later than the open version: ' || to_json(old)) END"""
    return history.filter("valid_to IS NOT NULL").union(
        joined.selectExpr(f"inline({versions})")
    )


def _validate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pass on ``rows``, failing at a null or repeated key. Two rows per key are enough to tell."""
    is_valid = " AND ".join(["rank = 1", *(f"{column} IS NOT NULL" for column in key)])
    message = f"'null or repeated snapshot key: ' || string(struct({', '.join(key)}))"
    ranked = top_k(df, key, key[0], 2)
    return ranked.filter(f"assert_true({is_valid}, {message}) IS NULL").drop("rank")


def preaggregate_artist_plays(
    raw_plays: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Pre-aggregate plays per listener and artist, once by track (``by_track``) and once by day.

    Each row applies to the range of sorted ``snapshot_times`` at which its deliveries were current.
    """
    fields = ("artist_id", "artist_name", "duration_ms", "popularity")
    deliveries = staging.with_play_key(raw_plays, *fields)
    plays = add_calendar_parts(
        staging.delivery_versions(deliveries, staging.PLAY_KEY, snapshot_times)
    )
    grouping_exprs = {
        "track_id": "if(by_track, track_id, NULL)",
        "play_date": "if(by_track, NULL, play_date)",
    }
    return (
        by_artist(plays)
        # Unlike grouping sets, explode preserves the partitioning and avoids another shuffle.
        .selectExpr("*", "explode(array(true, false)) AS by_track")
        .groupBy(*_RANGE_KEY, *alias_columns(**grouping_exprs), "by_track")
        .agg(
            *alias_columns(
                plays="count(*)",
                duration_sum="sum(double(duration_ms))",
                popularity_sum="sum(double(popularity))",
                popularity_count="count(popularity)",
                first_at="min(played_at)",
                last_at="max(played_at)",
                latest=f"min({LATEST_NAME_FIRST})",
            )
        )
    )


def artist_totals_as_of(
    partial_aggs: DataFrame, raw_features: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Compute artist totals at each snapshot time (``as_of``). Scans ``partial_aggs`` three times.

    Measures are first made additive, then summed per artist and snapshot range. Only those sums
    are exploded per snapshot time, regardless of the number of underlying plays.
    """
    track_aggs = partial_aggs.filter("by_track")
    feature_versions = staging.delivery_versions(
        staging.with_feature_key(raw_features, *_AVERAGED_FEATURES),
        staging.FEATURE_KEY,
        snapshot_times,
    ).withColumnsRenamed({"first": "sound_first", "after": "sound_after"})
    weighted_features = lookup_join(
        track_aggs, feature_versions, ["track_id"]
    ).selectExpr(
        *ARTIST_SNAPSHOT.key,
        *alias_exprs(
            first="greatest(first, sound_first)",
            after="least(after, sound_after)",
            **{f"{name}_sum": f"plays * {name}" for name in _AVERAGED_FEATURES},
            **{
                f"{name}_count": f"nvl2({name}, plays, 0)"
                for name in _AVERAGED_FEATURES
            },
        ),
    )
    # Trim each range's overlap with earlier ranges so that a track or day is counted only once.
    preceding_window = over(
        [*ARTIST_SNAPSHOT.key, *_DISTINCT_COUNT_COLUMNS],
        "first, after",
        PRECEDING_ROWS_FRAME,
    )
    distinct_counts = by_artist(partial_aggs).selectExpr(
        *ARTIST_SNAPSHOT.key,
        *alias_exprs(
            first=f"greatest(first, max(after) {preceding_window})",
            after="after",
            tracks="int(track_id IS NOT NULL)",
            days="int(play_date IS NOT NULL)",
        ),
    )
    avg_inputs = (
        f"{name}_{suffix}"
        for name in (*_AVERAGED_FEATURES, "popularity")
        for suffix in ("sum", "count")
    )
    sums = {
        name: f"sum({name})"
        for name in ("plays", "tracks", "days", "duration_sum", *avg_inputs)
    }
    agg_columns = alias_columns(
        **sums, first_at="min(first_at)", last_at="max(last_at)", latest="min(latest)"
    )
    as_of_array = f"slice(array({', '.join(map(instant, snapshot_times))}), first + 1, after - first)"
    return (
        union_by_name([track_aggs, weighted_features, distinct_counts])
        .filter("first < after")
        .transform(by_artist)
        .groupBy(*_RANGE_KEY)
        .agg(*agg_columns)
        .selectExpr("*", f"explode({as_of_array}) AS as_of")
        .groupBy(*ARTIST_SNAPSHOT.key, "as_of")
        .agg(*agg_columns)
        .selectExpr(
            *ARTIST_SNAPSHOT.key,
            "as_of",
            *alias_exprs(
                artist_name="latest.artist_name",
                total_plays="plays",
                unique_tracks="tracks",
                days_listened="days",
                total_minutes=TOTAL_MINUTES,
                **{
                    f"avg_{name}": f"try_divide({name}_sum, {name}_count)"
                    for name in _AVERAGED_FEATURES
                },
                avg_track_popularity="try_divide(popularity_sum, popularity_count)",
                first_listened_at="first_at",
                last_listened_at="last_at",
            ),
        )
    )


def taste_changes(history: DataFrame) -> DataFrame:
    """Compute the change in an artist's plays, tracks and minutes between consecutive versions."""
    version_window = over(ARTIST_SNAPSHOT.key, "valid_from")
    return history.selectExpr(
        *ARTIST_SNAPSHOT.key,
        "valid_from",
        "artist_name",
        "total_plays",
        *alias_exprs(
            previous_valid_from=f"lag(valid_from) {version_window}",
            plays_change=f"total_plays - lag(total_plays) {version_window}",
            tracks_change=f"unique_tracks - lag(unique_tracks) {version_window}",
            minutes_change=f"total_minutes - lag(total_minutes) {version_window}",
        ),
    )


def artist_history_lookup(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each play with the artist totals valid at ``played_at``, using a point-in-time join."""
    versions = history.selectExpr(
        *ARTIST_SNAPSHOT.key,
        "valid_from",
        "valid_to",
        *alias_exprs(
            known_plays="total_plays",
            known_tracks="unique_tracks",
            known_minutes="total_minutes",
        ),
    )
    return lookup_join(
        plays.selectExpr(
            "listener_id", "played_at_text", "track_id", "played_at", "artist_id"
        ),
        versions,
        ARTIST_SNAPSHOT.key,
        "left",
        condition="valid_from <= played_at AND (valid_to IS NULL OR played_at < valid_to)",
    ).drop("valid_to")
