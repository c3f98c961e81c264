"""Estimate energy and valence for every played track from the labels of related tracks.

Estimates use hierarchical smoothing: starting from the global mean, each is updated with the labels
of adjacent tracks in sessions, then the artist's tracks, then the album's tracks. Groups with more
labels get more weight. A track's own label is excluded from every mean (leave-one-out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.audio import classify_mood
from earshot.functions.sql import alias_exprs, alias_columns
from earshot.operators.joins import lookup_join
from earshot.operators.sessions import adjacent_value_pairs
from earshot.sources.scratch import materialize

_TARGETS = ("energy", "valence")

# Label sources, from least to most specific. Each weight is the pseudo-count given to the prior
# estimate when it is combined with that source's labels.
_SOURCE_WEIGHTS = {"all": 1, "session": 4, "artist": 0.5, "album": 2}

# Sum labels as fixed-point integers so a track's own label can be subtracted exactly.
_FIXED_POINT_SCALE = 1_000_000
_TRACK_LABEL_EXPRS = {
    "labels": "bigint(labelled)",
    **{
        target: f"nvl(bigint({target} * {_FIXED_POINT_SCALE}), 0)"
        for target in _TARGETS
    },
}


def estimate_moods(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Return each played track with its labels, if any, and estimated energy, valence and mood.

    ``plays`` must include ``artist_id`` and ``album_id``, and is read twice.
    """
    labels = features.filter("energy BETWEEN 0 AND 1 AND valence BETWEEN 0 AND 1")
    tracks = materialize(
        plays.filter("track_id != ''")
        .groupBy("track_id")
        .agg(*alias_columns(artist_id="min(artist_id)", album_id="min(album_id)"))
        .join(labels.select("track_id", *_TARGETS), "track_id", "left")
        .selectExpr("*", "energy IS NOT NULL AS labelled")
    )
    adjacent_pairs = adjacent_value_pairs(plays, "track_id").selectExpr(
        "track_id AS beside", "other AS track_id"
    )
    session_stats = _aggregate_labels(
        lookup_join(adjacent_pairs.distinct(), tracks, ["track_id"]),
        "session",
        "beside",
    )
    track_stats = tracks.join(
        session_stats.withColumnRenamed("beside", "track_id"), "track_id", "left"
    )
    for source in ("artist", "album"):
        track_stats = lookup_join(
            track_stats,
            _aggregate_labels(tracks, source, f"{source}_id"),
            [f"{source}_id"],
            "left",
        )
    global_totals = _aggregate_labels(tracks, "all").first().asDict()
    global_exprs = {name: f"{total or 0}L" for name, total in global_totals.items()}
    mood_expr = classify_mood("estimated_valence", "estimated_energy")
    estimate_exprs = {
        f"estimated_{target}": _build_estimate_expr(target) for target in _TARGETS
    }
    return (
        track_stats.selectExpr("*", *alias_exprs(**global_exprs))
        .selectExpr("track_id", "labelled", *_TARGETS, *alias_exprs(**estimate_exprs))
        .selectExpr("*", f"{mood_expr} AS estimated_mood")
    )


def evaluate(estimates: DataFrame) -> DataFrame:
    """Compute mean absolute errors on labelled tracks for the model and a global-mean baseline."""
    means = estimates.selectExpr(
        *(f"nvl(avg({target}), 0D)" for target in _TARGETS)
    ).first()
    error_exprs = {}
    for target, mean in zip(_TARGETS, means):
        error_exprs[f"{target}_error"] = f"avg(abs({target} - estimated_{target}))"
        error_exprs[f"baseline_{target}_error"] = f"avg(abs({target} - {mean!r}D))"
    return estimates.agg(
        *alias_columns(labelled_tracks="count_if(labelled)", **error_exprs)
    )


def _aggregate_labels(tracks: DataFrame, source: str, *group_cols: str) -> DataFrame:
    sum_exprs = {
        f"{source}_{name}": f"sum({expr})" for name, expr in _TRACK_LABEL_EXPRS.items()
    }
    return tracks.groupBy(*group_cols).agg(*alias_columns(**sum_exprs))


def _build_estimate_expr(target: str) -> str:
    def build_leave_one_out_expr(source: str, name: str) -> str:
        own_value = "0" if source == "session" else _TRACK_LABEL_EXPRS[name]
        return f"nvl({source}_{name} - {own_value}, 0)"

    estimate = "0.5D"
    for source, weight in _SOURCE_WEIGHTS.items():
        label_sum = build_leave_one_out_expr(source, target)
        label_count = build_leave_one_out_expr(source, "labels")
        estimate = f"({label_sum} / {_FIXED_POINT_SCALE} + {weight}D * {estimate}) / ({label_count} + {weight}D)"
    return estimate
