"""Recommend artists that a listener has not played yet.

Artists are clustered into communities (the ``scene`` column) by factorizing the co-occurrence graph
of consecutively played artists. The model is a mixture: a listener either picks an artist by global
popularity, or picks one of their communities by affinity and then an artist by popularity in it.

This needs no cross join of listeners and artists. Within a community, score increases with
popularity, so scoring only the top unplayed artists overall and in each of the listener's
communities gives exact results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_exprs, alias_columns, over
from earshot.learning.embeddings import FactorizationConfig, factorize
from earshot.operators.joins import lookup_join, union_by_name, union_with_source
from earshot.operators.marts import LISTENER_KEY
from earshot.operators.ranking import add_row_numbers, top_k
from earshot.operators.sessions import adjacent_value_pairs
from earshot.sources.scratch import ScratchSpace

_LISTENER_ARTIST_KEY = (*LISTENER_KEY, "artist_id")

# Community id for artists that are never played directly before or after another artist.
_NO_COMMUNITY = -1


class RecommenderModel(NamedTuple):
    """The outputs of :func:`compute_artist_affinities` and :func:`compute_artist_popularity`."""

    tastes: DataFrame
    artists: DataFrame


def compute_artist_affinities(plays: DataFrame) -> DataFrame:
    """Compute a ``weight`` for each listener-artist pair as its log-scaled play count."""
    plays_with_artist = plays.filter("artist_id IS NOT NULL")
    return plays_with_artist.groupBy(*_LISTENER_ARTIST_KEY).agg(
        *alias_columns(weight="log1p(count(*))")
    )


def fit_artist_communities(
    plays: DataFrame, config: FactorizationConfig, scratch: ScratchSpace
) -> DataFrame:
    """Assign each co-occurring artist a ``scene``: the index of its largest non-negative factor."""
    edges = (
        adjacent_value_pairs(plays, "artist_id")
        .groupBy(*alias_columns(id="artist_id"), "other")
        .agg(*alias_columns(closeness="log1p(count(DISTINCT listener_id))"))
    )
    return factorize(edges, config, scratch, nonnegative=True).selectExpr(
        *alias_exprs(
            artist_id="id", scene="array_position(features, array_max(features))"
        )
    )


def compute_artist_popularity(
    affinities: DataFrame, communities: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute each artist's share of listener-artist pairs, overall and within their ``scene``.

    ``place`` ranks by ``popularity`` and ``scene_place`` by ``scene_share``; ties are broken by id.
    """
    # Long-tail artists share one tier. Splitting it by the id's first character reduces skew and
    # preserves the sort order.
    artists, total_pairs = scratch.store_and_measure(
        affinities.groupBy("artist_id")
        .agg(
            *alias_columns(
                audience="count(*)", tier="-count(*)", initial="left(artist_id, 1)"
            )
        )
        .join(communities, "artist_id", "left")
        .fillna({"scene": _NO_COMMUNITY}),
        "nvl(sum(audience), 1)",
    )
    global_ranks, community_ranks = (
        add_row_numbers(artists, ["tier", "initial"], "artist_id", keys)
        for keys in ([], ["scene"])
    )
    community_totals = artists.groupBy("scene").agg(
        *alias_columns(scene_audience="sum(audience)")
    )
    share_exprs = alias_exprs(
        popularity=f"audience / {total_pairs}", scene_share="audience / scene_audience"
    )
    return (
        lookup_join(community_ranks, community_totals, ["scene"])
        .selectExpr("artist_id", "scene", "row_no AS scene_place", *share_exprs)
        .join(global_ranks.selectExpr("artist_id", "row_no AS place"), "artist_id")
    )


def get_popular_unplayed(model: RecommenderModel, k: int = 10) -> DataFrame:
    """Return each listener's ``k`` most popular unplayed artists."""
    played_counts = model.tastes.groupBy(*LISTENER_KEY).agg(
        *alias_columns(played="count(*)")
    )
    return _get_top_unplayed(model, played_counts, [], "place", k)


def recommend(
    model: RecommenderModel, popular_unplayed: DataFrame, k: int = 10
) -> DataFrame:
    """Return each listener's top ``k`` unplayed artists, given :func:`get_popular_unplayed` output."""
    community_affinities = (
        lookup_join(model.tastes, model.artists, ["artist_id"])
        .groupBy(*LISTENER_KEY, "scene")
        .agg(*alias_columns(played="count(*)", taste="sum(weight)"))
        .selectExpr("*", f"taste / sum(taste) {over(LISTENER_KEY)} AS liking")
    )
    community_candidates = _get_top_unplayed(
        model, community_affinities, ["scene"], "scene_place", k
    )
    # An artist can appear in both candidate sets, so deduplicate by keeping the higher score.
    scored = (
        union_by_name([community_candidates, popular_unplayed])
        .groupBy(*_LISTENER_ARTIST_KEY)
        .agg(*alias_columns(score="max(popularity + nvl(liking, 0) * scene_share) / 2"))
    )
    return top_k(scored, LISTENER_KEY, "score DESC, artist_id", k).selectExpr(
        *LISTENER_KEY, "rank", "artist_id", "score"
    )


def _get_top_unplayed(
    model: RecommenderModel,
    played_counts: DataFrame,
    group_cols: Sequence[str],
    rank_col: str,
    k: int,
) -> DataFrame:
    """Return the top ``k`` unplayed artists, which must be in the first ``played + k`` ranks."""
    max_rank = f"played + {k}"
    candidate_ranks = (
        played_counts.selectExpr(
            "*", f"explode(sequence(1L, {max_rank}, 1024L)) AS start"
        )
        .repartition(*LISTENER_KEY, *group_cols, "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + 1023, {max_rank}))) AS {rank_col}",
        )
    )
    candidates = lookup_join(candidate_ranks, model.artists, [*group_cols, rank_col])
    unplayed = candidates.join(model.tastes, list(_LISTENER_ARTIST_KEY), "anti")
    return top_k(unplayed, [*LISTENER_KEY, *group_cols], rank_col, k).drop("rank")


def mark_played_later(recommendations: DataFrame, later_plays: DataFrame) -> DataFrame:
    """Add ``played_later``: whether the listener played the artist in ``later_plays``."""
    played_pairs = (
        later_plays.select(*_LISTENER_ARTIST_KEY)
        .distinct()
        .selectExpr("*", "true AS heard")
    )
    return recommendations.join(
        played_pairs, list(_LISTENER_ARTIST_KEY), "left"
    ).selectExpr(*recommendations.columns, "heard IS NOT NULL AS played_later")


def evaluate(recommendations: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count hits (recommendations played later) for the model and the popularity baseline."""
    dfs_by_method = {"model": recommendations, "baseline": baseline}
    return union_with_source("method", dfs_by_method).agg(
        *alias_columns(
            picks="count_if(method = 'model')",
            hits="count_if(method = 'model' AND played_later)",
            baseline_hits="count_if(method = 'baseline' AND played_later)",
        )
    )
