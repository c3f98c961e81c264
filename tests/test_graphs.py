"""Tests for graph algorithms and set similarity against brute-force implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest

from earshot.operators.overlap import candidate_pairs, similar_sets
from earshot.queries import charts
from tests.compare import assert_same, run_definition, values
from tests.rows import play, raw_play


def test_flow_rank_matches_reference_pagerank(spark, odd_dir):
    columns = ("listener_id", "place", "session_id", "artist_id")
    plays = values(run_definition("plays_in_sessions", odd_dir), *columns)
    artists = sorted({artist for *_, artist in plays} - {None})
    transitions = Counter(
        (a[3], b[3])
        for a, b in pairwise(plays)
        if (a[0], a[2]) == (b[0], b[2]) and a[3] != b[3] and None not in (a[3], b[3])
    )
    out_degree = Counter(source for source, _ in transitions.elements())
    in_degree = Counter(target for _, target in transitions.elements())
    scores = dict.fromkeys(artists, 1 / len(artists))
    for _ in range(20):
        dangling_mass = sum(
            scores[artist] for artist in artists if not out_degree[artist]
        )
        contributions = dict.fromkeys(artists, dangling_mass / len(artists))
        for (source, target), count in transitions.items():
            contributions[target] += scores[source] * count / out_degree[source]
        scores = {
            artist: 0.15 / len(artists) + 0.85 * contributions[artist]
            for artist in artists
        }

    expected = [
        {
            "artist_id": a,
            "moves_in": in_degree[a],
            "moves_out": out_degree[a],
            "score": scores[a],
        }
        for a in artists
    ]
    assert_same(charts.artist_flow_rank(spark, odd_dir), pa.Table.from_pylist(expected))


def test_flow_rank_redistributes_dangling_node_scores(spark, data):
    play_times = {"a": "10:00:00", "b": "10:05:00", "c": "20:00:00"}
    plays = [play(time, artist=artist) for artist, time in play_times.items()]
    ranked_df = charts.artist_flow_rank(spark, data(raw_plays=plays), iterations=1)
    base_score = 0.15 / 3 + 0.85 * 2 / 9
    expected = {"a": base_score, "b": base_score + 0.85 / 3, "c": base_score}
    assert dict(values(ranked_df, "artist_id", "score")) == pytest.approx(expected)


def test_collaboration_groups_handle_long_chains_hubs_and_large_cliques(spark, data):
    rng = Random(2)
    chain = rng.sample([f"chain{i}" for i in range(120)], 120)
    clique = [f"choir{i}" for i in range(300)]
    artist_pool = [f"x{i}" for i in range(150)]
    artist_lists = [
        *map(list, pairwise(chain)),
        *(["hub", f"guest{i}"] for i in range(100)),
        *(rng.choices([None, *artist_pool], k=rng.randint(1, 3)) for _ in range(70)),
        *[
            clique,
            clique[:5] + [""],
            clique[3:9] + ["", "Hub"],
            ["alone", None, "alone"],
            [],
            [None],
        ],
    ]
    neighbours = defaultdict(set)
    for ids in artist_lists:
        for artist in set(ids) - {None}:
            neighbours[artist] |= set(ids) - {None, artist}
    components = {}
    for artist in sorted(neighbours.keys() - components.keys()):
        component, frontier = set(), {artist}
        while frontier and artist not in components:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        components |= dict.fromkeys(component, component)

    data_dir = data(
        raw_plays=[raw_play({"artist_ids": ids}) for ids in artist_lists * 2]
    )
    assert values(charts.collaboration_groups(spark, data_dir)) == sorted(
        (artist, len(neighbours[artist]), min(component), len(component))
        for artist, component in components.items()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = Random(4)
    sets = {}
    for base_id in range(25):
        base = {
            "hit",
            *map(str, rng.sample(range(60), rng.choice([0, 2, 3, 4, 9, 30]))),
        }
        for variant in range(5):
            dropped = rng.sample(
                sorted(base), min(rng.choice([0, 0, 1, 3]), len(base) - 1)
            )
            added = map(str, rng.sample(range(60), rng.choice([0, 0, 1])))
            sets[f"{base_id}-{variant}"] = base.difference(dropped).union(added)
    expected = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if Fraction(len(x & y), len(x | y)) >= Fraction(str(threshold))
    ]
    rows = [
        {"id": name, "member": member}
        for name, members in sets.items()
        for member in members
    ]
    df = similar_sets(
        spark.createDataFrame(pa.Table.from_pylist(rows + rows[:40])), threshold
    )
    assert values(df, "id", "other_id", "shared", "combined") == expected


def test_duplicate_sets_yield_each_pair_once(spark):
    sets_df = spark.range(1200).selectExpr(
        "string(id) AS id", "explode(array('x', 'y')) AS member"
    )
    counts_df = similar_sets(sets_df, 0.8).selectExpr(
        "count(*)", "count(DISTINCT id, other_id)"
    )
    assert values(counts_df) == [(1200 * 1199 // 2,) * 2]


def test_sets_of_frequent_items_yield_few_candidates_and_retain_near_duplicates(spark):
    rng = Random(5)
    sets = [rng.sample(range(100), 20) for _ in range(2000)]
    sets += [members[:16] for members in sets[:200]]
    rows = [
        {"id": i, "member": member}
        for i, members in enumerate(sets)
        for member in members
    ]
    members_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    pairs = set(values(candidate_pairs(members_df, 0.8, miss_rate=1e-4)))
    assert pairs >= {(set_id, set_id + 2000) for set_id in range(200)}
    assert len(pairs) < len(sets)
