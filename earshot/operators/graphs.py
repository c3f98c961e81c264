"""Graph algorithms implemented with DataFrame joins and aggregations.

These functions run eagerly. Each iteration is written to the shared checkpoint directory, which
truncates lineage and limits recomputation after an executor loss to one step. Adjacency lists are
never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns
from earshot.operators.joins import lookup_join, union_by_name
from earshot.sources.scratch import ScratchSpace, materialize


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``weight_in``, ``weight_out`` and the PageRank ``score`` for each distinct ``node``.

    ``edges`` has a ``source``, a ``target`` and a positive ``weight``. The score of a dangling node
    (no outgoing edges) is redistributed across all nodes, so the scores always sum to 1.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.store(edges)
        endpoints = edges.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
        )
        # Iterate on numeric surrogate IDs. Checkpoint them before use so that they stay stable.
        degrees, node_count = scratch.store_and_measure(
            union_by_name([nodes.select("node"), endpoints])
            .groupBy("node")
            .agg(
                *alias_columns(
                    weight_in="nvl(sum(weight_in), 0)",
                    weight_out="nvl(sum(weight_out), 0)",
                )
            )
            .selectExpr("*", "monotonically_increasing_id() AS id"),
            "greatest(count(*), 1)",
        )
        sources = degrees.selectExpr("node AS source", "id", "weight_out")
        targets = degrees.selectExpr("node AS target", "id AS target_id")
        links = scratch.store(
            lookup_join(
                lookup_join(edges, sources, ["source"]), targets, ["target"]
            ).selectExpr(
                "id", "target_id", f"{damping}D * weight / weight_out AS share"
            )
            # Co-locate edges by target so partial aggregation finishes most sums before the shuffle.
            .hint("rebalance", "target_id")
        )
        # A node's score is its incoming contributions plus an equal share of the residual mass.
        contributions, residual_mass = (
            degrees.selectExpr("id", "0D AS received").limit(0),
            1.0,
        )
        for _ in range(iterations):
            contributions, propagated_mass = scratch.store_and_measure(
                links.join(contributions, "id", "left")
                .groupBy(*alias_columns(id="target_id"))
                .agg(
                    *alias_columns(
                        received=f"sum(share * (nvl(received, 0) + {residual_mass / node_count}D))"
                    )
                ),
                "nvl(sum(received), 0D)",
            )
            residual_mass = 1 - propagated_mass
        scores = degrees.join(contributions, "id", "left").selectExpr(
            "node",
            "weight_in",
            "weight_out",
            f"nvl(received, 0) + {residual_mass / node_count}D AS score",
        )
        return materialize(scores)


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (a, b) to its component's smallest node, ``root``.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). A chain of n nodes takes about log n
    iterations, and the edge count never grows.
    """
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = scratch.store(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*alias_columns(smallest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_roots, ["root"], "left").selectExpr(
        "node", "nvl(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup_join(edges, _min_root_per_node(edges), ["node"])
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, has_root)")
        .groupBy("node")
        .agg(*alias_columns(unsettled="any(has_root) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )


def summarize_cooccurrence_graph(node_lists: DataFrame) -> DataFrame:
    """Summarize the graph in which each row's ``nodes`` array forms a clique.

    Returns each ``node`` with its degree (``neighbours``), its component's smallest node
    (``group_id``) and ``group_size``. Each list is connected as a star to avoid materializing all
    of its pairs.
    """
    members = materialize(
        node_lists.selectExpr(
            "sort_array(array_distinct(array_compact(nodes))) AS nodes"
        )
        .distinct()
        .selectExpr(
            "nodes",
            "unhex(sha2(to_json(nodes), 256)) AS list_id",
            "array_size(nodes) AS list_size",
            "get(nodes, 0) AS smallest",
        )
        .selectExpr("list_id", "list_size", "smallest", "explode(nodes) AS node")
    )
    with ScratchSpace(node_lists.sparkSession) as scratch:
        roots = connected_components(
            members.selectExpr("node AS a", "smallest AS b"), scratch
        )
        sizes = roots.groupBy(*alias_columns(group_id="root")).agg(
            *alias_columns(group_size="count(*) + 1")
        )
        node_stats = (
            _count_neighbours(members)
            .join(roots, "node", "left")
            .selectExpr("node", "neighbours", "nvl(root, node) AS group_id")
        )
        return materialize(
            lookup_join(node_stats, sizes, ["group_id"], "left").fillna(
                {"group_size": 1}
            )
        )


def _count_neighbours(members: DataFrame) -> DataFrame:
    """Count the distinct neighbours of each node.

    A node's longest list is counted from its size alone. Only its other lists are expanded, to find
    neighbours missing from the longest, so the cost of a single very long list stays linear.
    """
    longest_lists = (
        members.groupBy("node")
        .agg(*alias_columns(longest="max(struct(list_size, list_id))"))
        .selectExpr(
            "node", "longest.list_size AS longest_size", "longest.list_id AS longest_id"
        )
    )
    neighbours = members.selectExpr("list_id", "node AS other")
    other_lists = lookup_join(members, longest_lists, ["node"]).filter(
        "list_id != longest_id"
    )
    candidates = lookup_join(other_lists, neighbours, ["list_id"]).selectExpr(
        "node", "longest_id AS list_id", "other"
    )
    extra_counts = (
        lookup_join(candidates, neighbours, ["list_id", "other"], "anti")
        .groupBy("node")
        .agg(*alias_columns(extra="count(DISTINCT other)"))
    )
    return longest_lists.join(extra_counts, "node", "left").selectExpr(
        "node", "longest_size - 1 + nvl(extra, 0) AS neighbours"
    )
