"""Distributed k-nearest-neighbour search for low-dimensional vectors, without a cross join.

A k-d tree built on a sample of the vectors partitions the space into cells, so dense regions get
smaller cells. Each query vector (probe) is routed only to cells close enough to contain one of its
neighbours and compared with the candidates in them. The cost is about O(n log n) for n vectors.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from earshot.functions.sql import alias_columns
from earshot.learning import cells
from earshot.operators.joins import lookup_join, create_empty_df
from earshot.operators.ranking import top_k
from earshot.sources.scratch import materialize

# Pickle by value so executors need only NumPy and Arrow installed, not this library.
cloudpickle.register_pickle_by_value(cells)

# Cap the sample at about a million vectors and the tree sent to each task at 2 MB. Larger inputs
# produce larger cells, which are split into groups like any other oversized cell.
_MAX_DEPTH, _SAMPLED_PER_CELL = 17, 8

_ROUTED_PROBES_SCHEMA = "cell int, ids array<string>, probes binary"
_NEIGHBOURS_SCHEMA = "probe string, neighbour string, distance double"


def nearest_neighbours(
    points: DataFrame,
    k: int,
    reach: float = 1.0,
    cell_size: int = 512,
    group_size: int = 8192,
) -> DataFrame:
    """Find each point's ``k`` nearest candidates by Euclidean distance, excluding itself.

    ``points`` has a unique string ``id``, a ``vector`` of doubles and ``is_candidate``, and is read
    twice. The result has ``id``, ``rank``, ``neighbour`` and ``distance``; ties are broken by id.

    A ``reach`` of 1 gives exact results. Lower values search fewer cells and can miss a neighbour,
    but only beyond ``reach`` times the distance of the furthest one returned. ``cell_size`` limits
    the average number of candidates per cell, trading compute against shuffle cost. Regardless of
    skew, no task holds much more than ``group_size`` points and ``group_size`` candidates.
    """
    if not 0 < reach <= 1:
        raise ValueError(f"the reach must be above 0 and at most 1: {reach}")
    # Points with identical vectors share one probe, which fetches k + 1 neighbours to allow for a
    # self-match. At most k + 1 duplicates of a vector can be neighbours, so drop the rest.
    count = k + 1
    deduplicated = materialize(
        top_k(
            points, ["xxhash64(vector)", "vector"], "is_candidate DESC, id", count
        ).selectExpr("id", "vector", "is_candidate", "rank = 1 AS is_probe")
    )
    matches = _search(deduplicated, count, reach, cell_size, group_size)
    top_matches = top_k(matches, ["probe"], "distance, neighbour", count)
    probes = deduplicated.filter("is_probe").selectExpr("vector", "id AS probe")
    self_match_offset = "int(is_candidate AND (distance > 0 OR neighbour > id))"
    return (
        lookup_join(lookup_join(points, probes, ["vector"]), top_matches, ["probe"])
        .selectExpr(
            "id", f"rank - {self_match_offset} AS rank", "neighbour", "distance"
        )
        .filter(f"neighbour != id AND rank <= {k}")
    )


def _search(
    points: DataFrame, count: int, reach: float, cell_size: int, group_size: int
) -> DataFrame:
    """Return at least ``count`` nearby candidates per probe, or all of them if there are fewer."""
    candidates = points.filter("is_probe AND is_candidate").select("vector")
    num_candidates = candidates.count()
    if num_candidates == 0:
        return create_empty_df(points.sparkSession, _NEIGHBOURS_SCHEMA)
    depth = min(((num_candidates - 1) // cell_size).bit_length(), _MAX_DEPTH)
    hashed = candidates.selectExpr("vector", "xxhash64(vector) AS draw")
    sample = hashed.orderBy("draw").limit(_SAMPLED_PER_CELL << depth).toArrow()
    tree = cells.KDTree(cells.to_vector_matrix(sample, len(sample["vector"][0])), depth)

    def assign_cells(batches):
        return (cells.add_cell(batch, tree) for batch in batches)

    def route_group(group):
        return cells.route_probes(group, tree, count, reach)

    def search_group(cell_probes, cell_candidates):
        return cells.search_cell(cell_probes, cell_candidates, tree.dimensions, count)

    assigned_points = materialize(
        points.mapInArrow(assign_cells, f"{points.schema.toDDL()}, cell int")
    )
    split_counts = materialize(cell_sizes(assigned_points, group_size))
    routed_probes = (
        home_groups(assigned_points, split_counts)
        .groupBy("cell", "block")
        .applyInArrow(route_group, _ROUTED_PROBES_SCHEMA)
    )
    salted_probes, salted_candidates = visiting_groups(
        materialize(routed_probes), assigned_points, split_counts, group_size
    )
    group_cols = ("cell", "block", "chunk")
    return (
        salted_probes.groupBy(*group_cols)
        .cogroup(salted_candidates.groupBy(*group_cols))
        .applyInArrow(search_group, _NEIGHBOURS_SCHEMA)
    )


def cell_sizes(assigned_points: DataFrame, group_size: int) -> DataFrame:
    """Compute the number of probe ``blocks`` and candidate ``chunks`` for each cell."""
    flag_cols = {"blocks": "is_probe", "chunks": "is_candidate"}
    count_exprs = {
        name: f"count_if({flag}) div {group_size} + 1"
        for name, flag in flag_cols.items()
    }
    return assigned_points.groupBy("cell").agg(*alias_columns(**count_exprs))


def home_groups(assigned_points: DataFrame, split_counts: DataFrame) -> DataFrame:
    """Salt each cell's probes by ``block`` and replicate its first candidate chunk to each one."""
    salt_expr = "pmod(xxhash64(id, 1), blocks)"
    in_first_chunk = "is_candidate AND pmod(xxhash64(id), chunks) = 0"
    blocks_expr = f"CASE WHEN {in_first_chunk} THEN sequence(0L, blocks - 1) WHEN is_probe THEN array({salt_expr}) END"
    replicated = lookup_join(assigned_points, split_counts, ["cell"]).selectExpr(
        "*", f"explode({blocks_expr}) AS block"
    )
    flag_exprs = (
        f"is_probe AND block = {salt_expr} AS is_probe",
        f"{in_first_chunk} AS is_candidate",
    )
    return replicated.selectExpr("cell", "block", "id", "vector", *flag_exprs)


def visiting_groups(
    routed_probes: DataFrame,
    assigned_points: DataFrame,
    split_counts: DataFrame,
    group_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate rows to pair each probe ``block`` with each ``chunk`` of its cell."""
    block_counts = routed_probes.groupBy("cell").agg(
        *alias_columns(blocks=f"sum(size(ids)) div {group_size} + 1")
    )
    salt_counts = block_counts.join(split_counts.drop("blocks"), "cell")
    salted_probes = lookup_join(routed_probes, salt_counts, ["cell"]).selectExpr(
        *routed_probes.columns,
        "pmod(xxhash64(ids[0]), blocks) AS block",
        "explode(sequence(0L, chunks - 1)) AS chunk",
    )
    salted_candidates = lookup_join(
        assigned_points.filter("is_candidate"), salt_counts, ["cell"]
    ).selectExpr(
        "cell",
        "id",
        "vector",
        "pmod(xxhash64(id), chunks) AS chunk",
        "explode(sequence(0L, blocks - 1)) AS block",
    )
    return salted_probes, salted_candidates
