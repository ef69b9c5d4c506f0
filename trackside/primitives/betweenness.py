"""Approximate betweenness centrality using shortest paths from randomly sampled start nodes.

Follows Brandes and Pich, "Centrality Estimation in Large Networks" (2007). Breadth-first search
(BFS) runs from all start nodes at once, level by level. Each level is one join and one aggregation,
and state is checkpointed only after a pass of several levels.

Each search is confined to one biconnected component, and start nodes that enter a component through
the same node share a search. The totals equal those of a full-graph search from each start node.
"""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.primitives.biconnected import split_biconnected_components
from trackside.primitives.graphs import connected_components
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import Ordering, with_position
from trackside.primitives.unions import union_all
from trackside.workspace import materialize

# BFS levels between checkpoints. This does not limit depth: a search runs as many passes as needed.
_LEVELS_PER_PASS = 8

# Rows at the given level propagate along their node's arcs, and self-loops carry every row forward.
# The join keys are null-safe so that a skewed hub node can be split, as in skew_safe_join.
_PROPAGATE_SQL = """
    FROM ({rows}) JOIN {{moves}} ON number <=> tail AND (level = {level}) <=> sending
    GROUP BY start, head
"""

# A newly visited node appends itself to one of its incoming paths.
_ROOT_STEP_SQL = f"""
    SELECT start, head AS number,
           coalesce(max(if(head = tail, level, NULL)), {{level}} + 1) AS level,
           coalesce(max(if(head = tail, path, NULL)), array_append(min(path), head)) AS path
    {_PROPAGATE_SQL}
"""

# A node with no self-loop row is newly visited; its shortest-path count sums the incoming counts.
_FORWARD_STEP_SQL = f"""
    SELECT start, head AS number,
           coalesce(max(if(head = tail, level, NULL)), {{level}} + 1) AS level,
           coalesce(max(if(head = tail, paths, NULL)), sum(paths)) AS paths
    {_PROPAGATE_SQL}
"""

# A node on the previous level accumulates its share of the paths to and through each successor.
_BACKWARD_STEP_SQL = f"""
    SELECT start, head AS number, own_level AS level, own_paths AS paths,
           if(own_level = {{level}} - 1, own_paths * earned, own_dependency) AS dependency
    FROM (
        SELECT start, head,
               max(if(head = tail, level, NULL)) AS own_level,
               max(if(head = tail, paths, NULL)) AS own_paths,
               max(if(head = tail, dependency, NULL)) AS own_dependency,
               sum(if(head = tail, 0, (n_nodes + dependency) / paths)) AS earned
        {_PROPAGATE_SQL}
    )
    WHERE own_level IS NOT NULL
"""


def betweenness(
    edges: DataFrame, max_error: float = 0.05, failure_prob: float = 0.001
) -> DataFrame:
    """Estimate betweenness centrality and return ``(node, degree, betweenness)``.

    ``edges`` must contain distinct ``(source, target)`` pairs listed in both directions.

    Betweenness is the fraction of shortest paths through a node, summed over ordered pairs of other
    nodes and divided by N(N-1). By Hoeffding's inequality, all estimates are within ``max_error``
    with probability at least ``1 - failure_prob``. The required sample size grows with log N;
    results are exact for graphs with fewer nodes than the sample size.
    """
    # Number the nodes in hash order so that the first k form a random sample. The top 12 bits of
    # the hash split the ordering into 4,096 blocks.
    hash_ordering = Ordering([], ["draw", "node"], F.shiftright("draw", 52))
    nodes = materialize(
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.count("*").alias("degree"))
        .withColumn("draw", F.xxhash64("node"))
        .transform(with_position, hash_ordering)
        .select("node", "degree", (F.col("position") - 1).alias("number")),
        "nodes",
    )
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.select("node", "degree", F.lit(0.0).alias("betweenness"))

    n_starts = min(
        n_nodes, math.ceil(math.log(2 * n_nodes / failure_prob) / (2 * max_error**2))
    )
    tails = nodes.selectExpr("node AS source", "number AS tail")
    heads = nodes.selectExpr("node AS target", "number AS head")
    arcs = skew_safe_join(skew_safe_join(edges, tails, "source"), heads, "target")
    moves = materialize(_build_transitions(arcs, nodes.select("number")), "moves")
    arcs = moves.filter("tail != head").select("tail", "head")
    forest = _build_spanning_forest(nodes, moves).withColumn(
        "is_start", F.col("number") < n_starts
    )

    totals = _compute_betweenness(*split_biconnected_components(forest, arcs))
    estimate = F.coalesce("total", F.lit(0.0)) / (n_starts * (n_nodes - 1))
    return nodes.join(totals, "number", "left").select(
        "node", "degree", estimate.alias("betweenness")
    )


def _build_transitions(arcs: DataFrame, node_ids: DataFrame) -> DataFrame:
    self_loops = node_ids.toDF("number").selectExpr(
        "number", "explode(array(true, false))", "number"
    )
    return arcs.selectExpr("tail", "true AS sending", "head").union(self_loops)


def _build_spanning_forest(nodes: DataFrame, moves: DataFrame) -> DataFrame:
    """Return each ``number`` with a shortest ``path`` from its component's highest-degree node."""
    components = connected_components(
        moves.selectExpr("tail AS source", "head AS target")
    )
    roots = (
        nodes.join(components.toDF("number", "component"), "number", "left")
        .groupBy(F.coalesce("component", "number"))
        .agg(F.max(F.struct("degree", "number"))["number"].alias("start"))
        .selectExpr("start", "start AS number", "0 AS level", "array(start) AS path")
    )
    roots = materialize(roots, "roots")
    visited = (
        df.filter("level > 0") for df in _run_forward_bfs(roots, moves, _ROOT_STEP_SQL)
    )
    return materialize(union_all([roots, *visited]).select("number", "path"), "forest")


def _compute_betweenness(members: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each ``number`` with its unnormalized betweenness ``total`` over all start nodes."""
    sizes = members.selectExpr("member AS tail", "n_nodes")
    moves = materialize(
        skew_safe_join(_build_transitions(arcs, sizes.select("tail")), sizes, "tail"),
        "moves",
    )
    starts = members.filter("n_starts > 0").selectExpr("member AS start", "n_starts")
    rows = starts.selectExpr("start", "start AS number", "0 AS level", "1D AS paths")
    intra_component_totals = (
        _accumulate_dependencies(
            _run_forward_bfs(rows, moves, _FORWARD_STEP_SQL), moves
        )
        .transform(skew_safe_join, starts, "start")
        .groupBy(F.col("number").alias("member"))
        .agg(F.sum(F.col("n_starts") * F.col("dependency")).alias("within"))
    )
    # A member also lies on every path that exits the component to another node it represents.
    exiting_paths = F.col("other_starts") * (F.col("n_nodes") - 1)
    return (
        members.join(intra_component_totals, "member", "left")
        .groupBy("number")
        .agg(F.sum(exiting_paths + F.coalesce("within", F.lit(0.0))).alias("total"))
    )


def _run_forward_bfs(rows: DataFrame, moves: DataFrame, step: str) -> list[DataFrame]:
    """Run BFS with the ``step`` SQL template and return one DataFrame per pass.

    Levels are relative to each pass: level 0 is the last level of the previous pass.
    """
    level, passes = F.col("level"), []
    while not rows.filter(level == 0).isEmpty():
        rows = _advance_levels(rows, moves, step, range(_LEVELS_PER_PASS))
        passes.append(materialize(rows.filter(level >= 0), "levels"))
        # The graph is undirected, so the frontier's visited neighbours are in the last two levels.
        rows = (
            passes[-1].withColumn("level", level - _LEVELS_PER_PASS).filter(level >= -1)
        )
    return passes


def _accumulate_dependencies(passes: list[DataFrame], moves: DataFrame) -> DataFrame:
    """Accumulate dependencies backwards through the BFS passes.

    Returns ``(start, number, dependency)`` rows, where ``dependency`` is the node's share of the
    shortest paths from ``start``.
    """
    level, results = F.col("level"), []
    for pass_df in reversed(passes):
        rows = pass_df.filter(level < _LEVELS_PER_PASS).withColumn(
            "dependency", F.lit(0.0)
        )
        if results:
            rows = rows.union(
                results[-1]
                .filter(level == 0)
                .withColumn("level", F.lit(_LEVELS_PER_PASS))
            )
        rows = _advance_levels(
            rows, moves, _BACKWARD_STEP_SQL, range(_LEVELS_PER_PASS, 0, -1)
        )
        results.append(materialize(rows, "dependencies"))
    return union_all(results).filter(level > 0)


def _advance_levels(
    rows: DataFrame, moves: DataFrame, step: str, levels: Iterable[int]
) -> DataFrame:
    """Apply ``step`` for each level, nested in one query so that Spark analyses it only once."""
    spark = rows.sparkSession
    query = "SELECT * FROM {rows}"
    for level in levels:
        query = step.format(rows=query, level=level)
    # This is the only shuffle in the pass, provided that moves is small enough to broadcast.
    partitioned_df = rows.repartition(spark.sparkContext.defaultParallelism, "start")
    return spark.sql(query, rows=partitioned_df, moves=moves)
