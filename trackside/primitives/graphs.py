"""Graph algorithms built on iterative joins. Each runs to convergence, regardless of path length.

State is checkpointed to shared storage after every pass, so a lost executor costs at most one pass.
"""

import itertools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.primitives.joins import skew_safe_join
from trackside.workspace import IterationCheckpoint, materialize

Expand = Callable[[DataFrame], DataFrame]

# Shortcuts only bypass nodes up to this out-degree, so hubs cannot blow up the edge count.
_MAX_LOW_OUT_DEGREE = 16

# A search still running at these passes is following long paths, so each doubles shortcut length.
_DOUBLING_PASSES = range(8, 12)


def find_low_degree_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``source`` with a low out-degree, as is typical along a rail line."""
    out_degrees = edges.groupBy("source").agg(F.count("source").alias("fan_out"))
    return out_degrees.filter(F.col("fan_out").between(1, _MAX_LOW_OUT_DEGREE)).select(
        "source"
    )


def build_shortcut_edges(
    edges: DataFrame,
    low_degree_nodes: DataFrame,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Build a ``(source, target, weight)`` edge for each two-hop path via ``low_degree_nodes``."""
    incoming = edges.withColumnRenamed("target", "via")
    outgoing = skew_safe_join(edges, low_degree_nodes, "source", "left_semi").toDF(
        "via", "target", "further"
    )
    weight = combine(F.col("weight"), F.col("further")).alias("weight")
    return skew_safe_join(incoming, outgoing, "via").select("source", "target", weight)


def propagate(
    nodes: DataFrame, edges: DataFrame, aggregate: Column, steps: int
) -> DataFrame:
    """Send each ``node``'s row along its outgoing edges and aggregate by target, ``steps`` times."""
    # Use a null-safe join so that a skewed hub node can be split, as in skew_safe_join.
    join_condition = F.col("node").eqNullSafe(F.col("source"))
    target_node = F.col("target").alias("node")
    for _ in range(steps):
        nodes = nodes.join(edges, join_condition).groupBy(target_node).agg(aggregate)
    return nodes


def least_costs(start: DataFrame, expand: Expand) -> DataFrame:
    """Compute the minimum ``cost`` of reaching each ``node`` from the rows of ``start``.

    ``expand`` takes the frontier (the nodes whose cost has just decreased) and returns candidate
    ``(node, cost)`` rows reachable from it. Costs may be of any orderable type.
    """
    checkpoint = IterationCheckpoint(start.sparkSession, "least-costs")
    costs = frontier = checkpoint.save(start.select("node", "cost"))
    min_cost = F.least("known", "offered")
    while not frontier.isEmpty():
        current_costs = costs.select("node", F.col("cost").alias("known"))
        candidate_costs = expand(frontier).select(
            "node", F.col("cost").alias("offered")
        )
        costs = checkpoint.save(
            current_costs.unionByName(candidate_costs, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("known").alias("known"), F.min("offered").alias("offered"))
            .select(
                "node",
                min_cost.alias("cost"),
                (~min_cost.eqNullSafe(F.col("known"))).alias("fell"),
            )
        )
        frontier = costs.filter("fell").select("node", "cost")
    return costs.select("node", "cost")


def build_edge_expander(
    edges: DataFrame, hops: int, nodes: DataFrame | None = None
) -> Expand:
    """Build an ``expand`` function that follows up to ``hops`` ``(source, target, weight)`` edges.

    ``hops`` only controls how far the search advances between checkpoints. The function's output
    includes the input rows of all nodes that have an edge or are listed in ``nodes``.
    """
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("node"))
    all_nodes = (endpoints if nodes is None else endpoints.union(nodes)).distinct()
    # Zero-weight self-loops reduce each hop to one inner join and one aggregation.
    transitions = materialize(
        edges.union(all_nodes.select("node", "node", F.lit(0))), "moves"
    )

    min_cost = F.min(F.col("cost") + F.col("weight")).alias("cost")
    pass_counter = itertools.count(1)

    def expand(frontier: DataFrame) -> DataFrame:
        nonlocal transitions
        if next(pass_counter) in _DOUBLING_PASSES:
            with_shortcuts = transitions.union(
                build_shortcut_edges(
                    transitions, find_low_degree_nodes(transitions), operator.add
                )
            )
            min_weight_edges = with_shortcuts.groupBy("source", "target").agg(
                F.min("weight").alias("weight")
            )
            transitions = materialize(min_weight_edges, "moves")
        return propagate(frontier, transitions, min_cost, hops)

    return expand


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    Takes undirected ``(source, target)`` edges and returns ``(node, component)``, omitting the
    smallest node of each component. Alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), so a chain of n edges takes about
    log n passes and the edge count never grows.
    """
    checkpoint = IterationCheckpoint(input_edges.sparkSession, "components")
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")

    def get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
        return edges.groupBy(high.alias(join_key)).agg(F.min(low).alias("lowest"))

    edges = checkpoint.save(
        input_edges.select(F.greatest("source", "target"), F.least("source", "target"))
        .toDF("high", "low")
        .filter(high != low)
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = skew_safe_join(
            edges, get_min_neighbours(edges, "low"), "low", "left"
        ).select(high, F.coalesce(lowest, low).alias("low"))
        edges = skew_safe_join(edges, get_min_neighbours(edges, "high"), "high").select(
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
        )
        edges = checkpoint.save(edges.distinct())
    return edges.select(high.alias("node"), low.alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
        .groupBy("node")
        .agg(((F.min("end") == 0) & (F.count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each unique ``node`` to the first one whose ``is_root`` is true.

    Returns ``(node, root, depth)``, dropping nodes whose chain has a missing parent or a cycle.
    Uses pointer jumping, so each pass doubles the depth covered. If no node resolves at the maximum
    depth covered, none can be deeper, which guarantees termination on cycles.
    """
    checkpoint = IterationCheckpoint(nodes.sparkSession, "roots")
    is_root = F.col("is_root")
    chains = nodes.select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("root"),
        F.when(is_root, 0).otherwise(1).alias("depth"),
        is_root.eqNullSafe(True).alias("resolved"),
    )
    depth_limit = 1
    while True:
        unresolved = chains.filter("NOT resolved").alias("lower")
        ancestors = chains.alias("upper")
        extended = unresolved.join(
            ancestors, F.col("lower.root") == F.col("upper.node")
        ).select(
            "lower.node",
            "upper.root",
            (F.col("lower.depth") + F.col("upper.depth")).alias("depth"),
            "upper.resolved",
        )
        chains = checkpoint.save(chains.filter("resolved").unionByName(extended))
        depth_limit *= 2
        if chains.filter(
            F.col("resolved") & (F.col("depth") == depth_limit - 1)
        ).isEmpty():
            return chains.filter("resolved").drop("resolved")
