"""Split a graph into biconnected components at its articulation points (cut vertices).

A shortest path crosses each biconnected component from one member to another, independently of the
rest of the graph. A search can therefore be confined to one component if each member represents all
nodes that reach the component through it (Puzis et al., "Heuristics for Speeding Up Betweenness
Centrality Computation", 2012).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.primitives.graphs import connected_components
from trackside.primitives.joins import skew_safe_join
from trackside.workspace import materialize


def split_biconnected_components(
    forest: DataFrame, arcs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all biconnected components and the ``(tail, head)`` arcs between them.

    ``forest`` is a BFS spanning forest of ``arcs``, which must be listed in both directions. It has
    each node's zero-based ``number``, its ``path`` from the root and an ``is_start`` flag.

    A node gets a separate ``member`` ID in each component it belongs to. ``n_nodes`` counts the
    nodes that enter the component through that member, including itself. ``n_starts`` counts the
    start nodes among them, and ``other_starts`` counts the remaining reachable start nodes.
    """
    tree = materialize(_label_tree_components(forest, arcs), "tree")
    components = tree.select("number", "piece")
    # A component's top member (nearest the root) gets a negative ID; the rest keep their number.
    is_top_edge = F.col("piece") != F.col("parent_piece")
    tree_edges = skew_safe_join(
        tree, components.toDF("parent", "parent_piece"), "parent"
    ).withColumn(
        "upper", F.when(is_top_edge, -1 - F.col("piece")).otherwise(F.col("parent"))
    )

    labelled_arcs = _join_endpoint_values(arcs, components)
    inner_arcs = labelled_arcs.filter("at_tail = at_head").select("tail", "head")
    top_arcs = tree_edges.filter(is_top_edge).selectExpr(
        "stack(2, number, upper, upper, number)"
    )
    return materialize(
        _build_component_members(tree, tree_edges), "members"
    ), inner_arcs.union(top_arcs)


def _label_tree_components(forest: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each node's ``root``, ``parent``, subtree counts and parent-edge component ``piece``.

    Every non-tree edge closes a cycle, and all edges of a cycle belong to the same component.
    """
    edges = _join_endpoint_values(
        arcs.filter("tail < head"), forest.select("number", "path")
    )
    cycle = F.concat(
        F.array_except("at_tail", "at_head"), F.array_except("at_head", "at_tail")
    )
    cycles = edges.select(F.array_min(cycle).alias("source"), cycle.alias("cycle"))
    components = connected_components(
        cycles.select("source", F.explode("cycle").alias("target"))
    )
    subtree_counts = (
        forest.select(F.explode("path").alias("number"), "is_start")
        .groupBy("number")
        .agg(F.count("*").alias("n_nodes"), F.count_if("is_start").alias("n_starts"))
    )
    return (
        forest.selectExpr(
            "number", "path[0] AS root", "try_element_at(path, -2) AS parent"
        )
        .join(subtree_counts, "number")
        .join(components.toDF("number", "piece"), "number", "left")
        .withColumn("piece", F.coalesce("piece", "number"))
    )


def _build_component_members(tree: DataFrame, tree_edges: DataFrame) -> DataFrame:
    """Count the nodes and start nodes that each component member represents.

    A member represents its subtree (the whole tree for the top member), minus the subtrees of its
    children in the same component.
    """
    tree_totals = tree.filter("number = root").selectExpr(
        "root", "n_nodes AS all_nodes", "n_starts AS all_starts"
    )
    return (
        tree_edges.selectExpr(
            "root",
            "stack(2, number, number, n_nodes, n_starts, upper, parent, -n_nodes, -n_starts)"
            " AS (member, number, n_nodes, n_starts)",
        )
        .groupBy("root", "member", "number")
        .agg(F.sum("n_nodes").alias("n_nodes"), F.sum("n_starts").alias("n_starts"))
        .transform(skew_safe_join, tree_totals, "root")
        .withColumn("n_nodes", F.expr("n_nodes + if(member < 0, all_nodes, 0)"))
        .withColumn("n_starts", F.expr("n_starts + if(member < 0, all_starts, 0)"))
        .withColumn("other_starts", F.col("all_starts") - F.col("n_starts"))
        .select("member", "number", "n_nodes", "n_starts", "other_starts")
    )


def _join_endpoint_values(arcs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``at_tail`` and ``at_head`` to each arc from a ``(number, value)`` lookup table."""
    tails = node_values.toDF("tail", "at_tail")
    heads = node_values.toDF("head", "at_head")
    return skew_safe_join(skew_safe_join(arcs, tails, "tail"), heads, "head")
