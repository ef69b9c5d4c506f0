"""Weighted PageRank, iterated until a guaranteed error bound is met.

Each node's value is 1 plus the damped inflow from its neighbours. Normalized to sum to 1, this
equals PageRank with the mass of dangling nodes redistributed uniformly, but needs no global sum
between iterations. The linear system is stored as terms ``(source, target, weight)``, where a term
with a null source is a constant.
"""

import math
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.primitives.graphs import (
    propagate,
    build_shortcut_edges,
    find_low_degree_nodes,
)
from trackside.primitives.joins import skew_safe_join
from trackside.workspace import IterationCheckpoint, materialize

# On a rail network, two substitution rounds reduce the iterations from about 130 to about 20.
_SUBSTITUTIONS = 2
_STEPS_PER_PASS = 7


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute ``(node, score, out_weight)`` from distinct ``(source, target, weight)`` edges.

    Scores sum to 1, and their total absolute (L1) error is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    endpoints = edges.selectExpr("source AS node", "weight").union(
        edges.select("target", F.lit(0))
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight")), "nodes"
    )
    terms = (
        skew_safe_join(edges, nodes.withColumnRenamed("node", "source"), "source")
        .withColumn("weight", damping * F.col("weight") / F.col("out_weight"))
        .select("source", "target", "weight")
        .union(nodes.select(F.lit(None), "node", F.lit(1.0)))
    )
    for _ in range(_SUBSTITUTIONS):
        terms = _substitute_low_degree_nodes(materialize(terms, "terms"))
    # Use a constant term's target as its source, so that a single inner join keeps all terms.
    term_columns = {
        "is_constant": F.isnull("source"),
        "source": F.coalesce("source", "target"),
    }
    terms = materialize(terms.withColumns(term_columns), "terms")
    factor = F.when(F.col("is_constant"), 1.0).otherwise(F.col("value"))
    next_value = F.sum(F.col("weight") * factor).alias("value")

    # Values increase towards the fixed point, where the mass lost to damping and dangling nodes
    # equals the mass injected. The relative difference (the residual) therefore bounds the error.
    lost_mass = F.col("value") * F.when(F.col("out_weight") > 0, 1 - damping).otherwise(
        1.0
    )
    checkpoint = IterationCheckpoint(edges.sparkSession, "pagerank")
    values = nodes.selectExpr("node", "1D AS value")
    residual = math.inf
    while True:
        values = checkpoint.save(propagate(values, terms, next_value, _STEPS_PER_PASS))
        node_values = values.join(nodes, "node")
        previous_residual = residual
        residual, total = node_values.agg(1 - F.avg(lost_mass), F.sum("value")).first()
        # A residual that stops decreasing has reached the limit of double precision.
        if (
            total is None
            or not tolerance * (1 - damping) / 2 < residual < previous_residual
        ):
            score = F.col("value") / F.lit(total)
            return node_values.select("node", score.alias("score"), "out_weight")


def _substitute_low_degree_nodes(terms: DataFrame) -> DataFrame:
    """Return an equivalent system with each low-degree node replaced by its right-hand side."""
    low_degree_nodes = find_low_degree_nodes(terms)
    merged_terms = materialize(
        skew_safe_join(terms, low_degree_nodes, "source", "left_anti")
        .unionByName(build_shortcut_edges(terms, low_degree_nodes, operator.mul))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight")),
        "terms",
    )
    # Eliminate self-loops algebraically: x = a * x + b becomes x = b / (1 - a).
    is_self_loop = F.col("source").eqNullSafe(F.col("target"))
    self_loops = merged_terms.filter(is_self_loop).selectExpr(
        "target", "weight AS returning"
    )
    return skew_safe_join(
        merged_terms.filter(~is_self_loop), self_loops, "target", "left"
    ).selectExpr("source", "target", "weight / (1 - coalesce(returning, 0)) AS weight")
