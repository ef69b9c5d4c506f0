"""Tests that compare graph primitives with brute-force reference results."""

import itertools
import random

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, to_tuples
from trackside.operators.network import station_legs
from trackside.plans import network
from trackside.primitives import betweenness as searches
from trackside.primitives.betweenness import betweenness
from trackside.primitives.graphs import (
    build_edge_expander,
    connected_components,
    find_roots,
    least_costs,
)
from trackside.primitives.pagerank import pagerank
from trackside.session import default_settings
from trackside.sources.tables import read_tables

EDGES_SCHEMA = "source int, target int"


def random_edges(n_nodes: int, n_edges: int) -> list[tuple[int, int]]:
    return random.Random(n_nodes).sample(
        list(itertools.permutations(range(n_nodes), 2)), n_edges
    )


def symmetrize_edges(edges) -> list[tuple]:
    return sorted({*edges, *((b, a) for a, b in edges)})


def exact_betweenness(edges: list[tuple]) -> dict:
    """Compute exact betweenness centrality, counting paths with powers of the adjacency matrix."""
    nodes = sorted({a for a, _ in edges})
    n = len(nodes)
    adjacency = np.zeros((n, n))
    for a, b in edges:
        adjacency[nodes.index(a), nodes.index(b)] = 1
    distance = np.full((n, n), np.inf)
    path_counts = np.zeros((n, n))
    walk_counts = np.eye(n)
    for length in range(n):
        walk_counts = walk_counts * (path_counts == 0)
        distance[walk_counts > 0] = length
        path_counts += walk_counts
        walk_counts = walk_counts @ adjacency
    centrality = {}
    for v, node in enumerate(nodes):
        paths_via_node = (distance[:, [v]] + distance[[v]] == distance) * np.outer(
            path_counts[v], path_counts[v]
        )
        paths_via_node[v] = paths_via_node[:, v] = 0
        centrality[node] = (paths_via_node / np.maximum(path_counts, 1)).sum() / (
            n * (n - 1)
        )
    return centrality


def test_least_costs_minimizes_total_weight_not_hop_count(spark):
    edges = [(n, n + 1, 1) for n in range(120)]
    edges += [(0, 120, 999), (120, 121, 0), (121, 120, 0), (130, 0, 1)]
    start_df = spark.createDataFrame([(0, 0)], "node int, cost int")
    expand = build_edge_expander(
        spark.createDataFrame(edges, f"{EDGES_SCHEMA}, weight int"), hops=3
    )
    assert_rows_equal(
        least_costs(start_df, expand), [(n, min(n, 120)) for n in range(122)]
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(900), 900)
    chains = [nodes[:700], nodes[700:898], nodes[898:]]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)] + [(5, 5)]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges * 2, EDGES_SCHEMA)),
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


@pytest.mark.parametrize("length", [1, 4, 70])
def test_find_roots_excludes_cycles_and_orphans(spark, length):
    chain = [(n, n - 1, n == 0) for n in range(length)]
    rootless = [
        (100, 101, False),
        (101, 102, None),
        (102, 100, False),
        (103, 100, False),
    ]
    rootless += [(104, 104, False), (105, None, False), (106, 999, False)]
    nodes_df = spark.createDataFrame(
        chain + rootless, "node int, parent int, is_root boolean"
    )
    assert_rows_equal(find_roots(nodes_df), [(n, 0, n) for n in range(length)])


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(random_edges(40, 70), id="dead ends"),
        pytest.param(
            [(n, (n + 1) % 150) for n in range(150)] + [(150, 0)], id="one-way ring"
        ),
        pytest.param(
            symmetrize_edges([(n % 2, n) for n in range(1, 90)]), id="two hubs"
        ),
        pytest.param([(0, 1)], id="single edge"),
    ],
)
def test_pagerank_matches_exact_solution(spark, edges):
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    weighted_edges = [(a, b, 1 + (a + b) % 5) for a, b in edges]
    for a, b, weight in weighted_edges:
        weights[nodes.index(b), nodes.index(a)] = weight
    out_weights = weights.sum(axis=0)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    teleport_probs = np.full(len(nodes), 0.15 / len(nodes))
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, teleport_probs
    )

    result_rows = sorted(
        pagerank(
            spark.createDataFrame(weighted_edges, f"{EDGES_SCHEMA}, weight long")
        ).collect()
    )
    assert [(row.node, row.out_weight) for row in result_rows] == list(
        zip(nodes, out_weights)
    )
    assert np.abs([row.score for row in result_rows] - exact_scores).sum() <= 1e-9


@pytest.mark.parametrize(
    "broadcast_threshold", ["-1", "10m"], ids=["shuffled", "broadcast"]
)
def test_betweenness_is_exact_on_small_graph(spark, broadcast_threshold):
    # The ladder graph has many tied shortest paths and spans more than one batch of BFS levels.
    ladder = [(n, n + 2) for n in range(100, 114)] + [
        (n, n + 1) for n in range(100, 116, 2)
    ]
    edges = symmetrize_edges([*random_edges(20, 32), (50, 51), (51, 52), *ladder])
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        result_df = betweenness(spark.createDataFrame(edges, EDGES_SCHEMA))
    assert_rows_equal(
        result_df.select("node", "betweenness"), exact_betweenness(edges).items()
    )


def test_sampled_betweenness_is_within_error_bound(spark):
    # Sixty branches share one hub. In a tree, a node's betweenness follows from its subtree sizes.
    n_branches, branch_length = 60, 100
    n = n_branches * branch_length + 1
    edges = symmetrize_edges(
        [(node, node - 1 if node % branch_length else -1) for node in range(n - 1)]
    )
    for node, _, estimate in betweenness(
        spark.createDataFrame(edges, EDGES_SCHEMA)
    ).collect():
        n_descendants = branch_length - 1 - node % branch_length
        n_pairs = (
            (n - 1) * (n - 1 - branch_length)
            if node == -1
            else 2 * n_descendants * (n - 1 - n_descendants)
        )
        assert estimate == pytest.approx(
            n_pairs / (n * (n - 1)), abs=0.05 if n_pairs else 0
        )


def test_betweenness_bfs_stops_at_articulation_points(spark, monkeypatch):
    row_counts = []
    original_materialize = searches.materialize

    def materialize_and_count(df, label):
        materialized_df = original_materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(searches, "materialize", materialize_and_count)
    # Thirty 4-cycles share node 0, each with a triangle attached at the opposite node.
    subgraph_edges = [(0, 1), (0, 2), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5)]
    edges = symmetrize_edges(
        [(a and a + 5 * n, b + 5 * n) for n in range(30) for a, b in subgraph_edges]
    )
    result_df = betweenness(spark.createDataFrame(edges, EDGES_SCHEMA))
    assert_rows_equal(
        result_df.select("node", "betweenness"), exact_betweenness(edges).items()
    )
    assert max(row_counts) < 10 * 151


def test_critical_stations_match_exact_betweenness(spark, system_dir):
    legs_df = station_legs(
        *read_tables(spark, system_dir, "raw_stop_times", "raw_stops")
    )
    edges = symmetrize_edges(to_tuples(legs_df.select("source", "target")))
    expected = [
        (node, sum(a == node for a, _ in edges), centrality)
        for node, centrality in exact_betweenness(edges).items()
    ]
    assert_rows_equal(network.approx_critical_stations(spark, system_dir), expected)
