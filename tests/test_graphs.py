"""Test connected components and k-cores against brute force, including slow-converging long chains."""

import random
from collections import Counter
from itertools import combinations

from basketloom.operators.graphs import connected_components, k_core
from tests.brute_force import (
    find_connected_components,
    frame,
    group_nodes_by_label,
    collect_as_dict,
    collect_sorted_tuples,
)

EDGE_SCHEMA = "node_a INT, node_b INT"


def brute_force_k_core(edges, min_degree):
    full_degrees = Counter(node for edge in edges for node in edge)
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        remaining_edges = [
            edge for edge in edges if min(degrees[node] for node in edge) >= min_degree
        ]
        if len(remaining_edges) == len(edges):
            return sorted(
                (node, degree, full_degrees[node]) for node, degree in degrees.items()
            )
        edges = remaining_edges


def test_connected_components_of_chain_star_and_self_loop(spark, any_limits):
    chain = [(node, node + 1) for node in range(100)]
    star = [(500, node) for node in range(501, 560)]
    edges = [*chain, *star, (900, 900), (901, 902), (902, 901)]
    assert group_nodes_by_label(
        collect_as_dict(connected_components(frame(spark, edges, EDGE_SCHEMA)))
    ) == find_connected_components(edges)


def test_k_core_of_random_graph_with_hub(spark, any_limits):
    edges = random.Random(1).sample(list(combinations(range(60), 2)), 130)
    edges += [(99, node) for node in range(60)]
    core_df = k_core(frame(spark, edges, EDGE_SCHEMA), 4)
    assert (
        collect_sorted_tuples(core_df, "node", "core_degree", "full_degree")
        == brute_force_k_core(edges, 4)
        != []
    )


def test_k_core_prunes_entire_dangling_chain(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    edges += [(node, 500 + (node + 1) % 10) for node in range(500, 510)]
    core_df = k_core(frame(spark, edges, EDGE_SCHEMA), 2)
    assert collect_sorted_tuples(
        core_df, "node", "core_degree", "full_degree"
    ) == brute_force_k_core(edges, 2)
