"""Iterative algorithms on undirected graphs given as ``(node_a, node_b)`` rows.

Each iteration is checkpointed, so query plans stay short and losing an executor costs at most one
iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sides import symmetrize_pairs
from basketloom.plans.scratch import IterationCheckpoint, store, store_with_cleanup
from basketloom.plans.skew import KeyCounts, count_keys, join_pair_attributes

_CHAIN_PRUNING_INTERVAL = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, component)`` rows for every node that has an edge.

    A component is labelled with one of its nodes. Each iteration merges every node into the
    neighbour, or itself, with the smallest hash. Reseeding the hash each time shrinks even a long
    chain by a constant factor, so the iteration count is logarithmic in the graph size, and no
    iteration adds edges. In alternate iterations, leaves merge into their neighbour regardless of
    hash, so a star of any size takes three iterations.
    """
    return store_with_cleanup(
        edges.sparkSession, lambda: resolve_components(_contract_graph(edges))
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    checkpoint = IterationCheckpoint(edges.sparkSession)
    merges = []
    edges, _ = checkpoint.store(edges.select("node_a", "node_b"))
    for seed in count():
        node_hash, neighbour_hash = (
            F.xxhash64(name, F.lit(seed)) for name in ("node", "node_b")
        )
        should_merge = (F.min(neighbour_hash) < node_hash) | (
            (F.count("*") == 1) & F.lit(seed % 2 == 1)
        )
        leader = F.when(should_merge, F.min_by("node_b", neighbour_hash)).otherwise(
            F.col("node")
        )
        neighbours = (
            symmetrize_pairs(edges).withColumnRenamed("node_a", "node").groupBy("node")
        )
        leaders = KeyCounts.of(
            neighbours.agg(F.count("*").alias("degree"), leader.alias("leader")),
            ["node"],
            "degree",
        )
        merges.append(leaders.frame)
        edges, metrics = checkpoint.store(
            join_pair_attributes(edges, leaders, leaders.frame)
            .where(F.col("leader_a") != F.col("leader_b"))
            .select(
                F.least("leader_a", "leader_b").alias("node_a"),
                F.greatest("leader_a", "leader_b").alias("node_b"),
            )
            .distinct()
        )
        if not metrics["rows"]:
            return merges


def resolve_components(merges: Sequence[DataFrame]) -> DataFrame:
    """Resolve ``(node, component)`` from the ``(node, leader)`` tables of successive iterations."""
    labels = merges[-1].select("node", F.col("leader").alias("component"))
    for merge in reversed(merges[:-1]):
        labels = merge.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Find the largest subgraph in which every node has a degree of at least ``min_degree``.

    Takes distinct edges and returns ``node``, ``core_degree`` and ``full_degree``. The edges are
    written once; each iteration only decrements the degrees of newly removed nodes' neighbours.
    """
    directed_edges = store(
        symmetrize_pairs(edges).select(F.col("node_a").alias("node"), "node_b")
    )
    degrees = count_keys(directed_edges, ["node"], "full_degree")
    nodes = degrees.frame.withColumn("core_degree", F.col("full_degree"))
    below_min_degree = F.col("core_degree") < min_degree

    checkpoint = IterationCheckpoint(edges.sparkSession)
    for iteration in count(1):
        if iteration % _CHAIN_PRUNING_INTERVAL == 0:
            nodes, _ = checkpoint.store(
                _mark_chains_for_removal(nodes, directed_edges, degrees, min_degree)
            )
        removed_edges = degrees.join(
            directed_edges, nodes.where(below_min_degree), "left_semi"
        )
        degree_decrements = removed_edges.groupBy(F.col("node_b").alias("node")).count()
        nodes, metrics = checkpoint.store(
            nodes.where(~below_min_degree)
            .join(degree_decrements, "node", "left")
            .withColumn("core_degree", F.col("core_degree") - F.zeroifnull("count"))
            .drop("count"),
            weak=F.count_if(below_min_degree),
        )
        if not metrics["weak"]:
            return nodes


def _mark_chains_for_removal(
    nodes: DataFrame, directed_edges: DataFrame, degrees: KeyCounts, min_degree: int
) -> DataFrame:
    """Mark entire chains for removal that would otherwise be pruned one node per iteration.

    A node with exactly ``min_degree`` edges is removed as soon as any neighbour is. A connected
    group of such nodes can therefore be removed at once if it has a neighbour below ``min_degree``.
    """
    candidates = nodes.where(F.col("core_degree") <= min_degree)
    edges = directed_edges.withColumnRenamed("node", "node_a").where(
        F.col("node_a") < F.col("node_b")
    )
    components = connected_components(join_pair_attributes(edges, degrees, candidates))
    low_degree_nodes = candidates.where(F.col("core_degree") < min_degree)
    components_to_remove = (
        components.join(low_degree_nodes, "node", "left_semi")
        .select("component")
        .distinct()
    )
    nodes_to_remove = components.join(store(components_to_remove), "component")
    degree = F.when(F.col("component").isNull(), F.col("core_degree")).otherwise(0)
    marked = nodes.join(nodes_to_remove, "node", "left").withColumn(
        "core_degree", degree
    )
    return marked.drop("component")
