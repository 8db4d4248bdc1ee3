"""Community detection in a bipartite graph by modularity maximization.

Each node starts in its own group. Groups merge with their highest-affinity neighbour for as long
as modularity improves, and each pass coarsens the graph. Refinement then reassigns misplaced
boundary nodes, one side of the graph at a time, so that neighbours never swap communities.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sides import symmetrize_pairs
from basketloom.operators.graphs import resolve_components
from basketloom.plans.scratch import IterationCheckpoint, store, store_with_cleanup
from basketloom.plans.skew import KeyCounts, count_keys, join_pair_attributes

MIN_AFFINITY = 0.05
MIN_GAIN = 1e-3


def find_communities(
    edges: DataFrame,
    refinements: int = 1,
    least_pull: float = MIN_AFFINITY,
    least_gain: float = MIN_GAIN,
) -> DataFrame:
    """Detect communities in a bipartite graph of distinct ``(member_a, member_b)`` edges.

    Returns ``side`` (``a`` or ``b``), ``member``, ``community``, the member's ``degree``, and its
    ``inside_degree``: the number of its edges within its community.

    A group only merges with a neighbour that receives at least a ``least_pull`` fraction of its
    edges. If a pass improves modularity by less than ``least_gain``, it is discarded and merging
    stops.
    """
    if least_gain <= 0:
        raise ValueError(f"least_gain must be above 0, not {least_gain}")
    tagged_edges = edges.withColumns({f"side_{side}": F.lit(side) for side in "ab"})
    node_ids = {
        f"node_{side}": F.xxhash64(f"side_{side}", f"member_{side}") for side in "ab"
    }
    arcs = store(
        symmetrize_pairs(tagged_edges.withColumns(node_ids)).drop("side_b", "member_b")
    )
    degrees = count_keys(arcs.withColumnRenamed("node_a", "node"), ["node"], "degree")

    spark = edges.sparkSession
    labels = store_with_cleanup(
        spark, partial(_merge_groups, arcs, degrees, least_pull, least_gain)
    )
    for side in "ab" * refinements:
        outgoing = arcs.where(F.col("side_a") == side)
        labels = store_with_cleanup(
            spark, partial(_reassign_side, outgoing, degrees, labels)
        )

    is_internal = F.col("component_a") == F.col("component_b")
    return (
        join_pair_attributes(arcs, degrees, labels)
        .groupBy("side_a", "member_a", "component_a")
        .agg(F.count("*"), F.count_if(is_internal))
        .toDF("side", "member", "community", "degree", "inside_degree")
    )


def _merge_groups(
    arcs: DataFrame, degrees: KeyCounts, least_pull: float, least_gain: float
) -> DataFrame:
    total_weight = float(max(1, degrees.row_count))
    edges = arcs.select("node_a", "node_b", F.lit(1).alias("weight"))
    merges = [degrees.frame.select("node", F.col("node").alias("leader"))]
    best_modularity = -math.inf
    checkpoint = IterationCheckpoint(arcs.sparkSession)
    while True:
        internal_weight = F.sum(
            F.when(F.col("node_a") == F.col("node_b"), F.col("weight")).otherwise(0)
        )
        groups = KeyCounts.of(
            edges.groupBy(F.col("node_a").alias("node")).agg(
                F.count("*").alias("links"),
                F.sum("weight").alias("volume"),
                internal_weight.alias("inside"),
            ),
            ["node"],
            "links",
            modularity=F.sum(
                F.col("inside") / total_weight - (F.col("volume") / total_weight) ** 2
            ),
        )
        modularity = groups.measured["modularity"] or 0.0
        if modularity < best_modularity + least_gain:
            return resolve_components(merges[:-1])
        best_modularity = modularity

        merges.append(_choose_merge_labels(edges, groups, total_weight, least_pull))
        edges, _ = checkpoint.store(
            join_pair_attributes(edges, groups, merges[-1])
            .groupBy(
                F.col("leader_a").alias("node_a"), F.col("leader_b").alias("node_b")
            )
            .agg(F.sum("weight").alias("weight"))
        )


def _choose_merge_labels(
    edges: DataFrame, groups: KeyCounts, total_weight: float, least_pull: float
) -> DataFrame:
    """Label each group with a hash of the edge selected by its highest-affinity neighbour.

    Two groups that select each other get the same label, as does any group that selects either.
    """
    weight = F.col("weight")
    volume_a = F.col("volume_a")
    volume_b = F.col("volume_b")
    exceeds_expected = (F.col("node_a") != F.col("node_b")) & (
        weight > volume_a / total_weight * volume_b
    )
    can_merge = (weight >= volume_a * least_pull) | (F.col("inside_a") == 0)
    affinity = F.when(exceeds_expected & can_merge, weight / F.sqrt(volume_b))
    choices = store(
        join_pair_attributes(edges, groups, groups.frame)
        .groupBy(F.col("node_a").alias("node"))
        .agg(F.coalesce(_argmax("node_b", affinity), F.col("node_a")).alias("choice"))
    )
    next_hops = choices.select(
        F.col("node").alias("choice"), F.col("choice").alias("onward")
    )
    merge_label = F.xxhash64(
        F.least("choice", "onward"), F.greatest("choice", "onward")
    )
    two_hop_paths = groups.renamed(node="choice").join(choices, next_hops)
    return two_hop_paths.select("node", merge_label.alias("leader"))


def _reassign_side(arcs: DataFrame, degrees: KeyCounts, labels: DataFrame) -> DataFrame:
    """Reassign each source node in ``arcs`` to the community with the highest modularity gain."""
    edge_counts = store(
        degrees.renamed(node="node_b")
        .join(arcs, labels.withColumnRenamed("node", "node_b"))
        .groupBy(F.col("node_a").alias("node"), "component")
        .count()
    )
    volumes = KeyCounts.of(
        edge_counts.groupBy("component").agg(F.sum("count").alias("volume")),
        ["component"],
        "volume",
    )
    gain = F.col("count") - F.col("degree") * (
        F.col("volume") / max(1, volumes.row_count)
    )
    reassignments = (
        degrees.attach(volumes.attach(edge_counts))
        .groupBy("node")
        .agg(_argmax("component", gain).alias("moved_to"))
    )
    component = F.coalesce("moved_to", "component").alias("component")
    return labels.join(reassignments, "node", "left").select("node", component)


def _argmax(column: str, score: Column) -> Column:
    """Return the ``column`` value with the highest non-null score; ties go to the larger value."""
    candidate = F.struct(score.alias("merit"), F.col(column).alias("option"))
    return F.max(F.when(score.isNotNull(), candidate)).getField("option")
