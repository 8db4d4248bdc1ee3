"""Near-duplicate document detection using an exact, vertically partitioned Jaccard similarity join.

The global shingle ordering is partitioned into fragments. Each pair's overlap is computed per
fragment, on set segments rather than whole sets, and the partial counts are summed (Rong et al.,
"Fast and scalable distributed set similarity joins for big data analytics", 2017).

Candidate pairs come from prefix filtering: two sets that meet the threshold must share a shingle in
their prefixes (their rarest shingles). When only connected components are needed, large clusters
of near-duplicates can avoid quadratic cost: each posting list is first compared against a pivot,
and only postings still in different components are then paired exhaustively. No link that would
merge two components is missed.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.exact import integer_divide, ceil_fraction_of
from basketloom.functions.sides import symmetrize_pairs, suffix_columns
from basketloom.llm.columns import filter_by_key, row_key
from basketloom.llm.shingle_order import HASH_BITS, ordered_sets, screen_documents
from basketloom.operators.graphs import connected_components
from basketloom.plans.limits import KEY_ROWS
from basketloom.plans.scratch import store, store_with_count, store_with_cleanup
from basketloom.plans.skew import (
    KeyCounts,
    count_keys,
    join_pair_attributes,
    many_to_many,
    count_pair_keys,
    tiled_join,
)

_MAX_PIVOT_PASSES = 8
# Stop pivot passes once exhaustive pairing needs at most this many comparisons per posting.
_CHEAP_COMPARISONS_PER_POSTING = 64
_POSTING_COLUMNS = ["node", "component", "size", "reach"]


class JaccardJoinResult(NamedTuple):
    """Similarity join result, with identical shingle sets collapsed into one equivalence class.

    ``members`` has ``(row_key, doc_id, n_shingles, first_key)`` for every row, where ``first_key``
    is the minimum key in its class. ``pairs`` has ``(key_a, key_b, overlap, jaccard)`` for every
    linked pair of classes, with the smaller ``first_key`` first. Each key has a ``doc_id`` field.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_links(
    documents: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> JaccardJoinResult:
    """Materialize every link between distinct shingle sets with its exact Jaccard similarity.

    See ``jaccard_groups`` for how sets, links and edge cases are defined; it is much cheaper when
    many distinct texts are all similar to each other. Null or wordless texts appear in no pair.
    """
    members = _screen_and_materialize(documents, width, threshold)

    def build_pairs() -> DataFrame:
        sets = ordered_sets(documents, members, width, threshold)
        postings = store(_prefix_postings(sets, threshold))
        join_sides = (suffix_columns(postings, side, keep=["shingle"]) for side in "ab")
        is_canonical_order = F.col("node_a") < F.col("node_b")
        candidates = tiled_join(
            *join_sides, ["shingle"], is_canonical_order & _is_candidate_pair()
        )
        links = store(_verify(candidates, sets, threshold))
        keys = members.where("may_link").select("node", F.col("first_key").alias("key"))
        overlap = F.col("overlap")
        return join_pair_attributes(links, count_pair_keys(links, "node"), keys).select(
            F.least("key_a", "key_b").alias("key_a"),
            F.greatest("key_a", "key_b").alias("key_b"),
            overlap,
            (overlap / (F.col("size_a") + F.col("size_b") - overlap)).alias("jaccard"),
        )

    pairs = store_with_cleanup(documents.sparkSession, build_pairs)
    return JaccardJoinResult(
        members.select("row_key", "row_key.doc_id", "n_shingles", "first_key"), pairs
    )


def jaccard_groups(
    documents: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Materialize ``(row_key, doc_id, n_shingles, component_id, is_first)`` for every row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's set contains its
    distinct shingles of ``width`` words, or the whole word sequence if it is shorter. Two documents
    are linked if the Jaccard similarity of their sets, as 58-bit hashes, is at least ``threshold``.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and ``is_first`` flags
    that document.

    Null or wordless texts have no links. Rows with null or duplicate ids are each compared using
    their own text; ``component_id`` is null only if every id in the component is null.
    """

    def build_groups() -> DataFrame:
        members = _screen_and_materialize(documents, width, threshold)
        labels = _find_components(
            ordered_sets(documents, members, width, threshold), threshold
        )
        first_key = F.coalesce("group_key", "first_key")
        return _with_group_keys(members, labels).select(
            "row_key",
            "row_key.doc_id",
            "n_shingles",
            first_key["doc_id"].alias("component_id"),
            (F.col("row_key") == first_key).alias("is_first"),
        )

    return store_with_cleanup(documents.sparkSession, build_groups)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated to one. All other wordless texts are kept.
    """
    groups = jaccard_groups(documents, width, threshold)
    first_key_counts = groups.where("is_first").groupBy("row_key").count()
    tied_keys, tied_key_count = store_with_count(
        first_key_counts.where(F.col("count") > 1).select("row_key")
    )
    duplicate_keys = groups.where(~F.col("is_first")).select("row_key")
    unique_rows = filter_by_key(documents, duplicate_keys.union(tied_keys), "left_anti")
    if not tied_key_count:
        return unique_rows
    tied_groups = filter_by_key(documents, tied_keys, "left_semi").groupBy(row_key())
    return unique_rows.union(
        tied_groups.agg(F.any_value(F.struct("*")).alias("row")).select("row.*")
    )


def _screen_and_materialize(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    spark = documents.sparkSession
    return store_with_cleanup(
        spark, lambda: screen_documents(documents, width, threshold)
    )


def _find_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected component of every set as ``(node, component)``."""
    labels = sets.select("node", F.col("node").alias("component"))
    postings = _prefix_postings(sets, threshold)
    for pass_index in range(_MAX_PIVOT_PASSES + 1):
        posting_lists = _unresolved_posting_lists(postings, pass_index)
        if not posting_lists.key_count:
            break
        active_postings = store(
            posting_lists.attach(postings).where(
                "least_size <= reach AND size <= most_reach"
            )
        )

        is_cheap = (
            posting_lists.measured["tests"]
            <= _CHEAP_COMPARISONS_PER_POSTING * posting_lists.row_count
        )
        is_last_pass = pass_index == _MAX_PIVOT_PASSES or (pass_index > 0 and is_cheap)
        pairs = (
            _cross_component_pairs(active_postings)
            if is_last_pass
            else _pivot_pairs(active_postings)
        )
        labels = _merge(labels, _verify(pairs, sets, threshold))
        if is_last_pass:
            break
        pending_postings = active_postings.where(
            (F.col("holders") > 2) & (F.col("node") != F.col("pivot.node"))
        )
        postings = pending_postings.select("shingle", "node", "size", "reach").join(
            labels, "node"
        )
    return labels


def _prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one posting per shingle in each set's prefix.

    ``reach`` is the positional filter bound: the maximum size of a set that can still meet the
    threshold if this is the first shingle the two sets share.
    """
    shared, size = F.col("shared"), F.col("size")
    prefix = F.slice(shared, 1, F.size(shared) - ceil_fraction_of(size, threshold) + 1)
    exploded = sets.select("node", size, F.flatten("segments").alias("shared")).select(
        "node",
        size,
        F.size(shared).alias("count"),
        F.posexplode(prefix).alias("place", "shingle"),
    )
    max_overlap = (F.col("count") - F.col("place")).cast("long")
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = (
        integer_divide(max_overlap * (numerator + denominator), numerator) - size
    )
    return exploded.select(
        "shingle",
        "node",
        F.col("node").alias("component"),
        size,
        max_match_size.alias("reach"),
    )


def _unresolved_posting_lists(postings: DataFrame, pass_index: int) -> KeyCounts:
    """Return shingles that span multiple components, each with its largest component and a pivot.

    The first pass pivots on the set with the fewest rarer shingles, which is likely the original
    that the others were copied from. Later passes choose the pivot by hash.
    """
    priority = (
        F.xxhash64("node", F.lit(pass_index))
        if pass_index
        else F.col("size") - F.col("reach")
    )
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.min(F.struct(priority.alias("priority"), *_POSTING_COLUMNS)).alias("pivot"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.sum("members").alias("holders"),
        F.max(F.struct("members", "component")).alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min("pivot").alias("pivot"),
    )
    count_outside_largest = F.col("holders") - F.col("largest.members")
    return KeyCounts.of(
        shingle_stats.where(
            (count_outside_largest > 0) & (F.col("least_size") <= F.col("most_reach"))
        ),
        ["shingle"],
        "holders",
        tests=F.sum(count_outside_largest.cast("double") * F.col("holders")),
    )


def _pivot_pairs(active_postings: DataFrame) -> DataFrame:
    pairs = active_postings.select(
        *(F.col(f"pivot.{name}").alias(f"{name}_a") for name in _POSTING_COLUMNS),
        *(F.col(name).alias(f"{name}_b") for name in _POSTING_COLUMNS),
    )
    return pairs.where(_is_candidate_pair())


def _cross_component_pairs(active_postings: DataFrame) -> DataFrame:
    """Return all cross-component candidates; each has a posting outside the largest component."""
    outside_largest = active_postings.where(
        F.col("component") != F.col("largest.component")
    )
    left, right = (
        suffix_columns(
            postings.select("shingle", *_POSTING_COLUMNS), side, keep=["shingle"]
        )
        for postings, side in ((active_postings, "a"), (outside_largest, "b"))
    )
    return many_to_many(left, store(right), ["shingle"]).where(_is_candidate_pair())


def _is_candidate_pair() -> Column:
    return (
        (F.col("component_a") != F.col("component_b"))
        & (F.col("size_a") <= F.col("reach_b"))
        & (F.col("size_b") <= F.col("reach_a"))
    )


def _verify(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidates that meet the threshold, with both sizes and total ``overlap``."""
    directed = symmetrize_pairs(
        candidates.select("node_a", "node_b", "component_a", "component_b")
    )
    pairs, pair_count = store_with_count(directed.where("node_a < node_b").distinct())

    def explode_segments(side: str) -> DataFrame:
        join_key = f"node_{side}"
        suffixed_sets = suffix_columns(sets, side)
        if pair_count <= KEY_ROWS.of(pairs):
            joined = suffixed_sets.join(F.broadcast(pairs), join_key)
        else:
            joined = count_keys(pairs, [join_key]).join(pairs, suffixed_sets)
        segment = F.explode(f"segments_{side}").alias(f"segment_{side}")
        fragment = F.shiftright(F.col(f"segment_{side}")[0], HASH_BITS)
        exploded = joined.select(*pairs.columns, f"size_{side}", segment)
        return exploded.withColumn("fragment", fragment)

    overlap = F.col("overlap")
    return (
        explode_segments("a")
        .join(explode_segments("b"), [*pairs.columns, "fragment"])
        .groupBy(*pairs.columns, "size_a", "size_b")
        .agg(
            F.sum(F.size(F.array_intersect("segment_a", "segment_b"))).alias("overlap")
        )
        .where(
            overlap
            >= ceil_fraction_of(F.col("size_a") + F.col("size_b") - overlap, threshold)
        )
    )


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge linked components and return the updated labels."""
    edges = links.select("component_a", "component_b").toDF("node_a", "node_b")
    merged = connected_components(edges).toDF("component", "merged")
    relabelled = count_keys(labels, ["component"]).join(labels, merged, "left")
    return store(
        relabelled.select("node", F.coalesce("merged", "component").alias("component"))
    )


def _with_group_keys(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``group_key``, the minimum key in the component, to the members of labelled nodes."""
    by_component = labels.join(members.where("may_link"), "node").groupBy("component")
    groups = by_component.agg(
        F.count("*").alias("nodes"), F.min("first_key").alias("group_key")
    )
    node_groups = KeyCounts.of(groups, ["component"], "nodes").attach(labels)
    return count_keys(members, ["node"]).join(
        members, node_groups.select("node", "group_key"), "left"
    )
