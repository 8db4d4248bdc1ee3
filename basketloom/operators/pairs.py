"""Co-occurrence counts for item pairs across baskets."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.sides import symmetrize_pairs, suffix_columns
from basketloom.operators.baskets import Baskets
from basketloom.operators.item_codes import ItemCodes, explode_tails
from basketloom.plans.scratch import store
from basketloom.plans.skew import (
    KeyCounts,
    join_pair_attributes,
    many_to_many,
    tiled_join,
)

_PAIR_COLUMNS = ["item_a", "item_b", "min_support"]
_CELLS_PER_SHARD = 20_000_000
_MIN_SHARDS = 8


def frequent_pairs(
    baskets: Baskets,
    min_support: int,
    scope: Sequence[str] = (),
    min_item_support: int | None = None,
) -> DataFrame:
    """Return the item pairs that occur in at least ``min_support`` baskets of a scope.

    Returns the scope columns, ``item_a < item_b``, the pair's ``support`` and each item's own
    ``support_a`` and ``support_b``. ``min_item_support`` sets a higher threshold for single items.
    """
    codes = ItemCodes.frequent(baskets, min_item_support or min_support, scope)
    return _decode_pairs(
        count_encoded_pairs(codes.encode_baskets(baskets), min_support), codes
    )


def approx_frequent_pairs(
    baskets: Baskets, min_support: int, max_error: int
) -> DataFrame:
    """Approximate ``frequent_pairs``, underestimating support by at most ``max_error``.

    Each shard of baskets counts its pairs and drops those within its share of the error budget,
    so the long tail of rare pairs is never shuffled. Every pair that reaches ``min_support`` is
    returned, and none below ``min_support - max_error``. Sharding depends only on the data, so
    the estimates are the same on any cluster.
    """
    if not 0 <= max_error < min_support:
        raise ValueError("max_error must be at least 0 and below min_support")
    codes = ItemCodes.frequent(baskets, min_support)
    encoded = codes.encode_baskets(baskets).with_column(
        "min_support", F.lit(min_support - max_error)
    )
    shard_count = max(_MIN_SHARDS, math.ceil(codes.total_reach / _CELLS_PER_SHARD))
    shard_id = F.pmod(F.xxhash64(*baskets.keys), F.lit(shard_count)).cast("int")
    sharded = encoded.short.withColumn("shard", shard_id).repartitionById(
        shard_count, "shard"
    )
    pruned_counts = (
        _count_pairs_in_arrays(sharded, "shard")
        .where(F.col("support") > max_error // shard_count)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("support").alias("support"))
    )
    return _decode_pairs(_finalize_pair_counts(pruned_counts, encoded), codes)


def orient_pairs_by_support(pairs: DataFrame) -> DataFrame:
    """Orient each ``frequent_pairs`` row so that ``item_a`` is the item with lower support."""
    a, b = F.col("support_a"), F.col("support_b")
    return symmetrize_pairs(pairs).where(
        (a < b) | ((a == b) & (F.col("item_a") < F.col("item_b")))
    )


def join_pair_occurrences(
    pairs: DataFrame, occurrences: DataFrame, join_key: str
) -> DataFrame:
    """Join each pair to the rows of its two items that share a ``join_key``, suffixed by side.

    The cost is the row count of each ``item_a``, so apply ``orient_pairs_by_support`` first.
    """
    rows_a, rows_b = (suffix_columns(occurrences, side, [join_key]) for side in "ab")
    return many_to_many(rows_a, store(pairs), ["item_a"]).join(
        rows_b, [join_key, "item_b"]
    )


def count_encoded_pairs(encoded: Baskets, min_support: Column | int) -> DataFrame:
    """Return frequent encoded pairs as ``(item_a, item_b, support)``, lower code first."""
    encoded = encoded.with_column("min_support", F.lit(min_support))
    return _finalize_pair_counts(_count_pairs_in_arrays(encoded.short), encoded)


def add_oversized_group_counts(
    counts: DataFrame,
    oversized_rows: DataFrame,
    keys: Sequence[str],
    pair_condition: Column,
) -> DataFrame:
    """Add pairs from oversized groups to ``counts`` without enumerating the largest groups' pairs.

    A pair with support ``s`` must also occur outside the ``s - 1`` largest groups containing its
    first item. Those groups are therefore only probed for pairs found elsewhere, and only the
    other groups' pairs are enumerated, using a tiled join. Counts are exact for every pair that
    reaches its ``min_support``.

    ``counts`` has ``item_a``, ``item_b``, ``min_support`` and ``support``. ``oversized_rows`` has
    one row per group and ``item``, with the group's ``item_count``; ``min_support`` is one of its
    ``keys``. ``pair_condition`` is a predicate on two of its rows, suffixed ``_a`` and ``_b``.
    """
    keys = list(keys)
    with_size_class = oversized_rows.withColumn(
        "size_class", F.floor(F.log2("item_count"))
    )
    item_window = Window.partitionBy("item")
    cumulative_count = F.sum("count").over(item_window.orderBy(F.desc("size_class")))
    size_classes = (
        with_size_class.groupBy("item", "min_support", "size_class")
        .count()
        .withColumn("is_probed", cumulative_count < F.col("min_support"))
        .withColumn(
            "probes",
            F.sum(F.when(F.col("is_probed"), F.col("count"))).over(item_window),
        )
    )
    flagged_rows = store(
        KeyCounts.of(
            size_classes, ["item", "min_support", "size_class"], "count"
        ).attach(with_size_class)
    )
    rows_a = suffix_columns(flagged_rows, "a", keys)
    rows_b = suffix_columns(flagged_rows, "b", keys)

    enumerated_pairs = tiled_join(
        rows_a.where(~F.col("is_probed_a")), rows_b, keys, pair_condition
    )
    partial_counts = store(_increment_supports(counts, enumerated_pairs))
    probed_pairs = (
        partial_counts.join(rows_a.where("is_probed_a"), ["item_a", "min_support"])
        .where(F.col("support") + F.col("probes_a") >= F.col("min_support"))
        .join(rows_b, [*keys, "item_b"])
        .where(pair_condition)
    )
    return _increment_supports(partial_counts, probed_pairs)


def _count_pairs_in_arrays(encoded_baskets: DataFrame, *keys: str) -> DataFrame:
    return (
        explode_tails(encoded_baskets)
        .withColumns({"item_a": F.col("root"), "item_b": F.explode("tail")})
        .groupBy(*_PAIR_COLUMNS, *keys)
        .agg(F.count("*").alias("support"))
    )


def _finalize_pair_counts(counts: DataFrame, encoded: Baskets) -> DataFrame:
    if encoded.long is not None:
        counts = add_oversized_group_counts(
            counts, encoded.long, encoded.keys, F.col("item_a") < F.col("item_b")
        )
    return counts.where(F.col("support") >= F.col("min_support")).drop("min_support")


def _increment_supports(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    return (
        counts.unionByName(pairs.select(*_PAIR_COLUMNS, F.lit(1).alias("support")))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("support").alias("support"))
    )


def _decode_pairs(pairs: DataFrame, codes: ItemCodes) -> DataFrame:
    code_pairs = pairs.withColumnsRenamed({"item_a": "code_a", "item_b": "code_b"})
    decoded = symmetrize_pairs(
        join_pair_attributes(code_pairs, codes.by_code, codes.counts.frame)
    )
    return decoded.where(F.col("item_a") < F.col("item_b")).select(
        *(F.col(f"{name}_a").alias(name) for name in codes.scope),
        *("item_a", "item_b", "support", "support_a", "support_b"),
    )
