"""Dense item embeddings, where items with similar co-purchases have high cosine similarity.

The method is iterated random projection (Chen et al., "Fast and Accurate Network Embeddings via
Very Sparse Random Projection", 2019). Items start as random sign vectors, and each pass replaces
an item's vector with the weighted sum of the vectors of co-occurring items. Baskets are packed into
blocks once. A pass shuffles each vector to the blocks that contain its item and aggregates their
partial sums. This avoids generating item pairs, shuffling a vector per row, and collecting the
vocabulary on a single node.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.operators.basket_blocks import pack_basket_blocks, block_items
from basketloom.operators.baskets import Baskets
from basketloom.operators.block_cells import sum_mates
from basketloom.operators.item_codes import ItemCodes
from basketloom.plans.limits import BASKET_ROWS, TASK_CELLS
from basketloom.plans.scratch import store, store_with_metrics
from basketloom.plans.skew import count_keys

# Weight of an item's own vector, so that an item with no co-occurrences stays non-zero.
_SELF_WEIGHT = 1e-3
# This many vector components use about as much memory as one basket item in a mining task.
_NUMBERS_PER_CELL = 4


def learn_item_vectors(
    rows: DataFrame, dimensions: int = 32, passes: int = 2, seed: int = 0
) -> DataFrame:
    """Learn a unit-length embedding for every item in ``(basket_key, item)`` rows.

    Returns ``(item, support, vector)``.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    baskets = Baskets.from_rows(rows.select("basket_key", "item"), numbered=True)
    codes = ItemCodes.of(
        baskets.items()
        .groupBy("item")
        .agg(
            F.count("*").alias("support"),
            F.sum(F.least("item_count", F.lit(BASKET_ROWS.of(rows)))).alias("reach"),
            F.try_divide(F.lit(_SELF_WEIGHT), F.count("basket_key")).alias("own_share"),
        )
    )
    baskets = baskets.where(F.col("basket_key").isNotNull())
    encoded = codes.encode_arrays(baskets.short_items(), ["basket_key"], "item").select(
        "items"
    )
    block_cells = max(1, TASK_CELLS.of(rows) * _NUMBERS_PER_CELL // max(dimensions, 8))
    blocks = pack_basket_blocks(store(encoded, compression="zstd"), codes, block_cells)
    long = None if baskets.long is None else store(codes.encode_rows(baskets.long))

    signs = (
        F.xxhash64("item", F.lit(seed), F.lit(c)).bitwiseAND(2) - 1.0 for c in dim_cols
    )
    vectors = _l2_normalize(
        codes.counts.frame.withColumns(dict(zip(dim_cols, signs))), dim_cols
    )
    for _ in range(passes):
        # Mean-centring removes the component shared by all items, e.g. from a ubiquitous item.
        propagated, mean = store_with_metrics(
            _l2_normalize(
                _propagate_vectors(vectors, blocks, long, codes, dim_cols), dim_cols
            ),
            **{c: F.sum(c) / (F.count("*") + 1) for c in dim_cols},
        )
        vectors = _l2_normalize(
            propagated.withColumns({c: F.col(c) - (mean[c] or 0.0) for c in dim_cols}),
            dim_cols,
        )
    return vectors.select("item", "support", F.array(*dim_cols).alias("vector"))


def _propagate_vectors(
    vectors: DataFrame,
    blocks: DataFrame,
    long: DataFrame | None,
    codes: ItemCodes,
    dim_cols: list[str],
) -> DataFrame:
    """Sum co-occurring items' vectors per item, down-weighting popular items and large baskets."""
    weighted = vectors.select(
        "code",
        "own_share",
        *((F.col(c) / F.sqrt("support")).alias(c) for c in dim_cols),
    )
    block_vectors = (
        block_items(blocks)
        .join(weighted, "code")
        .toDF("code", "block", "own_share", *dim_cols)
    )
    schema = ", ".join(["code BIGINT", *(f"{c} DOUBLE" for c in dim_cols)])
    grouped_blocks = blocks.drop("codes").groupBy("block")
    sums = grouped_blocks.cogroup(block_vectors.groupBy("block")).applyInArrow(
        sum_mates, schema
    )
    if long is not None:
        sums = sums.unionByName(
            _sum_oversized_neighbours(weighted, long, codes, dim_cols)
        )
    totals = (
        sums.repartition("code")
        .groupBy("code")
        .agg(*(F.sum(c).alias(c) for c in dim_cols))
    )
    return totals.join(codes.counts.frame.hint("merge"), "code")


def _sum_oversized_neighbours(
    weighted: DataFrame, long: DataFrame, codes: ItemCodes, dim_cols: list[str]
) -> DataFrame:
    """Compute the same sums as ``sum_mates`` for baskets too large for a single task."""
    basket_items = long.select("basket_key", F.col("item").alias("code"))
    weight = 1 / F.sqrt(F.count("*"))
    basket_vectors = (
        codes.by_code.join(basket_items, weighted)
        .groupBy("basket_key")
        .agg(weight.alias("own"), *((F.sum(c) * weight).alias(c) for c in dim_cols))
    )
    sums = (F.sum(c).alias(f"sum_{c}") for c in dim_cols)
    totals = (
        count_keys(basket_items, ["basket_key"])
        .join(basket_items, basket_vectors.hint("merge"))
        .groupBy("code")
        .agg(F.count("*").alias("baskets"), F.sum("own").alias("own"), *sums)
    )
    excess_weight = F.col("own") - F.col("baskets") * F.col("own_share")
    neighbour_sums = (
        (F.col(f"sum_{c}") - excess_weight * F.col(c)).alias(c) for c in dim_cols
    )
    return weighted.join(totals, "code").select("code", *neighbour_sums)


def _l2_normalize(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    norm: Column = F.sqrt(reduce(add, (F.col(c) * F.col(c) for c in dim_cols)))
    normalized = (F.zeroifnull(F.try_divide(c, "length")).alias(c) for c in dim_cols)
    return vectors.withColumn("length", norm).select(
        *vectors.drop(*dim_cols).columns, *normalized
    )
