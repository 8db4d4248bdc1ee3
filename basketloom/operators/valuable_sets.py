"""High-utility itemset mining, using the pattern growth of ``mining`` with upper-bound pruning.

An itemset's value (utility) is the sum of its items' values over the baskets that contain all of
them. Adding items can increase it, so pruning uses an upper bound: per basket, the current value
plus all remaining positive values, clamped at zero.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.baskets import Baskets, split_oversized
from basketloom.operators.item_codes import ItemCodes, explode_tails
from basketloom.operators.mining import (
    run_mining_kernel,
    join_frequent_partners,
    split_tails_by_task_limit,
)
from basketloom.operators.tail_growth import ITEMSET_VALUE_SCHEMA, grow_valued_tails
from basketloom.operators.tail_parcels import (
    PACKED_TAILS_SCHEMA,
    grow_parcels,
    pack_tails,
)
from basketloom.plans.limits import BASKET_ROWS, TASK_CELLS, task_count
from basketloom.plans.parallel import repartition_by_row_count
from basketloom.plans.scratch import store
from basketloom.plans.skew import KeyCounts

# Below this many items per packed row, the packing overhead outweighs the savings.
_MIN_PACKED_CELLS = 100


def mine_high_utility_itemsets(
    df: DataFrame, min_value: int, min_support: int
) -> DataFrame:
    """Return ``(itemset, support, value)`` for every non-empty itemset that meets both thresholds.

    Rows have a ``basket_key``, an ``item`` and an integer ``value``. Duplicate rows are summed,
    negative values subtract and null counts as 0. An itemset can qualify even if no subset does.
    """
    if min_support < 1:
        raise ValueError(f"the least support must be at least 1, not {min_support}")
    regular_df, oversized_df = split_oversized(
        df.dropna(subset="basket_key"), ["basket_key"]
    )
    empty_prefix_cols = dict.fromkeys(["given", "carried"], F.lit(0).cast("long"))
    short_df = (
        _sum_item_values(regular_df.repartition("basket_key"))
        .groupBy(F.xxhash64("basket_key"), "basket_key")
        .agg(F.collect_list(F.struct("item", "value")).alias("entries"))
        .select(
            F.col("entries.item").alias("items"), F.col("entries.value").alias("values")
        )
        .withColumns(empty_prefix_cols)
    )
    long_df = (
        None
        if oversized_df is None
        else _add_basket_totals(oversized_df).withColumns(empty_prefix_cols)
    )
    return _mine(short_df, long_df, min_value, min_support).select(
        "itemset", "support", "value"
    )


def _sum_item_values(df: DataFrame) -> DataFrame:
    return df.groupBy("basket_key", "item").agg(
        F.zeroifnull(F.sum("value")).alias("value")
    )


def _add_basket_totals(df: DataFrame) -> DataFrame:
    """Aggregate oversized baskets by item, adding basket size and positive value sum (``gains``)."""
    items_df = store(_sum_item_values(df))
    basket_totals_df = items_df.groupBy("basket_key").agg(
        F.count("*").alias("item_count"),
        F.sum(F.greatest("value", F.lit(0))).alias("gains"),
    )
    return store(
        KeyCounts.of(basket_totals_df, ["basket_key"], "item_count").attach(items_df)
    )


def _store_and_explode_baskets(baskets_df: DataFrame) -> DataFrame:
    """Materialize baskets and explode ``items`` and ``values`` to match ``_add_basket_totals``."""
    gains = F.aggregate(
        "values", F.lit(0).cast("long"), lambda acc, x: acc + F.greatest(x, F.lit(0))
    )
    basket_cols = {
        "basket_key": F.monotonically_increasing_id(),
        "item_count": F.array_size("items"),
        "gains": gains,
    }
    stored_df = store(baskets_df.withColumns(basket_cols), compression="zstd")
    entries = F.inline(F.arrays_zip("items", "values")).alias("item", "value")
    return stored_df.select("given", "carried", *basket_cols, entries)


def _mine(
    short_df: DataFrame, long_df: DataFrame | None, min_value: int, min_support: int
) -> DataFrame:
    """Mine each ``given`` group separately, adding a basket's ``carried`` value to its itemsets."""
    short_items_df = _store_and_explode_baskets(short_df)
    all_items_df = short_items_df.drop("basket_key")
    if long_df is not None:
        all_items_df = all_items_df.unionByName(long_df.drop("basket_key"))
    item_stats_df = all_items_df.groupBy("given", "item").agg(
        F.count("*").alias("support"),
        F.sum(F.least("item_count", F.lit(BASKET_ROWS.of(short_items_df)))).alias(
            "reach"
        ),
        F.sum(F.col("carried") + F.col("value")).alias("value"),
        F.sum(F.greatest(F.col("carried") + F.col("gains"), F.lit(0))).alias("bound"),
    )
    is_candidate = (F.col("support") >= min_support) & (F.col("bound") >= min_value)
    codes = ItemCodes.ranked(item_stats_df.where(is_candidate), ["given"])
    singletons_df = codes.counts.frame.where(F.col("value") >= min_value).select(
        "given", F.array("item").alias("itemset"), "support", "value"
    )
    if codes.counts.key_count < 2:
        return singletons_df

    entries_df = codes.encode_arrays(
        short_items_df.drop("item_count", "gains"),
        ["basket_key", "carried"],
        F.struct("item", "value"),
    )
    arrays_df = entries_df.withColumns(
        {"items": F.col("items.item"), "values": F.col("items.value")}
    )
    encoded = Baskets(
        store(arrays_df, compression="zstd"),
        (
            None
            if long_df is None
            else store(codes.encode_rows(long_df).drop("given", "gains"))
        ),
    )
    tails_df = _build_short_basket_tails(encoded.short)
    if encoded.long is not None:
        tails_df = tails_df.unionByName(_build_long_basket_tails(encoded, min_support))

    within_limit_df, over_limit_df, num_cells = split_tails_by_task_limit(tails_df)
    itemsets_df = _mine_tails(within_limit_df, num_cells, min_value, min_support)
    if over_limit_df is not None:
        conditional_df = _mine(
            *_tails_to_baskets(over_limit_df, long_df is not None),
            min_value,
            min_support,
        )
        itemset_with_root = F.array_prepend("itemset", F.col("given"))
        itemsets_df = itemsets_df.union(
            conditional_df.select(itemset_with_root, "support", "value")
        )
    return singletons_df.unionByName(codes.decode_itemsets(itemsets_df))


def _tails_to_baskets(
    tails_df: DataFrame, may_be_long: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Convert each root's tails to regular and oversized baskets, with the root as ``given``."""
    baskets_df = tails_df.withColumnsRenamed({"root": "given", "tail": "items"})
    is_long = F.array_size("items") > BASKET_ROWS.of(tails_df)
    if not may_be_long or baskets_df.where(is_long).isEmpty():
        return baskets_df, None
    return baskets_df.where(~is_long), _store_and_explode_baskets(
        baskets_df.where(is_long)
    )


def _mine_tails(
    tails_df: DataFrame, num_cells: int, min_value: int, min_support: int
) -> DataFrame:
    """Mine ``(codes, support, value)`` rows. Each root's tails must fit in a single task."""
    kernel = partial(grow_valued_tails, min_value=min_value, min_support=min_support)
    buffer_cells = max(1, TASK_CELLS.of(tails_df) // 2)
    num_partitions = task_count(tails_df, num_cells, buffer_cells)
    if buffer_cells < num_partitions * _MIN_PACKED_CELLS:
        partitioned_df = repartition_by_row_count(
            tails_df, num_cells, TASK_CELLS.of(tails_df), "root"
        )
        return run_mining_kernel(partitioned_df, kernel, ITEMSET_VALUE_SCHEMA)
    return (
        tails_df.mapInArrow(
            partial(pack_tails, parts=num_partitions, held_cells=buffer_cells),
            PACKED_TAILS_SCHEMA,
        )
        .repartitionById(num_partitions, F.col("part").cast("int"))
        .drop("part")
        .mapInArrow(partial(grow_parcels, kernel=kernel), ITEMSET_VALUE_SCHEMA)
    )


def _build_short_basket_tails(baskets_df: DataFrame) -> DataFrame:
    """Return each ``root``, its accumulated value (``carried``), its ``tail`` and the ``values``."""
    tail_size = F.array_size("tail")
    prefix_value = F.col("carried") + F.element_at("values", -tail_size - 1)
    return (
        explode_tails(baskets_df)
        .where(tail_size > 0)
        .select("root", prefix_value, "tail", F.slice("values", -tail_size, tail_size))
        .toDF("root", "carried", "tail", "values")
    )


def _build_long_basket_tails(encoded: Baskets, min_support: int) -> DataFrame:
    """Build tails for oversized baskets from the items that frequently co-occur with the root."""
    entries_df = (
        join_frequent_partners(
            Baskets(encoded.short.drop("values"), encoded.long), min_support
        )
        .groupBy(
            "basket_key", "root", (F.col("carried") + F.col("value")).alias("carried")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("item", "later.value"))).alias(
                "entries"
            )
        )
    )
    tails_df = entries_df.select("root", "carried", "entries.item", "entries.value")
    return store(tails_df.toDF("root", "carried", "tail", "values"))
