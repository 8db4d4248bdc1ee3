"""Exact frequent itemset mining for all sizes, using distributed pattern growth.

Each itemset is assigned to its least frequent item, the root. Spark splits every basket into one
tail (suffix) per root and shuffles the tails by root. A root whose tails are known to fit in one
task is mined to full depth there, so the number of shuffles doesn't depend on itemset size. The
tails of any other root are treated as conditional baskets and mined recursively.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.operators.baskets import Baskets
from basketloom.operators.closed_growth import grow_closed
from basketloom.operators.item_codes import ItemCodes, explode_tails
from basketloom.operators.pairs import count_encoded_pairs
from basketloom.operators.tail_growth import ITEMSET_SCHEMA, grow_tails, root_by_root
from basketloom.plans.limits import TASK_CELLS
from basketloom.plans.parallel import repartition_by_row_count
from basketloom.plans.scratch import store


def frequent_itemsets(
    baskets: Baskets,
    min_support: Column | int,
    scope: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Return every non-empty itemset that occurs in at least ``min_support`` baskets.

    Baskets are mined separately per value of the ``scope`` columns, and ``min_support`` may be an
    expression over those columns. Returns the scope, the sorted ``itemset`` and its ``support``.
    """
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be at least 1, not {max_size}")
    codes = ItemCodes.frequent(baskets, min_support, scope)
    if max_size == 1 or codes.counts.key_count < 2:
        return codes.singles()
    itemsets = _mine_all_itemsets(baskets, codes, min_support, max_size)
    return codes.singles().unionByName(codes.decode_itemsets(itemsets))


def count_frequent_itemsets(
    baskets: Baskets, min_support: Column | int, scope: Sequence[str] = ()
) -> DataFrame:
    """Count frequent itemsets, as ``sets``, per scope, size ``k`` and ``support``.

    Itemsets are counted in encoded form in the tasks that mine them, and are never decoded.
    """
    codes = ItemCodes.frequent(baskets, min_support, scope)
    root_counts = (
        _mine_all_itemsets(baskets, codes, min_support, None)
        .unionByName(_encoded_singletons(codes))
        .groupBy(
            F.array_min("codes").alias("code"),
            F.array_size("codes").alias("k"),
            "support",
        )
        .count()
    )
    scoped_counts = codes.by_code.join(
        root_counts, codes.counts.frame.select("code", *scope)
    )
    return scoped_counts.groupBy(*scope, "k", "support").agg(
        F.sum("count").alias("sets")
    )


def closed_itemsets(
    baskets: Baskets,
    min_support: Column | int,
    scope: Sequence[str] = (),
    only_maximal: bool = False,
) -> DataFrame:
    """Return the rows of ``frequent_itemsets`` that have no proper superset with equal support.

    With ``only_maximal``, return those with no frequent proper superset. The other frequent
    itemsets are never enumerated. Tasks prune itemsets that can be extended by an item more
    frequent than the root. If less frequent items extend an itemset, the most frequent of them is
    the root of an emitted itemset that is one item larger, so an anti join removes the smaller one.
    """
    codes = ItemCodes.frequent(baskets, min_support, scope)
    if codes.counts.key_count < 2:
        return codes.singles()
    kernel, recurse = (
        partial(f, only_maximal=only_maximal) for f in (grow_closed, closed_itemsets)
    )
    itemsets = store(_mine_with_kernel(baskets, codes, min_support, kernel, recurse))

    root = F.slice("codes", 1, 1)
    tail = F.slice("codes", 2, F.array_size("codes") - 1)
    join_keys = ["codes"] if only_maximal else ["codes", "support"]
    subsumed = itemsets.withColumn("codes", F.explode(F.array(root, tail))).select(
        *join_keys
    )
    candidates = itemsets.unionByName(_encoded_singletons(codes))
    closed = codes.decode_itemsets(
        candidates.join(subsumed.distinct(), join_keys, "left_anti")
    )
    return closed.select(*scope, "itemset", "support")


def join_frequent_partners(encoded: Baskets, min_support: Column | int) -> DataFrame:
    """Join each oversized basket row, as ``root``, to later items it forms a frequent pair with.

    The later item's columns are nested in the ``later`` struct. The row count scales with the
    number of frequent pairs rather than quadratically with basket size.
    """
    pairs = store(count_encoded_pairs(encoded, min_support)).select("item_a", "item_b")
    later_item = F.struct(*encoded.long.drop(*encoded.keys).columns).alias("later")
    return (
        encoded.long.withColumnRenamed("item", "root")
        .join(pairs.toDF("root", "item"), "root")
        .join(
            encoded.long.select(*encoded.keys, "item", later_item),
            [*encoded.keys, "item"],
        )
    )


def split_tails_by_task_limit(
    tails: DataFrame,
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split at the first oversized root into ``(fitting tails, other tails or None, total items)``."""
    root_sizes = tails.groupBy("root").agg(F.sum(F.array_size("tail")).alias("cells"))
    oversized_root = F.when(F.col("cells") > TASK_CELLS.of(tails), F.col("root"))
    total_cells, first_oversized_root = root_sizes.agg(
        F.zeroifnull(F.sum("cells")), F.min(oversized_root)
    ).first()
    if first_oversized_root is None:
        return tails, None, total_cells
    is_oversized = F.col("root") >= first_oversized_root
    return tails.where(~is_oversized), tails.where(is_oversized), total_cells


def run_mining_kernel(tails: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """Run a kernel on tails partitioned by root, without loading a whole partition into memory."""
    sorted_tails = tails.sortWithinPartitions("root")
    return sorted_tails.mapInArrow(partial(root_by_root, kernel=kernel), schema)


def _encoded_singletons(codes: ItemCodes) -> DataFrame:
    return codes.counts.frame.select(F.array("code").alias("codes"), "support")


def _mine_all_itemsets(
    baskets: Baskets, codes: ItemCodes, min_support: Column | int, max_size: int | None
) -> DataFrame:
    recurse = partial(frequent_itemsets, max_size=max_size and max_size - 1)
    return _mine_with_kernel(
        baskets, codes, min_support, partial(grow_tails, max_size=max_size), recurse
    )


def _mine_with_kernel(
    baskets: Baskets,
    codes: ItemCodes,
    min_support: Column | int,
    kernel: Callable,
    recurse: Callable[..., DataFrame],
) -> DataFrame:
    """Return ``(codes, support)`` for the itemsets of size two or more that ``kernel`` mines."""
    cells_per_task = TASK_CELLS.of(baskets.short)
    encoded = codes.encode_baskets(baskets).with_column(
        "min_support", F.lit(min_support)
    )
    if encoded.long is None and codes.widest_reach <= cells_per_task:
        regular = _build_tails(encoded)
        oversized = None
        total_cells = codes.total_reach
    else:
        regular, oversized, total_cells = split_tails_by_task_limit(
            _build_tails(encoded.transform(store))
        )
    regular = repartition_by_row_count(regular, total_cells, cells_per_task, "root")
    itemsets = run_mining_kernel(
        regular.groupBy(*regular.columns).count(), kernel, ITEMSET_SCHEMA
    )
    return (
        itemsets
        if oversized is None
        else itemsets.unionByName(_mine_oversized_roots(oversized, recurse))
    )


def _build_tails(encoded: Baskets) -> DataFrame:
    """Return ``(root, min_support, tail)`` for each basket item with a non-empty tail."""
    columns = ["root", "min_support", "tail"]
    tails = (
        explode_tails(encoded.short).where(F.array_size("tail") > 0).select(*columns)
    )
    if encoded.long is None:
        return tails
    long_basket_tails = (
        join_frequent_partners(encoded, F.col("min_support"))
        .groupBy(*encoded.keys, "root")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
    )
    return tails.unionByName(store(long_basket_tails.select(*columns)))


def _mine_oversized_roots(
    tails: DataFrame, recurse: Callable[..., DataFrame]
) -> DataFrame:
    """Mine each root's tails as conditional baskets, then prepend the root to each itemset."""
    conditional_baskets = store(
        tails.select(
            F.col("root").alias("given"),
            "min_support",
            F.monotonically_increasing_id().alias("tail_no"),
            F.array_size("tail").alias("item_count"),
            F.col("tail").alias("items"),
        )
    )
    itemsets = recurse(
        Baskets(conditional_baskets),
        F.col("min_support"),
        scope=["given", "min_support"],
    )
    return itemsets.select(
        F.array_prepend("itemset", F.col("given")).alias("codes"), "support"
    )
