"""Set containment join: match each itemset to the baskets that contain all of its items.

Candidate baskets are found by an equi-join on the itemset's rarest item. Skewed join keys, which
have both many itemsets and many baskets, are tiled on both sides.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.operators.baskets import Baskets
from basketloom.operators.item_codes import ItemCodes, explode_tails
from basketloom.operators.mining import run_mining_kernel
from basketloom.operators.tail_growth import ITEMSET_SCHEMA, count_in_tails
from basketloom.plans.limits import BROADCAST_ROWS, TASK_CELLS
from basketloom.plans.parallel import repartition_by_row_count
from basketloom.plans.scratch import store, store_with_metrics
from basketloom.plans.sieve import split_by_bloom_filter
from basketloom.plans.skew import count_keys, many_to_many

# Check up to this many items individually, which is cheaper than a set difference per basket.
_MAX_INDIVIDUAL_MEMBER_CHECKS = 8
# Estimate used when basket sizes have not been counted. It only affects the number of tasks.
_TYPICAL_BASKET_SIZE = 32


@dataclass(frozen=True)
class ContainmentJoin:
    """Itemsets and baskets with a shared encoding. ``set_no`` identifies each row of ``sets``."""

    codes: ItemCodes
    sets: DataFrame
    baskets: Baskets

    @classmethod
    def of(cls, itemsets: DataFrame, baskets: Baskets) -> Self:
        """Prepare the join for distinct rows that each have a non-empty ``itemset``."""
        return cls._coded_by(ItemCodes.used_by(baskets, itemsets), itemsets, baskets)

    @classmethod
    def of_rows(cls, itemsets: DataFrame, rows: DataFrame) -> Self:
        """Prepare ``member_values`` from materialized, distinct basket rows, left ungrouped."""
        supports = rows.groupBy("item").agg(F.count("*").alias("support"))
        codes = ItemCodes.of(
            supports.withColumn("reach", F.col("support") * _TYPICAL_BASKET_SIZE)
        )
        return cls._coded_by(codes, itemsets, Baskets.over(rows))

    @classmethod
    def _coded_by(cls, codes: ItemCodes, itemsets: DataFrame, baskets: Baskets) -> Self:
        encoded = codes.encode_itemsets(itemsets).withColumn(
            "set_no", F.monotonically_increasing_id()
        )
        return cls(codes, store(encoded), codes.encode_baskets(baskets))

    def matches(self) -> DataFrame:
        """Return one row per itemset row and basket containing it, with the columns of both."""
        return join_encoded_itemsets(self.sets, self.baskets, self.codes)

    def member_values(self, values: DataFrame) -> DataFrame:
        """Return one row per match and itemset member, with that item's values in the basket.

        ``values`` has one row per basket and ``item``. Short baskets carry their values through
        the join, so the members can be aggregated without a shuffle. These baskets are replicated
        only for items that are the root of an itemset, with values filtered by the root's bitmask.
        """
        keys = self.baskets.keys
        long_baskets = self.baskets.long
        masked_values = self.codes.counts.join(values, self._masked_codes())
        encoded_values = short_values = masked_values.drop("item").withColumnRenamed(
            "code", "item"
        )
        if long_baskets is not None:
            long_basket_keys = count_keys(long_baskets, keys)
            short_values = long_basket_keys.attach(encoded_values, "left_anti")

        def matches_root_mask(candidate: Column) -> Column:
            return (
                _item_bitmask(candidate["item"]).bitwiseAND(F.col("_root._mask")) != 0
            )

        entry = F.struct("item", "_mask", *values.drop("item", *keys).columns)
        suffix = F.slice("_entries", F.col("_place") + 1, F.array_size("_entries"))
        filtered_entries = F.transform(
            F.filter(suffix, matches_root_mask), lambda e: e.dropFields("_mask")
        )
        tails_with_values = (
            self.codes.spread_baskets(short_values, keys)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
            .select("*", F.posexplode("_entries").alias("_place", "_root"))
            .where(F.col("_root._mask").isNotNull())
            .select(
                *keys,
                F.col("_root.item").alias("root"),
                filtered_entries.alias("_entries")
            )
            .withColumn("tail", F.slice("_entries.item", 2, F.array_size("_entries")))
        )
        # The root is not in the tail, so array_position returns 0, which maps to the first entry.
        position = F.array_position("tail", F.col("_member")).cast("int") + 1
        members = (
            _join_on_root(self.sets, tails_with_values, self.codes)
            .where(_tail_contains_remaining_items())
            .withColumn("_member", F.explode("codes"))
            .withColumn("_entry", F.element_at("_entries", position))
            .select(*self.sets.columns, *keys, "_entry.*")
        )
        if long_baskets is None:
            return members
        return members.unionByName(
            _match_long_baskets(self.sets, long_baskets, self.codes)
            .select(*self.sets.columns, *keys, F.explode("codes").alias("item"))
            .join(
                long_basket_keys.attach(encoded_values.drop("_mask"), "left_semi"),
                [*keys, "item"],
            )
        )

    def described(self, aggregates: DataFrame) -> DataFrame:
        """Replace ``set_no``, the cheapest grouping key, with the itemset's original columns."""
        return self.sets.join(aggregates, "set_no").drop("set_no", "codes")

    def _masked_codes(self) -> DataFrame:
        """Return each item's ``code`` and a ``_mask`` of all items in the itemsets rooted at it."""
        masks = (
            self.sets.select(
                F.get("codes", 0).alias("code"), F.explode("codes").alias("member")
            )
            .groupBy("code")
            .agg(F.bit_or(_item_bitmask(F.col("member"))).alias("_mask"))
        )
        counts = self.codes.counts
        return store(
            counts.frame.select(*counts.keys, "code").join(masks, "code", "left")
        )


def count_supports(
    itemsets: DataFrame, baskets: Baskets, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``support`` to the distinct rows whose ``itemset`` occurs in at least one basket.

    If ``group_cols`` lists basket columns, support is counted separately for each group.
    """
    containment = ContainmentJoin.of(itemsets, baskets)
    counts = (
        containment.matches()
        .groupBy("set_no", *group_cols)
        .agg(F.count("*").alias("support"))
    )
    return containment.described(counts)


def join_encoded_itemsets(
    itemsets: DataFrame, baskets: Baskets, codes: ItemCodes
) -> DataFrame:
    """Join distinct rows with sorted ``codes`` to containing baskets in the same encoding."""
    matches = _match_short_baskets(itemsets, baskets.short, codes)
    if baskets.long is None:
        return matches
    return matches.unionByName(_match_long_baskets(itemsets, baskets.long, codes))


def count_partial_supports(
    itemsets: DataFrame, baskets: Baskets, codes: ItemCodes
) -> DataFrame:
    """Return partial ``(codes, support)`` counts that sum to each itemset's support.

    Expects encoded baskets and materialized itemsets of two or more codes. Each task counts all
    itemsets of a root in one pass over its tails instead of testing each against every basket.
    If a root is too large for one task, its tails are partitioned across several.
    """
    task_cells = TASK_CELLS.of(itemsets)
    size = F.array_size("codes")
    candidates = itemsets.select(
        F.get("codes", 0).alias("root"), F.slice("codes", 2, size).alias("tail")
    )
    min_tail_sizes = candidates.groupBy("root").agg(
        F.min(F.array_size("tail")).alias("shortest")
    )
    roots, metrics = store_with_metrics(
        min_tail_sizes.join(
            codes.counts.frame.select(F.col("code").alias("root"), "reach"), "root"
        ),
        count=F.count("*"),
        shortest=F.min("shortest"),
        reach=F.zeroifnull(F.sum("reach")),
    )
    tails = explode_tails(baskets.short).where(
        F.array_size("tail") >= F.lit(metrics["shortest"])
    )
    if metrics["count"] <= BROADCAST_ROWS.of(itemsets):
        tails = tails.join(F.broadcast(roots), "root", "left_semi")
    else:
        tails, _ = split_by_bloom_filter(tails, roots, ["root"])

    skewed_roots = codes.counts.frame.where(F.col("reach") > task_cells).select(
        F.col("code").alias("root"), F.ceil(F.col("reach") / task_cells).alias("_parts")
    )
    tails, candidates = (
        df.join(F.broadcast(skewed_roots), "root", "left") for df in (tails, candidates)
    )
    num_salts = F.coalesce("_parts", F.lit(1))
    salted_tails = tails.select(
        "root", "tail", F.lit(False), F.pmod(F.xxhash64(*baskets.keys), num_salts)
    )
    replicated_sets = candidates.select(
        "root", "tail", F.lit(True), F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    rows = salted_tails.union(replicated_sets).toDF("root", "tail", "is_set", "part")
    partitioned = repartition_by_row_count(
        rows, metrics["reach"], task_cells, "root", "part"
    )
    counts = run_mining_kernel(partitioned, count_in_tails, ITEMSET_SCHEMA)
    if baskets.long is None:
        return counts
    return counts.union(
        _match_long_baskets(itemsets, baskets.long, codes).select("codes", F.lit(1))
    )


def _match_short_baskets(
    itemsets: DataFrame, baskets: DataFrame, codes: ItemCodes
) -> DataFrame:
    candidates = _join_on_root(itemsets, explode_tails(baskets), codes)
    return candidates.where(_tail_contains_remaining_items()).drop("tail")


def _match_long_baskets(
    itemsets: DataFrame, item_rows: DataFrame, codes: ItemCodes
) -> DataFrame:
    candidates = _join_on_root(
        itemsets, item_rows.withColumnRenamed("item", "root"), codes
    )
    return (
        candidates.withColumn("item", F.explode("codes"))
        .join(item_rows, item_rows.columns, "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("_held"))
        .where(F.col("_held") == F.array_size("codes"))
        .drop("_held")
    )


def _join_on_root(
    itemsets: DataFrame, basket_rows: DataFrame, codes: ItemCodes
) -> DataFrame:
    root_counts = codes.by_code.renamed(code="root")
    keyed_itemsets = itemsets.withColumn("root", F.get("codes", 0))
    return many_to_many(basket_rows, keyed_itemsets, ["root"], root_counts).drop("root")


def _item_bitmask(code: Column) -> Column:
    """Hash a code to one of 64 bits. Collisions only cause false positives in a mask."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(code), F.lit(64))
    )


def _tail_contains_remaining_items() -> Column:
    size = F.array_size("codes")
    member_checks = (
        (size <= index) | F.array_contains("tail", F.get("codes", index))
        for index in range(1, _MAX_INDIVIDUAL_MEMBER_CHECKS)
    )
    only_root_missing = F.array_size(F.array_except("codes", "tail")) == 1
    return reduce(and_, member_checks) & (
        (size <= _MAX_INDIVIDUAL_MEMBER_CHECKS) | only_root_missing
    )
