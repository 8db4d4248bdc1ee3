"""Top-k itemsets and sample-based estimates, for when a good support threshold isn't known."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.ids import unit_hash
from basketloom.functions.itemsets import join_items
from basketloom.operators.baskets import Baskets
from basketloom.operators.mining import frequent_itemsets
from basketloom.operators.pairs import frequent_pairs
from basketloom.plans.scratch import store_with_metrics

# Expected sample support of an itemset at the threshold, for a standard error of 5% or less.
_TARGET_SAMPLE_SUPPORT = 400


def most_common_itemsets(baskets: Baskets, k: int) -> DataFrame:
    """Return the top ``k`` itemsets of two or more items by support, ranked in ``rank_no``.

    Ties go to the smaller itemset, then by text. The top pairs determine the support cutoff: a
    larger itemset must exceed the last pair's support. Fewer than ``k`` pairs do, so mining at
    that threshold avoids a combinatorial explosion.
    """
    sort_order = [F.desc("support"), F.array_size("itemset"), join_items("itemset")]

    def find_top_pairs(
        min_support: int, min_item_support: int
    ) -> tuple[DataFrame, int]:
        pairs = frequent_pairs(baskets, min_support, min_item_support=min_item_support)
        itemsets = pairs.select(F.array("item_a", "item_b").alias("itemset"), "support")
        top_pairs, metrics = store_with_metrics(
            itemsets.orderBy(*sort_order).limit(k),
            rows=F.count("*"),
            least=F.min("support"),
        )
        return top_pairs, metrics["least"] if metrics["rows"] == k else 0

    top_items = (
        baskets.items().groupBy("item").count().orderBy(F.desc("count")).limit(2 * k)
    )
    item_cutoff = top_items.agg(F.min("count")).first()[0] or 1
    pairs, pair_cutoff = find_top_pairs(1, item_cutoff)
    if max(pair_cutoff, 1) < item_cutoff:
        pairs, pair_cutoff = find_top_pairs(max(pair_cutoff, 1), max(pair_cutoff, 1))

    larger_itemsets = frequent_itemsets(baskets, pair_cutoff + 1).where(
        F.array_size("itemset") > 2
    )
    top_itemsets = pairs.unionByName(larger_itemsets).orderBy(*sort_order).limit(k)
    return top_itemsets.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*sort_order))
    )


def estimate_itemsets(
    basket_items: DataFrame, min_support: int, min_fraction: Fraction, seed: int
) -> DataFrame:
    """Return ``(itemset, estimated_support)`` by sampling whole ``(basket_key, item)`` baskets.

    An itemset is returned if its estimate reaches both ``min_support`` and ``min_fraction`` of the
    baskets. The sample is sized for that threshold, so it stops growing with the input. Baskets
    are sampled by hashing the key before any shuffle, and the same seed gives the same sample.
    """
    basket_count = basket_items.select("basket_key").distinct().count()
    threshold = max(Fraction(min_support), min_fraction * basket_count)
    sample_rate = float(_TARGET_SAMPLE_SUPPORT / threshold)
    # Salt the hash so the sample is independent of any other split on the same key.
    sample_hash = unit_hash(F.lit(f"basket sample {seed}"), "basket_key")
    sample = Baskets.from_rows(basket_items.where(sample_hash < sample_rate))
    scale = Fraction(max(1, basket_count), max(1, sample.count()))
    estimate = F.col("support") * scale.numerator / scale.denominator
    return frequent_itemsets(sample, math.ceil(threshold / scale)).select(
        "itemset", estimate.alias("estimated_support")
    )
