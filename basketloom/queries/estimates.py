"""Low-cost estimates for choosing a size filter and minimum support before the first full run."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.itemsets import format_itemset_table
from basketloom.operators.pairs import approx_frequent_pairs
from basketloom.operators.previews import estimate_itemsets
from basketloom.plans.limits import TASK_CELLS
from basketloom.plans.skew import aggregate_in_parts
from basketloom.queries.inputs import RETAIL_SUPPORT, retail_baskets, till_lines
from basketloom.sources.retail import till_items

# The quantile sketch's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def sampled_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: int = RETAIL_SUPPORT,
    min_share: Fraction = Fraction(1, 100),
    seed: int = 0,
) -> DataFrame:
    """Estimate frequent product itemsets, extrapolating supports from a sample of baskets."""
    items_df = till_items(till_lines(spark, data_dir))
    return format_itemset_table(
        estimate_itemsets(items_df, min_support, min_share, seed), "estimated_support"
    )


def approx_heavy_pairs(
    spark: SparkSession,
    data_dir: str,
    min_share: Fraction = Fraction(5, 1000),
    error_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find product pairs in ``min_share`` of all baskets, undercounting by up to ``error_share``."""
    baskets = retail_baskets(spark, data_dir)
    basket_count = max(1, baskets.count())
    pairs_df = approx_frequent_pairs(
        baskets,
        math.ceil(min_share * basket_count),
        math.floor(error_share * basket_count),
    )
    return pairs_df.select(
        "item_a", "item_b", F.col("support").alias("estimated_support")
    )


def approx_item_reach(
    spark: SparkSession, data_dir: str, standard_error: float = 0.02
) -> DataFrame:
    """Estimate distinct basket and customer counts per product with HyperLogLog."""
    items_df = till_items(till_lines(spark, data_dir), "customer_id")
    # A product's two sketches take about 1 / (3 * standard_error**2) words, however rare it is.
    items_per_task = max(1, int(TASK_CELLS.of(items_df) * 3 * standard_error**2))
    return aggregate_in_parts(
        items_df,
        ["item"],
        items_per_task,
        F.count("*").alias("row_count"),
        F.approx_count_distinct("basket_key", standard_error).alias("baskets"),
        F.approx_count_distinct("customer_id", standard_error).alias("customers"),
    )


def approx_support_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate basket size and item support percentiles with mergeable quantile sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        till_items(till_lines(spark, data_dir))
        .distinct()
        .select(
            F.col("basket_key").alias("basket_size"),
            F.col("item").alias("item_support"),
        )
        .unpivot([], ["basket_size", "item_support"], "measure", "key")
        .groupBy("measure", "key")
        .count()
        .groupBy("measure")
        .agg(
            F.count("*").alias("value_count"),
            F.lit(list(percentiles)).alias("pct"),
            F.percentile_approx("count", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select("measure", "value_count", F.inline(F.arrays_zip("pct", "estimate")))
        .select("measure", "pct", "value_count", "estimate")
    )
