"""Sequential purchase patterns across a customer's visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.operators.item_codes import ItemCodes
from basketloom.operators.pairs import add_oversized_group_counts
from basketloom.plans.limits import BASKET_ROWS
from basketloom.plans.parallel import repartition_by_row_count
from basketloom.plans.scratch import store
from basketloom.plans.skew import KeyCounts, join_pair_attributes

_PURCHASES_PER_TASK = 500_000


def count_follow_up_purchases(
    purchases: DataFrame, within_days: int, min_customers: int
) -> DataFrame:
    """Count the customers who bought one item and then another 1 to ``within_days`` days later.

    ``purchases`` has ``customer``, ``item`` and ``day``, a nullable date. Returns ``first_item``,
    ``next_item`` and ``customers`` for the pairs with at least ``min_customers`` customers.
    """
    purchase_days = F.collect_set(F.unix_date("day")).alias("days")
    histories = store(purchases.groupBy("customer", "item").agg(purchase_days))
    purchase_count = F.sum(F.array_size("days"))
    codes = ItemCodes.of(
        histories.groupBy("item")
        .agg(F.count("*").alias("support"), purchase_count.alias("reach"))
        .where(F.col("support") >= min_customers)
    )
    history_sizes = histories.groupBy("customer").agg(
        purchase_count.alias("item_count")
    )
    oversized = KeyCounts.of(
        history_sizes.where(F.col("item_count") > BASKET_ROWS.of(purchases)),
        ["customer"],
        "item_count",
    )

    encoded = codes.encode_rows(histories).withColumn(
        "min_support", F.lit(min_customers)
    )
    regular_rows = oversized.attach(encoded, "left_anti")
    counts = _count_by_visit(
        repartition_by_row_count(
            regular_rows, codes.total_reach, _PURCHASES_PER_TASK, "customer"
        ),
        within_days,
    )
    if oversized.key_count:
        follow_up_days = F.transform(
            "days", lambda day: F.sequence(day + 1, day + within_days)
        )
        oversized_rows = oversized.attach(encoded).withColumn(
            "after", F.array_distinct(F.flatten(follow_up_days))
        )
        is_follow_up = (F.col("item_a") != F.col("item_b")) & F.arrays_overlap(
            "after_a", "days_b"
        )
        counts = add_oversized_group_counts(
            counts, oversized_rows, ["customer", "min_support"], is_follow_up
        )

    frequent_pairs = counts.where(F.col("support") >= min_customers).select(
        F.col("item_a").alias("code_a"), F.col("item_b").alias("code_b"), "support"
    )
    return join_pair_attributes(
        frequent_pairs, codes.by_code, codes.counts.frame
    ).select(
        F.col("item_a").alias("first_item"),
        F.col("item_b").alias("next_item"),
        F.col("support").alias("customers"),
    )


def _count_by_visit(histories: DataFrame, within_days: int) -> DataFrame:
    """Count follow-up pairs by matching visits to later items within each customer's partition."""
    follow_up_window = (
        Window.partitionBy("customer").orderBy("day").rangeBetween(1, within_days)
    )
    return (
        histories.withColumn("day", F.explode("days"))
        .groupBy("customer", "min_support", "day")
        .agg(F.collect_list("item").alias("items"))
        .withColumn("later", F.flatten(F.collect_list("items").over(follow_up_window)))
        .where(F.array_size("later") > 0)
        .withColumn("item_a", F.explode("items"))
        .groupBy("customer", "min_support", "item_a")
        .agg(F.array_distinct(F.flatten(F.collect_list("later"))).alias("later"))
        .withColumn("item_b", F.explode("later"))
        .where(F.col("item_a") != F.col("item_b"))
        .groupBy("item_a", "item_b", "min_support")
        .agg(F.count("*").alias("support"))
    )
