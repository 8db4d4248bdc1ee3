"""Queries for basket contents, basket sizes, and item and pair supports.

The first three queries return each basket as a single string, so a basket must fit in one row.
The mining operators have no such limit.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketloom.functions.itemsets import join_items, stringify_itemsets
from basketloom.operators.baskets import basket_sizes, more_items_than, more_rows_than
from basketloom.operators.containment import ContainmentJoin, count_supports
from basketloom.operators.pairs import frequent_pairs
from basketloom.plans.ranking import number_rows
from basketloom.plans.scratch import store
from basketloom.plans.skew import count_keys, many_to_many
from basketloom.queries.inputs import (
    RETAIL_SUPPORT,
    SIZE_FILTER,
    retail_baskets,
    till_lines,
)
from basketloom.sources.retail import (
    stripped_till_items,
    till_items,
    parse_watchlist_itemsets,
)
from basketloom.sources.reviews import (
    BUSINESSES_BY_USER,
    USERS_BY_BUSINESS,
    to_basket_items,
)
from basketloom.sources.tables import read_table


def review_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reviews into baskets of businesses per user (case 1) and users per business (case 2)."""
    reviews_df = read_table(spark, data_dir, "review_pairs")
    by_user_df, by_business_df = (
        _aggregate_item_lists(to_basket_items(reviews_df, case)).select(
            F.lit(case).alias("case_no"), "*"
        )
        for case in (BUSINESSES_BY_USER, USERS_BY_BUSINESS)
    )
    return by_user_df.union(by_business_df).withColumn(
        "item_count", F.col("item_count").cast("bigint")
    )


def qualified_baskets(
    spark: SparkSession, data_dir: str, size_filter: int = SIZE_FILTER
) -> DataFrame:
    """List the products of date-customer baskets with more than ``size_filter`` distinct items."""
    return _aggregate_item_lists(till_items(till_lines(spark, data_dir))).where(
        more_items_than(size_filter)
    )


def basket_item_lists(
    spark: SparkSession, data_dir: str, size_filter: int = SIZE_FILTER
) -> DataFrame:
    """Filter baskets by row count and number by key; sort items numerically, keeping duplicates."""
    # Without leading zeros, sorting by length and then text gives numeric order at any length.
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(F.length("item"), "item", "count"))
    )
    repeated_items = F.transform(
        "entries", lambda e: F.array_repeat(e["item"], e["count"].cast("int"))
    )
    baskets_df = store(
        stripped_till_items(till_lines(spark, data_dir))
        .groupBy("basket_key", "item")
        .count()
        .groupBy("basket_key")
        .agg(sorted_entries.alias("entries"), F.sum("count").alias("row_count"))
        .where(more_rows_than(size_filter))
        .select(
            "basket_key",
            join_items(F.flatten(repeated_items)).alias("items"),
            F.col("row_count").cast("int"),
            F.array_size("entries").alias("distinct_items"),
        )
    )
    return number_rows(baskets_df, ["basket_key"], "basket_no").select(
        "basket_key", "basket_no", "items", "row_count", "distinct_items"
    )


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baskets per size, and how many exceed each size by item count and by row count."""
    sizes_df = basket_sizes(till_items(till_lines(spark, data_dir)))
    histogram_df = (
        sizes_df.select(
            F.posexplode(F.array("item_count", "row_count")).alias("by_rows", "size")
        )
        .groupBy("size")
        .agg(
            F.sum(1 - F.col("by_rows")).alias("baskets"),
            F.sum("by_rows").alias("with_rows"),
        )
    )
    # n rows yield fewer than 3 * sqrt(n) distinct sizes, so this unpartitioned window stays small.
    size_desc_window = Window.orderBy(F.desc("size"))
    larger_sizes_window = size_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = size_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.select(
        F.col("size").try_cast("int").alias("item_count"),
        "baskets",
        F.zeroifnull(F.sum("baskets").over(larger_sizes_window)).alias("kept_by_items"),
        F.zeroifnull(F.sum("with_rows").over(larger_sizes_window)).alias(
            "kept_by_rows"
        ),
        F.sum("baskets").over(full_window).alias("total_baskets"),
    ).where(F.col("baskets") > 0)


def item_supports(
    spark: SparkSession,
    data_dir: str,
    size_filter: int = SIZE_FILTER,
    min_support: int = RETAIL_SUPPORT,
) -> DataFrame:
    """Compute each product's support in all baskets and in those that pass the size filter."""
    baskets = retail_baskets(spark, data_dir)
    filtered_support = F.count_if(more_items_than(size_filter))
    return (
        baskets.items()
        .groupBy("item")
        .agg(
            F.count("*").alias("support"),
            (F.count("*") / baskets.count()).alias("basket_share"),
            filtered_support.alias("kept_support"),
            (filtered_support >= min_support).alias("frequent"),
        )
    )


def pair_supports(
    spark: SparkSession,
    data_dir: str,
    size_filter: int = SIZE_FILTER,
    min_support: int = RETAIL_SUPPORT,
) -> DataFrame:
    """Compute the support of each co-occurring pair of frequent products in filtered baskets."""
    baskets = retail_baskets(spark, data_dir, size_filter)
    return frequent_pairs(baskets, 1, min_item_support=min_support).select(
        "item_a",
        "item_b",
        "support",
        (F.col("support") >= min_support).alias("frequent"),
    )


def watchlist_supports(
    spark: SparkSession, data_dir: str, min_support: int = RETAIL_SUPPORT
) -> DataFrame:
    """Compute the exact support of each itemset on the buyers' watchlist, or null if invalid."""
    watchlist_df = parse_watchlist_itemsets(
        read_table(spark, data_dir, "itemset_watchlist")
    )
    distinct_itemsets_df = watchlist_df.select("itemset").dropna().distinct()
    supports_df = count_supports(distinct_itemsets_df, retail_baskets(spark, data_dir))
    support = F.when(F.col("itemset").isNotNull(), F.zeroifnull("support"))
    with_support_df = watchlist_df.join(
        store(supports_df), "itemset", "left"
    ).withColumn("support", support)
    return stringify_itemsets(with_support_df).select(
        "watch_id",
        "itemset",
        "k",
        "support",
        (F.col("support") >= min_support).alias("frequent"),
    )


def watchlist_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baskets containing each watchlist itemset, with a count of their other items."""
    watchlist_df = parse_watchlist_itemsets(
        read_table(spark, data_dir, "itemset_watchlist")
    ).dropna()
    other_item_count = (F.col("item_count") - F.array_size("codes")).cast("int")
    itemset_counts = count_keys(watchlist_df, ["itemset"])
    containment = ContainmentJoin.of(
        itemset_counts.frame, retail_baskets(spark, data_dir)
    )
    entries_df = store(
        itemset_counts.join(watchlist_df, containment.sets).select("set_no", "watch_id")
    )
    matches_df = containment.matches().select(
        "set_no", "basket_key", other_item_count.alias("other_items")
    )
    joined_df = many_to_many(store(matches_df), entries_df, ["set_no"])
    return joined_df.select("watch_id", "basket_key", "other_items")


def _aggregate_item_lists(df: DataFrame) -> DataFrame:
    items = F.collect_set("item")
    return df.groupBy("basket_key").agg(
        join_items(F.sort_array(items)).alias("items"),
        F.array_size(items).alias("item_count"),
    )
