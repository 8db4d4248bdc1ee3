"""Queries on the user-business review graph: frequent itemsets, similarity, and the k-core."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.exact import fraction_sort_key
from basketloom.functions.itemsets import (
    format_itemset_table,
    join_items,
    stringify_itemsets,
)
from basketloom.functions.sides import symmetrize_pairs
from basketloom.operators.baskets import Baskets
from basketloom.operators.graphs import k_core
from basketloom.operators.jaccard import find_similar_baskets_lsh, find_similar_baskets
from basketloom.operators.lattice import subset_links
from basketloom.operators.mining import closed_itemsets, frequent_itemsets
from basketloom.operators.pairs import frequent_pairs
from basketloom.plans.ranking import top_per_group
from basketloom.plans.scratch import store
from basketloom.queries.inputs import REVIEW_SUPPORT, user_businesses

_HALF = Fraction(1, 2)


def itemset_subsets(
    spark: SparkSession, data_dir: str, min_support: int = REVIEW_SUPPORT
) -> DataFrame:
    """Return each frequent business itemset's (k-1)-subsets to show which item limits support."""
    baskets = Baskets.from_rows(user_businesses(spark, data_dir))
    links = subset_links(store(frequent_itemsets(baskets, min_support)))
    return stringify_itemsets(links).select(
        "itemset",
        F.col("removed").alias("removed_id"),
        "k",
        "support",
        join_items("smaller_set").alias("smaller_set"),
        "smaller_support",
    )


def closed_business_sets(
    spark: SparkSession, data_dir: str, min_support: int = REVIEW_SUPPORT
) -> DataFrame:
    """Return closed frequent business itemsets, which determine all frequent sets and supports."""
    baskets = Baskets.from_rows(user_businesses(spark, data_dir))
    return format_itemset_table(closed_itemsets(baskets, min_support), "support")


def similar_users(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: Fraction = _HALF,
    min_businesses: int = 4,
) -> DataFrame:
    """Return all user pairs whose reviewed businesses meet the Jaccard similarity threshold."""
    reviews = user_businesses(spark, data_dir)
    return _format_user_pairs(
        find_similar_baskets(reviews, min_jaccard, min_businesses)
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: Fraction = _HALF,
    min_businesses: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``similar_users`` with LSH on fixed-size signatures; may miss a few pairs."""
    reviews = user_businesses(spark, data_dir)
    return _format_user_pairs(
        find_similar_baskets_lsh(reviews, min_jaccard, min_businesses, seed=seed)
    )


def similar_businesses(
    spark: SparkSession,
    data_dir: str,
    min_shared_users: int = REVIEW_SUPPORT,
    top_n: int = 10,
) -> DataFrame:
    """Return each business's nearest neighbours by cosine similarity of their reviewer sets."""
    baskets = Baskets.from_rows(user_businesses(spark, data_dir))
    neighbours = symmetrize_pairs(frequent_pairs(baskets, min_shared_users))
    pair_support = F.col("support").cast("decimal(18,0)")
    # support_a is constant per business, so this fraction is proportional to the squared score.
    score_order = fraction_sort_key(
        pair_support * pair_support, F.col("support_b")
    ).desc()
    score = F.col("support") / F.sqrt(
        F.col("support_a").cast("double") * F.col("support_b")
    )
    return top_per_group(neighbours, ["item_a"], [score_order, "item_b"], top_n).select(
        F.col("item_a").alias("business_id"),
        "rank_no",
        F.col("item_b").alias("neighbour_id"),
        F.col("support").alias("shared"),
        score.alias("score"),
    )


def review_dense_core(
    spark: SparkSession, data_dir: str, min_degree: int = 4
) -> DataFrame:
    """Compute the k-core by iteratively removing users and businesses below ``min_degree``."""
    edges = user_businesses(spark, data_dir).select(
        F.concat(F.lit("user:"), "basket_key").alias("node_a"),
        F.concat(F.lit("business:"), "item").alias("node_b"),
    )
    node_parts = F.split("node", ":", 2)
    return k_core(edges.distinct(), min_degree).select(
        node_parts[0].alias("side"),
        node_parts[1].alias("member_id"),
        "core_degree",
        "full_degree",
    )


def _format_user_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("basket_key_a").alias("user_a"),
        F.col("basket_key_b").alias("user_b"),
        F.col("shared").cast("int"),
        "jaccard",
    )
