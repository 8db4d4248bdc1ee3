"""ML queries: recommendations, copy detection, segmentation, embeddings, community detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.dates import timestamp_ntz_literal
from basketloom.functions.ids import is_filled
from basketloom.functions.itemsets import stringify_itemsets
from basketloom.models.communities import MIN_GAIN, MIN_AFFINITY, find_communities
from basketloom.models.copy_classifier import copy_features, copy_probabilities
from basketloom.models.item_vectors import learn_item_vectors
from basketloom.models.recommender import MIN_CONFIDENCE, MIN_SHARED, recommend
from basketloom.models.segments import segment_customers
from basketloom.operators.baskets import Baskets
from basketloom.operators.corpus import Corpus
from basketloom.operators.mining import frequent_itemsets
from basketloom.plans.scratch import store
from basketloom.plans.skew import count_keys
from basketloom.queries.inputs import (
    HOLDOUT_START,
    RETAIL_SUPPORT,
    submission_files,
    till_lines,
    user_businesses,
)
from basketloom.sources.retail import till_items
from basketloom.sources.reviews import to_basket_items
from basketloom.sources.submissions import ANY_EXTENSION, to_documents
from basketloom.sources.tables import read_table


def business_recommender(
    spark: SparkSession,
    data_dir: str,
    holdout_start: str = HOLDOUT_START,
    top_n: int = 10,
    min_shared: int = MIN_SHARED,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend businesses for each user to review next, using reviews before ``holdout_start``.

    A rule A -> B requires that at least ``min_shared`` users, and a ``min_confidence`` fraction of
    A's reviewers, reviewed both businesses.
    """
    reviews_df = read_table(spark, data_dir, "review_pairs")
    train_df = to_basket_items(
        reviews_df.where(F.col("loaded_at") < timestamp_ntz_literal(holdout_start))
    )
    return recommend(
        Baskets.from_rows(train_df), top_n, min_shared, min_confidence
    ).select(
        F.col("basket_key").alias("user_id"),
        "rank_no",
        F.col("item").alias("business_id"),
        "score",
    )


def copy_classifier(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train on earlier comparison requests and predict each holdout request's copy probability."""
    corpus = Corpus.of(to_documents(submission_files(spark, data_dir), ANY_EXTENSION))
    features_df = copy_features(
        read_table(spark, data_dir, "comparison_requests"), corpus
    )
    is_train = F.col("requested_at") < timestamp_ntz_literal(holdout_start)
    return copy_probabilities(
        features_df.where(is_train), features_df.where(~is_train)
    ).select(
        "request_id",
        "probability",
        (F.col("probability") >= 0.5).alias("predicted"),
        "copied",
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    num_segments: int = 6,
    row_threshold: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster regular customers by the divisions they buy from, so each segment can be mined."""
    transactions_df = till_lines(spark, data_dir)
    purchases_df = transactions_df.where(
        is_filled("customer_id") & is_filled("product_subclass")
    ).select("customer_id", F.substring("product_subclass", 1, 2).alias("division"))
    return segment_customers(purchases_df, num_segments, row_threshold, seed)


def segment_itemsets(
    spark: SparkSession, data_dir: str, min_support: int = RETAIL_SUPPORT, seed: int = 0
) -> DataFrame:
    """Mine frequent product itemsets for every learned customer segment in a single run."""
    segments_df = store(
        customer_segments(spark, data_dir, seed=seed).select("customer_id", "segment")
    )
    baskets = Baskets.from_rows(till_items(till_lines(spark, data_dir), "customer_id"))
    basket_counts = count_keys(baskets.sizes(), ["customer_id"])
    segmented_baskets = baskets.transform(
        lambda df: basket_counts.join(df, segments_df)
    )
    itemsets_df = frequent_itemsets(segmented_baskets, min_support, scope=["segment"])
    return stringify_itemsets(itemsets_df).select("segment", "itemset", "k", "support")


def product_vectors(
    spark: SparkSession, data_dir: str, dimensions: int = 32, seed: int = 0
) -> DataFrame:
    """Embed every product, however rare, as a unit vector; related ones have a high dot product."""
    return learn_item_vectors(
        till_items(till_lines(spark, data_dir)), dimensions, seed=seed
    )


def review_communities(
    spark: SparkSession,
    data_dir: str,
    min_affinity: float = MIN_AFFINITY,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Detect communities in the bipartite user-business review graph.

    ``inside_degree`` counts how many of a member's ``degree`` edges stay within its community,
    which shows how much mining one community alone would miss. See ``find_communities`` for the
    two thresholds.
    """
    edges_df = user_businesses(spark, data_dir).distinct().toDF("member_a", "member_b")
    return find_communities(
        edges_df, least_pull=min_affinity, least_gain=min_gain
    ).select(
        F.when(F.col("side") == "a", "user").otherwise("business").alias("side"),
        F.col("member").alias("member_id"),
        F.col("community").alias("community_id"),
        "degree",
        "inside_degree",
    )
