"""Streaming job that finds frequent business pairs in reviews and when they became frequent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.sides import symmetrize_pairs
from basketloom.operators.baskets import Baskets
from basketloom.operators.pairs import (
    frequent_pairs,
    join_pair_occurrences,
    orient_pairs_by_support,
)
from basketloom.plans.ranking import top_per_group
from basketloom.plans.scratch import store
from basketloom.plans.skew import KeyCounts, count_keys
from basketloom.sources.batch_log import BatchLog
from basketloom.sources.reviews import REVIEW_SCHEMA, filter_valid_reviews
from basketloom.streaming.job import StreamJob

_HOT_KEY_SHARE = 0.05
_PAIR_COLUMNS = ["business_a", "business_b"]


class BusinessPairStream(StreamJob):
    """Maintains the business pairs that have at least ``min_support`` reviewers in common.

    Counters for all pairs would grow quadratically with each user's review count. Instead, only
    the reviews are stored, indexed by business and by user, and each batch looks up and recounts
    the pairs it could have affected.
    """

    input_schema = REVIEW_SCHEMA

    def __init__(self, spark: SparkSession, path: str, min_support: int) -> None:
        super().__init__(spark, path)
        self.min_support = min_support
        schema = "user_id STRING, item STRING, arrived_at TIMESTAMP_NTZ"
        self.by_business = BatchLog(spark, f"{path}/by_business", schema, index="item")
        self.by_user = BatchLog(spark, f"{path}/by_user", schema, index="user_id")
        self.pairs = BatchLog(
            spark,
            f"{path}/pairs",
            "business_a STRING, business_b STRING, support BIGINT, frequent_at TIMESTAMP_NTZ",
            replace_by=_PAIR_COLUMNS,
        )

    def receive(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        distinct_reviews = (
            filter_valid_reviews(batch_df)
            .groupBy("user_id", F.col("business_id").alias("item"))
            .agg(F.min("loaded_at").alias("arrived_at"))
        )
        return self.by_user.add(
            self.by_business.add(distinct_reviews, batch_no), batch_no
        )

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        anchors = self._anchors(batch_df)
        anchor_reviews = anchors.attach(
            self.by_business.near(anchors.frame), "left_semi"
        )
        user_counts = count_keys(anchor_reviews, ["user_id"])
        user_reviews = store(
            user_counts.attach(self.by_user.near(user_counts.frame), "left_semi")
            .groupBy("user_id", "item")
            .agg(F.min("arrived_at").alias("arrived_at"))
        )

        # Every reviewer of an anchor is included, so support is exact for pairs with an anchor.
        pairs = frequent_pairs(
            Baskets.from_rows(user_reviews.drop("arrived_at")), self.min_support
        )
        anchor_pairs = anchors.renamed(item="item_a").attach(
            symmetrize_pairs(pairs), "left_semi"
        )
        updated_pairs = orient_pairs_by_support(anchor_pairs).distinct()
        self.pairs.add(self._with_times(updated_pairs, user_reviews), batch_no)

    def result(self) -> DataFrame:
        """Return each frequent pair with its support and the time it became frequent."""
        return self.pairs.read().drop("batch")

    def _anchors(self, batch_df: DataFrame) -> KeyCounts:
        """Return anchor businesses: every pair the batch could affect contains at least one.

        These are usually the businesses in the batch. A hot key would pull in all its previous
        reviewers, so the top one is replaced by the other businesses its new reviewers reviewed.
        """
        reviews_per_business = batch_df.groupBy("item").count()
        business_counts = KeyCounts.of(
            reviews_per_business, ["item"], "count", top=F.max_by("item", "count")
        )
        if business_counts.largest <= business_counts.row_count * _HOT_KEY_SHARE:
            return business_counts
        is_hot_key = F.col("item") == business_counts.measured["top"]
        hot_key_reviews = batch_df.where(is_hot_key)
        user_reviews = self.by_user.near(hot_key_reviews).join(
            hot_key_reviews, "user_id", "left_semi"
        )
        return count_keys(
            batch_df.unionByName(user_reviews).where(~is_hot_key), ["item"]
        )

    def _with_times(self, pairs: DataFrame, reviews: DataFrame) -> DataFrame:
        occurrences = join_pair_occurrences(pairs, reviews, "user_id").select(
            F.least("item_a", "item_b").alias("business_a"),
            F.greatest("item_a", "item_b").alias("business_b"),
            "support",
            F.greatest("arrived_at_a", "arrived_at_b").alias("frequent_at"),
        )
        earliest_occurrences = top_per_group(
            occurrences, _PAIR_COLUMNS, ["frequent_at"], self.min_support
        )
        return earliest_occurrences.where(F.col("rank_no") == self.min_support)
