"""Track when each item first arrived in each basket, as state for the basket streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.dates import month_day_year
from basketloom.plans.scratch import store
from basketloom.plans.sieve import split_by_bloom_filter
from basketloom.plans.skew import count_keys
from basketloom.sources.batch_log import BatchLog
from basketloom.sources.retail import PURCHASE_SCHEMA, till_items
from basketloom.streaming.job import StreamJob

_ARRIVAL_SCHEMA = (
    "sale_date DATE, basket_key STRING, item STRING, arrived_at TIMESTAMP_NTZ"
)


class TransactionStreamJob(StreamJob):
    """A transaction stream job that logs each batch's deduplicated basket items to ``arrivals``."""

    input_schema = PURCHASE_SCHEMA

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.arrivals = BatchLog(
            spark, f"{path}/arrivals", _ARRIVAL_SCHEMA, index="sale_date"
        )

    def receive(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        distinct_items = (
            till_items(batch_df, "loaded_at")
            .groupBy("basket_key", "item")
            .agg(F.min("loaded_at").alias("arrived_at"))
            .withColumn(
                "sale_date", month_day_year(F.substring_index("basket_key", "-", 1))
            )
        )
        return self.arrivals.add(distinct_items, batch_no)

    def touched_baskets(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Return all existing and new items of the baskets affected by a received batch.

        Each basket item appears once, with its earliest ``arrived_at`` and an ``is_new`` flag.
        History reads are pruned by the batch's sale dates, regardless of the stream's age. Each
        basket has one sale date, so rows for dates not in the history are new and skip the shuffle.
        """
        history = self.arrivals.near(rows, before=batch_no)
        late_rows, new_date_rows = split_by_bloom_filter(rows, history, ["sale_date"])
        new_items = new_date_rows.select(
            "basket_key", "item", "arrived_at", F.lit(True).alias("is_new")
        )
        late_key_counts = count_keys(late_rows, ["basket_key"])
        if not late_key_counts.key_count:
            return new_items
        filtered_history, _ = split_by_bloom_filter(
            history, late_key_counts.frame, ["basket_key"]
        )
        merged_items = (
            late_key_counts.attach(filtered_history, "left_semi")
            .unionByName(late_rows)
            .groupBy("basket_key", "item")
            .agg(
                F.min("arrived_at").alias("arrived_at"),
                (F.min("batch") == batch_no).alias("is_new"),
            )
        )
        return new_items.unionByName(store(merged_items))
