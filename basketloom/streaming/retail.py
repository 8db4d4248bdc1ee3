"""Retail streaming jobs: ingestion, baskets, item supports, watchlist alerts and weekly pairs."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.dates import week_start
from basketloom.jobs.ingest import CsvLoader
from basketloom.operators.baskets import Baskets
from basketloom.operators.containment import ContainmentJoin
from basketloom.operators.pairs import frequent_pairs
from basketloom.plans.parallel import run_concurrently
from basketloom.plans.ranking import top_per_group
from basketloom.plans.scratch import store
from basketloom.plans.sieve import split_by_bloom_filter
from basketloom.plans.skew import KeyCounts
from basketloom.sources.batch_log import BatchLog
from basketloom.sources.lines import (
    HEADER,
    LINE_SCHEMA,
    OK,
    number_lines,
    with_file_metadata,
)
from basketloom.sources.retail import (
    PURCHASE_SCHEMA,
    parse_sale_date,
    till_items,
    parse_watchlist_itemsets,
)
from basketloom.sources.stored_tables import KeyedTable, PartitionedTable
from basketloom.streaming.arrivals import TransactionStreamJob
from basketloom.streaming.job import StreamJob


class ExportFileStream(StreamJob):
    """Ingests export files as they arrive, either as raw CSV or as tables of numbered lines.

    With numbered lines, all lines of an export must arrive in the same batch.
    """

    input_schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.loader = CsvLoader.for_retail(spark, path)

    def drain_csv(self, landing_path: str, **options: Any) -> None:
        """Ingest all unprocessed raw CSV files under ``landing_path``, then stop."""
        lines_df = self.spark.readStream.options(**options).text(landing_path)
        self.start(with_file_metadata(lines_df)).awaitTermination()

    def receive(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        if "line_no" in batch_df.columns:
            return super().receive(batch_df, batch_no)
        return number_lines(batch_df, self.spark)

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        self.loader.load_batch(batch_df, batch_no)

    def result(self) -> DataFrame:
        """Return the header, loaded and rejected line counts for each file."""
        outcome = F.col("outcome")
        return (
            self.loader.ledger()
            .groupBy("file_name")
            .agg(
                F.count_if(outcome == HEADER).alias("header_lines"),
                F.count_if(outcome == OK).alias("loaded_lines"),
                F.count_if(~outcome.isin(HEADER, OK)).alias("rejected_lines"),
            )
        )


class BasketStream(TransactionStreamJob):
    """Maintains one row per basket, upserting only the baskets affected by each batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = (
            "basket_key STRING, items ARRAY<STRING>, "
            "opened_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ"
        )
        self.baskets = BatchLog(
            spark, f"{path}/baskets", schema, replace_by=["basket_key"]
        )

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        updated_baskets = (
            self.touched_baskets(batch_df, batch_no)
            .groupBy("basket_key")
            .agg(
                F.sort_array(F.collect_list("item")).alias("items"),
                F.min("arrived_at").alias("opened_at"),
                F.max("arrived_at").alias("completed_at"),
            )
        )
        self.baskets.add(updated_baskets, batch_no)

    def result(self) -> DataFrame:
        """Return each basket's sorted ``items`` and its first and last item arrival times."""
        return self.baskets.read().drop("batch")


class ItemSupportStream(TransactionStreamJob):
    """Maintains each item's support across baskets with more than ``size_filter`` items.

    Baskets are append-only. A basket contributes all its items in the batch where it first passes
    the filter, and only its new items in later batches.
    """

    def __init__(self, spark: SparkSession, path: str, size_filter: int) -> None:
        super().__init__(spark, path)
        self.size_filter = size_filter
        self.supports = KeyedTable(
            spark, f"{path}/supports", "item STRING, support BIGINT", ["item"]
        )

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        basket_items = store(self.touched_baskets(batch_df, batch_no))
        basket_sizes = basket_items.groupBy("basket_key").agg(
            F.count("*").alias("size"),
            F.count_if(~F.col("is_new")).alias("size_before"),
        )
        eligible_baskets = KeyCounts.of(
            basket_sizes.where(F.col("size") > self.size_filter), ["basket_key"], "size"
        )
        updated_supports = (
            eligible_baskets.attach(basket_items)
            .where(F.col("is_new") | (F.col("size_before") <= self.size_filter))
            .groupBy("item")
            .count()
            .join(self.supports.read(before=batch_no), "item", "left")
            .select("item", (F.col("count") + F.zeroifnull("support")).alias("support"))
        )
        self.supports.merge(updated_supports, version=batch_no)

    def result(self) -> DataFrame:
        """Return ``(item, support)`` for each item in a basket that passed the size filter."""
        return self.supports.read()


class WatchlistStream(TransactionStreamJob):
    """Maintains an alert for each watchlist entry whose itemset has reached ``min_support``.

    Itemsets are deduplicated across entries, and only the ``min_support`` earliest completions
    of each are stored. This is sufficient even for out-of-order data, because a basket's
    completion time can only decrease. The watchlist must not change when the stream is resumed.
    """

    _PROGRESS_SCHEMA = (
        "set_id BIGINT, support BIGINT, "
        "earliest ARRAY<STRUCT<completed_at: TIMESTAMP_NTZ, basket_key: STRING>>"
    )
    _ALERT_SCHEMA = "watch_id BIGINT, support BIGINT, reached_at TIMESTAMP_NTZ"

    def __init__(
        self, spark: SparkSession, path: str, watchlist: DataFrame, min_support: int
    ) -> None:
        super().__init__(spark, path)
        self.min_support = min_support
        self.progress = KeyedTable(
            spark, f"{path}/progress", self._PROGRESS_SCHEMA, ["set_id"]
        )
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", self._ALERT_SCHEMA, ["watch_id"]
        )

        entries = parse_watchlist_itemsets(watchlist).dropna()
        distinct_itemsets = entries.groupBy("itemset").agg(
            F.min("watch_id").alias("set_id"), F.count("*").alias("entries")
        )
        itemset_counts = KeyCounts.of(distinct_itemsets, ["itemset"], "entries")
        self._sets = itemset_counts.keyed_by("set_id")
        self._entries = store(
            itemset_counts.attach(entries).select("watch_id", "set_id")
        )
        self._items = store(
            itemset_counts.frame.select(F.explode("itemset").alias("item")).distinct()
        )

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        candidate_items, _ = split_by_bloom_filter(
            self.touched_baskets(batch_df, batch_no), self._items, ["item"]
        )
        completions = store(self._completions(candidate_items), compression="zstd")
        progress = store(
            self._advanced(self.progress.read(before=batch_no), completions)
        )
        alerts = self._sets.join(self._entries, progress.dropna(subset="reached_at"))
        run_concurrently(
            self.spark,
            lambda: self.progress.merge(progress, version=batch_no),
            lambda: self.alerts.merge(alerts, version=batch_no),
        )

    def result(self) -> DataFrame:
        """Return ``(watch_id, support, reached_at)`` for entries that reached ``min_support``."""
        return self.alerts.read()

    def _completions(self, basket_items: DataFrame) -> DataFrame:
        return (
            ContainmentJoin.of_rows(
                self._sets.frame, basket_items.select("basket_key", "item")
            )
            .member_values(basket_items)
            .groupBy("set_id", "basket_key")
            .agg(
                F.max("arrived_at").alias("completed_at"),
                F.bool_or("is_new").alias("is_new"),
            )
        )

    def _advanced(self, progress: DataFrame, completions: DataFrame) -> DataFrame:
        """Return updated progress, with ``reached_at``, for the itemsets in ``completions``."""
        support_deltas = completions.groupBy("set_id").agg(
            F.count_if("is_new").alias("gain")
        )
        affected_itemsets = support_deltas.join(progress, "set_id", "left")
        sort_columns = ["completed_at", "basket_key"]
        previous_completions = affected_itemsets.select("set_id", F.inline("earliest"))
        all_completions = completions.select("set_id", *sort_columns).union(
            previous_completions
        )
        # A basket appears at most twice, so 2 * min_support rows suffice before deduplication.
        distinct_completions = (
            top_per_group(
                all_completions, ["set_id"], sort_columns, 2 * self.min_support
            )
            .groupBy("set_id", "basket_key")
            .agg(F.min("completed_at").alias("completed_at"))
        )
        is_at_threshold = F.col("rank_no") == self.min_support
        earliest_completions = (
            top_per_group(
                distinct_completions, ["set_id"], sort_columns, self.min_support
            )
            .groupBy("set_id")
            .agg(
                F.max(F.when(is_at_threshold, F.col("completed_at"))).alias(
                    "reached_at"
                ),
                F.collect_list(F.struct("completed_at", "basket_key")).alias(
                    "earliest"
                ),
            )
        )
        support = (F.col("gain") + F.zeroifnull("support")).alias("support")
        return affected_itemsets.select("set_id", support).join(
            earliest_completions, "set_id"
        )


class WeeklyPairStream(StreamJob):
    """Counts item pairs per sale week once the week's grace period for late data has ended.

    Lateness depends only on a row's own load time, so batch boundaries don't affect it. A week is
    counted when the stream passes its deadline, and is recounted only if a row that was loaded
    on time is delivered afterwards.
    """

    input_schema = PURCHASE_SCHEMA
    _ROW_SCHEMA = (
        "week_start DATE, basket_key STRING, item STRING, loaded_at TIMESTAMP_NTZ"
    )
    _PAIR_SCHEMA = "week_start DATE, item_a STRING, item_b STRING, support BIGINT"
    _WEEK_SCHEMA = "week_start DATE, last_load DATE, is_pending BOOLEAN"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: int,
        grace_period_days: int = 7,
    ) -> None:
        super().__init__(spark, path)
        self.min_support = min_support
        self._deadline = F.date_add("week_start", 7 + grace_period_days)
        self.in_time = BatchLog(
            spark, f"{path}/in_time", self._ROW_SCHEMA, index="week_start"
        )
        self.too_late = BatchLog(spark, f"{path}/too_late", self._ROW_SCHEMA)
        self.weeks = PartitionedTable(spark, f"{path}/weeks", self._WEEK_SCHEMA)
        self.pairs = KeyedTable(
            spark,
            f"{path}/pairs",
            self._PAIR_SCHEMA,
            ["week_start", "item_a", "item_b"],
        )

    def receive(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        basket_items = till_items(
            batch_df, week_start(parse_sale_date()).alias("week_start"), "loaded_at"
        )
        return super().receive(basket_items, batch_no).dropna(subset="week_start")

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        is_on_time = F.col("loaded_at").cast("date") < self._deadline
        batch_weeks = batch_df.select(
            "week_start",
            F.col("loaded_at").cast("date").alias("last_load"),
            is_on_time.alias("is_pending"),
        )
        all_weeks = (
            batch_weeks.unionByName(self._weeks(before=batch_no))
            .groupBy("week_start")
            .agg(
                F.max("last_load").alias("last_load"),
                F.bool_or("is_pending").alias("is_pending"),
            )
        )
        weeks, _, _ = run_concurrently(
            self.spark,
            lambda: store(all_weeks),
            lambda: self.in_time.add(batch_df.where(is_on_time), batch_no),
            lambda: self.too_late.add(batch_df.where(~is_on_time), batch_no),
        )
        is_closed = self._deadline <= F.lit(weeks.agg(F.max("last_load")).first()[0])
        self._count(weeks, is_closed)
        self.weeks.add(
            weeks.withColumn("is_pending", F.col("is_pending") & ~is_closed), batch_no
        )

    def flush(self) -> None:
        """Count pairs for open weeks. Call after the stream stops; it can still be resumed."""
        self._count(self._weeks(), F.lit(True))

    def result(self) -> DataFrame:
        """Return ``(week_start, item_a, item_b, support)`` for the weeks counted so far."""
        return self.pairs.read()

    def _weeks(self, before: int | None = None) -> DataFrame:
        return self.weeks.read(self.weeks.published(before)[-1:]).drop("batch")

    def _count(self, weeks: DataFrame, is_due: Column) -> None:
        """Count pairs for pending weeks that are due, using their few dates as a scan filter."""
        due_weeks = weeks.where(F.col("is_pending") & is_due)
        if week_starts := [row.week_start for row in due_weeks.collect()]:
            basket_items = self.in_time.near(due_weeks).where(
                F.col("week_start").isin(week_starts)
            )
            baskets = Baskets.from_rows(
                basket_items.select("week_start", "basket_key", "item")
            )
            self.pairs.merge(
                frequent_pairs(baskets, self.min_support, scope=["week_start"])
            )
