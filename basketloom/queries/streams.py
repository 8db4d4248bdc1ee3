"""Queries that run each streaming job by replaying a stored table in several batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.itemsets import join_items
from basketloom.plans.scratch import scratch_path
from basketloom.queries.inputs import (
    RETAIL_SUPPORT,
    REVIEW_SUPPORT,
    SIMILAR,
    SIZE_FILTER,
    submission_files,
    till_lines,
)
from basketloom.sources.tables import read_table
from basketloom.streaming import retail
from basketloom.streaming.replay import order_by_time, replay
from basketloom.streaming.reviews import BusinessPairStream
from basketloom.streaming.submissions import SubmissionMatchStream

_DELIVERIES = 3


def stream_retail_file_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = _DELIVERIES
) -> DataFrame:
    """Ingest retail exports as they arrive and count header, loaded and rejected lines per file."""
    job = retail.ExportFileStream(spark, scratch_path(spark))
    lines = read_table(spark, data_dir, "retail_csv_lines")
    replay(job, lines, F.hash("file_name"), num_batches)
    return job.result()


def stream_basket_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = _DELIVERIES
) -> DataFrame:
    """Upsert incoming line items into the basket table, handling late and duplicate rows."""
    job = retail.BasketStream(spark, scratch_path(spark))
    replay(job, till_lines(spark, data_dir), order_by_time("loaded_at"), num_batches)
    return job.result().select(
        "basket_key",
        join_items("items").alias("items"),
        F.array_size("items").alias("item_count"),
        "opened_at",
        "completed_at",
    )


def stream_item_supports(
    spark: SparkSession, data_dir: str, num_batches: int = _DELIVERIES
) -> DataFrame:
    """Incrementally update product support counts as baskets grow past the size threshold."""
    job = retail.ItemSupportStream(spark, scratch_path(spark), SIZE_FILTER)
    replay(job, till_lines(spark, data_dir), order_by_time("loaded_at"), num_batches)
    return job.result().withColumn("frequent", F.col("support") >= RETAIL_SUPPORT)


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = _DELIVERIES
) -> DataFrame:
    """Maintain one alert per frequent watchlist itemset, with the time it became frequent."""
    watchlist = read_table(spark, data_dir, "itemset_watchlist")
    job = retail.WatchlistStream(spark, scratch_path(spark), watchlist, RETAIL_SUPPORT)
    replay(job, till_lines(spark, data_dir), order_by_time("loaded_at"), num_batches)
    return job.result()


def stream_weekly_pairs(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = _DELIVERIES,
    min_support: int = 10,
) -> DataFrame:
    """Count product pairs per week, allowing seven days for late-arriving rows."""
    job = retail.WeeklyPairStream(spark, scratch_path(spark), min_support)
    replay(job, till_lines(spark, data_dir), order_by_time("loaded_at"), num_batches)
    job.flush()
    return job.result()


def stream_business_pairs(
    spark: SparkSession, data_dir: str, num_batches: int = _DELIVERIES
) -> DataFrame:
    """Track frequently co-reviewed business pairs and when each reached minimum support."""
    job = BusinessPairStream(spark, scratch_path(spark), REVIEW_SUPPORT)
    replay(
        job,
        read_table(spark, data_dir, "review_pairs"),
        order_by_time("loaded_at"),
        num_batches,
    )
    return job.result()


def stream_submission_matches(
    spark: SparkSession, data_dir: str, num_batches: int = _DELIVERIES
) -> DataFrame:
    """Compare each incoming Python file to earlier files in its folder and record close matches."""
    job = SubmissionMatchStream(spark, scratch_path(spark), SIMILAR)
    replay(
        job,
        submission_files(spark, data_dir),
        order_by_time("modified_at"),
        num_batches,
    )
    return job.result()
