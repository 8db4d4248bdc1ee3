"""End-to-end SON (two-phase) frequent itemset mining jobs, plus queries for each phase."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketloom.functions.itemsets import format_itemset_table, stringify_itemsets
from basketloom.jobs.mining_report import (
    BY_ROWS,
    RetailJob,
    export_customer_products,
    mine_retail_files,
    mine_review_lines,
)
from basketloom.operators.baskets import Baskets, more_rows_than
from basketloom.operators.son import assign_chunks, mine_local_candidates, run_son
from basketloom.plans.parallel import run_concurrently
from basketloom.plans.scratch import scratch_path, store
from basketloom.queries.inputs import (
    RETAIL_SUPPORT,
    REVIEW_SUPPORT,
    SIZE_FILTER,
    retail_baskets,
    till_lines,
)
from basketloom.sources.report import build_report_entries, write_report
from basketloom.sources.retail import stripped_till_items
from basketloom.sources.reviews import BUSINESSES_BY_USER, USERS_BY_BUSINESS
from basketloom.sources.tables import read_table

_CHUNKS = 4
# Review thresholds are low: with four chunks, a support of 4 would make every subset a candidate.
_REVIEW_CHUNKS = 2


def business_itemsets_job(
    spark: SparkSession,
    data_dir: str,
    min_support: int = REVIEW_SUPPORT,
    num_chunks: int = _REVIEW_CHUNKS,
) -> DataFrame:
    """Mine and report frequent business itemsets from the review files, one basket per user."""
    lines = read_table(spark, data_dir, "review_csv_lines")
    itemsets = mine_review_lines(
        lines, BUSINESSES_BY_USER, min_support, scratch_path(spark), num_chunks
    )
    return format_itemset_table(itemsets, "support")


def user_itemsets_job(
    spark: SparkSession,
    data_dir: str,
    min_support: int = 9,
    num_chunks: int = _REVIEW_CHUNKS,
) -> DataFrame:
    """Mine and report frequent user itemsets from the review files, one basket per business."""
    lines = read_table(spark, data_dir, "review_csv_lines")
    itemsets = mine_review_lines(
        lines, USERS_BY_BUSINESS, min_support, scratch_path(spark), num_chunks
    )
    return format_itemset_table(itemsets, "support")


def retail_itemsets_job(
    spark: SparkSession,
    data_dir: str,
    size_filter: int = SIZE_FILTER,
    min_support: int = RETAIL_SUPPORT,
    num_chunks: int = _CHUNKS,
) -> DataFrame:
    """Mine and report frequent product itemsets in baskets larger than ``size_filter``."""
    job = RetailJob(size_filter, min_support, scratch_path(spark), chunks=num_chunks)
    return format_itemset_table(job.mine_table(till_lines(spark, data_dir)), "support")


def retail_row_filter_itemsets_job(
    spark: SparkSession,
    data_dir: str,
    size_filter: int = SIZE_FILTER,
    min_support: int = RETAIL_SUPPORT,
    num_chunks: int = _CHUNKS,
) -> DataFrame:
    """Run the retail job, stripping customer IDs' leading zeros and sizing baskets by row count."""
    job = RetailJob(size_filter, min_support, scratch_path(spark), BY_ROWS, num_chunks)
    return format_itemset_table(job.mine_table(till_lines(spark, data_dir)), "support")


def retail_csv_itemsets_job(
    spark: SparkSession,
    data_dir: str,
    size_filter: int = 1,
    min_support: int = RETAIL_SUPPORT,
    num_chunks: int = _CHUNKS,
) -> DataFrame:
    """Run the retail job on the raw CSV exports, by default on baskets of two or more products."""
    lines = read_table(spark, data_dir, "retail_csv_lines")
    job = RetailJob(size_filter, min_support, scratch_path(spark), chunks=num_chunks)
    return format_itemset_table(job.mine_exports(lines), "support")


def extract_itemsets_job(
    spark: SparkSession,
    data_dir: str,
    run_configs: Sequence[tuple[int, int]] = ((SIZE_FILTER, RETAIL_SUPPORT), (1, 100)),
    num_chunks: int = _CHUNKS,
) -> DataFrame:
    """Parse the raw exports once, then mine the extract for each ``(size_filter, min_support)``."""
    lines = read_table(spark, data_dir, "retail_csv_lines")
    extract_path = export_customer_products(lines, scratch_path(spark))

    def mine_extract(size_filter: int, min_support: int) -> DataFrame:
        itemsets = mine_retail_files(
            spark,
            size_filter,
            min_support,
            extract_path,
            scratch_path(spark),
            "extract",
            chunks=num_chunks,
        )
        return format_itemset_table(itemsets, "support").select(
            F.lit(size_filter).alias("size_filter"),
            F.lit(min_support).alias("min_support"),
            "*",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(mine_extract, *config) for config in run_configs)
        ),
    )


def itemset_report(
    spark: SparkSession,
    data_dir: str,
    min_support: int = RETAIL_SUPPORT,
    num_chunks: int = _CHUNKS,
) -> DataFrame:
    """Write the retail report and return its entries, numbered in report order."""
    baskets = retail_baskets(spark, data_dir, SIZE_FILTER)
    candidates = store(run_son(baskets, min_support, num_chunks))
    entries, _ = run_concurrently(
        spark,
        lambda: build_report_entries(candidates),
        lambda: write_report(candidates, scratch_path(spark)),
    )
    return entries


def chunk_sizes(
    spark: SparkSession, data_dir: str, num_chunks: int = _CHUNKS
) -> DataFrame:
    """Count the filtered baskets and their items per chunk to show skew before mining."""
    baskets = assign_chunks(retail_baskets(spark, data_dir, SIZE_FILTER), [num_chunks])
    return (
        baskets.sizes()
        .groupBy("chunk_id")
        .agg(
            F.count("*").alias("chunk_baskets"),
            F.sum("item_count").alias("chunk_items"),
            F.max("item_count").alias("largest_basket"),
        )
    )


def son_local_candidates(
    spark: SparkSession,
    data_dir: str,
    min_support: int = RETAIL_SUPPORT,
    num_chunks: int = _CHUNKS,
) -> DataFrame:
    """Run SON phase 1: mine local candidates with the support threshold scaled by chunk size."""
    local_candidates = mine_local_candidates(
        retail_baskets(spark, data_dir, SIZE_FILTER), min_support, [num_chunks]
    )
    return stringify_itemsets(local_candidates).select(
        "chunk_id", "itemset", "k", "local_support", "chunk_baskets"
    )


def son_even_candidates(
    spark: SparkSession,
    data_dir: str,
    min_support: int = RETAIL_SUPPORT,
    num_chunks: int = _CHUNKS,
) -> DataFrame:
    """Run SON phase 1 for the row-filter job, splitting ``min_support`` evenly across chunks."""
    items = stripped_till_items(till_lines(spark, data_dir))
    baskets = Baskets.from_rows(items, more_rows_than(SIZE_FILTER))
    local_candidates = mine_local_candidates(
        baskets, min_support, [num_chunks], even_split=True
    )
    return stringify_itemsets(local_candidates).select(
        "chunk_id", "itemset", "k", "local_support"
    )


def son_candidate_verification(
    spark: SparkSession,
    data_dir: str,
    min_support: int = RETAIL_SUPPORT,
    num_chunks: int = _CHUNKS,
) -> DataFrame:
    """Run SON phase 2: count each candidate's global support to identify false positives."""
    baskets = retail_baskets(spark, data_dir, SIZE_FILTER)
    candidates = run_son(baskets, min_support, num_chunks)
    return format_itemset_table(candidates, "nominations", "support", "frequent")


def son_level_summary(
    spark: SparkSession,
    data_dir: str,
    min_support: int = RETAIL_SUPPORT,
    chunk_counts: Sequence[int] = (1, 2, 4),
) -> DataFrame:
    """Count false-positive candidates by chunk count and itemset size.

    A single chunk yields exactly the frequent itemsets, and any other chunk count yields a
    superset of them, so no verification pass is needed.
    """
    baskets = retail_baskets(spark, data_dir, SIZE_FILTER)
    single_chunk_candidates = F.when(F.col("chunk_count") == 1, F.col("candidates"))
    return (
        mine_local_candidates(baskets, min_support, sorted({1, *chunk_counts}))
        .groupBy("chunk_count", F.array_size("itemset").alias("k"))
        .agg(F.count_distinct("itemset").alias("candidates"))
        .withColumn(
            "frequent_sets",
            F.zeroifnull(F.max(single_chunk_candidates).over(Window.partitionBy("k"))),
        )
        .withColumn("false_candidates", F.col("candidates") - F.col("frequent_sets"))
        .where(F.col("chunk_count").isin(*chunk_counts))
    )
