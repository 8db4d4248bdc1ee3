"""Raw file ingestion and data quality checks on retail transactions before mining."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketloom.functions.ids import number_text
from basketloom.jobs.ingest import CsvLoader
from basketloom.jobs.mining_report import export_customer_products
from basketloom.plans.limits import TASK_CELLS
from basketloom.plans.scratch import scratch_path
from basketloom.plans.skew import aggregate_in_parts
from basketloom.queries.inputs import till_lines
from basketloom.sources.retail import (
    TILL_COLUMNS,
    read_extract,
    parse_sale_date,
    skip_reason,
)
from basketloom.sources.tables import read_table


def review_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review CSVs into pair and quarantine tables, and return each line's outcome."""
    loader = CsvLoader.for_reviews(spark, scratch_path(spark))
    loader.load_lines(read_table(spark, data_dir, "review_csv_lines"))
    return loader.ledger()


def retail_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest retail CSVs into typed and quarantine tables, and return each line's outcome."""
    loader = CsvLoader.for_retail(spark, scratch_path(spark))
    loader.load_lines(read_table(spark, data_dir, "retail_csv_lines"))
    return loader.ledger()


def customer_product_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export basket keys and items from the raw retail lines to CSV, and read the file back."""
    lines_df = read_table(spark, data_dir, "retail_csv_lines")
    return read_extract(spark, export_customer_products(lines_df, scratch_path(spark)))


def retail_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and late-arriving (loaded on a later day) rows per sale date.

    Rows without a valid date are grouped under a null ``sale_date``.
    """
    transactions_df = till_lines(spark, data_dir)
    row_count = F.col("count")
    groups_per_task = max(1, TASK_CELLS.of(transactions_df) // len(TILL_COLUMNS))
    quality_counts_df = (
        aggregate_in_parts(
            transactions_df, TILL_COLUMNS, groups_per_task, F.count("*").alias("count")
        )
        .groupBy("transaction_dt")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(skip_reason().isNotNull(), row_count)).alias("unusable_rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
        )
    )
    late_counts_df = (
        transactions_df.groupBy(
            "transaction_dt", F.col("loaded_at").cast("date").alias("load_day")
        )
        .count()
        .select(
            "transaction_dt",
            F.when(F.col("load_day") > parse_sale_date(), row_count).alias("late_rows"),
        )
    )
    metric_cols = ["row_count", "unusable_rows", "repeated_rows", "late_rows"]
    return (
        quality_counts_df.unionByName(late_counts_df, allowMissingColumns=True)
        .groupBy(parse_sale_date().alias("sale_date"))
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
    )


def id_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs that collide once padding and leading zeros are stripped.

    This shows the impact of choosing between the two ID normalization rules.
    """
    variant_count = F.count("*").over(Window.partitionBy("id_column", "clean_id"))
    return (
        till_lines(spark, data_dir)
        .unpivot([], ["customer_id", "product_id"], "id_column", "spelling")
        .groupBy("id_column", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("clean_id", number_text(F.col("spelling")))
        .dropna(subset="clean_id")
        .withColumn("spellings", variant_count.cast("int"))
        .where(F.col("spellings") > 1)
        .select("id_column", "spelling", "clean_id", "spellings", "row_count")
    )
