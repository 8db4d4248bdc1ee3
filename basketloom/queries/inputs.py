"""Input tables and default thresholds shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.baskets import Baskets, more_items_than
from basketloom.sources.retail import parse_sale_date, till_items
from basketloom.sources.reviews import to_basket_items
from basketloom.sources.tables import read_table

# Retail baskets are mined if they have more items than this.
SIZE_FILTER = 20
# Minimum support, counted in baskets for product itemsets and in users for business itemsets.
RETAIL_SUPPORT = 50
REVIEW_SUPPORT = 4
# Minimum cosine similarity for two documents to count as highly similar.
SIMILAR = 0.8
# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = "2024-01-01"


def till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw retail transaction lines."""
    return read_table(spark, data_dir, "retail_transactions")


def retail_baskets(spark: SparkSession, data_dir: str, size_filter: int = 0) -> Baskets:
    """Return the date-customer baskets with more than ``size_filter`` distinct products."""
    return Baskets.from_rows(
        till_items(till_lines(spark, data_dir)), more_items_than(size_filter)
    )


def dated_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Return the date-customer baskets with a valid sale date, added as the ``day`` column."""
    items_df = till_items(till_lines(spark, data_dir), "transaction_dt")
    baskets = Baskets.from_rows(items_df).with_column("day", parse_sale_date())
    return baskets.transform(lambda df: df.dropna(subset="day").drop("transaction_dt"))


def user_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with the user as ``basket_key`` and the business as ``item``."""
    return to_basket_items(read_table(spark, data_dir, "review_pairs"))


def submission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of submitted files."""
    return read_table(spark, data_dir, "submission_files")
