"""Jobs that report candidate and frequent itemsets from raw reviews or retail line items.

Each job writes these folders under its output path and returns the frequent itemsets:

* ``report``: the text report;
* ``rejected``: the rejected input rows, each with a reason (Parquet);
* ``customer_product``: for retail input, each valid row's basket key and item (CSV).

The ``customer_product`` extract can be reused as input, in which case only the report is written.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.baskets import Baskets, more_items_than, more_rows_than
from basketloom.operators.son import DEFAULT_CHUNKS, adaptive_chunk_id, run_son
from basketloom.plans.parallel import run_concurrently
from basketloom.plans.scratch import store, store_with_cleanup
from basketloom.sources import retail
from basketloom.sources.folders import Folder
from basketloom.sources.lines import get_accepted_lines, read_lines, get_rejected_lines
from basketloom.sources.report import write_report
from basketloom.sources.reviews import (
    get_case_columns,
    parse_review_lines,
    to_basket_items,
)


@dataclass(frozen=True)
class RetailRule:
    """Strategy for cleaning line items, filtering baskets and setting per-chunk support."""

    items: Callable[[DataFrame], DataFrame]
    skip_reason: Callable[[], Column]
    larger_than: Callable[[int], Column]
    even_split: bool


# Raw customer IDs; basket size counts distinct items; chunk thresholds scale with chunk size.
BY_ITEMS = RetailRule(
    retail.till_items, retail.skip_reason, more_items_than, even_split=False
)
# Customer IDs without leading zeros; basket size counts rows; all chunks use the same threshold.
BY_ROWS = RetailRule(
    retail.stripped_till_items,
    retail.stripped_skip_reason,
    more_rows_than,
    even_split=True,
)


@dataclass(frozen=True)
class RetailJob:
    """Configuration and entry points for a retail mining run."""

    size_filter: int
    min_support: int
    output_path: str
    rule: RetailRule = BY_ITEMS
    chunks: int = DEFAULT_CHUNKS

    def mine_table(self, line_items: DataFrame) -> DataFrame:
        """Mine a typed DataFrame of retail line items."""
        return self._run(
            line_items, retail.skipped_lines(line_items, self.rule.skip_reason())
        )

    def mine_exports(self, lines: DataFrame) -> DataFrame:
        """Mine export files given as a DataFrame of numbered lines."""
        parsed_df = store(retail.parse_till_lines(lines))
        malformed_df = get_rejected_lines(parsed_df)
        skipped_df = retail.skipped_lines(
            get_accepted_lines(parsed_df), self.rule.skip_reason()
        )
        return self._run(
            get_accepted_lines(parsed_df),
            malformed_df.union(skipped_df.select(*malformed_df.columns)),
        )

    def mine_extract(self, basket_items: DataFrame) -> DataFrame:
        """Mine the already cleaned ``(basket_key, item)`` rows of an extract."""

        def mine() -> DataFrame:
            baskets = Baskets.from_rows(
                basket_items, self.rule.larger_than(self.size_filter)
            )
            return run_son(baskets, self.min_support, self.chunks, self.rule.even_split)

        return _mine_and_write_report(basket_items.sparkSession, mine, self.output_path)

    def _run(self, line_items: DataFrame, rejected_df: DataFrame) -> DataFrame:
        basket_items = store(self.rule.items(line_items))
        itemsets, _, _ = run_concurrently(
            line_items.sparkSession,
            lambda: self.mine_extract(basket_items),
            lambda: retail.write_extract(basket_items, self.output_path),
            lambda: write_rejected_rows(rejected_df, self.output_path),
        )
        return itemsets


def mine_review_files(
    spark: SparkSession,
    case: int,
    min_support: int,
    input_path: str,
    output_path: str,
    chunks: int = DEFAULT_CHUNKS,
) -> DataFrame:
    """Mine ``user_id,business_id`` CSV files: sets of businesses (case 1) or of users (case 2)."""
    get_case_columns(case)
    return mine_review_lines(
        read_lines(spark, input_path), case, min_support, output_path, chunks
    )


def mine_review_lines(
    lines: DataFrame,
    case: int,
    min_support: int,
    output_path: str,
    chunks: int = DEFAULT_CHUNKS,
) -> DataFrame:
    """Mine reviews from a DataFrame of numbered lines. See ``mine_review_files``."""
    parsed_df = store(parse_review_lines(lines))
    basket_items = to_basket_items(parsed_df, case)

    def mine() -> DataFrame:
        baskets = Baskets.from_rows(basket_items)
        chunk_id = adaptive_chunk_id(baskets, min_support)
        return run_son(baskets, min_support, chunks, chunk_id=chunk_id)

    itemsets, _ = run_concurrently(
        lines.sparkSession,
        lambda: _mine_and_write_report(lines.sparkSession, mine, output_path),
        lambda: write_rejected_rows(get_rejected_lines(parsed_df), output_path),
    )
    return itemsets


def mine_retail_files(
    spark: SparkSession,
    size_filter: int,
    min_support: int,
    input_path: str,
    output_path: str,
    input_format: str = "csv",
    rule: RetailRule = BY_ITEMS,
    chunks: int = DEFAULT_CHUNKS,
) -> DataFrame:
    """Mine the date-customer baskets larger than ``size_filter``.

    The input is raw ``csv`` exports, a ``parquet`` table of line items, or a saved ``extract``.
    """
    job = RetailJob(size_filter, min_support, output_path, rule, chunks)
    if input_format == "csv":
        return job.mine_exports(read_lines(spark, input_path))
    if input_format == "parquet":
        return job.mine_table(spark.read.parquet(input_path))
    if input_format == "extract":
        return job.mine_extract(retail.read_extract(spark, input_path))
    raise ValueError(
        f"the input format must be csv, parquet or extract, not {input_format!r}"
    )


def export_customer_products(lines: DataFrame, output_path: str) -> str:
    """Convert export lines to the two-column CSV extract without mining, and return its path."""
    parsed_df = store(retail.parse_till_lines(lines))
    extract_path, _ = run_concurrently(
        lines.sparkSession,
        lambda: retail.write_extract(
            retail.till_items(get_accepted_lines(parsed_df)), output_path
        ),
        lambda: write_rejected_rows(get_rejected_lines(parsed_df), output_path),
    )
    return extract_path


def write_rejected_rows(rejected_df: DataFrame, output_path: str) -> str:
    """Write rejected rows to ``<output_path>/rejected`` and return that path."""
    return Folder(rejected_df.sparkSession, output_path).publish(
        "rejected", rejected_df.write.parquet
    )


def _mine_and_write_report(
    spark: SparkSession, mine: Callable[[], DataFrame], output_path: str
) -> DataFrame:
    candidates = store_with_cleanup(spark, mine)
    write_report(candidates, output_path)
    return candidates.where(F.col("frequent")).select("itemset", "support")
