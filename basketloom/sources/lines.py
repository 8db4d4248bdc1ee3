"""Read delimited files as numbered lines so every record can be traced to its source.

Spark's CSV reader tolerates stray quotes and doesn't track source lines. Ingestion therefore
starts from ``(file_name, line_no, line_text)`` and parses the text with column expressions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketloom.plans.parallel import repartition_if_small
from basketloom.plans.scratch import store
from basketloom.plans.skew import KeyCounts

LINE_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"
OK = "ok"
HEADER = "header"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files and number the lines of each from 1; ``file_name`` is the file's URI."""
    return number_lines(with_file_metadata(spark.read.text(path)), spark)


def with_file_metadata(text_source: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file URI and split offset."""
    return text_source.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )


def number_lines(raw_lines: DataFrame, spark: SparkSession) -> DataFrame:
    """Assign per-file line numbers. The input must come directly from ``with_file_metadata``.

    Large files stay split across tasks: a line's number is its position within its split plus the
    line counts of the file's earlier splits.
    """
    lines = store(raw_lines.withColumn("slot", F.monotonically_increasing_id()), spark)
    cumulative_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    splits = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("slot").alias("last_slot"))
        .select(
            "file_name", "split", (cumulative_count - F.col("last_slot")).alias("shift")
        )
    )
    return lines.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("slot") + F.col("shift")).alias("line_no"), "line_text"
    )


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header``: whether the line equals the lowest-numbered line of its file."""
    file_stats = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.min_by("line_text", "line_no").alias("header")
    )
    line_counts = KeyCounts.of(file_stats, ["file_name"], "lines")
    is_header = (F.col("line_text") == F.col("header")).alias("is_header")
    flagged_lines = line_counts.attach(lines).select(*lines.columns, is_header)
    return repartition_if_small(
        flagged_lines, line_counts.row_count, "file_name", "line_no"
    )


def get_accepted_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid record."""
    return parsed_lines.where(F.col("outcome") == OK)


def get_rejected_lines(parsed_lines: DataFrame, *columns: str) -> DataFrame:
    """Return invalid non-header lines with their text, rejection reason and the given columns."""
    return parsed_lines.where(~F.col("outcome").isin(OK, HEADER)).select(
        "file_name", "line_no", "line_text", F.col("outcome").alias("reason"), *columns
    )
