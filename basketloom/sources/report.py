"""Build the mining report: candidates, then frequent itemsets, each sorted by size and items.

The report has one itemset per line and is globally sorted, so concatenating its part files in
name order gives the full text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.itemsets import format_itemset
from basketloom.plans.ranking import number_rows
from basketloom.sources.folders import Folder

# The titles of the report's blocks, in order.
_BLOCKS = ["Candidates", "Frequent Itemsets"]
_SORT_COLUMNS = ["block_no", "k", "itemset"]


def build_report_entries(candidates: DataFrame) -> DataFrame:
    """Return the report as ``(block, entry_no, k, entry)`` rows, numbered from 1 in each block.

    ``candidates`` must have one row per ``itemset`` and a boolean ``frequent`` column.
    """
    block_offset = F.col("block_no").cast("bigint") * candidates.count()
    return number_rows(_entries(candidates), _SORT_COLUMNS, "position").select(
        F.get(F.lit(_BLOCKS), "block_no").alias("block"),
        (F.col("position") - block_offset).alias("entry_no"),
        "k",
        F.col("line").alias("entry"),
    )


def write_report(candidates: DataFrame, output_path: str) -> str:
    """Write the report as text to ``<output_path>/report`` and return that path."""
    spark = candidates.sparkSession
    entries = _entries(candidates)
    blocks = spark.range(len(_BLOCKS), numPartitions=1).toDF("block_no")
    title = F.concat(F.get(F.lit(_BLOCKS), F.col("block_no").cast("int")), F.lit(":"))
    blank_line = F.lit("").alias("line")

    # Titles and blank lines have a null itemset, so they sort first within their block and size.
    layout_lines = (
        blocks.select("block_no", F.lit(0).alias("k"), title.alias("line"))
        .union(
            blocks.where(F.col("block_no") > 0).select(
                "block_no", F.lit(-1), blank_line
            )
        )
        .union(
            entries.where(F.col("k") > 1).select("block_no", "k", blank_line).distinct()
        )
    )
    lines = (
        entries.unionByName(layout_lines, allowMissingColumns=True)
        .orderBy(*_SORT_COLUMNS)
        .select("line")
    )
    return Folder(spark, output_path).publish("report", lines.write.text)


def _entries(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        F.explode(F.sequence(F.lit(0), F.col("frequent").cast("int"))).alias(
            "block_no"
        ),
        F.array_size("itemset").alias("k"),
        "itemset",
        format_itemset("itemset").alias("line"),
    )
