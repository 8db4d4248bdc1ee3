"""Line-level document comparison: find common passages and remove a group's boilerplate lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.sides import suffix_columns
from basketloom.functions.text import digest, split_raw_lines, trimmed
from basketloom.plans.parallel import repartition_by_row_count
from basketloom.plans.scratch import store
from basketloom.plans.skew import KeyCounts, count_keys, count_pair_keys

_DOCUMENTS_PER_TASK = 20_000


def find_common_passages(
    pairs: DataFrame, documents: DataFrame, min_lines: int
) -> DataFrame:
    """Find the maximal runs of matching non-empty lines in each ``(doc_a, doc_b)`` pair.

    ``pairs`` must be distinct and already materialized. Returns the pair, the run's starting
    ``line_a`` and ``line_b``, and its ``line_count``. Windows of ``min_lines`` lines are matched,
    but only those that start or end a run are exploded, so the cost for highly repetitive files
    is bounded by the output size.
    """
    doc_counts = count_pair_keys(pairs, "doc")
    lines = _numbered_lines(
        documents.join(doc_counts.frame, "doc", "left_semi"), doc_counts.key_count
    )
    windows = store(_line_windows(lines, min_lines))
    windows_a = doc_counts.renamed(doc="doc_a").join(
        pairs, suffix_columns(windows, "a", ["lines"])
    )
    run_boundaries = (
        doc_counts.renamed(doc="doc_b")
        .join(windows_a, suffix_columns(windows, "b", ["lines"]), also_on=["lines"])
        .withColumns(
            {
                "opens": _neighbour_differs("before"),
                "closes": _neighbour_differs("after"),
            }
        )
        .where(F.col("opens") | F.col("closes"))
        .withColumn("a", F.explode("places_a"))
        .withColumn("b", F.explode("places_b"))
    )
    offset_window = Window.partitionBy(
        "doc_a", "doc_b", F.col("a.place") - F.col("b.place")
    )
    next_position = F.lead("a.place").over(offset_window.orderBy("a.place"))
    last_window_start = F.when(F.col("closes"), F.col("a.place")).otherwise(
        next_position
    )
    return (
        run_boundaries.withColumn(
            "line_count", last_window_start - F.col("a.place") + min_lines
        )
        .where("opens")
        .select(
            "doc_a",
            "doc_b",
            F.col("a.line_no").alias("line_a"),
            F.col("b.line_no").alias("line_b"),
            "line_count",
        )
    )


def remove_common_lines(
    documents: DataFrame, scope: Sequence[str], min_holders: int
) -> DataFrame:
    """Remove ``text`` lines found in most of a scope's documents and at least ``min_holders``."""
    keys = [*scope, "line"]
    metadata_cols = documents.drop("text").columns
    scope_sizes = count_keys(documents, scope, "documents")
    lines = _numbered_lines(documents, scope_sizes.row_count)
    doc_frequencies = lines.select("doc", *keys).distinct().groupBy(*keys).count()
    is_common = (F.col("count") * 2 > F.col("documents")) & (
        F.col("count") >= min_holders
    )
    common_lines = scope_sizes.attach(doc_frequencies).where(is_common)

    remaining_lines = F.collect_list(
        F.when(F.col("count").isNull(), F.struct("line_no", "line"))
    )
    return (
        KeyCounts.of(common_lines, keys, "count")
        .attach(lines, "left")
        .groupBy(*metadata_cols)
        .agg(
            F.array_join(F.sort_array(remaining_lines).getField("line"), "\n").alias(
                "text"
            )
        )
    )


def _numbered_lines(documents: DataFrame, document_count: int) -> DataFrame:
    """Return trimmed lines, partitioned by document so that per-document steps avoid a shuffle."""
    metadata_cols = documents.drop("text").columns
    return (
        repartition_by_row_count(documents, document_count, _DOCUMENTS_PER_TASK, "doc")
        .select(
            *metadata_cols, F.posexplode(split_raw_lines("text")).alias("index", "line")
        )
        .select(
            *metadata_cols,
            (F.col("index") + 1).alias("line_no"),
            trimmed("line").alias("line"),
        )
    )


def _line_windows(lines: DataFrame, length: int) -> DataFrame:
    """Collect the positions of each run of ``length`` lines, grouped by previous and next line."""
    doc_window = Window.partitionBy("doc").orderBy("line_no")
    run_lines = F.array(
        *(F.lead("line", offset).over(doc_window) for offset in range(length))
    )
    return (
        lines.where(F.col("line") != "")
        .select(
            "doc",
            run_lines.alias("run"),
            F.lag("line").over(doc_window).alias("before"),
            F.lead("line", length).over(doc_window).alias("after"),
            F.struct(F.row_number().over(doc_window).alias("place"), "line_no").alias(
                "position"
            ),
        )
        .where(F.element_at("run", -1).isNotNull())
        .groupBy(
            "doc", digest(F.array_join("run", "\n")).alias("lines"), "before", "after"
        )
        .agg(F.collect_list("position").alias("places"))
    )


def _neighbour_differs(neighbour_col: str) -> Column:
    """Return true if the neighbouring lines differ or either document has no such line."""
    return F.coalesce(
        F.col(f"{neighbour_col}_a") != F.col(f"{neighbour_col}_b"), F.lit(True)
    )
