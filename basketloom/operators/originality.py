"""Measure how much of each document already appeared in another owner's earlier document.

Each passage is compared only with its earliest occurrence, so a passage shared by a million
documents produces a million rows rather than one row per document pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.arrays import let
from basketloom.functions.text import digest, split_raw_lines, trimmed
from basketloom.plans.scratch import store
from basketloom.plans.skew import KeyCounts


def count_borrowed_lines(documents: DataFrame, passage_lines: int) -> DataFrame:
    """Return ``(doc, line_count, borrowed_lines, sources, top_source)`` for each document.

    Input rows have a unique ``doc``, a ``text``, an ``owner`` and a ``written_at`` time. Lines are
    trimmed and empty lines are ignored. A passage is ``passage_lines`` consecutive lines, and its
    source is the first document containing it, ordered by time and then ``doc``. It counts as
    borrowed in any other document, unless that document has the same non-null owner.
    ``top_source`` is the source of the most borrowed lines; ties go to the lowest ``doc``.
    """

    def build_passages(lines: Column) -> Column:
        def hash_passage(_: Column, i: Column) -> Column:
            return digest(F.array_join(F.slice(lines, i + 1, passage_lines), "\n"))

        start_lines = F.slice(
            lines, 1, F.greatest(F.size(lines) - passage_lines + 1, F.lit(0))
        )
        passage_hashes = F.transform(start_lines, hash_passage)
        return F.struct(F.size(lines).alias("line_count"), passage_hashes.alias("all"))

    lines = F.array_remove(F.transform(split_raw_lines("text"), trimmed), "")
    doc_passages = store(
        documents.select(
            "doc", "owner", "written_at", let(lines, build_passages).alias("passages")
        )
    )
    occurrences = doc_passages.select(
        "*", F.posexplode("passages.all").alias("place", "passage")
    ).drop("passages")
    passage_stats = occurrences.groupBy("passage").agg(
        F.count("*").alias("holders"),
        F.min(F.struct("written_at", "doc", "owner")).alias("first"),
    )
    repeated_passages = KeyCounts.of(
        passage_stats.where(F.col("holders") > 1), ["passage"], "holders"
    )
    is_self_match = (F.col("first.doc") == F.col("doc")) | (
        F.col("first.owner") == F.col("owner")
    )
    borrowed = repeated_passages.attach(occurrences).where(
        ~is_self_match.eqNullSafe(True)
    )

    def count_new_lines(*partition_cols: str) -> Column:
        previous_position = F.lag("place").over(
            Window.partitionBy(*partition_cols).orderBy("place")
        )
        return F.least(F.col("place") - previous_position, F.lit(passage_lines))

    doc_stats = (
        borrowed.select("doc", "place", F.col("first.doc").alias("source"))
        .withColumn("first_lent", count_new_lines("doc"))
        .withColumn("lent", count_new_lines("doc", "source"))
        .groupBy("doc", "source")
        .agg(F.sum("first_lent").alias("first_lent"), F.sum("lent").alias("lent"))
        .groupBy("doc")
        .agg(
            F.sum("first_lent").cast("int").alias("borrowed_lines"),
            F.count("*").cast("int").alias("sources"),
            F.min_by("source", F.struct(-F.col("lent"), "source")).alias("top_source"),
        )
    )
    line_counts = doc_passages.select("doc", "passages.line_count")
    return line_counts.join(doc_stats, "doc", "left").fillna(
        0, ["borrowed_lines", "sources"]
    )
