"""Streaming job that compares each submitted file with the other files in its folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.text import term_counts
from basketloom.operators.corpus import Corpus
from basketloom.operators.cosine import pairwise_matches
from basketloom.plans.skew import count_keys
from basketloom.sources.batch_log import BatchLog
from basketloom.sources.submissions import (
    PYTHON_EXTENSION,
    SUBMISSION_SCHEMA,
    to_documents,
)
from basketloom.streaming.job import StreamJob


class SubmissionMatchStream(StreamJob):
    """Records each pair of similar files in a folder once, when the second file arrives.

    Pairs are scored independently, so recorded scores never need updating. Redelivered paths are
    ignored. Files are stored as term counts, indexed by folder, so a batch reads only the
    affected folders and never re-tokenizes earlier files.
    """

    input_schema = SUBMISSION_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: float,
        extension: str = PYTHON_EXTENSION,
    ) -> None:
        super().__init__(spark, path)
        self.threshold = threshold
        self.extension = extension
        self.files = BatchLog(
            spark,
            f"{path}/files",
            "doc STRING, folder STRING, text STRING, modified_at TIMESTAMP_NTZ",
            index="folder",
        )
        self.matches = BatchLog(
            spark,
            f"{path}/matches",
            "later_path STRING, earlier_path STRING, score DOUBLE",
        )

    def receive(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        distinct_files = (
            to_documents(batch_df, self.extension, "modified_at")
            .groupBy("doc", "folder")
            .agg(F.min(F.struct("modified_at", "text")).alias("first"))
            .select("doc", "folder", "first.*")
            .withColumn("text", _serialize_term_counts("text"))
        )
        return super().receive(distinct_files, batch_no)

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        history = self.files.near(batch_df, before=batch_no)
        existing_files = count_keys(batch_df, ["folder"]).attach(history, "left_semi")
        new_files = self.files.add(
            batch_df.join(existing_files, "doc", "left_anti"), batch_no
        )

        files = existing_files.unionByName(new_files).withColumn(
            "is_new", F.col("batch") == batch_no
        )
        corpus = Corpus.of(files, ["folder"]).counted_by(_parse_term_counts)
        file_a, file_b = (
            F.struct(
                F.col(f"modified_at_{side}").alias("at"),
                F.col(f"doc_{side}").alias("path"),
            )
            for side in "ab"
        )
        matches = pairwise_matches(corpus, self.threshold, only_with="is_new").select(
            F.greatest(file_a, file_b).getField("path").alias("later_path"),
            F.least(file_a, file_b).getField("path").alias("earlier_path"),
            "score",
        )
        self.matches.add(matches, batch_no)

    def result(self) -> DataFrame:
        """Return ``(later_path, earlier_path, score)`` for every match so far."""
        return self.matches.read().drop("batch")


def _serialize_term_counts(text_column: str) -> Column:
    """Serialize term counts as space-separated ``term:occurrences`` entries, preserving order."""
    counts = term_counts(text_column)
    entries = F.transform(
        counts, lambda entry: F.concat_ws(":", entry["term"], entry["occurrences"])
    )
    return F.array_join(entries, " ")


def _parse_term_counts(serialized: Column) -> Column:
    def parse_entry(entry: Column) -> Column:
        term, occurrences = (F.substring_index(entry, ":", index) for index in (1, -1))
        return F.struct(
            term.alias("term"), occurrences.cast("long").alias("occurrences")
        )

    return F.transform(F.array_remove(F.split(serialized, " "), ""), parse_entry)
