"""Similarity jobs for submitted files: full folder comparisons and incrementally updated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.text import folder_of, term_counts
from basketloom.operators.corpus import Corpus
from basketloom.operators.cosine import similar_documents
from basketloom.operators.score_matrix import ScoreMatrix
from basketloom.plans.parallel import repartition_small_scan
from basketloom.plans.scratch import store, store_with_count
from basketloom.plans.skew import KeyCounts, count_keys
from basketloom.sources.directories import read_directory
from basketloom.sources.stored_tables import KeyedTable
from basketloom.sources.submissions import (
    PYTHON_EXTENSION,
    to_documents,
    change_sort_key,
    apply_file_changes,
    get_latest_changes,
)


def compare_directory(
    spark: SparkSession, directory: str, extension: str = PYTHON_EXTENSION
) -> DataFrame:
    """Score all pairs of files with the given extension within each folder under ``directory``."""
    return compare_files(read_directory(spark, directory, extension), extension)


def compare_files(files: DataFrame, extension: str = PYTHON_EXTENSION) -> DataFrame:
    """Compute ``(folder, path_a, path_b, score)`` from ``(file_path, file_text)`` rows."""
    corpus = Corpus.of(to_documents(files, extension), scope=["folder"])
    pairs = ScoreMatrix.of(corpus).all_pairs()
    return pairs.withColumnsRenamed({"doc_a": "path_a", "doc_b": "path_b"})


def find_folder_matches(documents: DataFrame, threshold: float) -> DataFrame:
    """Return the ``compare_files`` rows that meet the threshold, without scoring other pairs."""
    pairs = similar_documents(Corpus.of(documents, scope=["folder"]), threshold)
    return pairs.select("folder_a", "doc_a", "doc_b", "score").toDF(
        "folder", "path_a", "path_b", "score"
    )


class TermIndex:
    """Persistent index of term counts per file, where a change rewrites only that file's row.

    Each row records the last change applied, and deleted files leave a tombstone, so updates are
    idempotent and can arrive out of order.
    """

    _SCHEMA = (
        "file_path STRING, applied STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT>, "
        "counts ARRAY<STRUCT<term: STRING, occurrences: BIGINT>>"
    )

    def __init__(
        self, spark: SparkSession, path: str, extension: str = PYTHON_EXTENSION
    ) -> None:
        self.table = KeyedTable(spark, path, self._SCHEMA, ["file_path"])
        self._is_indexed = F.col("file_path").endswith(extension)

    def build(self, files: DataFrame) -> None:
        """Build the initial index from a snapshot of the files, unless it is already built."""
        snapshot_df = files.where(self._is_indexed).withColumn("applied", F.lit(None))
        self.table.merge(self._entries(snapshot_df), version=0)

    def apply(self, changes: DataFrame) -> None:
        """Upsert the latest change for each path if it is newer than the indexed version."""
        is_newer = F.col("applied").isNull() | (change_sort_key() > F.col("applied"))
        updates, update_count = store_with_count(
            get_latest_changes(changes.where(self._is_indexed))
            .join(self.table.read().select("file_path", "applied"), "file_path", "left")
            .where(is_newer)
            .select(
                "file_path",
                change_sort_key().alias("applied"),
                F.when(~F.col("deleted"), F.col("file_text")).alias("file_text"),
            )
        )
        if update_count:
            self.table.merge(self._entries(updates))

    def read(self) -> DataFrame:
        """Return the current ``(file_path, term, occurrences, df)`` postings."""
        postings = self.table.read().select("file_path", F.inline("counts"))
        return (
            count_keys(postings, ["term"], "df")
            .attach(postings)
            .select(*postings.columns, "df")
        )

    @staticmethod
    def _entries(files: DataFrame) -> DataFrame:
        return repartition_small_scan(files).withColumn(
            "counts", term_counts("file_text")
        )


class FolderMatchTable:
    """Table of similar file pairs per folder, recomputed only for folders whose files changed.

    Any change affects the term weights of its entire folder, so folders are refreshed as a whole.
    Alongside its matches, each folder has one row with a fingerprint of its source files.
    """

    _SCHEMA = (
        "folder STRING, path_a STRING, path_b STRING, score DOUBLE, fingerprint BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: float,
        extension: str = PYTHON_EXTENSION,
    ) -> None:
        self.table = KeyedTable(spark, path, self._SCHEMA, ["folder"])
        self._threshold = threshold
        self._extension = extension

    def read(self) -> DataFrame:
        """Return the current ``(folder, path_a, path_b, score)`` rows."""
        return (
            self.table.read().where(F.col("fingerprint").isNull()).drop("fingerprint")
        )

    def build(self, files: DataFrame) -> None:
        """Synchronize the table with a full snapshot of the files."""
        self._refresh(to_documents(files, self._extension), self.table.read())

    def apply(self, files: DataFrame, changes: DataFrame) -> None:
        """Refresh folders affected by ``changes``, the full log since the ``files`` snapshot."""
        changed_folders = store(
            changes.select(folder_of("file_path").alias("folder")).distinct()
        )
        documents = to_documents(apply_file_changes(files, changes), self._extension)
        self._refresh(
            store(documents.join(changed_folders, "folder", "left_semi")),
            self.table.read().join(changed_folders, "folder", "left_semi"),
        )

    def _refresh(self, documents: DataFrame, existing_df: DataFrame) -> None:
        new_fingerprints = documents.groupBy("folder").agg(
            F.bit_xor(F.xxhash64("doc", "text", F.lit(self._threshold))).alias(
                "fingerprint"
            ),
            F.count("*").alias("files"),
        )
        old_fingerprints = existing_df.select(
            "folder", F.col("fingerprint").alias("recorded")
        ).dropna()
        has_changed = ~F.col("fingerprint").eqNullSafe(F.col("recorded"))
        stale_folders = KeyCounts.of(
            new_fingerprints.join(old_fingerprints, "folder", "full").where(
                has_changed
            ),
            ["folder"],
            "files",
        )
        if not stale_folders.key_count:
            return
        is_empty = F.col("files").isNull()
        fingerprint_updates = stale_folders.frame.where(~is_empty).select(
            "folder", "fingerprint"
        )
        matches = find_folder_matches(
            stale_folders.attach(documents, "left_semi"), self._threshold
        )
        self.table.merge(
            matches.unionByName(fingerprint_updates, allowMissingColumns=True),
            deleted=stale_folders.frame.where(is_empty),
        )
