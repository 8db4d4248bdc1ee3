"""Helpers for submitted files and the file store's change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.text import folder_of

SUBMISSION_SCHEMA = (
    "file_path STRING, owner_id BIGINT, modified_at TIMESTAMP_NTZ, file_text STRING"
)
PYTHON_EXTENSION = ".py"
ANY_EXTENSION = ""


def to_documents(files: DataFrame, extension: str, *columns: Column | str) -> DataFrame:
    """Return ``(doc, folder, text)`` and the given columns for files matching ``extension``."""
    return files.where(F.col("file_path").endswith(extension)).select(
        F.col("file_path").alias("doc"),
        folder_of("file_path").alias("folder"),
        F.col("file_text").alias("text"),
        *columns,
    )


def change_sort_key() -> Column:
    """Return the key that orders changes by ``changed_at``, with ``change_id`` as tiebreaker."""
    return F.struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each file path."""
    change = F.struct("changed_at", "change_id", "deleted", "file_text")
    return (
        changes.groupBy("file_path")
        .agg(F.max_by(change, change_sort_key()).alias("change"))
        .select("file_path", "change.*")
    )


def apply_file_changes(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log's upserts and deletes, and return ``(file_path, file_text)``."""
    upserts = get_latest_changes(changes).where(~F.col("deleted"))
    unchanged_files = files.join(
        changes.select("file_path").distinct(), "file_path", "left_anti"
    )
    columns = ["file_path", "file_text"]
    return unchanged_files.select(*columns).union(upserts.select(*columns))
