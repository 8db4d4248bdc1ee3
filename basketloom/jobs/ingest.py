"""CSV ingestion into typed tables, recording every input line exactly once."""

from collections.abc import Callable
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.plans.parallel import run_concurrently
from basketloom.plans.scratch import store
from basketloom.sources.lines import (
    HEADER,
    LINE_SCHEMA,
    OK,
    get_accepted_lines,
    read_lines,
    get_rejected_lines,
)
from basketloom.sources.retail import TILL_FIELDS, parse_till_lines
from basketloom.sources.reviews import REVIEW_FIELDS, parse_review_lines
from basketloom.sources.stored_tables import PartitionedTable

_LINE_KEY = ["file_name", "line_no"]


class CsvLoader:
    """Loads CSV lines into ``records``, ``quarantine`` and ``headers`` tables under one path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields_ddl: str,
        parse: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._parse = parse
        self.records, self.headers, self.quarantine = (
            PartitionedTable(spark, f"{path}/{name}", f"{schema}, line_digest BIGINT")
            for name, schema in (
                ("records", f"file_name STRING, line_no BIGINT, {fields_ddl}"),
                ("headers", LINE_SCHEMA),
                ("quarantine", f"{LINE_SCHEMA}, reason STRING"),
            )
        )

    @classmethod
    def for_reviews(cls, spark: SparkSession, path: str) -> Self:
        """A loader for unquoted ``user_id,business_id`` files."""
        return cls(spark, path, REVIEW_FIELDS, parse_review_lines)

    @classmethod
    def for_retail(cls, spark: SparkSession, path: str) -> Self:
        """Create a loader for quoted nine-column point-of-sale exports."""
        return cls(spark, path, TILL_FIELDS, parse_till_lines)

    def load_files(self, input_path: str) -> None:
        """Load all files at a path."""
        self.load_lines(read_lines(self._spark, input_path))

    def load_lines(self, lines: DataFrame) -> None:
        """Load complete files given as numbered lines, skipping lines that are already loaded.

        Loads are idempotent: an interrupted load can be retried, and a file that was appended to
        adds only its new lines. If a line differs from the one previously loaded with the same
        file name and line number, the entire load fails with ``ValueError``.
        """
        self._refuse_replaced_files(lines)
        self._distribute(lines, _append_new_rows)

    def load_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Load complete files that are known to be new, unless the batch is already committed."""
        self._distribute(lines, lambda table, rows: table.add(rows, batch_id))

    def ledger(self) -> DataFrame:
        """Return every loaded line with its ``outcome`` and, for records, the typed fields."""
        records = (
            self.records.read()
            .drop("line_digest", "batch")
            .withColumn("outcome", F.lit(OK))
        )
        rejected_df = self.quarantine.read().select(
            *_LINE_KEY, F.col("reason").alias("outcome")
        )
        headers = self.headers.read().select(*_LINE_KEY, F.lit(HEADER).alias("outcome"))
        data_cols = records.drop(*_LINE_KEY, "outcome").columns
        all_lines = records.unionByName(
            rejected_df.union(headers), allowMissingColumns=True
        )
        return all_lines.select(*_LINE_KEY, "outcome", *data_cols)

    def _refuse_replaced_files(self, lines: DataFrame) -> None:
        tables = self.records, self.quarantine, self.headers
        if not any(table.published() for table in tables):
            return
        digest_dfs = (
            table.read().select(*_LINE_KEY, "line_digest") for table in tables
        )
        existing_df = reduce(DataFrame.union, digest_dfs)
        file_names = store(lines.select("file_name").distinct())
        matched_df = lines.join(
            existing_df.join(file_names, "file_name", "left_semi"), _LINE_KEY
        )
        if mismatch := matched_df.where(
            F.col("line_digest") != F.xxhash64("line_text")
        ).first():
            raise ValueError(
                f"line {mismatch.line_no} of {mismatch.file_name} has changed since it was loaded; "
                "give the new file another name"
            )

    def _distribute(
        self, lines: DataFrame, write: Callable[[PartitionedTable, DataFrame], object]
    ) -> None:
        parsed_df = store(
            self._parse(lines).withColumn("line_digest", F.xxhash64("line_text"))
        )
        run_concurrently(
            self._spark,
            partial(write, self.records, get_accepted_lines(parsed_df)),
            partial(
                write, self.quarantine, get_rejected_lines(parsed_df, "line_digest")
            ),
            partial(write, self.headers, parsed_df.where(F.col("outcome") == HEADER)),
        )


def _append_new_rows(table: PartitionedTable, rows: DataFrame) -> None:
    if table.numbers():
        file_names = store(rows.select("file_name").distinct())
        rows = rows.join(
            table.read().join(file_names, "file_name", "left_semi"),
            _LINE_KEY,
            "left_anti",
        )
        if rows.isEmpty():
            return
    table.add(rows)
