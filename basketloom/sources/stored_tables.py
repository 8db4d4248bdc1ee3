"""Parquet tables with atomic partition writes, so an interrupted job can be rerun safely.

Each table supports a single writer.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.sources.folders import Folder

_CHANGES_PER_SNAPSHOT = 16


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


class PartitionedTable:
    """A table partitioned by one integer column, such as a batch number or an itemset size."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, column: str = "batch"
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.column = column
        self.schema = StructType.fromDDL(schema)

    def has(self, partition: int) -> bool:
        """Return whether the partition is complete, as indicated by its ``_SUCCESS`` marker."""
        return self.folder.child(f"{self.column}={partition}/_SUCCESS").exists()

    def published(self, before: int | None = None) -> list[int]:
        """Return the published partition values in ascending order, using one folder listing."""
        matches = (
            re.fullmatch(rf"{self.column}=(\d+)", name) for name in self.folder.names()
        )
        partitions = sorted(int(match[1]) for match in matches if match)
        return [
            partition
            for partition in partitions
            if before is None or partition < before
        ]

    def numbers(self) -> list[int]:
        """Return the values of the published partitions that have a ``_SUCCESS`` marker."""
        return list(filter(self.has, self.published()))

    def add(self, rows: DataFrame, partition: int | None = None) -> int:
        """Write the rows as one partition (default: the next), unless it is already complete."""
        if partition is None:
            partition = max(self.numbers(), default=-1) + 1
        if not self.has(partition):
            typed_rows = rows.select(
                *(F.col(field.name).cast(field.dataType) for field in self.schema)
            )
            writer = typed_rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            self.folder.publish(f"{self.column}={partition}", writer.parquet)
        return partition

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all complete ones) with the partition column."""
        schema = StructType(list(self.schema)).add(self.column, "long")
        selected_partitions = self.numbers() if partitions is None else partitions
        paths = [
            f"{self.folder.path}/{self.column}={partition}"
            for partition in selected_partitions
        ]
        if not paths:
            return create_empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class KeyedTable:
    """A versioned merge-on-read table that supports upserts and deletes by key.

    Each version stores only the changed keys. A full snapshot is periodically written instead
    to bound the number of versions a reader has to merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self._snapshots = PartitionedTable(
            spark, f"{path}/snapshots", schema, "version"
        )
        self._changes = PartitionedTable(
            spark, f"{path}/changes", f"{schema}, is_deletion BOOLEAN", "version"
        )

    def versions(self) -> list[int]:
        """Return all committed versions in ascending order."""
        return sorted(self._snapshots.published() + self._changes.published())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state just before the given version."""
        base_snapshot = self._snapshots.published(before)[-1:]
        rows = self._snapshots.read(base_snapshot)
        change_versions = self._changes_after(base_snapshot, before)
        if change_versions:
            changes = self._changes.read(change_versions)
            latest_versions = changes.groupBy(*self.keys).agg(
                F.max("version").alias("version")
            )
            latest_changes = changes.join(
                latest_versions, [*self.keys, "version"], "left_semi"
            )
            rows = rows.join(latest_versions, self.keys, "left_anti").unionByName(
                latest_changes.where(~F.col("is_deletion")).drop("is_deletion")
            )
        return rows.select(*self._snapshots.schema.names)

    def merge(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deleted`` as one atomic version.

        This is a no-op if the version already exists, which makes batch retries idempotent.
        """
        versions = self.versions()
        if version is None:
            version = max(versions, default=-1) + 1
        if version in versions:
            return

        changes = rows.withColumn("is_deletion", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self.keys, F.lit(True).alias("is_deletion"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)

        base_snapshot = self._snapshots.published()[-1:]
        if (
            base_snapshot
            and len(self._changes_after(base_snapshot)) < _CHANGES_PER_SNAPSHOT
        ):
            self._changes.add(changes, version)
        else:
            unchanged_rows = self.read().join(
                changes.select(*self.keys), self.keys, "left_anti"
            )
            self._snapshots.add(
                unchanged_rows.unionByName(rows.select(*unchanged_rows.columns)),
                version,
            )

    def _changes_after(
        self, base_snapshot: list[int], before: int | None = None
    ) -> list[int]:
        return [
            v
            for v in self._changes.published(before)
            if v > max(base_snapshot, default=-1)
        ]
