"""A Parquet log of micro-batches, where batch cost scales with the data touched, not the history.

Each batch is written as one run of files. Tiered compaction merges every four runs of a level into
one run of the next, so the run count and write amplification grow logarithmically with the number
of batches. A merged run is hash-partitioned on the index column, with more buckets for larger
runs. Superseded runs are kept under ``_superseded``. Each log supports a single writer.
"""

import re
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.plans.limits import KEY_ROWS
from basketloom.sources.folders import Folder
from basketloom.sources.stored_tables import create_empty_table

_RUNS_PER_MERGE = 4
_MAX_BUCKETS = 1 << 16
_RUN_NAME = "batches-{}-to-{}-level-{}-buckets-{}"


class _Run(NamedTuple):
    first: int
    last: int
    level: int = 0
    buckets: int = 1

    @property
    def name(self) -> str:
        return _RUN_NAME.format(*self)

    def covers(self, other: "_Run") -> bool:
        return self.level > other.level and self.first <= other.first <= self.last


class BatchLog:
    """A log of rows appended in numbered batches, with the batch number in a ``batch`` column.

    ``index`` is the lookup column for ``near``. ``replace_by`` is an optional upsert key: each
    batch must have at most one row per key, and that row replaces any earlier one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        index: str | None = None,
        replace_by: Sequence[str] = (),
    ) -> None:
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(f"{schema}, batch BIGINT")
        self.index = index
        self.replace_by = list(replace_by)

    def add(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Append a batch and return its stored rows. Replaying the latest batch writes nothing."""
        run = _Run(batch_no, batch_no)
        live_runs = self._live_runs()
        if run not in live_runs[-1:]:
            if live_runs and live_runs[-1].last > batch_no:
                raise ValueError(
                    f"{self.folder.path} already has batches after {batch_no}"
                )
            self._compact(live_runs)
            typed_cols = (
                F.col(field.name).cast(field.dataType) for field in self.schema
            )
            typed_df = df.withColumn("batch", F.lit(batch_no)).select(*typed_cols)
            self.folder.publish(
                run.name, typed_df.write.option("compression", "zstd").parquet
            )
        return self._scan([run.name])

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._current(self._live_runs())

    def near(self, keys: DataFrame, before: int = sys.maxsize) -> DataFrame:
        """Return a superset of the rows with ``batch < before`` whose index value is in ``keys``.

        Partitions that cannot contain those values are pruned. At most 65,536 bucket IDs are
        collected to the driver.
        """
        runs = [run for run in self._live_runs() if run.first < before]
        max_buckets = max((run.buckets for run in runs), default=1)
        bucket_ids = (
            keys.select(self._bucket(max_buckets)).distinct().collect()
            if max_buckets > 1
            else []
        )
        names = [run.name for run in runs if run.buckets == 1]
        for run in (run for run in runs if run.buckets > 1):
            partitions = {
                f"{run.name}/bucket={bucket_id % run.buckets}"
                for (bucket_id,) in bucket_ids
            }
            names += [
                name for name in sorted(partitions) if self.folder.child(name).exists()
            ]
        return self._scan(names).where(F.col("batch") < before)

    def _listed_runs(self) -> list[_Run]:
        pattern = re.compile(_RUN_NAME.replace("{}", r"(\d+)"))
        matches = filter(None, map(pattern.fullmatch, self.folder.names()))
        return sorted(_Run(*map(int, match.groups())) for match in matches)

    def _live_runs(self) -> list[_Run]:
        all_runs = self._listed_runs()
        return [
            run for run in all_runs if not any(other.covers(run) for other in all_runs)
        ]

    def _compact(self, live_runs: list[_Run]) -> None:
        """Compact full levels. Superseded runs stay one more batch for in-flight readers."""
        for run in set(self._listed_runs()) - set(live_runs):
            self.folder.child(run.name).move_into(
                self.folder.child("_superseded"), run.name
            )
        while (
            len(live_runs) >= _RUNS_PER_MERGE
            and live_runs[-_RUNS_PER_MERGE].level == live_runs[-1].level
        ):
            live_runs = [
                *live_runs[:-_RUNS_PER_MERGE],
                self._merge(live_runs[-_RUNS_PER_MERGE:]),
            ]

    def _merge(self, runs: list[_Run]) -> _Run:
        df, num_buckets = self._current(runs), 1
        if self.index:
            num_buckets = min(
                _MAX_BUCKETS, 1 << (df.count() // KEY_ROWS.of(df)).bit_length()
            )
        merged_run = _Run(runs[0].first, runs[-1].last, runs[0].level + 1, num_buckets)
        if num_buckets == 1:
            writer = df.hint("rebalance").write
        else:
            bucketed_df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
                "rebalance", "bucket"
            )
            writer = bucketed_df.write.partitionBy("bucket")
        self.folder.publish(merged_run.name, writer.parquet)
        return merged_run

    def _current(self, runs: list[_Run]) -> DataFrame:
        df = self._scan([run.name for run in runs])
        if not self.replace_by or len(runs) < 2:
            return df
        latest = F.max_by(F.struct(*df.columns), "batch").alias("latest")
        return df.groupBy(*self.replace_by).agg(latest).select("latest.*")

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.index), F.lit(num_buckets))

    def _scan(self, names: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        if not names:
            return create_empty_table(spark, self.schema)
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.folder.path}/{name}" for name in names))
