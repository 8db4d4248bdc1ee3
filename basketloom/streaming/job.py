"""Base class for streaming jobs with a checkpoint, state tables and idempotent batches.

Rows can arrive weeks late and must still be counted, so no watermark could ever evict state from
Spark's state store. Jobs keep their history in Parquet tables instead, where hot keys can be
split and old data uses no executor memory. Each batch reads the state from before that batch and
writes under its own batch number, so retrying it after a failure is idempotent.
"""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketloom.plans.scratch import store, temporary_steps


class StreamJob(ABC):
    """A streaming job that incrementally updates tables under ``path``."""

    input_schema: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def receive(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Materialize the batch in the job's own session so its source is read only once."""
        return store(batch_df, self.spark)

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply a received batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process one micro-batch. Safe to retry."""
        with temporary_steps(self.spark):
            self.update(self.receive(batch_df, batch_no), batch_no)

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume on a stream with ``input_schema``, using ``availableNow`` by default."""
        return (
            stream_df.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def drain(self, landing_path: str, **options: Any) -> None:
        """Process all unprocessed Parquet files under ``landing_path``, then stop."""
        reader = self.spark.readStream.schema(self.input_schema)
        stream_df = reader.options(recursiveFileLookup=True, **options).parquet(
            landing_path
        )
        self.start(stream_df).awaitTermination()
