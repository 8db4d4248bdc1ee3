"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

Materialized results survive executor loss, truncate lineage in loops, keep generated IDs stable,
and give the optimizer an accurate size for choosing a join strategy.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketloom.sources.folders import TemporaryFolder

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors.

    It is deleted when the application ends or the enclosing ``temporary_steps`` block exits.
    """
    return f"{_current_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in this block on exit, invalidating their DataFrames."""
    folder = TemporaryFolder(spark, _run_folder(spark), "steps")
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


def store(
    frame: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back, by default in its own session."""
    spark = spark or frame.sparkSession
    return _store_at(spark, scratch_path(spark), frame, compression)


def store_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate results it stored."""
    path = scratch_path(spark)
    with temporary_steps(spark):
        return _store_at(spark, path, build_fn())


def store_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return store(frame.observe(observation, *metric_cols)), observation.get


def store_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    stored_df, metrics = store_with_metrics(frame, rows=F.count("*"))
    return stored_df, metrics["rows"]


class IterationCheckpoint:
    """A checkpoint for loop state that keeps only the latest iteration on disk."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: TemporaryFolder | None = None

    def store(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint via ``store_with_metrics``, always including a ``rows`` count.

        Deletes the previous checkpoint, invalidating its DataFrame.
        """
        folder = TemporaryFolder(self._spark, _current_folder(self._spark), "pass")
        with _use_scratch_folder(folder):
            result = store_with_metrics(frame, rows=F.count("*"), **metrics)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result


@contextmanager
def _use_scratch_folder(folder: TemporaryFolder) -> Iterator[None]:
    token = _block_folder.set(folder.path)
    try:
        yield
    finally:
        _block_folder.reset(token)


def _current_folder(spark: SparkSession) -> str:
    return _block_folder.get() or _run_folder(spark)


def _store_at(
    spark: SparkSession, path: str, frame: DataFrame, compression: str | None = None
) -> DataFrame:
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def _run_folder(spark: SparkSession) -> str:
    with _run_folders_lock:
        root = _shared_root(spark)
        run_key = (spark.sparkContext.applicationId, root)
        if run_key not in _run_folders:
            folder = TemporaryFolder(spark, root, "basketloom")
            folder.remove_at_exit()
            _run_folders[run_key] = folder.path
        return _run_folders[run_key]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
