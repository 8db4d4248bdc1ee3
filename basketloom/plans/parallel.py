"""Parallelism helpers: repartition for expensive stages and run independent writes concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from basketloom.plans.limits import estimate_size_bytes, task_count

_ROWS_PER_SPLIT = 1_000_000
_BYTES_PER_SPLIT = 4 << 20


def repartition_by_row_count(
    df: DataFrame, row_count: int, rows_per_task: int, *keys: str
) -> DataFrame:
    """Hash-partition rows before a stage with high fan-out or a high per-row cost."""
    return df.repartition(task_count(df, row_count, rows_per_task), *keys)


def repartition_if_small(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition a scan only if it has too few rows for one input split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if row_count < num_cores * _ROWS_PER_SPLIT
        else df
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if its estimated size is too small for one split per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _BYTES_PER_SPLIT
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group, so cancelling the group cancels all of them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
