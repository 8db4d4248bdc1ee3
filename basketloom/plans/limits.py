"""Size thresholds for splitting work. They affect query plans, never results."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

_MAX_TASKS = 500_000


@dataclass(frozen=True)
class Limit:
    """A positive integer limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective value for the DataFrame's session."""
        value = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be at least 1, not {value}")
        return value


# Baskets well above this row count are never collected into a single array.
BASKET_ROWS = Limit("spark.basketloom.basketRows", 2048)
# Join keys with more rows than this are salted.
KEY_ROWS = Limit("spark.basketloom.keyRows", 100_000)
# Rows along one side of a tile in a many-to-many join.
TILE_SIDE = Limit("spark.basketloom.tileSide", 512)
# Basket items that one mining task holds in memory.
TASK_CELLS = Limit("spark.basketloom.taskCells", 4_000_000)
# Tables of fixed-width keys with a known row count above this are shuffled instead of broadcast.
BROADCAST_ROWS = Limit("spark.basketloom.broadcastRows", 500_000)


def task_count(df: DataFrame, total_work: float, work_per_task: int) -> int:
    """Return the task count (at least one per core) for a stage whose cost shuffle size misses."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, min(_MAX_TASKS, math.ceil(total_work / work_per_task)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within ``BROADCAST_ROWS``. Assumes fixed-width rows."""
    return df.hint("broadcast") if row_count <= BROADCAST_ROWS.of(df) else df
