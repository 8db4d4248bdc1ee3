"""Ranking and row numbering without sorting an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.plans.scratch import store

# monotonically_increasing_id stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_k: int
) -> DataFrame:
    """Return the first ``top_k`` rows of each group, numbered from 1 in ``rank_no``.

    Spark pushes a constant limit of up to 1000 below the shuffle, so each task emits at most
    ``top_k`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= top_k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given sort order.

    The rows are range-partitioned and sorted in parallel. Only one count per partition is
    collected, to convert positions within a partition into global row numbers.
    """
    sorted_df = store(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _POSITION_BITS).cast("int")
    position = F.col("_slot").bitwiseAND((1 << _POSITION_BITS) - 1)

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offsets_col = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return sorted_df.withColumn(
        output_col, F.get(offsets_col, partition_id) + position
    ).drop("_slot")
