"""Baskets: sets of distinct items grouped by key."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.plans.limits import BASKET_ROWS
from basketloom.plans.parallel import run_concurrently
from basketloom.plans.scratch import store
from basketloom.plans.skew import KeyCounts

_SIZE_COLUMNS = ("item_count", "row_count")
# At this sample size, a basket twice the limit is misclassified as regular with probability < 1e-9.
_SAMPLED_ROWS_AT_LIMIT = 64


@dataclass(frozen=True)
class Baskets:
    """Baskets in the two representations used by the mining operators.

    ``short`` has one row per regular basket, with its ``items`` in an array of bounded length.
    ``long`` has one row per ``item`` of each oversized basket, so that no task has to hold the
    entire basket in memory; it is None if there are none. Both have the basket's key columns, its
    distinct ``item_count`` and its ``row_count`` including duplicates.
    """

    short: DataFrame
    long: DataFrame | None = None

    @classmethod
    def from_rows(
        cls, rows: DataFrame, condition: Column | None = None, numbered: bool = False
    ) -> Self:
        """Group rows into materialized baskets, keyed by the non-null columns other than ``item``.

        ``condition`` filters on a basket's key and size, e.g. ``more_items_than(20)``.
        Oversized baskets are detected by sampling, which only affects their representation.
        ``numbered`` replaces ``basket_key`` with a numeric surrogate key that is cheaper to shuffle.
        """
        keys = [name for name in rows.columns if name != "item"]
        condition = F.lit(True) if condition is None else condition

        def filter_and_store(baskets: DataFrame) -> DataFrame:
            filtered = baskets.where(condition)
            if not numbered:
                return store(filtered.drop("_number"))
            surrogate_key = F.when(F.col("basket_key").isNotNull(), F.col("_number"))
            return store(
                filtered.withColumn("basket_key", surrogate_key).drop("_number"),
                compression="zstd",
            )

        def aggregate_with_ids(regular: DataFrame) -> DataFrame:
            return _aggregate_item_arrays(regular, keys).withColumn(
                "_number", F.monotonically_increasing_id()
            )

        regular, oversized = split_oversized(rows, keys)
        if oversized is None:
            return cls(filter_and_store(aggregate_with_ids(regular)))
        return cls(
            *run_concurrently(
                rows.sparkSession,
                lambda: filter_and_store(aggregate_with_ids(regular)),
                lambda: filter_and_store(_aggregate_item_rows(oversized, keys)),
            )
        )

    @classmethod
    def over(cls, rows: DataFrame) -> Self:
        """Like ``from_rows``, but for materialized rows; regular baskets are grouped lazily."""
        keys = [name for name in rows.columns if name != "item"]
        regular, oversized = split_oversized(rows, keys)
        long = (
            None
            if oversized is None
            else store(_aggregate_item_rows(oversized, keys).drop("_number"))
        )
        return cls(_aggregate_item_arrays(regular, keys), long)

    @property
    def keys(self) -> list[str]:
        """The basket's key and attribute columns, excluding the size columns."""
        return [
            name for name in self.short.columns if name not in ("items", *_SIZE_COLUMNS)
        ]

    def short_items(self) -> DataFrame:
        """Return one row per item of each regular basket."""
        return self.short.withColumn("item", F.explode("items")).drop("items")

    def items(self) -> DataFrame:
        """Return one row per item of each basket."""
        rows = self.short_items()
        return rows if self.long is None else rows.unionByName(self.long)

    def sizes(self) -> DataFrame:
        """Return one row per basket, without its items."""
        rows = self.short.drop("items")
        return (
            rows
            if self.long is None
            else rows.unionByName(self.long.drop("item").distinct())
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self.sizes().count()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a function that filters, labels or replicates whole baskets by key and size."""
        return type(self)(
            func(self.short), None if self.long is None else func(self.long)
        )

    def where(self, condition: Column) -> Self:
        """Filter baskets by a condition on their key and size."""
        return self.transform(lambda df: df.where(condition))

    def with_column(self, name: str, value: Column) -> Self:
        """Add a column computed from each basket's key and size."""
        return self.transform(lambda df: df.withColumn(name, value))


def more_items_than(size: Column | int) -> Column:
    """Build a filter for baskets with more than ``size`` distinct items."""
    return F.col("item_count") > size


def more_rows_than(size: Column | int) -> Column:
    """Build a filter for baskets with more than ``size`` rows, including duplicates."""
    return F.col("row_count") > size


def basket_sizes(rows: DataFrame) -> DataFrame:
    """Compute ``item_count`` and ``row_count`` per ``basket_key`` without collecting items."""
    return _aggregate_sizes(rows.groupBy("basket_key", "item").count(), ["basket_key"])


def split_oversized(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and oversized baskets, using sizes estimated from a sample."""
    limit = BASKET_ROWS.of(rows)
    scale_factor = max(1, limit // _SAMPLED_ROWS_AT_LIMIT)
    sampled = rows.sample(1 / scale_factor, seed=0)
    estimated_sizes = sampled.groupBy(*keys).agg(
        (F.count("*") * scale_factor).alias("rows")
    )
    oversized = KeyCounts.of(estimated_sizes.where(F.col("rows") > limit), keys, "rows")
    if not oversized.key_count:
        return rows, None
    return oversized.attach(rows, "left_anti"), oversized.attach(rows, "left_semi")


def _aggregate_item_arrays(rows: DataFrame, keys: list[str]) -> DataFrame:
    # Repartition first: there are no hot keys, and partial aggregation would sort each row twice.
    # Keys often share a prefix, such as a date, so leading with their hash speeds up the sort.
    return (
        rows.repartition(*keys)
        .groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(F.collect_set("item").alias("items"), F.count("*").alias("row_count"))
        .drop("_hash")
        .withColumn("item_count", F.array_size("items").cast("bigint"))
    )


def _aggregate_item_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    item_counts = store(rows.groupBy(*keys, "item").count())
    sizes = _aggregate_sizes(item_counts, keys).withColumn(
        "_number", -1 - F.monotonically_increasing_id()
    )
    return KeyCounts.of(sizes, keys, "item_count").attach(item_counts.drop("count"))


def _aggregate_sizes(item_counts: DataFrame, keys: list[str]) -> DataFrame:
    return item_counts.groupBy(*keys).agg(
        F.count("*").alias("item_count"), F.sum("count").alias("row_count")
    )
