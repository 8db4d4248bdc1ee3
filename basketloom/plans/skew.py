"""Skew-resistant joins and aggregations for data with hot keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sides import suffix_columns
from basketloom.plans.limits import (
    BROADCAST_ROWS,
    KEY_ROWS,
    TILE_SIDE,
    fits_broadcast,
    task_count,
)
from basketloom.plans.scratch import store, store_with_count, store_with_metrics

# A hot key must hold more than 1 / _MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 100_000
_MATCHES_PER_TASK = 50_000_000
# Sorting and shuffling one row costs about as much as evaluating this many join matches.
_MATCHES_PER_ROW = 10
_SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class KeyCounts:
    """A materialized table with one row per key and that key's row count in ``column``."""

    frame: DataFrame
    keys: list[str]
    column: str
    key_count: int
    row_count: int
    largest: int
    measured: Mapping[str, Any]

    @classmethod
    def of(
        cls, counts_df: DataFrame, keys: Sequence[str], column: str, **metrics: Column
    ) -> Self:
        """Materialize pre-aggregated counts, computing ``metrics`` in the same pass."""
        stored_df, metric_values = store_with_metrics(
            counts_df,
            key_count=F.count("*"),
            row_count=F.sum(column),
            largest=F.max(column),
            **metrics,
        )
        totals = [
            metric_values.pop(name) or 0
            for name in ("key_count", "row_count", "largest")
        ]
        return cls(stored_df, list(keys), column, *totals, metric_values)

    def keyed_by(self, *keys: str) -> Self:
        """Return a copy keyed by other columns that also uniquely identify a row."""
        return replace(self, keys=list(keys))

    def renamed(self, **new_names: str) -> Self:
        """Return a copy with columns renamed, given as ``old="new"``."""
        return replace(
            self,
            frame=self.frame.withColumnsRenamed(new_names),
            keys=[new_names.get(key, key) for key in self.keys],
            column=new_names.get(self.column, self.column),
        )

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the per-key counts back onto the rows they were computed from."""
        return self.join(rows, self.frame, how)

    def attach_in_place(self, rows: DataFrame) -> DataFrame:
        """Like ``attach``, for materialized rows and fixed-width columns; shuffles only rare keys.

        Frequent keys are bounded in number, so they are broadcast.
        """
        broadcast_limit = BROADCAST_ROWS.of(rows)
        if self.key_count <= broadcast_limit:
            return rows.join(F.broadcast(self.frame), self.keys)
        frequent_keys_df = F.broadcast(
            self.frame.where(F.col(self.column) > self.row_count / broadcast_limit)
        )
        rare_rows_df = self.attach(rows.join(frequent_keys_df, self.keys, "left_anti"))
        return rows.join(frequent_keys_df, self.keys).unionByName(rare_rows_df)

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner- or left-join the counted rows to a lookup table with few rows per key.

        Unless ``lookup_df`` is small enough to broadcast, hot keys are salted, and only the
        lookup rows for those keys are replicated across the salt buckets.
        ``also_on`` lists additional join keys.
        """
        join_keys = [*self.keys, *also_on]
        rows_per_salt = max(
            KEY_ROWS.of(rows), math.ceil(self.row_count / _MAX_HOT_KEYS)
        )
        if self.largest <= rows_per_salt:
            return rows.join(lookup_df, join_keys, how)
        if fits_broadcast(lookup_df):
            return rows.join(F.broadcast(lookup_df), join_keys, how)

        count = F.col(self.column)
        hot_keys_df = self.frame.where(count > rows_per_salt).select(
            *self.keys, F.ceil(count / rows_per_salt).alias("_salts")
        )
        salted_df = rows.join(F.broadcast(hot_keys_df), self.keys, "left").select(
            *rows.columns, _deterministic_salt(rows, "_salts").alias("_salt")
        )
        replicated_df = lookup_df.join(
            F.broadcast(hot_keys_df), self.keys, "left"
        ).select(*lookup_df.columns, _explode_salts("_salts").alias("_salt"))
        return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def count_keys(rows: DataFrame, keys: Sequence[str], column: str = "rows") -> KeyCounts:
    """Compute and materialize the row count per key."""
    return KeyCounts.of(
        rows.groupBy(*keys).agg(F.count("*").alias(column)), keys, column
    )


def aggregate_in_parts(
    rows: DataFrame, keys: Sequence[str], groups_per_task: int, *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` over many or wide groups, bounding the groups per task.

    Map-side partial aggregation would keep a buffer for every key in an input partition, so it is
    used only for hot keys; all other rows are shuffled first. Hot keys are detected by sampling,
    which affects only the execution path, not the result.
    """
    hashed_df = rows.withColumn("_key", F.xxhash64(*keys))
    row_count, key_count = hashed_df.agg(
        F.count("*"), F.approx_count_distinct("_key")
    ).first()
    max_hot_keys = min(groups_per_task, _MAX_HOT_KEYS)
    hot_threshold = max(KEY_ROWS.of(rows), math.ceil(row_count / max_hot_keys))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    sample_counts_df = hashed_df.sample(fraction, seed=0).groupBy("_key").count()
    hot_keys_df, hot_key_count = store_with_count(
        sample_counts_df.where(F.col("count") > fraction * hot_threshold).select("_key")
    )

    non_hot_rows_df = (
        hashed_df.join(F.broadcast(hot_keys_df), "_key", "left_anti")
        if hot_key_count
        else hashed_df
    )
    num_partitions = task_count(rows, key_count, groups_per_task)
    aggregated_df = (
        non_hot_rows_df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    if not hot_key_count:
        return aggregated_df
    hot_rows_df = hashed_df.join(F.broadcast(hot_keys_df), "_key", "left_semi")
    return aggregated_df.union(hot_rows_df.groupBy(*keys).agg(*aggregates))


def count_pair_keys(pairs_df: DataFrame, key: str) -> KeyCounts:
    """Count each key's occurrences across the ``<key>_a`` and ``<key>_b`` columns."""
    return count_keys(
        pairs_df.select(F.explode(F.array(f"{key}_a", f"{key}_b")).alias(key)), [key]
    )


def join_pair_attributes(
    pairs_df: DataFrame, key_counts: KeyCounts, attributes_df: DataFrame
) -> DataFrame:
    """Join ``attributes_df`` to both sides of each pair, suffixing columns ``_a`` and ``_b``."""
    for side in ("a", "b"):
        side_counts = key_counts.renamed(
            **{key: f"{key}_{side}" for key in key_counts.keys}
        )
        pairs_df = side_counts.join(pairs_df, suffix_columns(attributes_df, side))
    return pairs_df


def many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_counts: KeyCounts | None = None,
) -> DataFrame:
    """Inner-join to a materialized ``right``: broadcast it if it fits, else use a tiled join."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    return tiled_join(left, right, keys, F.lit(True), left_counts)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    left_counts: KeyCounts | None = None,
) -> DataFrame:
    """Run a many-to-many equi-join, spreading skewed keys across tasks in bounded tiles.

    A skewed key's rows are split into blocks on both sides, and each pair of blocks is joined
    independently. The partition count scales with the number of matches, which adaptive query
    execution cannot see. The inputs must share no column names other than ``keys``. Both are
    scanned twice, but passing ``left_counts`` avoids the extra scan of ``left``.
    """
    keys = list(keys)
    block_size = TILE_SIDE.of(left)
    count_source_df, count_expr = (
        (left_counts.frame, left_counts.column) if left_counts else (left, "1")
    )
    key_sizes_df = (
        count_source_df.select(
            *keys, F.expr(count_expr).alias("_left"), F.lit(0).alias("_right")
        )
        .union(right.select(*keys, F.lit(0), F.lit(1)))
        .groupBy(*keys)
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    )
    row_count = F.col("_left") + F.col("_right")
    match_count = F.col("_left").cast("double") * F.col("_right")
    is_skewed = F.greatest(match_count, row_count) > block_size * block_size
    join_cost, has_skew = key_sizes_df.agg(
        F.sum(match_count + row_count * _MATCHES_PER_ROW), F.bool_or(is_skewed)
    ).first()

    if has_skew:
        tile_grid_df = store(
            key_sizes_df.where(is_skewed).select(
                *keys,
                F.ceil(F.col("_left") / block_size).alias("_rows"),
                F.ceil(F.col("_right") / block_size).alias("_columns"),
            )
        )
        left = left.join(tile_grid_df, keys, "left").select(
            *left.columns,
            _deterministic_salt(left, "_rows").alias("_row"),
            _explode_salts("_columns").alias("_column"),
        )
        right = right.join(tile_grid_df, keys, "left").select(
            *right.columns,
            _explode_salts("_rows").alias("_row"),
            _deterministic_salt(right, "_columns").alias("_column"),
        )
        keys += ["_row", "_column"]

    num_partitions = task_count(left, join_cost or 0, _MATCHES_PER_TASK)
    return (
        left.repartition(num_partitions, *keys)
        .join(right.repartition(num_partitions, *keys).hint("merge"), keys)
        .where(condition)
        .drop("_row", "_column")
    )


def _deterministic_salt(rows: DataFrame, salt_count_col: str) -> Column:
    """Hash each row's values to a salt, so a retried task assigns the same salt."""
    hashable_cols = (
        F.to_json(name) if "map<" in dtype else name for name, dtype in rows.dtypes
    )
    return F.when(
        F.col(salt_count_col) > 1,
        F.pmod(F.xxhash64(*hashable_cols), F.col(salt_count_col)),
    ).otherwise(0)


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.col(salt_count_col) - 1, F.lit(0)))
    )
