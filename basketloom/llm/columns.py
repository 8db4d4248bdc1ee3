"""Column expressions and filters shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arrays import let
from basketloom.plans.limits import broadcast_if_small
from basketloom.plans.scratch import store_with_count


def text_of(name: str = "text") -> Column:
    """Return the text column with invalid UTF-8 replaced and nulls coalesced to empty strings."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def row_key() -> Column:
    """Build a document key that handles null or duplicate IDs and sorts by ID with nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def filter_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join on distinct ``keys.row_key``.

    Keys are counted first so a small key set can be broadcast to avoid shuffling document text.
    """
    distinct_keys, key_count = store_with_count(keys.select("row_key").distinct())
    return documents.join(
        broadcast_if_small(distinct_keys, key_count),
        row_key() == distinct_keys["row_key"],
        how,
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers in O(n log n) by doubling."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.array_size(values))) - 1)
        return F.aggregate(levels, values, scan_step)

    return let(numbers, scan)
