"""Jaccard similarity joins on baskets, either exact or approximated with MinHash LSH.

Both joins take ``(basket_key, item)`` rows and return ``basket_key_a < basket_key_b`` with the
exact number of ``shared`` items and their ``jaccard`` similarity. They differ only in how they
generate candidates. Neither collects a basket into a single row.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.exact import ceil_fraction_of
from basketloom.functions.sides import suffix_columns
from basketloom.plans.limits import BASKET_ROWS
from basketloom.plans.scratch import store
from basketloom.plans.skew import KeyCounts, count_keys, tiled_join

_PAIR_COLUMNS = ["basket_key_a", "basket_key_b", "size_a", "size_b"]


def find_similar_baskets(
    rows: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of baskets with at least ``min_size`` items that meet the threshold.

    Uses prefix filtering: with items sorted by ascending frequency, similar baskets must share an
    item in their prefixes. Only prefix items are join keys, so very common items are rarely joined.
    """
    items, sizes = _distinct_items(rows, threshold, min_size)
    with_counts = count_keys(items, ["item"], "popularity").attach(sizes.attach(items))
    size_limit = BASKET_ROWS.of(rows)
    ranked = _add_suffix_length(with_counts.where(F.col("size") <= size_limit))
    if sizes.largest > size_limit:
        ranked = ranked.unionByName(
            _add_suffix_length_bound(
                store(with_counts.where(F.col("size") > size_limit))
            )
        )

    prefixes = store(
        ranked.where(F.col("rest") >= ceil_fraction_of(F.col("size"), threshold))
    )
    positional_filter = F.least("rest_a", "rest_b") >= _min_overlap(threshold)
    return _verify_candidates(
        _generate_candidates(prefixes, "item", positional_filter),
        items,
        sizes,
        threshold,
    )


def find_similar_baskets_lsh(
    rows: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    num_bands: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return nearly all pairs that ``find_similar_baskets`` finds, including all exact duplicates.

    A band combines the minimum and maximum hash of a basket's items. These come from two different
    items, so no single common item can skew a bucket. Baskets of four or more items at similarity
    0.5 collide in a band with probability 0.2 or more, and in one of 20 bands in 99% of cases.
    """
    items, sizes = _distinct_items(rows, threshold, min_size)
    hashes = [F.xxhash64("item", F.lit(seed), F.lit(band)) for band in range(num_bands)]
    buckets = F.array(
        *(F.xxhash64(F.min(item_hash), F.max(item_hash)) for item_hash in hashes)
    )
    signatures = store(
        items.groupBy("basket_key")
        .agg(F.count("*").alias("size"), buckets.alias("buckets"))
        .where(F.col("size") >= min_size)
    )
    bucket_rows = signatures.select(
        "basket_key", "size", F.explode("buckets").alias("bucket")
    )
    size_filter = F.least("size_a", "size_b") >= _min_overlap(threshold)
    return _verify_candidates(
        _generate_candidates(bucket_rows, "bucket", size_filter),
        items,
        sizes,
        threshold,
    )


def _distinct_items(
    rows: DataFrame, threshold: Fraction, min_size: int
) -> tuple[DataFrame, KeyCounts]:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    items = store(rows.select("basket_key", "item").distinct())
    sizes = items.groupBy("basket_key").agg(F.count("*").alias("size"))
    return items, KeyCounts.of(
        sizes.where(F.col("size") >= min_size), ["basket_key"], "size"
    )


def _add_suffix_length(items: DataFrame) -> DataFrame:
    """Add ``rest``, the number of basket items from this one onward in ascending frequency."""
    frequency_window = Window.partitionBy("basket_key").orderBy(
        F.desc("popularity"), "item"
    )
    return items.withColumn("rest", F.row_number().over(frequency_window))


def _add_suffix_length_bound(items: DataFrame) -> DataFrame:
    """Add an upper bound on ``rest`` from a few frequency buckets, without sorting the basket."""
    keys = ["basket_key", "class"]
    bucketed = items.withColumn("class", F.floor(F.log2("popularity")))
    frequency_window = Window.partitionBy("basket_key").orderBy(F.desc("class"))
    bucket_counts = (
        bucketed.groupBy(*keys)
        .count()
        .withColumn("rest", F.sum("count").over(frequency_window))
    )
    return (
        KeyCounts.of(bucket_counts, keys, "count")
        .attach(bucketed)
        .select(*items.columns, "rest")
    )


def _min_overlap(threshold: Fraction) -> Column:
    return ceil_fraction_of(
        F.col("size_a") + F.col("size_b"), threshold / (1 + threshold)
    )


def _generate_candidates(
    entries: DataFrame, join_key: str, condition: Column
) -> DataFrame:
    left, right = (suffix_columns(entries, side, [join_key]) for side in "ab")
    is_ordered = F.col("basket_key_a") < F.col("basket_key_b")
    return (
        tiled_join(left, right, [join_key], is_ordered & condition)
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, sizes: KeyCounts, threshold: Fraction
) -> DataFrame:
    items_a, items_b = (suffix_columns(items, side, ["item"]) for side in "ab")
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        sizes.renamed(basket_key="basket_key_a")
        .join(items_a, candidates)
        .join(items_b, ["basket_key_b", "item"], "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= _min_overlap(threshold))
        .withColumn("jaccard", F.col("shared") / union_size)
        .drop("size_a", "size_b")
    )
