"""Dictionary encoding of items as integer codes, ordered by ascending frequency.

Codes reduce the row size of large shuffles. Their order also limits skew: an itemset is always
processed from its lowest code, so an item that occurs in most baskets is rarely a root. Items are
encoded separately in each scope (such as a chunk or an age group), so a single query plan can mine
all scopes independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.operators.baskets import Baskets
from basketloom.plans.limits import BASKET_ROWS
from basketloom.plans.parallel import repartition_by_row_count
from basketloom.plans.ranking import number_rows
from basketloom.plans.skew import KeyCounts

# A code has a frequency bucket in its high bits and a unique ID in its low bits, which
# gives an approximate ordering without a global sort.
_UNIQUE_BITS = 53
_BUCKETS_PER_DOUBLING = 16
_CELLS_PER_TASK = 40_000_000


@dataclass(frozen=True)
class ItemCodes:
    """A materialized lookup table of scope columns, ``item``, ``code``, ``support`` and ``reach``.

    ``support`` counts the baskets that contain the item. ``reach`` sums their sizes, with long
    baskets capped at the size limit, and is an upper bound on the item's pairs in short baskets.
    """

    counts: KeyCounts
    scope: list[str]

    @classmethod
    def frequent(
        cls, baskets: Baskets, min_support: Column | int, scope: Sequence[str] = ()
    ) -> Self:
        """Assign codes to items that meet ``min_support``, which may depend on scope columns."""
        if isinstance(min_support, int) and min_support < 1:
            raise ValueError(f"the least support must be at least 1, not {min_support}")
        return cls.of(
            _count_item_supports(baskets, scope).where(F.col("support") >= min_support),
            scope,
        )

    @classmethod
    def used_by(cls, baskets: Baskets, itemsets: DataFrame) -> Self:
        """Assign codes to items that occur in both a basket and an ``itemset``."""
        required_items = itemsets.select(F.explode("itemset").alias("item")).distinct()
        return cls.of(
            _count_item_supports(baskets, ()).join(required_items, "item", "left_semi")
        )

    @classmethod
    def of(cls, supports: DataFrame, scope: Sequence[str] = ()) -> Self:
        """Assign codes to items with precomputed ``support`` and ``reach``."""
        frequency_bucket = F.floor(F.log2(F.col("reach") + 1) * _BUCKETS_PER_DOUBLING)
        code = (
            F.shiftleft(frequency_bucket, _UNIQUE_BITS)
            + F.monotonically_increasing_id()
        )
        return cls.coded(supports.withColumn("code", code), scope)

    @classmethod
    def ranked(cls, supports: DataFrame, scope: Sequence[str] = ()) -> Self:
        """Like ``of``, but assign consecutive codes starting at 1, which requires a sort."""
        return cls.coded(
            number_rows(supports, ["reach", *scope, "item"], "code"), scope
        )

    @classmethod
    def coded(cls, supports: DataFrame, scope: Sequence[str] = ()) -> Self:
        """Build the lookup table from items that already have a ``code``."""
        counts = KeyCounts.of(
            supports,
            [*scope, "item"],
            "support",
            total_reach=F.sum("reach"),
            widest_reach=F.max("reach"),
        )
        return cls(counts, list(scope))

    @property
    def total_reach(self) -> int:
        """An upper bound on the number of ordered item pairs in all short baskets."""
        return self.counts.measured["total_reach"] or 0

    @property
    def widest_reach(self) -> int:
        """The maximum ``reach`` of any item."""
        return self.counts.measured["widest_reach"] or 0

    @property
    def by_code(self) -> KeyCounts:
        """The lookup table keyed by code, for joins that are salted on high-frequency items."""
        return self.counts.keyed_by("code")

    def singles(self) -> DataFrame:
        """Return each encoded item as a singleton ``itemset``, with its scope and support."""
        return self.counts.frame.select(
            *self.scope, F.array("item").alias("itemset"), "support"
        )

    def encode_rows(self, rows: DataFrame) -> DataFrame:
        """Replace ``item`` with its code, dropping rows whose item has no code."""
        codes = self.counts.frame.select(*self.counts.keys, "code")
        return (
            self.counts.join(rows, codes).drop("item").withColumnRenamed("code", "item")
        )

    def spread_baskets(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition encoded rows by basket into partitions small enough for a task to expand."""
        return repartition_by_row_count(rows, self.total_reach, _CELLS_PER_TASK, *keys)

    def encode_baskets(self, baskets: Baskets) -> Baskets:
        """Encode baskets, dropping items that have no code and sorting each array ascending."""
        rows = self.encode_rows(baskets.short_items())
        short_baskets = (
            self.spread_baskets(rows, baskets.keys)
            .groupBy(*rows.drop("item").columns)
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
        )
        return Baskets(
            short_baskets,
            None if baskets.long is None else self.encode_rows(baskets.long),
        )

    def encode_arrays(
        self, rows: DataFrame, keys: Sequence[str], entry: Column | str
    ) -> DataFrame:
        """Encode the rows of short baskets and collect ``entry`` into a sorted ``items`` array."""
        partitioned = self.spread_baskets(self.encode_rows(rows), keys)
        return partitioned.groupBy(*keys).agg(
            F.sort_array(F.collect_list(entry)).alias("items")
        )

    def encode_itemsets(self, itemsets: DataFrame) -> DataFrame:
        """Add sorted ``codes`` to distinct ``itemset`` rows, dropping those with unknown items."""
        return (
            self.encode_rows(itemsets.withColumn("item", F.explode("itemset")))
            .groupBy(*itemsets.columns)
            .agg(F.sort_array(F.collect_set("item")).alias("codes"))
            .where(F.array_size("codes") == F.array_size("itemset"))
        )

    def decode_itemsets(self, encoded_itemsets: DataFrame) -> DataFrame:
        """Replace ``codes`` with the scope columns and the ``itemset``, sorted by item value."""
        members = encoded_itemsets.withColumn("code", F.explode("codes"))
        return (
            self.by_code.join(
                members, self.counts.frame.select(*self.counts.keys, "code")
            )
            .groupBy(*self.scope, *encoded_itemsets.columns)
            .agg(F.sort_array(F.collect_list("item")).alias("itemset"))
            .drop("codes")
        )


def explode_tails(encoded_baskets: DataFrame) -> DataFrame:
    """Return one row per basket item, with the item as ``root`` and those after it as ``tail``."""
    tail = F.slice(
        "items", F.col("_place") + 2, F.array_size("items") - F.col("_place") - 1
    )
    return (
        encoded_baskets.select("*", F.posexplode("items").alias("_place", "root"))
        .withColumn("tail", tail)
        .drop("items", "_place")
    )


def _count_item_supports(baskets: Baskets, scope: Sequence[str]) -> DataFrame:
    if baskets.long is not None:
        size_capped_rows = baskets.long.withColumn(
            "item_count", F.lit(BASKET_ROWS.of(baskets.long))
        )
        baskets = Baskets(baskets.short, size_capped_rows)
    return (
        baskets.items()
        .groupBy(*scope, "item")
        .agg(F.count("*").alias("support"), F.sum("item_count").alias("reach"))
    )
