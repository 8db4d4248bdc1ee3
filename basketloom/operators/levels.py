"""Level-wise (Apriori) mining: generate size-k candidates from frequent itemsets of size k-1."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.sides import suffix_columns
from basketloom.operators.baskets import Baskets
from basketloom.operators.containment import count_partial_supports
from basketloom.operators.item_codes import ItemCodes
from basketloom.operators.lattice import smaller_sets
from basketloom.operators.pairs import count_encoded_pairs
from basketloom.plans.scratch import store
from basketloom.plans.skew import tiled_join
from basketloom.sources.folders import Folder


@dataclass(frozen=True)
class LevelCounter:
    """Counts itemset support level by level, reusing the same encoded baskets.

    All methods take and return itemsets as sorted ``codes`` arrays; ``self.codes`` maps between
    items and codes.
    """

    codes: ItemCodes
    baskets: Baskets
    min_support: int

    @classmethod
    def of(cls, baskets: Baskets, min_support: int) -> Self:
        """Build a counter by encoding and materializing the baskets' frequent items."""
        codes = ItemCodes.frequent(baskets, min_support)
        return cls(codes, codes.encode_baskets(baskets).transform(store), min_support)

    @staticmethod
    def write(baskets: Baskets, min_support: int, path: str) -> None:
        """Encode the baskets' frequent items and write them to Parquet for reuse by later runs."""
        codes = ItemCodes.frequent(baskets, min_support)
        short_df = codes.encode_arrays(baskets.short_items(), baskets.keys, "item")
        long_df = None if baskets.long is None else codes.encode_rows(baskets.long)
        for name, df in (
            ("codes", codes.counts.frame),
            ("short", short_df),
            ("long", long_df),
        ):
            if df is not None:
                df.write.parquet(f"{path}/{name}", compression="zstd")

    @classmethod
    def read(cls, folder: Folder, min_support: int) -> Self:
        """Load a counter from a folder created by ``write``."""
        codes_df, short_df, long_df = (
            folder.spark.read.parquet(subfolder.path) if subfolder.exists() else None
            for subfolder in map(folder.child, ("codes", "short", "long"))
        )
        return cls(ItemCodes.coded(codes_df), Baskets(short_df, long_df), min_support)

    def frequent_pairs(self) -> DataFrame:
        """Return frequent 2-itemsets, counting only pairs that co-occur in a basket."""
        pairs = count_encoded_pairs(self.baskets, self.min_support)
        return pairs.select(F.array("item_a", "item_b").alias("codes"), "support")

    def count_candidates(self, frequent_itemsets: DataFrame) -> DataFrame:
        """Generate the next level's candidates and count their support.

        The input must be materialized and contain itemsets of at least two items.
        """
        candidates = store(generate_pruned_candidates(frequent_itemsets))
        return (
            count_partial_supports(candidates, self.baskets, self.codes)
            .unionByName(candidates.withColumn("support", F.lit(0)))
            .groupBy("codes")
            .agg(F.sum("support").alias("support"))
        )


def generate_pruned_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Return the size-k candidates whose (k-1)-subsets all appear in the input ``codes``.

    Itemsets are self-joined on their prefix (all but the last item). Codes increase with item
    frequency, so a very frequent item is almost always last and does not skew the join key.
    The two joined itemsets are already known to be frequent, so only subsets that drop an item
    from the shared prefix are looked up.
    """
    parts = frequent_itemsets.select(
        F.slice("codes", 1, F.array_size("codes") - 1).alias("stem"),
        F.element_at("codes", -1).alias("last"),
    )
    candidates = _self_join_on_stem(parts).select(
        F.concat("stem", F.array("last_a", "last_b")).alias("codes")
    )
    frequent_subsets = frequent_itemsets.select(F.col("codes").alias("smaller_set"))
    num_lookups = F.greatest(F.array_size("codes") - 2, F.lit(1))
    subset_col = F.array_remove("codes", F.col("removed")).alias("smaller_set")
    candidate_subsets = candidates.withColumn(
        "removed", F.explode(F.slice("codes", 1, num_lookups))
    )
    # Sorting on array join keys is much faster with their hash as the leading key.
    candidate_subsets, frequent_subsets = (
        df.withColumn("_hash", F.xxhash64("smaller_set"))
        for df in (candidate_subsets.select("codes", subset_col), frequent_subsets)
    )
    return (
        candidate_subsets.join(frequent_subsets, ["_hash", "smaller_set"], "left_semi")
        .groupBy("codes")
        .count()
        .where(F.col("count") == num_lookups)
        .select("codes")
    )


def generate_unpruned_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Generate every union of two itemsets that differ in exactly one item.

    The input must be materialized and contain itemsets of at least two items.
    Returns ``itemset`` and ``frequent_subsets``, the number of input itemsets that it extends.
    """
    parts = smaller_sets(frequent_itemsets).select(
        F.col("smaller_set").alias("stem"), F.col("removed").alias("last")
    )
    # Each pair of a union's m frequent subsets produces it once, so solve count = m(m-1)/2 for m.
    num_subsets = F.round((1 + F.sqrt(1 + 8 * F.count("*"))) / 2).cast("int")
    return (
        _self_join_on_stem(parts)
        .groupBy(
            F.sort_array(F.concat("stem", F.array("last_a", "last_b"))).alias("itemset")
        )
        .agg(num_subsets.alias("frequent_subsets"))
    )


def _self_join_on_stem(parts: DataFrame) -> DataFrame:
    left, right = (suffix_columns(parts, suffix, ["stem"]) for suffix in "ab")
    return tiled_join(left, right, ["stem"], F.col("last_a") < F.col("last_b"))
