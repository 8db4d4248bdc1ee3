"""Two-phase (SON) mining: generate candidates per chunk, then verify them against all baskets.

The local thresholds add up to the global one, so every frequent itemset is a candidate in at
least one chunk. A chunk is a column derived from the basket key, not a Spark partition: the
candidates don't depend on the cluster, and each chunk is itself mined by many tasks.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.exact import integer_divide, ceil_fraction_of
from basketloom.functions.ids import md5_bucket
from basketloom.operators.baskets import Baskets
from basketloom.operators.containment import count_supports
from basketloom.operators.mining import frequent_itemsets
from basketloom.plans.scratch import store_with_metrics
from basketloom.plans.skew import count_keys

# The minimum for two-phase mining. More chunks lower each local threshold and so generate more
# false positives; at a threshold of 1, every subset of every basket is a candidate.
DEFAULT_CHUNKS = 2

_CHUNK_COLUMNS = ["chunk_count", "chunk_id"]
# Any chunking is safe if the baskets have at most this many subsets in total.
_SUBSET_BUDGET = 1 << 20
# A basket with at most this many items has only slightly more subsets than items.
_SMALL_BASKET_SIZE = 3
_HASH_BUCKETS = 1024


def assign_chunks(
    baskets: Baskets, chunk_counts: Sequence[int], chunk_id: Column | None = None
) -> Baskets:
    """Replicate the baskets once per ``chunk_count`` and assign each copy a ``chunk_id``.

    The default ID is a hash of the basket key, which gives chunks of roughly equal size.
    """
    if min(chunk_counts, default=0) < 1 or len(set(chunk_counts)) < len(chunk_counts):
        raise ValueError(
            f"chunk counts must be positive and differ, not {chunk_counts}"
        )
    replicated = baskets.with_column(
        "chunk_count", F.explode(F.lit(list(chunk_counts)))
    )
    return replicated.with_column(
        "chunk_id", _hashed_chunk_id() if chunk_id is None else chunk_id
    )


def adaptive_chunk_id(baskets: Baskets, min_support: int) -> Column:
    """Build a ``chunk_id`` that yields few false positives per basket with proportional thresholds.

    Equal-sized chunks reduce a low support threshold to one or two baskets, and two baskets with
    n common items then generate 2**n candidates. To avoid this, the first chunk gets all large
    baskets, and enough small ones that its local threshold still rounds up to ``min_support``.
    The remaining small baskets are distributed over the other chunks.
    """
    basket_size = F.col("item_count")
    other_chunk_count = F.col("chunk_count") - 1
    bucket = F.when(
        basket_size <= _SMALL_BASKET_SIZE,
        md5_bucket("basket_key", F.lit(_HASH_BUCKETS)),
    ).otherwise(_HASH_BUCKETS)
    subset_count = F.sum(F.pow(F.lit(2), basket_size)).alias("subsets")
    bucket_stats = (
        baskets.sizes()
        .groupBy(bucket.alias("lot"))
        .agg(F.count("*").alias("baskets"), subset_count)
    )
    bucket_rows = sorted(bucket_stats.collect())
    if sum(row.subsets for row in bucket_rows) <= _SUBSET_BUDGET:
        return _hashed_chunk_id()
    running_totals = list(accumulate(row.baskets for row in bucket_rows))
    reserved_buckets = (
        row.lot
        for row, total in zip(bucket_rows, running_totals)
        if total * min_support >= running_totals[-1]
    )
    in_other_chunk = (bucket < next(reserved_buckets, _HASH_BUCKETS)) & (
        other_chunk_count > 0
    )
    return F.when(
        in_other_chunk, 1 + F.pmod(F.hash("basket_key"), other_chunk_count)
    ).otherwise(0)


def mine_local_candidates(
    baskets: Baskets,
    min_support: int,
    chunk_counts: Sequence[int],
    even_split: bool = False,
    chunk_id: Column | None = None,
) -> DataFrame:
    """Mine the itemsets that reach their chunk's local support threshold (SON phase one).

    The threshold is proportional to chunk size or, with ``even_split``, the same for all chunks.
    Several chunk counts can be evaluated in one run. Returns ``chunk_count``, ``chunk_id``,
    ``chunk_baskets``, ``itemset`` and ``local_support``.
    """
    if min_support < 1:
        raise ValueError(f"the least support must be at least 1, not {min_support}")
    chunked = assign_chunks(baskets, chunk_counts, chunk_id)
    chunk_sizes = count_keys(chunked.sizes(), _CHUNK_COLUMNS, "chunk_baskets")
    basket_count = max(1, chunk_sizes.row_count // len(chunk_counts))
    if even_split:
        threshold = integer_divide(
            F.col("chunk_count") + (min_support - 1), F.col("chunk_count")
        )
    else:
        threshold = ceil_fraction_of(
            F.col("chunk_baskets"), Fraction(min_support, basket_count)
        )

    # The chunk sizes are safe to broadcast: there is only one row per chunk.
    with_sizes = chunked.transform(
        lambda df: df.join(F.broadcast(chunk_sizes.frame), _CHUNK_COLUMNS)
    )
    local_candidates = frequent_itemsets(
        with_sizes, threshold, scope=[*_CHUNK_COLUMNS, "chunk_baskets"]
    )
    return local_candidates.withColumnRenamed("support", "local_support")


def verify_candidates(
    local_candidates: DataFrame, baskets: Baskets, min_support: int
) -> DataFrame:
    """Compute the global support of the candidates from a single chunking (SON phase two).

    Returns ``(itemset, nominations, support, frequent)``. An itemset that is a candidate in every
    chunk already has its full support, so only the others are recounted against the baskets.
    """
    is_counted = F.col("support").isNotNull()
    candidates, metrics = store_with_metrics(
        local_candidates.groupBy("itemset").agg(
            F.count("*").cast("int").alias("nominations"),
            F.when(F.count("*") == F.max("chunk_count"), F.sum("local_support")).alias(
                "support"
            ),
        ),
        uncounted=F.count_if(~is_counted),
    )
    if metrics["uncounted"]:
        recounted = count_supports(
            candidates.where(~is_counted).drop("support"), baskets
        )
        candidates = candidates.where(is_counted).unionByName(recounted)
    return candidates.withColumn("frequent", F.col("support") >= min_support)


def run_son(
    baskets: Baskets,
    min_support: int,
    chunk_count: int = DEFAULT_CHUNKS,
    even_split: bool = False,
    chunk_id: Column | None = None,
) -> DataFrame:
    """Run both SON phases: mine local candidates, then verify their global support."""
    local_candidates = mine_local_candidates(
        baskets, min_support, [chunk_count], even_split, chunk_id
    )
    return verify_candidates(local_candidates, baskets, min_support)


def _hashed_chunk_id() -> Column:
    return md5_bucket("basket_key", F.col("chunk_count"))
