"""Map-side Bloom filtering before a join with too many keys to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.plans.limits import BROADCAST_ROWS


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup_df`` and rows whose keys are definitely not.

    The lookup keys are broadcast as a Bloom filter of bounded size, so the false positive rate
    grows with the number of keys. Rows with equal keys stay together, and matching is null-safe.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    word_idx = F.pmod(F.shiftright(key_hash, 12), F.lit(BROADCAST_ROWS.of(df)))
    key_bits = _bitmask(key_hash).bitwiseOR(_bitmask(F.shiftright(key_hash, 6)))
    bloom_df = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(key_bits).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_df), word_idx == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(key_bits) == key_bits
    return joined_df.where(may_match).drop(*bloom_df.columns), joined_df.where(
        ~may_match
    ).drop(*bloom_df.columns)


def _bitmask(value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
