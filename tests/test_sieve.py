"""Test that the Bloom filter has no false negatives, regardless of saturation."""

from basketloom.plans.sieve import split_by_bloom_filter
from tests.brute_force import frame, collect_sorted_tuples


def test_split_has_no_false_negatives_and_returns_each_row_once(spark, any_limits):
    rows = [(row_id, row_id % 100 or None) for row_id in range(300)]
    keys = [None, *range(1, 30)]
    keys_df = frame(spark, [(key,) for key in keys * 2], "key INT")
    splits = split_by_bloom_filter(
        frame(spark, rows, "number INT, key BIGINT"), keys_df, ["key"]
    )
    candidates, rejected = (collect_sorted_tuples(df, "number") for df in splits)
    assert sorted(candidates + rejected) == [(row_id,) for row_id, _ in rows]
    assert {(row_id,) for row_id, key in rows if key in keys} <= set(candidates)
    assert len(rejected) > 100
