"""Test that aggregations bound the number of groups per task, using synthetic transactions."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketloom.plans.skew import aggregate_in_parts
from basketloom.queries import loading
from basketloom.queries.estimates import approx_item_reach
from basketloom.sources.retail import TILL_COLUMNS
from tests.brute_force import make_arrow_table, frame, collect_sorted_tuples


def write_transactions(data_dir, product_ids):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in TILL_COLUMNS.items()
    )
    rows = [
        ("1/2/2024", "7", None, None, None, product_id, 1, 2, 3, 0)
        for product_id in product_ids
    ]
    table = make_arrow_table(rows, f"{schema}, loaded_at TIMESTAMP_NTZ")
    pq.write_table(table, data_dir / "retail_transactions.parquet")
    return str(data_dir)


def max_partition_row_count(df):
    return max(
        Counter(
            collect_sorted_tuples(df.select(F.spark_partition_id().alias("task")))
        ).values()
    )


def test_hot_and_null_keys_are_aggregated_once(spark, any_limits):
    keys = (
        [(None, "x")] * 40
        + [("x", None), (None, None)]
        + [(str(n % 9), "y") for n in range(20)]
    )
    df = frame(spark, keys, "a STRING, b STRING")
    group_counts = aggregate_in_parts(df, ["a", "b"], 5, F.count("*")).collect()
    assert len(group_counts) == len(set(keys))
    assert {(a, b): count for a, b, count in group_counts} == Counter(keys)
    assert (
        aggregate_in_parts(df.where("a = 'z'"), ["a"], 5, F.count("*")).collect() == []
    )


def test_item_reach_bounds_product_sketches_per_task(spark, tmp_path, tiny_limits):
    data_dir = write_transactions(tmp_path, map(str, range(200)))
    reach_df = approx_item_reach(spark, data_dir, standard_error=0.15)
    assert collect_sorted_tuples(reach_df) == sorted(
        (str(product_id), 1, 1, 1) for product_id in range(200)
    )
    assert max_partition_row_count(reach_df) <= 20


def test_load_audit_bounds_distinct_rows_per_task(
    spark, tmp_path, tiny_limits, monkeypatch
):
    max_partition_sizes = []

    def spy_aggregate_in_parts(*args):
        aggregated_df = aggregate_in_parts(*args)
        max_partition_sizes.append(max_partition_row_count(aggregated_df))
        return aggregated_df

    monkeypatch.setattr(loading, "aggregate_in_parts", spy_aggregate_in_parts)
    data_dir = write_transactions(tmp_path, [*map(str, range(300)), "5", *[None] * 100])
    audit_df = loading.retail_load_audit(spark, data_dir)
    assert collect_sorted_tuples(
        audit_df, "row_count", "unusable_rows", "repeated_rows"
    ) == [(401, 100, 100)]
    assert max(max_partition_sizes) <= 30
