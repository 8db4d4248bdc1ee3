"""Test that approximate queries match the exact results within their documented error bounds."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from basketloom.functions.ids import unit_hash
from basketloom.operators.baskets import Baskets
from basketloom.operators.mining import frequent_itemsets
from basketloom.operators.previews import estimate_itemsets
from basketloom.queries import (
    estimates,
    reviews,
    reviews_sql,
    similarity,
    similarity_sql,
)
from basketloom.queries.inputs_sql import TILL, item_pairs_cte, frequent_itemsets_ctes
from tests.brute_force import collect_as_dict, collect_sorted_tuples
from tests.comparing import run_sql


@pytest.fixture
def exact(data_dir):
    return lambda sql: [
        tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()
    ]


@pytest.fixture
def basket_count(exact):
    return exact(f"WITH {TILL} SELECT count(DISTINCT basket_key) FROM till")[0][0]


def assert_estimates_accurate(estimated, expected, threshold):
    clearly_frequent = [
        itemset for itemset, support in expected.items() if support >= 1.25 * threshold
    ]
    assert (
        sum(itemset in estimated for itemset in clearly_frequent)
        >= 0.98 * len(clearly_frequent)
        > 0
    )
    assert all(
        value >= threshold <= 2 * expected[itemset]
        for itemset, value in estimated.items()
    )
    within_tolerance = [
        abs(value / expected[itemset] - 1) <= 0.2
        for itemset, value in estimated.items()
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_sampled_itemsets(spark, data_dir, exact, basket_count):
    sql = f"WITH RECURSIVE {TILL}, {frequent_itemsets_ctes('baskets', 25)} SELECT itemset, support FROM frequent"
    estimated = collect_as_dict(
        estimates.sampled_itemsets(spark, data_dir), "itemset", "estimated_support"
    )
    assert_estimates_accurate(estimated, dict(exact(sql)), max(50, basket_count / 100))


def test_subsampled_estimates_are_accurate_and_deterministic(spark):
    basket_df = (
        spark.range(60_000)
        .select(
            F.col("id").alias("basket_key"),
            F.explode(F.lit([*range(1, 13)])).alias("item"),
        )
        .where(unit_hash("basket_key", "item") < 0.9 / F.sqrt("item"))
    )
    estimated = collect_as_dict(
        estimate_itemsets(basket_df, 1, Fraction(1, 20), seed=3)
    )
    expected = collect_as_dict(frequent_itemsets(Baskets.from_rows(basket_df), 1500))
    assert_estimates_accurate(estimated, expected, 3000)
    assert any(value != expected[itemset] for itemset, value in estimated.items())
    assert (
        collect_as_dict(
            estimate_itemsets(basket_df.repartition(3), 1, Fraction(1, 20), seed=3)
        )
        == estimated
    )


def test_heavy_pairs(spark, data_dir, exact, basket_count):
    sql = f"WITH {TILL}, {item_pairs_cte('baskets', 5)} SELECT item_a, item_b, support FROM pairs"
    expected = {(a, b): support / basket_count for a, b, support in exact(sql) if a < b}
    estimated = collect_as_dict(estimates.approx_heavy_pairs(spark, data_dir))
    assert (
        set()
        < {pair for pair, frequency in expected.items() if frequency >= 0.005}
        <= set(estimated)
    )
    assert all(expected[pair] >= 0.004 for pair in estimated)
    assert all(
        abs(count / basket_count - expected[pair]) <= 0.001
        for pair, count in estimated.items()
    )


def test_item_reach(spark, data_dir, exact):
    count_exprs = "count(*), count(DISTINCT basket_key), count(DISTINCT customer_id)"
    expected = sorted(
        exact(f"WITH {TILL} SELECT item, {count_exprs} FROM till GROUP BY item")
    )
    estimated = collect_sorted_tuples(estimates.approx_item_reach(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in expected]
    for column in (2, 3):
        errors = [
            (abs(a[column] - b[column]), b[column]) for a, b in zip(estimated, expected)
        ]
        assert all(error <= max(3, 0.2 * count) for error, count in errors)
        assert sum(
            error <= max(1, 0.05 * count) for error, count in errors
        ) >= 0.95 * len(errors)
        assert min(row[column] for row in estimated) >= 1


def test_support_quantiles(spark, data_dir, exact):
    values = {
        measure: [
            n
            for (n,) in exact(
                f"WITH {TILL} SELECT count(*) FROM baskets GROUP BY {key}"
            )
        ]
        for measure, key in (("basket_size", "basket_key"), ("item_support", "item"))
    }
    rows = collect_sorted_tuples(estimates.approx_support_quantiles(spark, data_dir))
    assert len(rows) == 12
    for measure, pct, count, estimate in rows:
        assert count == len(values[measure])
        assert estimate in values[measure]
        assert (
            sum(value < estimate for value in values[measure])
            <= (pct / 100 + 0.005) * count
        )
        assert (
            sum(value <= estimate for value in values[measure])
            >= (pct / 100 - 0.005) * count
        )


@pytest.mark.parametrize(
    ("query", "sql", "score"),
    [
        (reviews.approx_similar_users, reviews_sql.SIMILAR_USERS, 3),
        (similarity.approx_similar_files, similarity_sql.ARCHIVE_SIMILAR_FILES, 2),
    ],
    ids=["users", "files"],
)
def test_lsh_joins_have_high_recall_and_no_false_positives(
    spark, data_dir, exact, query, sql, score
):
    expected = {row[:2]: row[score] for row in exact(sql)}
    rows = collect_sorted_tuples(query(spark, data_dir))
    assert [row[score] for row in rows] == pytest.approx(
        [expected[row[:2]] for row in rows]
    )
    false_negatives = set(expected) - {row[:2] for row in rows}
    assert (
        len(expected) - len(rows)
        == len(false_negatives)
        <= math.ceil(len(expected) / 10)
    )
    assert all(expected[pair] < 0.999 for pair in false_negatives)
    assert collect_sorted_tuples(query(spark, data_dir)) == rows
