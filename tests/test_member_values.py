"""Test that only basket values needed by itemsets enter the containment join, using synthetic sales."""

import pytest
from pyspark.sql import functions as F

from basketloom.operators import containment
from basketloom.plans.skew import many_to_many
from basketloom.streaming.replay import order_by_time, replay
from basketloom.streaming.retail import WatchlistStream
from tests.brute_force import make_baskets, frame, collect_sorted_tuples

ITEMS = [str(number) for number in range(100, 160)]
PAIRS = [ITEMS[start : start + 2] for start in range(0, len(ITEMS), 2)]


@pytest.fixture
def carried(monkeypatch):
    """Record the number of values on the left side of each containment join."""
    value_counts = []

    def spy_join(left_df, *args):
        value_counts.append(left_df.agg(F.sum(F.array_size("_entries"))).first()[0])
        return many_to_many(left_df, *args)

    monkeypatch.setattr(containment, "many_to_many", spy_join)
    return value_counts


def test_join_input_is_not_quadratic_in_basket_size(spark, carried):
    itemsets_df = frame(spark, [(pair,) for pair in PAIRS], "itemset ARRAY<STRING>")
    rows = [("b", item, int(item)) for item in ITEMS]
    values_df = frame(spark, rows, "basket_key STRING, item STRING, price BIGINT")
    join = containment.ContainmentJoin.of(
        itemsets_df, make_baskets(spark, {"b": ITEMS})
    )
    expected = [(tuple(pair), int(item)) for pair in PAIRS for item in pair]
    assert (
        collect_sorted_tuples(join.member_values(values_df), "itemset", "price")
        == expected
    )
    assert len(ITEMS) <= sum(carried) <= 2 * len(ITEMS)


def test_watchlist_batch_joins_only_arrival_times_of_watched_items(
    spark, tmp_path, carried
):
    watchlist_df = frame(
        spark, enumerate(PAIRS), "watch_id BIGINT, product_ids ARRAY<STRING>"
    )
    schema = "transaction_dt STRING, customer_id STRING, product_id STRING, loaded_at TIMESTAMP_NTZ"
    transactions_df = frame(
        spark, [("1/2/2024", "7", item, int(item)) for item in ITEMS], schema
    )
    job = WatchlistStream(spark, str(tmp_path), watchlist_df, 1)
    replay(job, transactions_df, order_by_time("loaded_at"), 1)
    alerts = [
        (watch_id, support, alert_ts.microsecond)
        for watch_id, support, alert_ts in collect_sorted_tuples(job.result())
    ]
    assert alerts == [
        (watch_id, 1, int(pair[1])) for watch_id, pair in enumerate(PAIRS)
    ]
    assert len(ITEMS) <= sum(carried) <= 2 * len(ITEMS)
