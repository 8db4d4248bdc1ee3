"""Test the mining operators against brute force, with duplicates, hot items and large baskets."""

import hashlib
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from basketloom.operators.baskets import Baskets, more_items_than, more_rows_than
from basketloom.operators.closed_growth import grow_closed
from basketloom.operators.containment import ContainmentJoin
from basketloom.operators.levels import LevelCounter, generate_unpruned_candidates
from basketloom.operators.mining import closed_itemsets, frequent_itemsets
from basketloom.operators.pairs import (
    frequent_pairs,
    approx_frequent_pairs,
    join_pair_occurrences,
)
from basketloom.operators.previews import most_common_itemsets
from basketloom.operators.sequences import count_follow_up_purchases
from basketloom.operators.son import mine_local_candidates, verify_candidates
from basketloom.operators.tail_growth import grow_tails
from basketloom.operators.valuable_sets import mine_high_utility_itemsets
from basketloom.plans.scratch import store
from basketloom.queries.inputs import retail_baskets
from tests.brute_force import (
    make_baskets,
    make_basket_df,
    frame,
    collect_as_dict,
    generate_skewed_baskets,
    supports,
    collect_sorted_tuples,
)

BASKETS = generate_skewed_baskets(seed=1)
FREQUENT_ITEMSETS = supports(BASKETS.values(), 5)


def make_itemset_df(spark, itemsets):
    return frame(spark, itemsets.items(), "itemset ARRAY<STRING>, support BIGINT")


def make_tail_batches(baskets, min_support):
    tails = Counter(
        (root, *sorted(i for i in b if i > root)) for b in baskets for root in b
    )
    table = pa.table(
        {
            "root": [tail[0] for tail in tails],
            "min_support": [min_support] * len(tails),
            "tail": pa.array([tail[1:] for tail in tails], pa.list_(pa.int64())),
            "count": list(tails.values()),
        }
    )
    return table.to_batches(max_chunksize=4)


def largest_task_share(df):
    sizes = Counter(
        collect_sorted_tuples(df.select(F.spark_partition_id().alias("task")))
    )
    return max(sizes.values()) / sizes.total()


SMALL_BASKET_STRATEGIES = {
    "baskets": st.lists(
        st.sets(st.integers(0, 8), min_size=1), min_size=1, max_size=15
    ),
    "min_support": st.integers(1, 4),
    "wave_cells": st.integers(5, 500),
}


@settings(deadline=None, database=None)
@given(only_maximal=st.booleans(), **SMALL_BASKET_STRATEGIES)
def test_grow_closed_finds_closed_or_maximal_itemsets_per_root(
    baskets, min_support, wave_cells, only_maximal
):
    frequent = supports(baskets, min_support)
    subsumed = {
        subset
        for itemset, count in frequent.items()
        for subset in combinations(itemset, len(itemset) - 1)
        if subset[:1] == itemset[:1] and (only_maximal or frequent[subset] == count)
    }
    batches = grow_closed(
        make_tail_batches(baskets, min_support), only_maximal, wave_cells
    )
    actual = [
        (tuple(row["codes"]), row["support"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    expected = [(s, n) for s, n in frequent.items() if len(s) > 1 and s not in subsumed]
    assert sorted(actual) == sorted(expected)


@settings(deadline=None, database=None)
@given(**SMALL_BASKET_STRATEGIES)
def test_grow_tails_finds_all_frequent_itemsets(baskets, min_support, wave_cells):
    batches = make_tail_batches(baskets, min_support)
    actual = [
        row
        for batch in grow_tails(batches, None, wave_cells)
        for row in batch.to_pylist()
    ]
    expected = [
        pair for pair in supports(baskets, min_support).items() if len(pair[0]) > 1
    ]
    assert sorted((tuple(row["codes"]), row["support"]) for row in actual) == sorted(
        expected
    )


def test_size_filters_differ_on_duplicate_rows(spark, any_limits):
    df = make_basket_df(spark, {"repeats": "aaaaaaaab", "varied": "abc", "small": "ab"})
    by_items, by_rows = (
        Baskets.from_rows(df, f(2)) for f in (more_items_than, more_rows_than)
    )
    assert collect_sorted_tuples(by_items.items(), "basket_key", "item") == [
        ("varied", item) for item in "abc"
    ]
    assert collect_sorted_tuples(
        by_rows.sizes(), "basket_key", "item_count", "row_count"
    ) == [
        ("repeats", 2, 9),
        ("varied", 3, 3),
    ]


def test_frequent_itemsets(spark, any_limits):
    assert (
        collect_as_dict(frequent_itemsets(make_baskets(spark, BASKETS), 5))
        == FREQUENT_ITEMSETS
    )


@pytest.mark.parametrize("min_support", [1, 1000])
def test_extreme_support_thresholds(spark, min_support):
    mined_df = frequent_itemsets(make_baskets(spark, BASKETS), min_support)
    assert collect_as_dict(mined_df) == supports(BASKETS.values(), min_support)


def test_empty_input_returns_no_itemsets_and_zero_support_raises(spark):
    baskets = make_baskets(spark, {})
    assert frequent_itemsets(baskets, 1).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        frequent_itemsets(baskets, 0)


def test_grouped_mining_respects_per_group_support_and_max_size(spark, any_limits):
    groups = {4: generate_skewed_baskets(2), 7: generate_skewed_baskets(3)}
    df_a, df_b = (
        make_basket_df(spark, b).withColumn("needed", F.lit(n))
        for n, b in groups.items()
    )
    baskets = Baskets.from_rows(df_a.union(df_b))
    assert collect_as_dict(
        frequent_itemsets(baskets, F.col("needed"), ["needed"], max_size=3)
    ) == {
        (min_support, itemset): support
        for min_support, group in groups.items()
        for itemset, support in supports(group.values(), min_support).items()
        if len(itemset) <= 3
    }


@pytest.mark.parametrize("only_maximal", [False, True])
def test_closed_and_maximal_itemsets_match_brute_force(spark, any_limits, only_maximal):
    superset_supports = {
        s: [n for other, n in FREQUENT_ITEMSETS.items() if set(s) < set(other)]
        for s in FREQUENT_ITEMSETS
    }
    mined_df = closed_itemsets(
        make_baskets(spark, BASKETS), 5, only_maximal=only_maximal
    )
    assert collect_as_dict(mined_df) == {
        s: n
        for s, n in FREQUENT_ITEMSETS.items()
        if not (superset_supports[s] if only_maximal else n in superset_supports[s])
    }


@pytest.mark.parametrize(("count", "only_maximal"), [(4, False), (50, True)])
def test_forty_shared_items_yield_one_closed_itemset(spark, count, only_maximal):
    shared = [f"{i:02}" for i in range(40)]
    baskets = make_baskets(
        spark, {f"b{n}": [*shared, f"own {n}"] for n in range(count)}
    )
    assert collect_as_dict(
        closed_itemsets(baskets, count, only_maximal=only_maximal)
    ) == {(*shared,): count}


def test_high_utility_itemsets_with_negative_and_null_values(spark, any_limits):
    rng = random.Random(1)
    prices = [None, -60, 0, 5, 10, 40, 90]
    rows = [(key, item, rng.choice(prices)) for key in BASKETS for item in BASKETS[key]]
    bundles = {f"bundle{i}": "xy" for i in range(5)}
    rows += [(key, item, 45) for key in bundles for item in bundles[key]]
    baskets, expected = BASKETS | bundles, {}
    for itemset, support in supports(baskets.values(), 5).items():
        basket_keys = {
            key for key, items in baskets.items() if set(itemset) <= set(items)
        }
        utility = sum(
            price or 0
            for key, item, price in rows
            if key in basket_keys and item in itemset
        )
        if utility >= 450:
            expected[itemset, support] = utility
    assert (
        expected[("x", "y"), 5] == 450
        and max(len(itemset) for itemset, _ in expected) > 3
    )
    priced_df = frame(spark, rows, "basket_key STRING, item STRING, value INT")
    assert collect_as_dict(mine_high_utility_itemsets(priced_df, 450, 5)) == expected


def test_frequent_itemsets_match_fp_growth(spark, data_dir):
    baskets = retail_baskets(spark, data_dir, size_filter=20)
    model = FPGrowth(minSupport=39.5 / baskets.count()).fit(baskets.short)
    expected_df = model.freqItemsets.select(
        F.sort_array("items").alias("itemset"), "freq"
    )
    assert collect_as_dict(frequent_itemsets(baskets, 40)) == collect_as_dict(
        expected_df
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    # Enumerating the largest basket's five billion pairs would not finish.
    items_df = spark.range(100_000).select(F.col("id").alias("item"))
    pairs_df = items_df.select(F.floor(F.col("item") / 2).alias("basket_key"), "item")
    singletons_df = items_df.select(F.col("item") + 100_000, "item")
    df = pairs_df.union(singletons_df).union(items_df.select(F.lit(-1), "item"))
    mined_df = frequent_itemsets(Baskets.from_rows(df), 2)
    sizes_df = mined_df.groupBy(F.array_size("itemset").alias("k"), "support").count()
    assert collect_sorted_tuples(sizes_df) == [(1, 3, 100_000), (2, 2, 50_000)]


@pytest.mark.parametrize("min_support", [1, 4, 9])
def test_frequent_pairs_when_long_baskets_are_enumerated_or_probed(
    spark, tiny_limits, min_support
):
    counts = supports(BASKETS.values(), min_support)
    assert collect_sorted_tuples(
        frequent_pairs(make_baskets(spark, BASKETS), min_support)
    ) == sorted(
        (*pair, count, counts[pair[:1]], counts[pair[1:]])
        for pair, count in counts.items()
        if len(pair) == 2
    )


def test_approx_pairs_undercount_within_error_bound(spark, any_limits):
    baskets = generate_skewed_baskets(4, count=400)
    exact = {
        pair: n for pair, n in supports(baskets.values()).items() if len(pair) == 2
    }
    approx = collect_as_dict(
        approx_frequent_pairs(make_baskets(spark, baskets), 30, 16),
        "item_a",
        "item_b",
        "support",
    )
    assert {pair for pair, count in exact.items() if count >= 30} <= set(approx)
    assert all(
        max(14, exact[pair] - 16) <= count <= exact[pair]
        for pair, count in approx.items()
    )
    assert any(count < exact[pair] for pair, count in approx.items())


def test_approx_pairs_are_pruned_before_pair_shuffle(spark, capsys):
    approx_frequent_pairs(make_baskets(spark, BASKETS), 5, 4).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange hash" in line
    ]
    assert shuffles
    assert not any("item_b" in line and "shard" in line for line in shuffles)


def test_containment_join(spark, any_limits):
    all_items = sorted(set(BASKETS["everything"]))
    baskets = BASKETS | {
        f"without {item}": set(all_items) - {item} for item in all_items
    }
    itemsets = [
        ["bag"],
        ["100", "bag"],
        ["100", "bag"],
        ["a", "b", "é"],
        ["a", "unsold"],
        all_items,
    ]
    itemsets_df = frame(spark, enumerate(itemsets), "number INT, itemset ARRAY<STRING>")
    matches_df = ContainmentJoin.of(itemsets_df, make_baskets(spark, baskets)).matches()
    assert collect_sorted_tuples(matches_df, "number", "basket_key") == sorted(
        (index, key)
        for index, itemset in enumerate(itemsets)
        for key, items in baskets.items()
        if set(itemset) <= set(items)
    )


def test_containment_join_distributes_hot_item_across_tasks(spark, tiny_limits):
    other_items = [f"p{i}" for i in range(5)]
    baskets = {f"b{n}": other_items + ["root"] * (n < 30) for n in range(90)}
    itemsets = [
        (("root", *rest),)
        for size in range(6)
        for rest in combinations(other_items, size)
    ]
    itemsets_df = frame(spark, itemsets, "itemset ARRAY<STRING>")
    matches_df = ContainmentJoin.of(itemsets_df, make_baskets(spark, baskets)).matches()
    assert matches_df.count() == 30 * len(itemsets)
    assert largest_task_share(matches_df) < 0.4


def test_join_pair_occurrences_with_hot_items(spark, tiny_limits):
    pairs = list(combinations(["bag", "100", "97", "a", "b", "unsold"], 2))
    df = make_basket_df(spark, BASKETS).distinct()
    occurrences_df = join_pair_occurrences(
        frame(spark, pairs, "item_a STRING, item_b STRING"), df, "basket_key"
    )
    assert collect_sorted_tuples(
        occurrences_df, "item_a", "item_b", "basket_key"
    ) == sorted(
        (*pair, key)
        for pair in pairs
        for key, items in BASKETS.items()
        if set(pair) <= set(items)
    )


def test_member_values_returns_item_values_per_matching_basket(spark, any_limits):
    itemsets = [("bag",), ("100", "a", "bag")]
    itemsets_df = frame(
        spark, [(itemset,) for itemset in itemsets], "itemset ARRAY<STRING>"
    )
    values_df = make_basket_df(spark, BASKETS).groupBy("basket_key", "item").count()
    members_df = ContainmentJoin.of(
        itemsets_df, make_baskets(spark, BASKETS)
    ).member_values(values_df)
    assert collect_sorted_tuples(
        members_df, "itemset", "basket_key", "count"
    ) == sorted(
        (itemset, key, items.count(item))
        for itemset in itemsets
        for key, items in BASKETS.items()
        if set(itemset) <= set(items)
        for item in itemset
    )


@pytest.mark.parametrize(
    ("chunk_count", "even_split"), [(1, False), (3, False), (4, True)]
)
def test_son_candidates_include_all_frequent_itemsets(spark, chunk_count, even_split):
    chunks = {}
    for key, items in BASKETS.items():
        chunk_id = int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % chunk_count
        chunks.setdefault(chunk_id, []).append(items)
    expected = {}
    for chunk_id, chunk in chunks.items():
        share = (
            Fraction(1, chunk_count)
            if even_split
            else Fraction(len(chunk), len(BASKETS))
        )
        expected |= {(chunk_id, s): n for s, n in supports(chunk, 10 * share).items()}

    baskets = make_baskets(spark, BASKETS)
    candidates_df = store(mine_local_candidates(baskets, 10, [chunk_count], even_split))
    assert (
        collect_as_dict(candidates_df, "chunk_id", "itemset", "local_support")
        == expected
    )

    global_supports = supports(BASKETS.values())
    chunks_per_itemset = Counter(itemset for _, itemset in expected)
    assert set(supports(BASKETS.values(), 10)) <= set(chunks_per_itemset)
    assert collect_sorted_tuples(
        verify_candidates(candidates_df, baskets, 10)
    ) == sorted(
        (itemset, count, global_supports[itemset], global_supports[itemset] >= 10)
        for itemset, count in chunks_per_itemset.items()
    )


def test_candidates_are_pruned_and_counted_including_zero_support(spark, any_limits):
    baskets = BASKETS | {
        f"{pair}{n}": pair for pair in ("xy", "xz", "yz") for n in range(5)
    }
    all_supports = supports(baskets.values())
    frequent = supports(baskets.values(), 5)
    items = sorted({item for itemset in frequent for item in itemset})
    expected = {
        itemset: all_supports.get(itemset, 0)
        for size in range(3, 9)
        for itemset in combinations(items, size)
        if all(subset in frequent for subset in combinations(itemset, size - 1))
    }
    counter = LevelCounter.of(make_baskets(spark, baskets), 5)
    multi_item_df = make_itemset_df(spark, frequent).where(F.array_size("itemset") > 1)
    counts_df = counter.count_candidates(
        store(counter.codes.encode_itemsets(multi_item_df))
    )
    assert (
        collect_as_dict(counter.codes.decode_itemsets(counts_df), "itemset", "support")
        == expected
    )
    assert expected["x", "y", "z"] == 0


def test_unpruned_candidates_include_frequent_subset_counts(spark):
    frequent = dict.fromkeys(map(tuple, ["a", "ab", "ac", "bc", "cd", "abc"]), 1)
    assert collect_as_dict(
        generate_unpruned_candidates(make_itemset_df(spark, frequent))
    ) == {
        ("a", "b", "c"): 3,
        ("a", "c", "d"): 2,
        ("b", "c", "d"): 2,
    }


@pytest.mark.parametrize(
    ("baskets", "count"),
    [
        (BASKETS, 40),
        ({"only": "abc", "other": "z"}, 10),
        (
            {f"{item}{n}": item for item in "abcdef" for n in range(5)}
            | {"1": "xy", "2": "xyz"},
            2,
        ),
    ],
    ids=["ordinary", "too few sets", "popular items never meet"],
)
def test_most_common_itemsets(spark, baskets, count):
    ranked = sorted(
        (-support, len(itemset), ",".join(itemset), itemset)
        for itemset, support in supports(baskets.values()).items()
        if len(itemset) > 1
    )
    top_df = most_common_itemsets(make_baskets(spark, baskets), count)
    assert collect_sorted_tuples(top_df, "rank_no", "itemset", "support") == [
        (rank, row[3], -row[0]) for rank, row in enumerate(ranked[:count], 1)
    ]


def test_most_common_itemsets_scales_to_identical_large_baskets(spark):
    items = [f"{i:02}" for i in range(60)]
    top_df = most_common_itemsets(make_baskets(spark, {"a": items, "b": items}), 3)
    assert collect_sorted_tuples(top_df, "itemset") == [
        (("00", other),) for other in items[1:4]
    ]


def test_count_follow_up_purchases(spark, any_limits):
    rng = random.Random(5)
    days = [date(2024, 2, 20) + timedelta(offset) for offset in range(16)]
    customers = rng.choices(range(40), [12, 12, 12, 12] + [1] * 36, k=300)
    rows = [(c, rng.choice([None, *days]), rng.choice("aabcdefg")) for c in customers]
    follow_ups = {
        (customer, item, next_item)
        for customer, day, item in rows
        for other_customer, next_day, next_item in rows
        if customer == other_customer
        and item != next_item
        and day
        and next_day
        and 1 <= (next_day - day).days <= 3
    }
    counts = Counter((item, next_item) for _, item, next_item in follow_ups)
    purchases_df = frame(spark, rows, "customer INT, day DATE, item STRING")
    assert collect_as_dict(count_follow_up_purchases(purchases_df, 3, 5)) == {
        pair: count for pair, count in counts.items() if count >= 5
    }
