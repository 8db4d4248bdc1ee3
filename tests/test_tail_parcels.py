"""Test compact, lossless packing of valued tails for the shuffle, using synthetic sales."""

import random

import numpy as np
import pyarrow as pa

from basketloom.operators.tail_growth import grow_valued_tails
from basketloom.operators.tail_parcels import grow_parcels, pack_tails
from basketloom.operators.valuable_sets import mine_high_utility_itemsets
from tests.brute_force import frame, collect_as_dict, generate_skewed_baskets, supports


def test_packed_tails_are_compact_and_round_trip():
    rng = random.Random(5)
    tails = [
        {
            "root": rng.randrange(1000),
            "carried": rng.randrange(-20, 500),
            "tail": sorted(rng.sample(range(1000, 100_000), size)),
            "values": rng.choices(range(500), k=size),
        }
        for size in rng.choices(range(1, 30), k=5000)
    ]
    tails.append(
        {
            "root": 1 << 62,
            "carried": -(1 << 63),
            "tail": [(1 << 63) - 1],
            "values": [-1],
        }
    )
    batches = pa.Table.from_pylist(tails).to_batches(max_chunksize=700)
    packed_tails = pa.Table.from_batches(
        pack_tails(batches, parts=3, held_cells=30_000)
    )
    assert packed_tails.nbytes < 5 * sum(len(tail["tail"]) for tail in tails)

    for partition_id in range(3):
        partition_table = packed_tails.filter(
            packed_tails["part"].to_numpy() == partition_id
        ).drop_columns("part")
        actual = pa.Table.from_batches(
            grow_parcels(partition_table.to_batches(), kernel=iter)
        ).to_pylist()
        expected = [tail for tail in tails if tail["root"] % 3 == partition_id]
        assert sorted(actual, key=str) == sorted(expected, key=str)


def test_utility_bound_is_exact_for_root_spanning_many_batches():
    row_count = 200_000
    offsets = np.arange(0, 3 * row_count + 1, 3, dtype=np.int32)
    tail, values = (
        pa.ListArray.from_arrays(offsets, np.tile([1, 2, 3], row_count)) for _ in "ab"
    )
    zeros = np.zeros(row_count, np.int64)
    tails = pa.record_batch(
        {"root": zeros, "carried": zeros + 4, "tail": tail, "values": values}
    )
    actual = pa.Table.from_batches(
        grow_valued_tails([tails], 10 * row_count, 1)
    ).to_pylist()
    assert actual == [
        {"codes": [0, 1, 2, 3], "support": row_count, "value": 10 * row_count}
    ]


def test_itemsets_mined_from_packed_tails_match_brute_force(spark):
    rng = random.Random(6)
    baskets = generate_skewed_baskets(seed=6)
    prices = [None, -40, 5, 30, 1 << 40]
    rows = [(key, item, rng.choice(prices)) for key in baskets for item in baskets[key]]
    expected = {}
    for itemset, support in supports(baskets.values(), 4).items():
        supporting_baskets = {
            key for key, items in baskets.items() if set(itemset) <= set(items)
        }
        utility = sum(
            price or 0
            for key, item, price in rows
            if key in supporting_baskets and item in itemset
        )
        if utility >= 1 << 42:
            expected[itemset, support] = utility
    priced_items_df = frame(
        spark, [*rows, (None, "a", 9)], "basket_key STRING, item STRING, value BIGINT"
    )
    assert (
        expected
        and collect_as_dict(mine_high_utility_itemsets(priced_items_df, 1 << 42, 4))
        == expected
    )
