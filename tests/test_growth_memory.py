"""Test that a mining task's peak memory stays bounded across a range of synthetic basket tails."""

import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from basketloom.operators.tail_growth import grow_tails
from tests.test_streamed_roots import brute_force_frequent_itemsets


def make_single_root_batches(items, floor, count=1):
    """Return each row of ``items`` as a tail of root 0, in Arrow batches of the size Spark sends."""
    offsets = np.arange(0, items.size + 1, items.shape[1], dtype=np.int32)
    table = pa.table(
        {
            "root": np.zeros(len(items), np.int64),
            "min_support": np.full(len(items), floor),
            "tail": pa.ListArray.from_arrays(offsets, items.ravel()),
            "count": np.full(len(items), count),
        }
    )
    return table.to_batches(max_chunksize=10_000)


@contextmanager
def holding_less_than(megabytes):
    tracemalloc.start()
    try:
        yield
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / 1e6 < megabytes


def mine_within_memory_limit(megabytes, batches):
    """Return mined itemsets (without the root) and supports, asserting the peak memory limit."""
    with holding_less_than(megabytes):
        result_batches = list(grow_tails(batches, None))
    return sorted(
        (r["codes"][1:], r["support"])
        for batch in result_batches
        for r in batch.to_pylist()
    )


def test_itemsets_of_large_repeated_basket_are_streamed():
    basket_size = 22
    batches = make_single_root_batches(
        np.arange(1, basket_size + 1)[None], floor=50, count=50
    )
    occurrences = np.zeros(2**basket_size, np.int8)
    with holding_less_than(megabytes=50):
        for batch in grow_tails(batches, None):
            itemsets = batch["codes"].flatten().to_numpy().reshape(len(batch), -1)
            np.add.at(occurrences, (1 << itemsets).sum(axis=1) >> 1, np.int8(1))
            assert batch["support"].unique().to_pylist() == [50]
    assert occurrences[0] == 0 and (occurrences[1:] == 1).all()


def test_baskets_differing_only_in_rare_item_are_deduplicated():
    bundles = np.tile(np.arange(1, 8), (300_000, 1))
    rare_items = 8 + np.arange(len(bundles)) % 100
    batches = make_single_root_batches(
        np.column_stack([bundles, rare_items]), floor=5000
    )
    assert mine_within_memory_limit(25, batches) == sorted(
        brute_force_frequent_itemsets(bundles, 5000)
    )


def test_batch_of_very_long_tails_is_read_in_slices():
    rare_items = (
        np.random.default_rng(0).integers(10, size=(10_000, 399))
        + 1
        + 10 * np.arange(399)
    )
    batches = make_single_root_batches(
        np.column_stack([rare_items, np.full(len(rare_items), 9999)]), floor=2000
    )
    assert mine_within_memory_limit(35, batches) == [([9999], 10_000)]


def test_rows_are_built_incrementally_when_all_tail_items_are_frequent():
    items = (
        np.random.default_rng(0).integers(20, size=(600_000, 6)) + 1 + 20 * np.arange(6)
    )
    expected = [
        ([item], count) for item, count in zip(*np.unique(items, return_counts=True))
    ]
    assert (
        mine_within_memory_limit(38, make_single_root_batches(items, floor=5000))
        == expected
    )


def test_high_cardinality_items_are_stored_once_at_low_min_support():
    rare_items = (
        np.random.default_rng(0).integers(3000, size=(200_000, 10))
        + 1
        + 3000 * np.arange(10)
    )
    expected = [
        ([item], n)
        for item, n in zip(*np.unique(rare_items, return_counts=True))
        if n >= 95
    ]
    assert (
        expected
        and mine_within_memory_limit(25, make_single_root_batches(rare_items, floor=95))
        == expected
    )
