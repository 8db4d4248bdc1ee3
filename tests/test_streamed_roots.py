"""Test that mining task memory grows slowly with a hot root's tail count, using synthetic tails."""

import tracemalloc
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa

from basketloom.operators.tail_growth import grow_tails, root_by_root

CHOICES, BATCH_ROWS = (25,) * 5, 10_000
FEWER_ROWS, MORE_ROWS = 200_000, 500_000
ALL_ITEMSETS_KERNEL = partial(grow_tails, max_size=None)


def iter_tail_batches(items, min_support_by_root):
    """Lazily yield Arrow record batches containing the same tails for each root."""
    offsets = np.arange(BATCH_ROWS + 1, dtype=np.int32) * items.shape[1]
    for root, min_support in min_support_by_root.items():
        for rows in np.split(items, len(items) // BATCH_ROWS):
            yield pa.record_batch(
                {
                    "root": np.full(BATCH_ROWS, root),
                    "min_support": np.full(BATCH_ROWS, min_support),
                    "tail": pa.ListArray.from_arrays(offsets, rows.flatten()),
                    "count": np.ones(BATCH_ROWS, np.int64),
                }
            )


def brute_force_frequent_itemsets(items, min_support):
    """Return frequent itemsets and supports, assuming columns use small, disjoint item ranges."""
    column_mins = items.min(axis=0)
    frequent_itemsets = []
    item_indices = (items - column_mins).T
    for size in range(1, len(item_indices) + 1):
        for columns in map(list, combinations(range(len(item_indices)), size)):
            shape = item_indices[columns].max(axis=1) + 1
            counts = np.bincount(np.ravel_multi_index(item_indices[columns], shape))
            keys = np.flatnonzero(counts >= min_support)
            itemsets = (
                np.column_stack(np.unravel_index(keys, shape)) + column_mins[columns]
            )
            frequent_itemsets += zip(itemsets.tolist(), counts[keys].tolist())
    return frequent_itemsets


def measure_peak_bytes(kernel, row_count, choices, shares):
    """Verify the mined itemsets and return peak task memory in bytes, including input batches.

    Each entry in ``shares`` defines one root's minimum support as a fraction of its tails.
    """
    items = np.random.default_rng(0).integers(choices, size=(row_count, len(choices)))
    items += np.cumsum(choices) - choices
    min_support_by_root = {
        -root: int(row_count * fraction) for root, fraction in enumerate(shares, 1)
    }
    tracemalloc.start()
    try:
        output_batches = list(
            root_by_root(iter_tail_batches(items, min_support_by_root), kernel)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    actual = [
        (row["codes"], row["support"])
        for batch in output_batches
        for row in batch.to_pylist()
    ]
    itemsets = brute_force_frequent_itemsets(items, min(min_support_by_root.values()))
    expected = [
        ([root, *itemset], support)
        for root, min_support in min_support_by_root.items()
        for itemset, support in itemsets
        if support >= min_support
    ]
    assert sorted(actual) == sorted(expected)
    return peak_bytes


def measure_bytes_per_added_cell(
    kernel=ALL_ITEMSETS_KERNEL, choices=CHOICES, shares=(0.01,)
):
    """Return the increase in peak memory, in bytes, per additional item in a root's tails."""
    small_input_peak, large_input_peak = (
        measure_peak_bytes(kernel, row_count, choices, shares)
        for row_count in (FEWER_ROWS, MORE_ROWS)
    )
    return (large_input_peak - small_input_peak) / (
        (MORE_ROWS - FEWER_ROWS) * len(choices)
    )


def test_memory_growth_is_bounded_for_wide_root():
    assert measure_bytes_per_added_cell() < 16


def test_memory_growth_is_bounded_when_all_tails_share_items():
    assert measure_bytes_per_added_cell(choices=(1, 1, 25, 25, 25)) < 32


def test_task_reads_batches_lazily():
    batches = list(iter_tail_batches(np.ones((5 * BATCH_ROWS, 1), np.int64), {0: 1}))
    batch_iter = (batches.pop() for _ in range(len(batches)))

    def count_remaining_batches(input_batches):
        return [len(batches) for _ in input_batches]

    assert list(root_by_root(batch_iter, count_remaining_batches)) == [4, 3, 2, 1, 0]


def test_memory_does_not_accumulate_across_wide_roots_of_multiple_scopes():
    assert measure_bytes_per_added_cell(shares=(0.01, 0.01, 0.01)) < 16


def test_wide_roots_use_per_chunk_min_support_with_bounded_memory_growth():
    assert measure_bytes_per_added_cell(shares=(0.04, 0.01, 0.5)) < 16


def test_memory_growth_is_bounded_at_low_min_support():
    assert measure_bytes_per_added_cell(shares=(0.001,)) < 16
