"""Test that task memory per tail item stays low for a hot root, using synthetic tails."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa

from basketloom.operators.tail_growth import grow_tails

ROWS, WIDTH, CHOICES = 250_000, 8, 25


def make_wide_root_tails():
    """Return one root's tail batches and expected pair supports.

    Each tail position draws from its own small, disjoint range of items.
    """
    items = np.random.default_rng(0).integers(CHOICES, size=(ROWS, WIDTH))
    items += 1 + CHOICES * np.arange(WIDTH)
    offsets = np.arange(0, items.size + 1, WIDTH, dtype=np.int32)
    table = pa.table(
        {
            "root": np.zeros(ROWS, np.int64),
            "min_support": np.full(ROWS, 1000),
            "tail": pa.ListArray.from_arrays(offsets, items.ravel()),
            "count": np.ones(ROWS, np.int64),
        }
    )
    pair_supports = {
        (0, item): count for item, count in zip(*np.unique(items, return_counts=True))
    }
    return table.to_batches(max_chunksize=10_000), pair_supports


def measure_bytes_per_cell(kernel):
    """Verify the mined pairs and return the kernel's peak bytes per tail item, excluding input."""
    batches, expected = make_wide_root_tails()
    tracemalloc.start()
    try:
        output_batches = list(kernel(batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert {
        tuple(row["codes"]): row["support"]
        for batch in output_batches
        for row in batch.to_pylist()
    } == expected
    return peak_bytes / (ROWS * WIDTH)


def test_memory_per_item_is_bounded_when_mining_all_itemsets_of_wide_root():
    assert measure_bytes_per_cell(partial(grow_tails, max_size=None)) < 45
