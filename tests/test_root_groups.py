"""Test that a mining task buffers only a few roots at a time, regardless of partition size."""

from functools import partial

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketloom.operators.closed_growth import grow_closed
from basketloom.operators.mining import run_mining_kernel
from basketloom.operators.tail_growth import CELLS_PER_BATCH, grow_tails, root_by_root
from tests.test_mining import SMALL_BASKET_STRATEGIES, make_tail_batches

KERNELS = [
    partial(grow_tails, max_size=None),
    partial(grow_closed, only_maximal=False),
    partial(grow_closed, only_maximal=True),
]


def test_kernel_input_has_complete_roots_and_bounded_size(spark):
    def measure_input(batches):
        table = pa.Table.from_batches(batches)
        cell_count = len(table["tail"].combine_chunks().flatten())
        yield pa.record_batch(
            {"roots": [len(table["root"].unique())], "cells": [cell_count]}
        )

    tails_df = spark.range(50_000, numPartitions=1).select(
        (F.col("id") % 100).alias("root"), F.array_repeat("id", 20).alias("tail")
    )
    calls = run_mining_kernel(
        tails_df, measure_input, "roots BIGINT, cells BIGINT"
    ).collect()
    assert sum(call.roots for call in calls) == 100
    assert sum(call.cells for call in calls) == 1_000_000
    assert max(call.cells for call in calls) <= CELLS_PER_BATCH + 10_000


@settings(deadline=None)
@given(kernel=st.sampled_from(KERNELS), **SMALL_BASKET_STRATEGIES)
def test_batching_by_root_matches_single_kernel_call(
    kernel, baskets, min_support, wave_cells
):
    def to_sorted_rows(batches):
        return sorted(
            (r["codes"], r["support"]) for batch in batches for r in batch.to_pylist()
        )

    tails = make_tail_batches(baskets, min_support)
    sorted_tails = (
        pa.Table.from_batches(tails).sort_by("root").to_batches(max_chunksize=4)
    )
    assert to_sorted_rows(
        root_by_root(sorted_tails, kernel, wave_cells // 5)
    ) == to_sorted_rows(kernel(tails))
