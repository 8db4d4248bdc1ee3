"""Executor-side functions that pack encoded baskets into blocks and sum vectors per block."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

BLOCK_SCHEMA = "codes ARRAY<BIGINT>, sizes BINARY, places BINARY"

# Pickle these functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebatch_by_cells(
    batches: Iterable[pa.RecordBatch], column: str, target_cells: int
) -> Iterator[pa.Table]:
    """Rebatch consecutive rows into tables of about ``target_cells`` elements in ``column``."""
    buffer, cell_count = [], 0
    for batch in batches:
        while batch.num_rows:
            end_offsets = cell_count + np.cumsum(
                batch[column].value_lengths().to_numpy()
            )
            split_index = min(
                int(np.searchsorted(end_offsets, target_cells)) + 1, batch.num_rows
            )
            buffer.append(batch[:split_index])
            batch = batch[split_index:]
            cell_count = end_offsets[split_index - 1]
            if cell_count >= target_cells:
                yield pa.Table.from_batches(buffer)
                buffer, cell_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_baskets(
    batches: Iterable[pa.RecordBatch], block_cells: int
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive baskets into blocks of about ``block_cells`` items, one row per block."""
    for table in rebatch_by_cells(batches, "items", block_cells):
        items = table["items"].combine_chunks()
        indices, codes = pd.factorize(items.flatten().to_numpy(), sort=True)
        arrays = {"sizes": items.value_lengths().to_numpy(), "places": indices}
        packed = {
            name: [array.astype(np.int32).tobytes()] for name, array in arrays.items()
        }
        yield pa.record_batch({"codes": [codes], **packed})


def sum_mates(block: pa.Table, vectors: pa.Table) -> pa.Table:
    """For each ``code`` in a block, sum the vectors of the items it co-occurs with in that block.

    Each basket is weighted by ``1 / sqrt(size)`` and adds ``own_share`` of the item's own vector.
    """
    indices, sizes = (
        np.frombuffer(block[c][0].as_buffer(), np.int32) for c in ("places", "sizes")
    )
    indices = indices.astype(np.intp)
    starts = np.cumsum(sizes) - sizes
    weights = 1 / np.sqrt(sizes)
    vectors = vectors.sort_by("code")
    self_weight = np.bincount(indices) * vectors["own_share"].to_numpy()
    excess_weight = np.bincount(indices, np.repeat(weights, sizes)) - self_weight

    sums = {"code": vectors["code"]}
    for dim_col in vectors.drop_columns(["block", "code", "own_share"]).column_names:
        values = vectors[dim_col].to_numpy()
        basket_sums = np.add.reduceat(values[indices], starts) * weights
        sums[dim_col] = (
            np.bincount(indices, np.repeat(basket_sums, sizes)) - excess_weight * values
        )
    return pa.table(sums)
