"""Pack many basket tails and their values into each compressed row to reduce shuffle size.

Codes and values are small integers. Grouping their bytes by significance lets the zero bytes
compress away, which halves the largest shuffle in high-utility mining.
"""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from basketloom.operators.block_cells import rebatch_by_cells
from basketloom.operators.tail_growth import root_by_root

PACKED_TAILS_SCHEMA = "part BIGINT, tails BIGINT, cells BIGINT, packed BINARY"
_TAILS_PER_BATCH = 4096

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_tails(
    batches: Iterable[pa.RecordBatch], parts: int, held_cells: int
) -> Iterator[pa.RecordBatch]:
    """Partition ``(root, carried, tail, values)`` rows by root and compress them.

    Buffers about ``held_cells`` items at a time and emits one row per non-empty partition.
    """
    for chunk in rebatch_by_cells(batches, "tail", held_cells):
        (tails,) = chunk.combine_chunks().to_batches()
        partition_ids = tails["root"].to_numpy() % parts
        sort_order = np.argsort(partition_ids, kind="stable")
        groups = np.split(
            sort_order, np.flatnonzero(np.diff(partition_ids[sort_order])) + 1
        )
        records = [
            {"part": partition_ids[rows[0]], **_pack_tails(tails.take(rows))}
            for rows in groups
        ]
        yield pa.RecordBatch.from_pylist(records)


def grow_parcels(
    batches: Iterable[pa.RecordBatch], kernel: Callable
) -> Iterator[pa.RecordBatch]:
    """Unpack all tails in a partition, sort them by root and apply the kernel."""
    unpacked = [
        _unpack_tails(**record) for batch in batches for record in batch.to_pylist()
    ]
    if not unpacked:
        return
    (tails,) = pa.Table.from_batches(unpacked).combine_chunks().to_batches()
    del unpacked
    sort_order = np.argsort(tails["root"].to_numpy())
    batch_indices = np.split(
        sort_order, range(_TAILS_PER_BATCH, len(sort_order), _TAILS_PER_BATCH)
    )
    yield from root_by_root(map(tails.take, batch_indices), kernel)


def _pack_tails(tails: pa.RecordBatch) -> dict:
    items = tails["tail"].flatten()
    values = tails["values"].flatten()
    columns = (
        tails["root"],
        tails["carried"],
        tails["tail"].value_lengths(),
        items,
        values,
    )
    integers = np.concatenate([column.to_numpy() for column in columns], dtype="<i8")
    byte_planes = integers.view(np.uint8).reshape(-1, 8).T.tobytes()
    packed = pa.compress(byte_planes, "zstd", asbytes=True)
    return {"tails": tails.num_rows, "cells": len(items), "packed": packed}


def _unpack_tails(tails: int, cells: int, packed: bytes) -> pa.RecordBatch:
    column_ends = np.cumsum([tails, tails, tails, cells, cells])
    byte_planes = np.frombuffer(
        pa.decompress(packed, 8 * column_ends[-1], "zstd"), np.uint8
    )
    integers = byte_planes.reshape(8, -1).T.ravel().view("<i8")
    roots, prefix_values, sizes, *flat_lists = np.split(integers, column_ends[:-1])
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    columns = [
        roots,
        prefix_values,
        *(pa.ListArray.from_arrays(offsets, flat) for flat in flat_lists),
    ]
    return pa.record_batch(columns, names=["root", "carried", "tail", "values"])
