"""Pattern-growth kernels that mine itemsets from the basket tails (suffixes) in one Spark task."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

ITEMSET_SCHEMA = "codes ARRAY<BIGINT>, support BIGINT"
ITEMSET_VALUE_SCHEMA = f"{ITEMSET_SCHEMA}, value BIGINT"
CELLS_PER_BATCH = 250_000
_NO_VALUES = np.empty(0, np.int64)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Cells(NamedTuple):
    """Parallel arrays with one entry per cell (an item occurrence in a tail).

    ``item`` follows ``prefix`` in ``row``. The cells of a row are contiguous.
    """

    prefix: np.ndarray
    row: np.ndarray
    item: np.ndarray


class _TailRows(NamedTuple):
    """Parallel arrays with one entry per tail.

    ``count`` baskets contain the prefix itemset ``owner`` and the ``size`` items at offset ``start``.
    """

    owner: np.ndarray
    start: np.ndarray
    size: np.ndarray
    count: np.ndarray


class Tails(NamedTuple):
    """Rows that index into a shared item array, so overlapping tails are stored only once."""

    rows: _TailRows
    items: np.ndarray


class PairCounts(NamedTuple):
    """Parallel arrays of (prefix ``owner``, ``item``) pair supports, plus each cell's pair ID."""

    owner: np.ndarray
    item: np.ndarray
    support: np.ndarray
    of_cell: np.ndarray


def root_by_root(
    batches: Iterable[pa.RecordBatch],
    kernel: Callable,
    wave_cells: int = CELLS_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Apply a kernel to rows sorted by ``root``, a few complete roots at a time.

    Each call receives about ``wave_cells`` tail items plus one root's rows, regardless of partition
    size. Batches are read lazily, so the kernel controls their in-memory representation.
    """
    for _, group in groupby(
        _split_at_root_boundaries(batches, wave_cells), key=itemgetter(0)
    ):
        yield from kernel(batch for _, batch in group)


def grow_tails(
    batches: Iterable[pa.RecordBatch],
    max_size: int | None,
    wave_cells: int = CELLS_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Yield all frequent itemsets that extend a root with items from its tails.

    Rows have ``root``, ``min_support``, ``tail`` and the ``count`` of baskets with that tail.
    All tails of a root must be in the same task. Prefixes are extended in batches, one item per
    step. Every cell in a batch can produce an itemset, so batches shrink as itemsets get longer.
    """
    loaded = read_tails(batches)
    if loaded is None:
        return
    roots, min_supports, tails, codes = loaded

    def extend_prefixes(prefixes: np.ndarray, min_supports: np.ndarray, tails: Tails):
        pairs = count_pairs(tails, len(codes))
        is_frequent = pairs.support >= min_supports[pairs.owner]
        if not is_frequent.any():
            return
        parent_ids = pairs.owner[is_frequent]
        itemsets = np.column_stack(
            [prefixes[parent_ids], codes[pairs.item[is_frequent]]]
        )
        yield _to_record_batch(itemsets, pairs.support[is_frequent])
        if itemsets.shape[1] == max_size:
            return

        max_itemsets = max(1, wave_cells // itemsets.shape[1])
        projections = project_tails(
            tails, pairs, is_frequent, is_frequent, max_itemsets
        )
        del pairs
        for span, projected in projections:
            yield from extend_prefixes(
                itemsets[span], min_supports[parent_ids[span]], projected
            )

    yield from extend_prefixes(roots[:, None], min_supports, tails)


def grow_valued_tails(
    batches: Iterable[pa.RecordBatch],
    min_value: int,
    min_support: int,
    wave_cells: int = CELLS_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Extend each root with its tail items and yield the itemsets that meet both thresholds.

    Each row is one basket: the ``root``, its accumulated value in ``carried``, a ``tail`` of items
    and their ``values``. All tails of a root must be in the same task.
    """
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    roots, _, cells, codes = flatten_tails(table)

    def extend_prefixes(
        prefixes: np.ndarray,
        cells: _Cells,
        values: np.ndarray,
        prefix_values: np.ndarray,
    ):
        child_ids, parent_ids, last_items = factorize_pairs(
            cells.prefix, cells.item, len(codes)
        )
        supports, (totals, upper_bounds) = np.bincount(child_ids), np.zeros(
            (2, len(parent_ids)), np.int64
        )
        cum_row_gains = np.cumsum(
            sum_by(cells.row, np.maximum(values, 0), len(prefix_values))
        )
        gain_offset = 0
        for chunk in _batch_slices(len(child_ids)):
            row_ids = cells.row[chunk]
            gains = np.maximum(values[chunk], 0)
            itemset_values = prefix_values[row_ids] + values[chunk]
            remaining_gains = cum_row_gains[row_ids] - gain_offset - np.cumsum(gains)
            np.add.at(totals, child_ids[chunk], itemset_values)
            np.add.at(
                upper_bounds,
                child_ids[chunk],
                np.maximum(itemset_values + remaining_gains, 0),
            )
            gain_offset += gains.sum()

        is_frequent = supports >= min_support
        itemsets = np.column_stack(
            [prefixes[parent_ids[is_frequent]], codes[last_items[is_frequent]]]
        )
        batch = _to_record_batch(itemsets, supports[is_frequent]).append_column(
            "value", totals[is_frequent]
        )
        yield batch.filter(totals[is_frequent] >= min_value)

        frequent_cells = _filter_frequent_cells(cells, child_ids, is_frequent)
        values = values[is_frequent[child_ids]]
        candidates = np.flatnonzero(
            (upper_bounds[is_frequent] >= min_value)[frequent_cells.prefix]
        )
        del child_ids, row_ids, gains, itemset_values, remaining_gains
        for suffixes, head_idx, source_idx in _expand_suffixes(
            frequent_cells, wave_cells, candidates
        ):
            yield from extend_prefixes(
                itemsets,
                suffixes,
                values[source_idx],
                prefix_values[frequent_cells.row[head_idx]] + values[head_idx],
            )

    values = pc.list_flatten(table["values"]).to_numpy()
    yield from filter(
        len, extend_prefixes(roots[:, None], cells, values, table["carried"].to_numpy())
    )


def count_in_tails(
    batches: Iterable[pa.RecordBatch], wave_cells: int = CELLS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Count the basket tails that contain each candidate itemset, omitting zero counts.

    Rows have a ``root`` and a non-empty ``tail``; ``is_set`` distinguishes candidates from baskets.
    The candidates form a prefix tree, and each basket traverses only the branches it contains.
    """
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    tails = table["tail"].combine_chunks()
    is_set = table["is_set"].to_numpy()
    items, codes = pd.factorize(tails.flatten().to_numpy())
    root_ids, roots = pd.factorize(table["root"].to_numpy())
    row_ids = tails.value_parent_indices().to_numpy()
    sizes = tails.value_lengths().to_numpy()

    starts = np.cumsum(sizes) - sizes
    node_ids = root_ids.copy()
    levels = []
    for depth in range(sizes[is_set].max(initial=0)):
        active = np.flatnonzero(is_set & (sizes > depth))
        node_ids[active], keys = pd.factorize(
            node_ids[active] * len(codes) + items[starts[active] + depth]
        )
        levels.append(pd.Index(keys))
    supports = [np.zeros(len(level), np.int64) for level in levels]

    pairs = pd.Index(root_ids[row_ids] * len(codes) + items)
    is_relevant = ~is_set[row_ids] & pairs.isin(pairs[is_set[row_ids]])
    stack = [
        iter(
            [
                (
                    _Cells(
                        root_ids[row_ids[is_relevant]],
                        row_ids[is_relevant],
                        items[is_relevant],
                    ),
                )
            ]
        )
    ]
    while stack and levels:
        expansion = next(stack[-1], None)
        if expansion is None:
            stack.pop()
            continue
        cells, depth = expansion[0], len(stack) - 1
        child_ids = levels[depth].get_indexer(cells.prefix * len(codes) + cells.item)
        matched = np.flatnonzero(child_ids >= 0)
        supports[depth] += np.bincount(child_ids[matched], minlength=len(levels[depth]))
        if depth + 1 < len(levels):
            stack.append(
                _expand_suffixes(cells._replace(prefix=child_ids), wave_cells, matched)
            )

    for size, counts in enumerate(supports, 1):
        set_rows = np.flatnonzero(is_set & (sizes == size))
        set_rows = set_rows[np.unique(node_ids[set_rows], return_index=True)[1]]
        set_rows = set_rows[counts[node_ids[set_rows]] > 0]
        if len(set_rows):
            tail_codes = codes[items[starts[set_rows, None] + np.arange(size)]]
            yield _to_record_batch(
                np.column_stack([roots[root_ids[set_rows]], tail_codes]),
                counts[node_ids[set_rows]],
            )


def read_tails(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, Tails, np.ndarray] | None:
    """Return ``(roots, min_supports, tails, codes)``, with tail items as indices into ``codes``.

    Each batch is dictionary-encoded and downcast in chunks before the next is read. Returns None
    if there are no rows.
    """
    roots = codes = _NO_VALUES
    root_ids = []
    items = []
    min_supports = []
    sizes = []
    counts = []
    for batch in filter(len, batches):
        num_known, flat_items = len(roots), batch["tail"].flatten().to_numpy()
        batch_root_ids, roots = _factorize_values([batch["root"].to_numpy()], roots)
        batch_items, codes = _factorize_values(
            (flat_items[chunk] for chunk in _batch_slices(len(flat_items))), codes
        )
        unique_root_ids, first_rows = np.unique(batch_root_ids, return_index=True)
        root_ids.append(batch_root_ids)
        items.append(batch_items)
        min_supports.append(
            batch["min_support"].to_numpy()[first_rows[unique_root_ids >= num_known]]
        )
        sizes.append(narrowed(batch["tail"].value_lengths().to_numpy()))
        counts.append(narrowed(batch["count"].to_numpy()))
    if not root_ids:
        return None
    root_ids, items, min_supports, sizes, counts = map(
        np.hstack, (root_ids, items, min_supports, sizes, counts)
    )
    return (
        roots,
        min_supports,
        Tails(_TailRows(root_ids, _offsets(sizes)[:-1], sizes, counts), items),
        codes,
    )


def count_pairs(tails: Tails, num_items: int) -> PairCounts:
    """Count the support of each (prefix, item) pair. Item IDs must be below ``num_items``."""

    def encode_pairs(chunk: _TailRows) -> np.ndarray:
        row_ids, source_idx = spans(chunk.start, chunk.size)
        return (chunk.owner.astype(np.int64) * num_items)[row_ids] + tails.items[
            source_idx
        ]

    chunks = _split_rows(tails.rows)
    pair_ids, pair_keys = _factorize_values(encode_pairs(chunk) for chunk, _ in chunks)
    supports = np.zeros(len(pair_keys), np.int64)
    for chunk, span in chunks:
        np.add.at(
            supports,
            pair_ids[span],
            np.repeat(chunk.count.astype(np.int64), chunk.size),
        )
    return PairCounts(
        *map(narrowed, np.divmod(pair_keys, max(num_items, 1))), supports, pair_ids
    )


def project_tails(
    tails: Tails,
    pairs: PairCounts,
    keep_mask: np.ndarray,
    extend_mask: np.ndarray,
    wave_cells: int,
    whole_rows: bool = False,
) -> Iterator[tuple[slice, Tails]]:
    """Build the projected database of each pair selected by ``extend_mask``.

    Each cell of such a pair becomes a row of the subsequent cells that pass ``keep_mask``. With
    ``whole_rows``, the new row has every passing cell of the source row, including the cell itself.
    Rows are yielded in batches, each with the slice of extended pairs it covers. A row is several
    times larger than its cell, so only about ``wave_cells`` rows are materialized at a time.
    """
    chunks = [
        _deduplicate_rows(rows, pairs.of_cell[span], keep_mask)
        for rows, span in _split_rows(tails.rows)
    ]
    rows_per_pair = sum(
        np.bincount(pair_ids, minlength=len(keep_mask)) for pair_ids, _, _ in chunks
    )
    pair_ids, sizes, counts = map(np.concatenate, zip(*chunks))
    del chunks
    prefix_ids = (narrowed(np.cumsum(extend_mask) * extend_mask) - 1)[pair_ids]
    items = pairs.item[pair_ids]
    offsets = _offsets(sizes)

    def build_rows(start: int, stop: int) -> _TailRows:
        head_idx = np.flatnonzero((prefix_ids >= start) & (prefix_ids < stop)).astype(
            np.int32
        )
        row_ids = np.searchsorted(offsets, head_idx, "right") - 1
        starts = offsets[row_ids] if whole_rows else head_idx + 1
        ends = offsets[row_ids + 1]
        rows = _TailRows(
            prefix_ids[head_idx] - start,
            starts,
            narrowed(ends - starts),
            counts[row_ids],
        )
        non_empty = np.flatnonzero(rows.size)
        return _take_rows(
            rows, non_empty[np.argsort(rows.owner[non_empty], kind="stable")]
        )

    def iter_batches(start: int, stop: int) -> Iterator[tuple[slice, Tails]]:
        rows = build_rows(start, stop)
        for low, high in _batch_bounds(
            sum_by(rows.owner, rows.size, stop - start), wave_cells
        ):
            batch = _take_rows(rows, slice(*np.searchsorted(rows.owner, [low, high])))
            if len(batch.owner):
                batch = batch._replace(owner=batch.owner - low)
                yield slice(start + low, start + high), Tails(batch, items)

    return chain.from_iterable(
        starmap(iter_batches, _batch_bounds(rows_per_pair[extend_mask], wave_cells))
    )


def batch_by_owner(
    group_ids: np.ndarray, sizes: np.ndarray, wave_cells: int
) -> list[np.ndarray]:
    """Split indices into batches of about ``wave_cells`` in total size, keeping groups intact.

    Batching prefixes this way means dense baskets increase runtime but not memory usage.
    """
    if not len(group_ids):
        return []
    buckets = (
        np.cumsum(sum_by(group_ids, sizes, int(group_ids.max()) + 1)) // wave_cells
    )
    batch_ids = narrowed(np.cumsum(np.diff(buckets, prepend=buckets[0]) > 0))[group_ids]
    sort_order = np.argsort(batch_ids, kind="stable")
    return np.split(sort_order, np.flatnonzero(np.diff(batch_ids[sort_order])) + 1)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest signed dtype that fits them."""
    return values.astype(np.min_scalar_type(-1 - int(values.max(initial=0))))


def sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum values per group in 64 bits, upcasting only one chunk at a time."""
    totals = np.zeros(num_groups, np.promote_types(values.dtype, np.int64))
    for chunk in _batch_slices(len(group_ids)):
        np.add.at(totals, group_ids[chunk], values[chunk].astype(totals.dtype))
    return totals


def factorize_pairs(
    first: np.ndarray, second: np.ndarray, radix: int
) -> tuple[np.ndarray, ...]:
    """Return each pair's ID and both components of every ID. ``second`` must be below ``radix``."""
    keys = (
        first[chunk].astype(np.int64) * radix + second[chunk]
        for chunk in _batch_slices(len(first))
    )
    pair_ids, pair_keys = _factorize_values(keys)
    return pair_ids, *np.divmod(pair_keys, max(radix, 1))


def flatten_tails(table: pa.Table) -> tuple[np.ndarray, np.ndarray, _Cells, np.ndarray]:
    """Return the roots, each root's first row, all cells, and the codes their items index into."""
    roots, first_rows, root_ids = np.unique(
        table["root"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes = pc.list_value_length(table["tail"]).to_numpy()
    flat_items = pc.list_flatten(table["tail"])
    items, codes = _factorize_values(
        flat_items[chunk].to_numpy() for chunk in _batch_slices(len(flat_items))
    )
    row_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return roots, first_rows, _Cells(narrowed(root_ids)[row_ids], row_ids, items), codes


def spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans into parallel arrays of span IDs and the positions they cover."""
    span_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        span_ids,
        np.arange(len(span_ids)) + (starts + lengths - np.cumsum(lengths))[span_ids],
    )


def _batch_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + CELLS_PER_BATCH)
        for start in range(0, max(length, 1), CELLS_PER_BATCH)
    )


def _split_at_root_boundaries(
    batches: Iterable[pa.RecordBatch], wave_cells: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(group_id, batch)``, ending each group at the first new root after ``wave_cells``."""
    group_id, num_cells, last_root = 0, 0, None
    for batch in filter(len, batches):
        roots = batch["root"].to_numpy()
        offsets = batch["tail"].offsets.to_numpy()
        boundaries = np.flatnonzero(
            np.append(roots[0] != last_root, roots[1:] != roots[:-1])
        )
        start = 0
        for boundary in boundaries.tolist():
            if num_cells + int(offsets[boundary] - offsets[start]) >= wave_cells:
                yield group_id, batch[start:boundary]
                group_id = group_id + 1
                num_cells = 0
                start = boundary
        yield group_id, batch[start:]
        num_cells = num_cells + int(offsets[-1] - offsets[start])
        last_root = roots[-1]


def _split_rows(rows: _TailRows) -> list[tuple[_TailRows, slice]]:
    """Split rows into chunks of about ``CELLS_PER_BATCH`` cells, each with its slice of cells."""
    offsets = _offsets(rows.size)
    num_chunks = max(1, round(offsets[-1] / CELLS_PER_BATCH))
    starts = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], num_chunks, False, dtype=np.int32)
    )
    return [
        (_take_rows(rows, slice(start, stop)), slice(offsets[start], offsets[stop]))
        for start, stop in pairwise([*starts, len(rows.size)])
    ]


def _deduplicate_rows(
    rows: _TailRows, pair_ids: np.ndarray, keep_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Filter pairs by ``keep_mask`` and return the distinct rows' cells, sizes and basket counts.

    Any number of baskets with the same remaining items collapse into a single row.
    """
    cell_mask = keep_mask[pair_ids]
    offsets = np.searchsorted(np.flatnonzero(cell_mask), _offsets(rows.size)).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(offsets * pair_ids.itemsize),
        pa.py_buffer(pair_ids[cell_mask]),
    ]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(rows.size), buffers
    ).dictionary_encode()
    sizes = pc.binary_length(encoded.dictionary).to_numpy() // pair_ids.itemsize
    cells = np.frombuffer(encoded.dictionary.buffers()[2], pair_ids.dtype, sizes.sum())
    counts = sum_by(encoded.indices.to_numpy(), rows.count, len(sizes))
    return cells.copy(), narrowed(sizes), narrowed(counts)


def _batch_bounds(sizes: np.ndarray, batch_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, stop)`` ranges whose sizes sum to about ``batch_size``."""
    buckets = np.cumsum(sizes) // batch_size
    return pairwise([0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(sizes)])


def _offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, dtype=np.int32, out=offsets[1:])
    return offsets


def _take_rows(rows: _TailRows, indexer: slice | np.ndarray) -> _TailRows:
    return _TailRows(*(column[indexer] for column in rows))


def _factorize_values(
    parts: Iterable[np.ndarray], uniques: np.ndarray = _NO_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values in all parts and return ``(indices, uniques)``.

    New values are appended to ``uniques`` as they appear, so each is stored once, not once per part.
    """
    encoded_parts = []
    for values in parts:
        num_known = len(uniques)
        indices, uniques = pd.factorize(
            np.concatenate([uniques, values]), size_hint=num_known + 1
        )
        encoded_parts.append(narrowed(indices[num_known:]))
    return np.concatenate(encoded_parts), uniques


def _filter_frequent_cells(
    cells: _Cells, child_ids: np.ndarray, is_frequent: np.ndarray
) -> _Cells:
    """Keep the cells of frequent children, using each child's index among them as the new prefix."""
    cell_mask = is_frequent[child_ids]
    prefix_ids = narrowed(np.cumsum(is_frequent) - is_frequent)
    return _Cells(
        prefix_ids[child_ids[cell_mask]], cells.row[cell_mask], cells.item[cell_mask]
    )


def _expand_suffixes(
    cells: _Cells, wave_cells: int, cell_idx: np.ndarray | None = None
) -> Iterator[tuple[_Cells, np.ndarray, np.ndarray]]:
    """Expand each cell in ``cell_idx`` (all cells by default) into a row of the cells after it.

    Also yields the source cell index of each new row and each new cell.
    """
    row_ends = np.cumsum(np.bincount(cells.row), dtype=np.int32)
    suffix_sizes = row_ends[cells.row] - np.arange(
        1, len(cells.row) + 1, dtype=np.int32
    )
    indexer = slice(None) if cell_idx is None else cell_idx
    for batch in batch_by_owner(
        cells.prefix[indexer], suffix_sizes[indexer], wave_cells
    ):
        head_idx = batch if cell_idx is None else cell_idx[batch]
        row_ids, source_idx = spans(head_idx + 1, suffix_sizes[head_idx])
        row_ids = row_ids.astype(np.int32)
        source_idx = source_idx.astype(np.int32)
        yield _Cells(
            cells.prefix[head_idx][row_ids], row_ids, cells.item[source_idx]
        ), head_idx, source_idx


def _to_record_batch(itemsets: np.ndarray, supports: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(0, itemsets.size + 1, itemsets.shape[1], dtype=np.int32)
    return pa.record_batch(
        {
            "codes": pa.ListArray.from_arrays(offsets, itemsets.ravel()),
            "support": supports,
        }
    )
