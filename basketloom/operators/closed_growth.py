"""Closed itemset mining over the basket tails in a single Spark task.

Items that occur in every tail of an itemset are added directly to its closure instead of being
branched on. If the closure contains a new item that precedes the last added one, the itemset is
pruned, because that item's branch covers it (Uno et al., "LCM ver. 2", 2004). The cost therefore
scales with the number of closed itemsets rather than with all their subsets.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from basketloom.operators.tail_growth import (
    CELLS_PER_BATCH,
    Tails,
    count_pairs,
    read_tails,
    project_tails,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Sets(NamedTuple):
    """Parallel arrays of itemsets, each made of a ``stem`` and the last ``added`` item."""

    stem: pa.ListArray
    added: np.ndarray
    support: np.ndarray
    floor: np.ndarray


class _Extensions(NamedTuple):
    """Parallel arrays of single-item extensions; ``parent`` is an index into ``stems``."""

    stems: pa.ListArray
    parent: np.ndarray
    item: np.ndarray
    support: np.ndarray
    floor: np.ndarray

    def as_sets(self, indices: slice) -> _Sets:
        stems = self.stems.take(self.parent[indices])
        return _Sets(
            stems, self.item[indices], self.support[indices], self.floor[indices]
        )


def grow_closed(
    batches: Iterable[pa.RecordBatch],
    only_maximal: bool,
    wave_cells: int = CELLS_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Yield each root's frequent itemsets that are closed with respect to its tail items.

    With ``only_maximal``, yield only those that have no frequent extension by a tail item.
    The row format is the same as for ``grow_tails``.
    """
    task_input = read_tails(batches)
    if task_input is None:
        return
    roots, min_supports, tails, codes = task_input
    # Root supports are unknown here. Using 0 adds nothing to a root's closure and doesn't emit it.
    empty_stems = pa.array([[]] * len(roots), pa.list_(pa.int64()))
    stack = [
        iter([(_Sets(empty_stems, roots, np.zeros_like(roots), min_supports), tails)])
    ]

    while stack:
        batch = next(stack[-1], None)
        if batch is None:
            stack.pop()
            continue
        results, branches = _close_and_extend(*batch, codes, only_maximal, wave_cells)
        if results.num_rows:
            yield results
        stack.append(branches)


def _close_and_extend(
    itemsets: _Sets,
    tails: Tails,
    codes: np.ndarray,
    only_maximal: bool,
    wave_cells: int,
) -> tuple[pa.RecordBatch, Iterator[tuple[_Sets, Tails]]]:
    """Return the closures to emit and batches of their frequent extensions by one later item."""
    pairs = count_pairs(tails, len(codes))
    parent = pairs.owner
    items = codes[pairs.item]
    supports = pairs.support

    is_other = items != itemsets.added[parent]
    in_closure = is_other & (supports == itemsets.support[parent])
    is_extension = is_other & ~in_closure & (supports >= itemsets.floor[parent])
    is_later = items > itemsets.added[parent]
    set_ids = np.arange(len(itemsets.added))
    is_new = ~np.isin(set_ids, parent[in_closure & ~is_later])

    member_set_ids = np.concatenate(
        [itemsets.stem.value_parent_indices(), set_ids, parent[in_closure]]
    )
    members = np.concatenate(
        [itemsets.stem.flatten(), itemsets.added, items[in_closure]]
    )
    offsets = np.append(0, np.cumsum(np.bincount(member_set_ids))).astype(np.int32)
    closures = pa.ListArray.from_arrays(
        offsets, members[np.lexsort([members, member_set_ids])]
    )

    should_emit = is_new & (itemsets.support > 0)
    if only_maximal:
        should_emit &= ~np.isin(set_ids, parent[is_extension])
    results = pa.record_batch({"codes": closures, "support": itemsets.support}).filter(
        should_emit
    )

    should_keep = is_extension & is_new[parent]
    should_grow = should_keep & is_later
    parent = parent[should_grow]
    extensions = _Extensions(
        closures,
        parent,
        items[should_grow],
        supports[should_grow],
        itemsets.floor[parent],
    )
    batches = project_tails(
        tails, pairs, should_keep, should_grow, wave_cells, whole_rows=True
    )
    return results, ((extensions.as_sets(indices), batch) for indices, batch in batches)
