"""Test memory usage per tail item when mining closed and maximal itemsets of a high-frequency root."""

from functools import partial

import pytest

from basketloom.operators.closed_growth import grow_closed
from tests.test_streamed_roots import measure_bytes_per_added_cell
from tests.test_wide_root_memory import measure_bytes_per_cell


@pytest.mark.parametrize("only_maximal", [False, True])
def test_closed_mining_bounds_memory_per_cell_for_wide_root(only_maximal):
    assert measure_bytes_per_cell(partial(grow_closed, only_maximal=only_maximal)) < 45


@pytest.mark.parametrize("only_maximal", [False, True])
def test_closed_mining_bounds_memory_per_added_cell(only_maximal):
    assert (
        measure_bytes_per_added_cell(partial(grow_closed, only_maximal=only_maximal))
        < 16
    )
