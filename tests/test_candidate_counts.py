"""Test that candidate itemsets are counted in one pass over the basket tails of their root item."""

from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.operators.containment import count_partial_supports
from basketloom.operators.levels import LevelCounter
from basketloom.operators.tail_growth import count_in_tails
from basketloom.plans.scratch import store
from tests.brute_force import make_baskets, frame, supports, collect_sorted_tuples
from tests.test_mining import SMALL_BASKET_STRATEGIES


@settings(deadline=None)
@given(
    itemsets=st.lists(st.sets(st.integers(0, 8), min_size=2), max_size=20),
    **SMALL_BASKET_STRATEGIES,
)
def test_count_in_tails_counts_each_candidate_once(
    itemsets, baskets, min_support, wave_cells
):
    candidates = [sorted(itemset) for itemset in itemsets] * min_support
    tails = [
        sorted(basket)[start:] for basket in baskets for start in range(len(basket) - 1)
    ]
    table = pa.table(
        {
            "root": [row[0] for row in candidates + tails],
            "tail": [row[1:] for row in candidates + tails],
            "is_set": [True] * len(candidates) + [False] * len(tails),
        }
    )
    result_batches = count_in_tails(table.to_batches(max_chunksize=4), wave_cells)
    actual = [
        (tuple(r["codes"]), r["support"])
        for batch in result_batches
        for r in batch.to_pylist()
    ]
    assert sorted(actual) == sorted(
        p for p in supports(baskets).items() if list(p[0]) in candidates
    )


def test_partial_supports_have_one_row_per_candidate_not_per_basket(spark):
    counter = LevelCounter.of(
        make_baskets(spark, {f"b{n}": "abcdef" for n in range(50)}), 5
    )
    triples_df = frame(
        spark, [(list(s),) for s in combinations("abcdef", 3)], "itemset ARRAY<STRING>"
    )
    candidates_df = store(counter.codes.encode_itemsets(triples_df).select("codes"))
    assert (
        collect_sorted_tuples(
            count_partial_supports(candidates_df, counter.baskets, counter.codes),
            "support",
        )
        == [(50,)] * 20
    )
