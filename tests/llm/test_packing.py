"""Test best-two-fit against a bin-by-bin reference, and sequences against source documents."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from basketloom.plans.scratch import store
from tests.brute_force import frame
from tests.llm.samples import sort_rows_null_safe, add_conflicting_columns


def pack_bins_reference(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


def get_packed_bins(lengths, capacity):
    runs = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, repeats in runs for _ in range(repeats)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9), max_size=8))
def test_histogram_packing_matches_reference(length_counts):
    lengths = list(Counter(length_counts).elements())
    assert get_packed_bins(lengths, 24) == pack_bins_reference(lengths, 24)


def test_two_piece_swap_uses_fewer_bins_than_greedy_packing():
    assert get_packed_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_sequences_contain_every_token_once_without_gaps(spark, any_limits):
    rng = random.Random(1)
    sizes = [1, 15, 16, 17, 32, 33, 5000, *[3] * 150, *rng.choices(range(1, 41), k=99)]
    token_ids = {doc_id: rng.randbytes(4 * size) for doc_id, size in enumerate(sizes)}
    token_ids[None] = bytes(8)
    rows = [*token_ids.items(), (3, token_ids[3]), (-1, None), (-2, b"")]
    pieces_df = split_into_pieces(
        add_conflicting_columns(frame(spark, rows, "doc_id BIGINT, ids BINARY")), 16
    )
    packed_df = store(pack_pieces(pieces_df, 16))

    packed_rows = packed_df.orderBy("sequence_id", "offset").collect()
    sequences = {}
    for row in packed_rows:
        assert (
            row.ids
            == token_ids[row.doc_id][4 * row.start : 4 * (row.start + row.length)]
        )
        assert row.start == 0 if row.piece == 0 else row.length == 16
        assert 4 * row.offset == len(sequences.setdefault(row.sequence_id, b""))
        sequences[row.sequence_id] += row.ids
    assert sum(row.length for row in packed_rows) == sum(sizes) + 2 + 17
    expected_bins = pack_bins_reference([row.length for row in packed_rows], 16)
    assert [len(sequences[n]) // 4 for n in range(len(sequences))] == [
        *map(sum, expected_bins)
    ]
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )
    assert sort_rows_null_safe(
        pack_pieces(pieces_df.repartition(3), 16).collect()
    ) == sort_rows_null_safe(packed_rows)


def test_packing_is_near_optimal_for_realistic_lengths():
    lengths = np.clip(
        np.random.default_rng(1).lognormal(6.3, 1, 100_000), 1, 2048
    ).astype(int)
    assert len(get_packed_bins(lengths.tolist(), 2048)) <= 1.001 * lengths.sum() / 2048


def test_preserves_other_columns_and_rejects_invalid_lengths(spark):
    schema = "length INT, rank STRING, shard STRING, offset STRING"
    assert pack_pieces(frame(spark, [], schema), 8).collect() == []
    assert pack_pieces(frame(spark, [(8, "a", "b", "c")], schema), 8).first() == (
        8,
        "a",
        "b",
        0,
        0,
    )
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(frame(spark, [(None,), (0,), (9,), (1,)], schema), 8)
