"""Test fingerprints against brute-force syncmer selection, and similarity on synthetic edits."""

import base64
from itertools import accumulate

import numpy as np
import pytest

from basketloom.llm.fingerprints import (
    EDGE_BYTE,
    INNER_BYTES,
    INNER_MULTIPLIER,
    KMER_BYTES,
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
)
from tests.brute_force import frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    add_conflicting_columns,
)

FIRST, SECOND, THIRD = (" ".join(generate_words(seed, 600)) for seed in range(3))


def select_syncmers(text):
    padding = bytes([EDGE_BYTE] * INNER_BYTES)
    data = padding + text.encode() + padding
    syncmers = {}
    for start in range(max(len(data) - KMER_BYTES + 1, 1)):
        kmer = data[start : start + KMER_BYTES]
        smers = [kmer[i : i + INNER_BYTES] for i in range(len(kmer) - INNER_BYTES + 1)]
        hashes = [
            ~int.from_bytes(s, "little") * INNER_MULTIPLIER % 2**32 for s in smers
        ]
        if min(hashes) in (hashes[0], hashes[-1]):
            syncmers[start] = kmer
    return syncmers


def test_anchors_are_context_independent_closed_syncmers(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        FIRST,
        SECOND + FIRST,
        "a" * 99,
        *(THIRD[:n] for n in range(50)),
    ]
    rows = fingerprint_documents(
        documents(spark, [(None, text) for text in texts])
    ).collect()
    hash_by_kmer = {}
    for text, row in zip(texts, rows, strict=True):
        anchors = np.frombuffer(base64.b64decode(row.fingerprint), "<u4").tolist()
        expected = select_syncmers(text) if text else {}
        assert list(accumulate(anchor & 255 for anchor in anchors)) == list(expected)
        assert all(anchor & 255 <= KMER_BYTES - INNER_BYTES for anchor in anchors)
        for anchor, kmer in zip(anchors, expected.values()):
            assert hash_by_kmer.setdefault(kmer, anchor >> 8) == anchor >> 8
    assert len({row.fingerprint for row in rows}) == len({text or "" for text in texts})


def test_similarity_approximates_text_overlap_ratio(spark):
    long_text = " ".join(generate_words(4, 300_000))
    cases = [
        (FIRST, FIRST, 1),
        (FIRST, SECOND, 0),
        (FIRST + SECOND, SECOND + FIRST, 1),
        (FIRST + SECOND, THIRD + FIRST, 1 / 2),
        (FIRST * 3, FIRST * 2 + SECOND, 2 / 3),
        (long_text, long_text[: len(long_text) // 3], 1 / 2),
        ("short", "short", 1),
        ("short", "other", 0),
        (None, "", 1),
        (None, FIRST, 0),
        (FIRST, None, 0),
    ]
    pairs_df = add_conflicting_columns(
        frame(spark, [case[:2] for case in cases], "text STRING, copy STRING")
    )
    scored_df = compare_fingerprints(
        compare_versions(pairs_df, ["copy"]), "copy_fingerprint", "fingerprint"
    )
    for column in ("near_copy", "likeness"):
        scores = [row[0] for row in scored_df.select(column).collect()]
        assert scores == pytest.approx([case[2] for case in cases], abs=0.03)
        assert scores[0] == 1


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
