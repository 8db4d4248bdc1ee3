"""Fingerprint documents with closed syncmers and score their similarity by positional matching.

A k-mer of a text's UTF-8 bytes is a closed syncmer if its minimum-hash inner substring (s-mer) is
at its start or end (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends
only on the k-mer, so a passage has the same anchors in any context, and every 43-byte passage has
at least one. A fingerprint is the base64 encoding of the anchors in text order, four bytes each:
the distance from the previous anchor and a 24-bit hash. All steps are row-local.
"""

import base64
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.batches import with_arrow_columns
from basketloom.llm.columns import text_of
from basketloom.llm.ragged import (
    Ragged,
    to_ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from basketloom.llm.words import hash_spans

KMER_BYTES, INNER_BYTES = 24, 4
# Sentinel byte that never occurs in UTF-8. Each text is padded at both ends with an s-mer of it,
# which has the minimum hash, so the first and last k-mers are anchors and every byte is covered.
EDGE_BYTE = 0xFF
INNER_MULTIPLIER = 0x9E3779B1
_ANCHOR_TYPE, _GAP_BITS, _HASH_BITS = "<u4", 8, 24


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row, computed from its full ``text``.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint, and
    text too short for a k-mer is hashed as a single anchor.
    """
    return with_arrow_columns(
        documents.select("doc_id", "text"),
        lambda texts: [_encode(_anchors(texts))],
        [text_of()],
        "fingerprint STRING",
        drop=["text"],
    )


def compare_fingerprints(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add ``likeness``, the fraction of both fingerprints' anchors that match, from 0 to 1.

    The nth occurrence of a hash on one side is paired with the nth on the other. A pair matches if
    its positions are equal, or differ by the same shift as the previous or next pair, as in a
    copied passage. Null is treated as empty; two empty fingerprints have a similarity of 1.
    """

    def compare(*fingerprints: pa.Array) -> list[np.ndarray]:
        return [
            _fingerprint_similarity(
                *(
                    _build_anchor_index(_decode_fingerprints(column))
                    for column in fingerprints
                )
            )
        ]

    return with_arrow_columns(
        pairs, compare, [F.col(left_col), F.col(right_col)], "likeness DOUBLE"
    )


def compare_versions(df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Fingerprint ``text`` and other text columns of the same row, and compare them in one pass.

    The text columns are replaced by ``fingerprint`` and, for each column in ``version_cols``,
    ``<name>_fingerprint`` and ``near_<name>``, its similarity to ``text``.
    """

    def compare(texts: pa.Array, *version_texts: pa.Array) -> list:
        base_anchors = _anchors(texts)
        results = [_encode(base_anchors)]
        base_index = _build_anchor_index(base_anchors)
        for anchors in map(_anchors, version_texts):
            results += [
                _encode(anchors),
                _fingerprint_similarity(base_index, _build_anchor_index(anchors)),
            ]
        return results

    fields = ["fingerprint STRING"]
    fields += [
        f"`{name}_fingerprint` STRING, `near_{name}` DOUBLE" for name in version_cols
    ]
    text_cols = ["text", *version_cols]
    return with_arrow_columns(
        df, compare, list(map(text_of, text_cols)), ", ".join(fields), drop=text_cols
    )


def _anchors(texts: pa.Array) -> Ragged:
    text_bytes = to_ragged(texts)
    pad_indices = np.repeat(
        np.concatenate([text_bytes.offsets[:-1], text_bytes.offsets[1:]]), INNER_BYTES
    )
    padded = np.insert(text_bytes.values, pad_indices, EDGE_BYTE).tobytes()
    offsets = lengths_to_offsets(text_bytes.lengths + 2 * INNER_BYTES)

    is_anchor = _is_closed_syncmer(padded)
    is_anchor[offsets[:-1]] = True
    positions = np.flatnonzero(is_anchor)
    candidates = Ragged(positions, np.searchsorted(positions, offsets))
    rows = candidates.row_numbers()
    is_valid = (positions + KMER_BYTES <= offsets[1:][rows]) | (
        positions == offsets[rows]
    )
    starts = candidates.where(is_valid & (text_bytes.lengths > 0)[rows])

    ends = np.minimum(
        starts.values + KMER_BYTES, np.repeat(offsets[1:], starts.lengths)
    )
    hashes = hash_spans(padded, starts.values, ends).astype(_ANCHOR_TYPE)
    gaps = np.diff(starts.values, prepend=0)
    gaps[starts.offsets[:-1][starts.lengths > 0]] = 0
    return Ragged(hashes << _GAP_BITS | gaps.astype(_ANCHOR_TYPE), starts.offsets)


def _is_closed_syncmer(data: bytes) -> np.ndarray:
    """Return whether the k-mer at each byte offset starts or ends with its minimum-hash s-mer."""
    num_smers = KMER_BYTES - INNER_BYTES + 1
    smers = np.ndarray(
        len(data) + num_smers - 1, "<u4", data + bytes(KMER_BYTES), strides=1
    )
    min_hashes = hashes = ~smers * np.uint32(INNER_MULTIPLIER)
    width = 1
    while width < num_smers:
        step = min(width, num_smers - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return (min_hashes == hashes[: len(data)]) | (min_hashes == hashes[num_smers - 1 :])


class _AnchorIndex(NamedTuple):
    """Anchor ``keys`` sorted by row and hash, with their original indices and byte positions."""

    anchors: Ragged
    keys: np.ndarray
    order: np.ndarray
    positions: np.ndarray


def _build_anchor_index(anchors: Ragged) -> _AnchorIndex:
    gap_cumsum = lengths_to_offsets(anchors.values & (1 << _GAP_BITS) - 1)
    positions = gap_cumsum[1:] - np.repeat(
        gap_cumsum[anchors.offsets[:-1]], anchors.lengths
    )
    keys = anchors.row_numbers() << _HASH_BITS | anchors.values >> _GAP_BITS
    order = np.argsort(keys, kind="stable")
    return _AnchorIndex(anchors, keys[order], order, positions[order])


def _fingerprint_similarity(left: _AnchorIndex, right: _AnchorIndex) -> np.ndarray:
    right_idx = np.searchsorted(right.keys, left.keys) + concat_ranges(
        0, np.diff(run_offsets(left.keys))
    )
    has_pair = np.append(right.keys, -1).take(right_idx, mode="clip") == left.keys
    shifts = np.full(len(left.keys), np.nan)
    shifts[left.order[has_pair]] = (
        left.positions[has_pair] - right.positions[right_idx[has_pair]]
    )

    pair_shifts = Ragged(shifts, left.anchors.offsets).where(~np.isnan(shifts))
    rows = pair_shifts.row_numbers()
    same_shift = (np.diff(pair_shifts.values) == 0) & (np.diff(rows) == 0)
    matched = pair_shifts.values == 0
    matched[1:] |= same_shift
    matched[:-1] |= same_shift
    totals = left.anchors.lengths + right.anchors.lengths
    matched_counts = 2 * np.bincount(rows[matched], minlength=len(totals))
    return np.divide(matched_counts, totals, out=np.ones(len(totals)), where=totals > 0)


def _encode(anchors: Ragged) -> list[bytes]:
    return list(map(base64.b64encode, anchors.rows()))


def _decode_fingerprints(fingerprints: pa.Array) -> Ragged:
    packed = [base64.b64decode(encoded or "") for encoded in fingerprints.to_pylist()]
    return to_ragged(pa.array(packed, pa.binary()), _ANCHOR_TYPE)
