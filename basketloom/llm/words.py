"""Vectorized 64-bit word and shingle hashing for text batches, with no per-word Python objects."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketloom.llm.ragged import Ragged, to_ragged, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``hashes`` has one row of word hashes per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Tokenize on ASCII separators and lowercase A-Z; separators become spaces in ``data``."""
    raw = to_ragged(texts)
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = raw.values.tobytes().translate(table)

    in_word = np.frombuffer(b" " + data + b" ", np.uint8) != ord(" ")
    is_boundary = in_word[:-1] != in_word[1:]
    is_boundary[raw.offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    hashes = Ragged(
        hash_spans(data, starts, ends), np.searchsorted(starts, raw.offsets)
    )
    return Words(data, starts, ends, hashes)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each ``width``-word shingle in text order; a shorter non-empty text gets one hash."""
    padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(words.lengths))
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    window_count = max(len(padded) - width + 1, 0)
    hashes = padded[:window_count].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN
        hashes += padded[offset : offset + window_count]
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    return Ragged(
        mix64(hashes[concat_ranges(padded_starts, counts)]), lengths_to_offsets(counts)
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span by summing position-dependent hashes of its 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(mix64(chunks) + bytes_left.astype(np.uint64))

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes, spans, hash_chunks(starts[spans] + offsets, lengths[spans] - offsets)
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers, in place."""
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values
