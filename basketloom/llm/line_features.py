"""Per-line text features that need no vocabulary and suit any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketloom.llm.ragged import Ragged, to_ragged, lengths_to_offsets, run_offsets
from basketloom.llm.words import WHITE_SPACE, hash_spans, mix64, shingles, split_words

# ASCII byte classes whose ratios are used as features. Non-ASCII bytes form an additional class.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
LINE_FEATURE_COUNT = len(_BYTE_CLASSES) + 13
_GROUP_BITS = np.uint64(32)


def extract_line_features(texts: pa.Array) -> Ragged:
    """Return a vector of ``LINE_FEATURE_COUNT`` features for each non-blank line of each text.

    The first feature is the line's length in characters.
    """
    split_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.utf8_trim_whitespace(split_lines.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    offsets = np.searchsorted(
        non_blank_indices, lengths_to_offsets(split_lines.value_lengths().to_numpy())
    )
    lines = trimmed.take(non_blank_indices)

    line_bytes = to_ragged(lines)
    line_hashes = hash_spans(
        line_bytes.values.tobytes(), line_bytes.offsets[:-1], line_bytes.offsets[1:]
    )
    doc_line_keys = line_hashes + mix64(
        Ragged(line_hashes, offsets).row_numbers().astype(np.uint64)
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(doc_line_keys, return_index=True)[1]] = False

    features = [
        pc.utf8_length(lines).to_numpy(),
        is_duplicate,
        *_byte_features(line_bytes),
        *_word_features(lines),
    ]
    return Ragged(np.column_stack(features).astype(np.float32), offsets)


def _byte_features(lines: Ragged) -> list[np.ndarray]:
    class_count = len(_BYTE_CLASSES) + 2
    byte_to_class = np.zeros(256, np.uint8)
    byte_to_class[128:] = 1
    for class_id, chars in enumerate(_BYTE_CLASSES, 2):
        byte_to_class[list(chars.encode())] = class_id
    bin_indices = np.repeat(np.arange(len(lines.lengths)) * class_count, lines.lengths)
    bin_indices += byte_to_class.take(lines.values)
    counts = np.bincount(
        bin_indices, minlength=len(lines.lengths) * class_count
    ).reshape(-1, class_count)
    first_bytes = lines.values[lines.offsets[:-1]]
    last_bytes = lines.values[lines.offsets[1:] - 1]
    return [
        *(counts[:, 1:].T / lines.lengths),
        np.isin(first_bytes, list(string.ascii_lowercase.encode())),
        np.isin(last_bytes, list(b'.?")')),
    ]


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    words = split_words(lines, WHITE_SPACE)
    hashes = words.hashes.values
    word_counts = words.hashes.lengths
    word_lengths = words.ends - words.starts
    line_starts = words.hashes.offsets[:-1]

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, line_starts, dtype=np.int64) / word_counts

    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[line_starts] = False
    is_punctuation = np.isin(np.arange(256), list(string.punctuation.encode()))
    data = np.frombuffer(words.data, np.uint8)
    return [
        np.log(word_counts),
        np.log(mean_per_line(word_lengths)),
        mean_per_line(word_lengths <= 3),
        mean_per_line(repeats_previous),
        mean_per_line(is_punctuation[data[words.starts]]),
        mean_per_line(is_punctuation[data[words.ends - 1]]),
        _duplicate_ratio(words.hashes),
        _duplicate_ratio(shingles(words.hashes, 3)),
    ]


def _duplicate_ratio(hashes: Ragged) -> np.ndarray:
    """Return the fraction of each row's values that duplicate an earlier value in that row."""
    row_indices = hashes.row_numbers().view(np.uint64)
    keys = np.sort(row_indices << _GROUP_BITS | hashes.values >> _GROUP_BITS)
    return (
        1 - np.diff(np.searchsorted(run_offsets(keys), hashes.offsets)) / hashes.lengths
    )
