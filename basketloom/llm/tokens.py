"""Tokenize whole documents using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from array import array
from collections.abc import Iterable
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from basketloom.llm.batches import with_arrow_columns
from basketloom.llm.columns import text_of
from basketloom.llm.ragged import Ragged, to_ragged, lengths_to_offsets

# Token ids are packed into a binary column as little-endian unsigned 32-bit integers.
ID_TYPE, ID_BYTES = "<u4", 4

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_STRING = 16
_STRINGS_PER_CALL = 256
# The second-to-last byte in the UTF-8 encoding of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def default_tokenizer() -> str:
    """Return the path of the 50,257-token byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id`` and return ``(doc_id, n_tokens, ids)``.

    A null or empty text yields only ``end_id``. No other special tokens are added, but any that
    appear literally in the text are encoded as their ids. The tokenizer file is read on the driver
    and broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = _CachingEncoder(
        documents.sparkSession.sparkContext.broadcast(definition),
        _splits_at_spaces(json.loads(definition)),
        end_id,
    )
    schema = "n_tokens BIGINT, ids BINARY"
    return with_arrow_columns(
        documents.select("doc_id", "text"), encoder, [text_of()], schema, ["text"]
    )


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether a word and its leading whitespace encode to the same ids in any context."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


class _CachingEncoder:
    """A per-task tokenizer that caches the token ids of distinct words when it is safe to do so."""

    def __init__(self, definition: Broadcast, by_word: bool, end_id: int) -> None:
        self.definition = definition
        self.by_word = by_word
        self.end_id = end_id
        self.tokenizer: Tokenizer | None = None
        self.token_bytes = np.zeros(0, np.int64)
        self.remembered: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        if self.tokenizer is None:
            self._load()
        ids = (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode(texts.to_pylist())
        )
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return (
            ids.lengths + 1,
            Ragged(ids_with_eos, lengths_to_offsets(ids.lengths + 1)).to_binary(),
        )

    def _load(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(self.definition.value)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.by_word:
            # Only cache misses reach the model, so its internal cache would be redundant.
            self.tokenizer.model._resize_cache(0)
            vocabulary = self.tokenizer.get_vocab()
            self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode(self, texts: Iterable[str]) -> Ragged:
        ids, offsets = array("I"), [0]
        for batch in batched(texts, _STRINGS_PER_CALL):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return Ragged(np.array(ids, ID_TYPE), np.array(offsets))

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        raw = to_ragged(texts)
        is_boundary = _word_ends(raw.values)
        is_boundary[raw.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(raw.values, word_offsets).to_binary().dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()

        word_ids = list(map(self.remembered.get, unique_words))
        cache_misses = [i for i, ids in enumerate(word_ids) if ids is None]
        cache_has_capacity = len(self.remembered) < _WORD_CACHE_SIZE
        for i, ids in zip(
            cache_misses, self._encode_words([unique_words[i] for i in cache_misses])
        ):
            word_ids[i] = ids
            if cache_has_capacity and len(unique_words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self.remembered[unique_words[i]] = ids

        encoded = to_ragged(
            pa.array(word_ids, pa.large_binary()).take(words.indices), ID_TYPE
        )
        return Ragged(
            encoded.values, encoded.offsets[np.searchsorted(word_offsets, raw.offsets)]
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in concatenated chunks, then split the ids per word by byte offset."""
        joined = b"".join(words)
        offsets = lengths_to_offsets([*map(len, words)])
        is_boundary = ~_word_ends(np.frombuffer(joined, np.uint8))[offsets]
        is_boundary[::_WORDS_PER_STRING] = True
        chunk_ranges = pairwise(offsets[is_boundary].tolist())
        ids = self._encode(
            joined[start:end].decode() for start, end in chunk_ranges
        ).values
        word_ids = Ragged(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )
        return word_ids.to_binary().to_numpy(zero_copy_only=False).tolist()


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a known non-whitespace character."""
    positions = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_bytes = data[positions - 1]
    maybe_multibyte_space = (prev_bytes > 127) & np.isin(
        data[positions - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_end = np.zeros(len(data) + 1, bool)
    is_end[positions[(prev_bytes > ord(" ")) & ~maybe_multibyte_space]] = True
    return is_end
