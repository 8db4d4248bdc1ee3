"""Test tokenization against full-text encoding with `tokenizers`, and token shard round trips."""

import json
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketloom.llm.token_files import (
    decode_groups,
    encode_groups,
    read_token_files,
    write_token_files,
)
from basketloom.llm.tokens import default_tokenizer, tokenize
from tests.brute_force import frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows_null_safe,
    documents,
    generate_words,
    add_conflicting_columns,
)


def encode_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_token_ids_df(spark, rows):
    return add_conflicting_columns(frame(spark, rows, "doc_id BIGINT, ids BINARY"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    # Build synthetic texts from fragments that could break word splitting.
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u0085",
        "\u1680",
        "\x1f",
    ]
    fragments += [
        "'",
        "'s",
        "ll",
        "the",
        "À",
        "é",
        "𝒳",
        "12",
        ".",
        "<|endoftext|>",
        "<|",
        "\x00",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *texts, " ".join(generate_words(1, 50_000))])]
    rows += [(None, "x"), rows[3]]
    path = str(Path(default_tokenizer()).with_name(name))
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in rows
    ]
    actual = tokenize(documents(spark, rows), path, end_id=7).collect()
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        (doc_id, len(ids), encode_token_ids(ids)) for doc_id, ids in expected
    )


def test_ignores_tokenizer_truncation_config(spark, tmp_path):
    tokenizer_config = json.loads(Path(default_tokenizer()).read_text(encoding="utf-8"))
    tokenizer_config["truncation"] = {
        "max_length": 4,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "short.json").write_text(json.dumps(tokenizer_config))
    input_df = documents(spark, [(1, "a" + " a" * 99)])
    assert tokenize(input_df, str(tmp_path / "short.json")).first().n_tokens == 101


def test_encodes_single_group_as_control_and_data_bytes():
    control_bytes, data_bytes = encode_groups(
        np.array([5, 0x0102, 0x01020304, 0x010000], "<u4")
    )
    assert control_bytes.tolist() == [0b10_11_01_00]
    assert data_bytes.tolist() == [5, 2, 1, 4, 3, 2, 1, 0, 0, 1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65_535, 65_536, 2**24])
    )
)
def test_group_encoding_round_trips(numbers):
    assert (
        decode_groups(*encode_groups(np.array(numbers * 4, "<u4"))).tolist()
        == numbers * 4
    )


def test_shards_round_trip_all_documents_in_order(spark, tmp_path):
    rng = np.random.default_rng(1)
    sizes = [*range(9), *rng.integers(0, 300, 200), 1_500_000]
    doc_ids = (rng.permutation(len(sizes)) * 2**40 - 2**45).tolist()
    rows = [
        (doc_id, encode_token_ids(rng.zipf(1.2, size) % 99_999))
        for doc_id, size in zip(doc_ids, sizes)
    ]
    rows += [(None, encode_token_ids([3])), (1, None), rows[5]]
    write_token_files(make_token_ids_df(spark, rows), str(tmp_path / "token shards"))

    expected, start = [], 0
    for doc_id, ids in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        expected.append((doc_id, start, len(ids or b"") // 4, ids or b""))
        start += expected[-1][2]
    assert sort_rows_null_safe(
        read_token_files(spark, str(tmp_path / "token shards")).collect()
    ) == sort_rows_null_safe(expected)
    assert len(list(tmp_path.glob("*/*.tokens"))) > 1


def test_duplicate_doc_ids_span_shards_in_deterministic_order(spark, tmp_path):
    input_df = make_token_ids_df(
        spark,
        [(doc_id, encode_token_ids([n])) for doc_id in (-1, None) for n in range(200)],
    )
    write_token_files(input_df, str(tmp_path), shard_tokens=50)
    actual_df = (
        read_token_files(spark, str(tmp_path)).orderBy("start").select("doc_id", "ids")
    )
    expected_df = input_df.select("doc_id", "ids").orderBy("doc_id", F.xxhash64("ids"))
    assert actual_df.collect() == expected_df.collect()
    assert len(list(tmp_path.glob("*.tokens"))) == 8


def test_frequent_ids_use_one_byte_and_corruption_is_detected(spark, tmp_path):
    write_token_files(
        make_token_ids_df(spark, [(1, encode_token_ids([70_000] * 4000 + [2]))]),
        str(tmp_path),
    )
    (shard,) = tmp_path.glob("*.tokens")
    content = shard.read_bytes()
    assert struct.unpack("<8s3I", content[:20]) == (b"BLTOKEN1", 2, 70_000, 2)
    assert len(content) < 1.3 * 4000

    # Deliberately corrupt the shard by overwriting a byte or truncating the file.
    for corrupted_content in (content[:-9] + b"\x01" + content[-8:], content[:20]):
        shard.write_bytes(corrupted_content)
        with pytest.raises(PythonException, match="is damaged"):
            read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    empty_df = tokenize(documents(spark, []), default_tokenizer())
    write_token_files(empty_df, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, str(tmp_path))
