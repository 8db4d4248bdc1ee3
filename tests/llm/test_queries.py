"""Test corpus queries on sample tables against reference SQL, the tokenizer and held-out labels."""

import hashlib
import html
import math
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketloom.llm import queries, queries_sql
from basketloom.llm.tokens import default_tokenizer
from tests.brute_force import collect_as_dict, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import read_table_rows
from tests.llm.test_pii import REFERENCE_RULES, plain_spans, find_spans_in_number_runs


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["contamination", "near duplicates", "archives"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


def test_token_file_index(spark, data_dir, token_ids):
    start_offsets = accumulate(map(len, token_ids.values()), initial=0)
    assert collect_sorted_tuples(queries.token_file_index(spark, data_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(token_ids.items(), start_offsets)
    ]


def test_packed_sequences(spark, data_dir, token_ids):
    pieces = (
        queries.packed_sequences(spark, data_dir).orderBy("doc_id", "piece").collect()
    )
    token_counts = dict.fromkeys(token_ids, 0)
    for doc_id, _, start, length, checksum, _, offset in pieces:
        assert start == token_counts[doc_id] and offset + length <= 2048
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        len({row.sequence_id for row in pieces})
        <= math.ceil(sum(token_counts.values()) / 2048) + 1
    )


def test_quality_on_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = queries.document_quality(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for quality in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_document_licenses(spark, data_dir, texts):
    license_by_phrase = {
        "general public license": "GPL-3.0-only",
        "mit license": "MIT",
        "apache license": "Apache-2.0",
        "cc by-nc": "CC-BY-NC-4.0",
        "all rights reserved": "All-Rights-Reserved",
    }
    actual = collect_as_dict(
        queries.document_licenses(spark, data_dir), "doc_id", "licenses"
    )
    assert {
        doc_id: set(licenses.split(",")) - {""} for doc_id, licenses in actual.items()
    } == {
        doc_id: {
            name
            for phrase, name in license_by_phrase.items()
            if phrase in (text or "").lower()
        }
        for doc_id, text in texts.items()
    }


def test_personal_data(spark, data_dir, texts):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, spans in zip(texts, map(plain_spans, texts.values())):
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                serialize_spans([*spans, *find_spans_in_number_runs(texts[doc_id])]),
            )
        )
    assert collect_sorted_tuples(queries.personal_data(spark, data_dir)) == expected


def test_page_main_text(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_main_text(spark, data_dir)) == sorted(
        expected
    )
