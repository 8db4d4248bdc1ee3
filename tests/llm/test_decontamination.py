"""Test the prefix-filtered join against a brute-force sliding-window reference."""

import re
from fractions import Fraction

import pytest

from basketloom.llm.decontamination import drop_contaminated, find_contamination
from tests.brute_force import frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows_null_safe,
    documents,
    generate_words,
    add_conflicting_columns,
)

QUESTION = generate_words(1, 25)
OTHER = generate_words(2, 10)
BENCHMARK_ITEMS = [
    (10, ", ".join(QUESTION)),
    (9, " ".join(QUESTION[5:17]).upper()),
    (9, " ".join(OTHER)),
    (3, "two words"),
    (4, "É"),
    (5, "la " * 12),
    (None, "item without any id"),
    (6, None),
    (7, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "-".join(QUESTION),
    " ".join(QUESTION[:9]),
    " ".join(QUESTION[16:]),
    " ".join([*OTHER[:9], "changed"]),
    " ".join([*generate_words(3, 200_000), *OTHER, "between", *QUESTION[-10:]]),
    "la " * 9 + "stop " + "la " * 30,
    "an item without any id, é",
]
ROWS = [*enumerate(TEXTS), (None, "two words"), (0, "TWO_words"), (0, "TWO_words")]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(frame(spark, items, "item_id BIGINT, text STRING"))


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, min_containment):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        window_size, shingle_size = min(len(item_words), 10), min(len(item_words), 4)
        candidate_positions = [
            pos for pos, word in enumerate(words) if word in item_words
        ]
        starts = {
            pos - offset for pos in candidate_positions for offset in range(window_size)
        }
        for item_start in range(len(item_words) - window_size + 1):
            for start in (
                start for start in starts if 0 <= start <= len(words) - window_size
            ):
                shingle_matches = [
                    words[start + i : start + i + shingle_size]
                    == item_words[item_start + i : item_start + i + shingle_size]
                    for i in range(window_size - shingle_size + 1)
                ]
                if sum(shingle_matches) >= min_containment * len(shingle_matches):
                    matched_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def assert_contamination_matches_reference(spark, min_containment):
    actual_df = find_contamination(
        documents(spark, ROWS), make_benchmark_df(spark), 10, min_containment
    )
    expected = [
        (doc_id, *brute_force_contamination(text, min_containment))
        for doc_id, text in ROWS
    ]
    assert sort_rows_null_safe(
        actual_df.drop("row_key").collect()
    ) == sort_rows_null_safe(expected)


def test_finds_all_occurrences_with_edge_case_ids_and_texts(spark, any_limits):
    assert_contamination_matches_reference(spark, Fraction(1))


def test_lower_containment_threshold_finds_edited_passages(spark):
    assert (
        brute_force_contamination(TEXTS[10], Fraction(1, 2))[1]
        and not brute_force_contamination(TEXTS[10], 1)[1]
    )
    assert_contamination_matches_reference(spark, Fraction(1, 2))


def test_drops_contaminated_rows_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert sort_rows_null_safe(
        row[:2] for row in clean_df.collect()
    ) == sort_rows_null_safe(
        r for r in ROWS if not brute_force_contamination(r[1], 1)[1]
    )


def test_handles_empty_inputs_and_rejects_invalid_window(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    docs_df = documents(spark, [(1, "two words")])
    assert find_contamination(docs_df, make_benchmark_df(spark, [])).first()[1:] == (
        1,
        2,
        [],
        [],
    )
    with pytest.raises(ValueError, match="window must be"):
        find_contamination(docs_df, make_benchmark_df(spark), window=0)
