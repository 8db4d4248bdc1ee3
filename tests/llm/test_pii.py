"""Test PII span detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re

import pytest

from basketloom.llm.pii import BASE_RECOGNIZERS, find_personal_data, mask_personal_data
from tests.llm.samples import EDGE_CASE_TEXTS, sort_rows_null_safe, documents


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_luhn_valid(text):
    weighted_digits = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_spans_in_number_runs(text):
    """Yield card and phone spans embedded in longer runs of numbers by splitting on separators."""
    (card_pattern, is_card), (phone_pattern, is_phone) = (
        REFERENCE_RULES["card"],
        REFERENCE_RULES["phone"],
    )
    for run in re.finditer(card_pattern, text or ""):
        for part in re.finditer("[0-9]+", run[0]):
            if part[0] != run[0] and part[0][0] in "3456" and is_card(part[0]):
                yield "card_in_run", run.start() + part.start(), run.start() + part.end()
    for run in re.finditer(phone_pattern, text or ""):
        end_offsets = [
            space.start()
            for space in re.finditer(" ", run[0])
            if is_phone(run[0][: space.start()])
        ]
        if end_offsets and not is_phone(run[0]):
            yield "phone_in_run", run.start(), run.start() + end_offsets[-1]


def collect_pii_spans(spark, texts, **kwargs):
    spans_df = find_personal_data(documents(spark, enumerate(texts)), **kwargs).orderBy(
        "doc_id"
    )
    return [row.spans for row in spans_df.collect()]


def test_base_spans_match_reference_regexes_in_any_context(spark):
    fragments = [
        "a@b.c",
        "x",
        "@",
        ".",
        "_",
        "+",
        "+1",
        " ",
        "-",
        "(",
        "1.2",
        "255",
        "256",
        "007",
    ]
    fragments += ["4111 1111 1111 1111", "555-7713", "10.0.0.1", "𝒳é", "\n"]
    fragments += [" version ", "٣", "0" * 12]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(4000)]
    texts += EDGE_CASE_TEXTS
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    actual = [
        [s[:3] for s in spans if s.kind in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == expected


def test_validates_checksums_and_resolves_ambiguous_matches_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB83WEST12345698765432 now": [],
        "DE89370400440532013000.": ["iban"],
        "4111-1111-1111-1112": [],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": ["ipv6"],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 666-45-6789": [],
        "shelf 123-45-6789": [],
        "call (212) 555-0147": ["local_phone"],
        "rows (212) 555-0147": [],
        "call +1 (212) 555-0147": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, cases)
    ] == [*cases.values()]


def test_masks_cards_and_phones_adjacent_to_other_numbers(spark):
    cases = {
        "4111 1111 1111 1111 12/27": "[CARD_IN_RUN] 12/27",
        "4111111111111111 5555555555554444": "[CARD_IN_RUN] [CARD_IN_RUN]",
        "+1 (212) 555-0147 10.20.30.40": "[PHONE_IN_RUN] [IP]",
        "4111 1111 1111 1111 or +49 30 1234 5678 90 now": "[CARD] or [PHONE] now",
        "4111 1111 1111 1113 12/27": "4111 1111 1111 1113 12/27",
        "order 4111111111111111 2027": "order 4111111111111111 2027",
    }
    masked_df = mask_personal_data(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == [*cases.values()]


def test_context_words_adjust_confidence_score(spark):
    texts = [
        "server 10.0.0.1",
        "10.0.0.1",
        "version 10.0.0.1",
        "server" + " " * 50 + "10.0.0.1",
    ]
    assert [spans[0].score for spans in collect_pii_spans(spark, texts)] == [
        1.0,
        0.7,
        0.5,
        0.7,
    ]
    assert list(map(len, collect_pii_spans(spark, texts, min_score=0.6))) == [
        1,
        1,
        0,
        1,
    ]


def test_handles_long_runs_and_many_spans(spark):
    long_runs = [
        "7" * 1_000_000,
        "1 " * 500_000,
        "a" * 1_000_000 + "@",
        "a@" + "b." * 300_000,
    ]
    repeated_emails = "é a@b.cd " * 30_000
    actual = collect_pii_spans(
        spark, [*long_runs, repeated_emails], recognizers=BASE_RECOGNIZERS
    )
    assert list(map(len, actual)) == [0, 0, 0, 1, 30_000]
    assert [span[:3] for span in actual[-1]] == plain_spans(repeated_emails)
    assert (
        mask_personal_data(documents(spark, [(1, repeated_emails)])).first().text
        == "é [EMAIL] " * 30_000
    )


def test_masking_replaces_only_detected_spans(spark):
    cases = {
        "𝒳 a@b.cd,\ufeffé 10.0.0.1\ufeff": "𝒳 [EMAIL],\ufeffé [IP]\ufeff",
        "\ufeffa@10.0.0.1.example": "\ufeff[EMAIL]",
        "+1 (212) 555-0147@example.org!": "[PHONE]!",
    }
    cases |= {text: text for text in [*EDGE_CASE_TEXTS, "no. 12: nothing"]}
    rows = [(None, text) for text in cases] * 2
    input_df = documents(spark, rows)
    masked_df = mask_personal_data(input_df)
    assert masked_df.columns == input_df.columns
    expected = [(None, cases[row.text], *row[2:]) for row in input_df.collect()]
    assert sort_rows_null_safe(masked_df.collect()) == sort_rows_null_safe(expected)


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_plan_has_no_python_udf_or_shuffle(spark, operator, data_dir, capsys):
    assert operator(documents(spark, [])).collect() == []
    operator(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
