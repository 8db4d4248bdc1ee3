"""Detect and mask personal data (PII) in text using only built-in column functions.

A regex finds candidate spans, a validator checks them, and nearby context words raise or lower
their scores. Every step is a narrow transformation, with no shuffle and no Python on executors.
The patterns are possessive and only match from the start of a character run, so runtime is linear
in text length even for megabytes of digits or letters.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arrays import let
from basketloom.llm.columns import prefix_scan, text_of

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.2
# Words that suggest the number following them is a false positive.
_NEGATIVE_CONTEXT_WORDS = (
    "build|invoice|isbn|order|part|release|serial|sku|tracking|version"
)
_EMPTY_SPANS_SQL = (
    "CAST(array() AS ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>)"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is matched left to right without overlap. Matches rejected by ``confirm`` are
    dropped, and their substrings are not retried. Valid matches get the base ``score``, which is
    boosted if one of the pipe-separated ``context`` words appears nearby.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an account number without spaces has valid ISO 13616 (IBAN) check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always_valid(_: Column) -> Column:
    return F.lit(True)


def _is_ipv4(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_ipv6(match: Column) -> Column:
    group_count = F.regexp_count(match, F.lit("[^:]+"))
    double_colons = F.regexp_count(match, F.lit("::"))
    return ((double_colons == 0) & (group_count == 8)) | (
        (double_colons == 1) & (group_count < 8)
    )


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    _always_valid,
    0.9,
    "contact|e-?mail|mail|mailto|write",
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    _is_ipv4,
    0.7,
    "address|client|host|ip|login|server",
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    _is_card,
    0.75,
    "amex|card|carte|credit|cvc|cvv|debit|kreditkarte|mastercard|tarjeta|visa",
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    _is_phone,
    0.7,
    "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone",
)
# CARD and PHONE also consume an adjacent number, such as an expiry date, and then fail validation.
_CARD_NUMBER = r"[3-6](?:[0-9]{12,18}+|[0-9]{3}(?:[ -][0-9]{4}){3})"
CARD_IN_RUN = Recognizer(
    "card_in_run",
    rf"(?=[3-6])(?:(?<=[0-9][ -]){_CARD_NUMBER}(?![0-9])|(?<![0-9]){_CARD_NUMBER}(?=[ -][0-9]))",
    _is_card,
    0.6,
    CARD.context,
)
PHONE_IN_RUN = Recognizer(
    "phone_in_run",
    r"\+(?=(?:[ ().-]*+[0-9]){16})[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?= )",
    _is_phone,
    0.6,
    PHONE.context,
)
IBAN = Recognizer(
    "iban",
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z]{0,2}[0-9][A-Z0-9]{0,2})?\b",
    _is_iban,
    0.85,
    "account|bank|compte|cuenta|iban|konto|transfer",
)
IPV6 = Recognizer(
    "ipv6",
    r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
    _is_ipv6,
    0.6,
    IP.context,
)
SSN = Recognizer(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    _is_ssn,
    0.3,
    "social security|ssn|taxpayer",
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?<![\w+().-])(?<![0-9)] )\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}+(?![0-9])",
    _is_phone,
    0.25,
    PHONE.context,
)

# These meet the default min_score in any context, whereas SSN and LOCAL_PHONE need a context word.
BASE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    CARD_IN_RUN,
    PHONE_IN_RUN,
    IBAN,
    IPV6,
    SSN,
    LOCAL_PHONE,
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end, score)`` of each PII match in ``text``.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code point positions with
    an exclusive end. Spans of different kinds can overlap. Null or empty text has no spans. Every
    input row, including duplicates, produces one output row.
    """
    return documents.withColumn(
        "spans", let(text_of(), _build_span_finder(recognizers, min_score))
    )


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping matches are merged into one placeholder, named after the earliest match, with ties
    going to the longest. Text without matches, including null, is left unchanged.
    """
    find_spans = _build_span_finder(recognizers, min_score)

    def mask_text(text: Column) -> Column:
        return let(
            find_spans(text),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
        )

    return documents.withColumn("text", F.coalesce(let(text_of(), mask_text), "text"))


def _build_span_finder(
    recognizers: Sequence[Recognizer], min_score: float
) -> Callable[[Column], Column]:
    def find_spans(text: Column) -> Column:
        spans = F.concat(
            *(_confirmed_spans(text, recognizer) for recognizer in recognizers)
        )
        accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
        if set(recognizers) <= set(RECOGNIZERS):
            # Each built-in pattern needs one of these characters, so most prose is scanned once.
            return F.when(text.rlike("[0-9:@]"), accepted_spans).otherwise(
                F.expr(_EMPTY_SPANS_SQL)
            )
        return accepted_spans

    return find_spans


def _confirmed_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span per match (null if invalid), deriving offsets from the text between matches."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[i]), span)

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), build_span)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.expr(_EMPTY_SPANS_SQL))

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    left_context = F.right(text_before, F.lit(_CONTEXT_BEFORE))
    context = F.concat_ws(" ", left_context, F.left(text_after, F.lit(_CONTEXT_AFTER)))
    has_positive_context = context.rlike(rf"(?iU)\b(?:{recognizer.context})\b").cast(
        "int"
    )
    has_negative_context = left_context.rlike(
        rf"(?iU)\b(?:{_NEGATIVE_CONTEXT_WORDS})\b"
    ).cast("int")
    score = (
        recognizer.score
        + _SUPPORT * has_positive_context
        - _DOUBT * has_negative_context
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for O(1) offset lookups."""

    def rebuild_text(
        utf32_bytes: Column, sorted_spans: Column, running_max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def build_masked_segment(span: Column, i: Column) -> Column:
            previous_end = F.zeroifnull(F.get(running_max_ends, i - 1))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        trailing_text = slice_text(F.array_max(running_max_ends), F.length(text))
        return F.concat_ws(
            "", F.transform(sorted_spans, build_masked_segment), trailing_text
        )

    def to_sort_key(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, (-span["end"]).alias("longest_first"), end, kind)

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        utf32_bytes = F.encode(text, "UTF-32")
        return let(
            utf32_bytes,
            lambda data: let(
                running_max_ends, lambda ends: rebuild_text(data, sorted_spans, ends)
            ),
        )

    return let(F.sort_array(F.transform(spans, to_sort_key)), mask_sorted_spans)
