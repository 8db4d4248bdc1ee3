"""License detection by sentence matching, using built-in column functions.

Sentences containing a legal keyword are normalised and mapped to the IDs of known license
sentences. The ID sequence is then matched against ordered rules (based on German, Manabe and
Inoue, "A sentence-matching method for automatic license identification", 2010). The scan is a
narrow transformation: it needs no shuffle and runs no Python on executors.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arrays import let
from basketloom.llm.columns import text_of
from basketloom.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RESERVED,
    RULES,
    SENTENCES,
    Rule,
)

# Don't split on a single newline, since notices are hard-wrapped, or on the period in "v. 2.0".
_SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)\s|\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    keywords: str = KEYWORDS,
) -> DataFrame:
    """Return ``(doc_id, licenses, category, sentence_ids, unknown_sentences)`` for every row.

    ``licenses`` lists the distinct licenses matched anywhere in ``text``, in order of appearance.
    ``category`` is their most restrictive category. It is ``reserved`` only if no license is
    granted, ``unknown`` if there are legal sentences but no rule matches, and ``none`` if there are
    no legal sentences, as with null or empty text. ``unknown_sentences`` lists the distinct,
    normalised legal sentences that match no pattern, for review. Duplicate rows are preserved.
    """
    keyword_pattern = f"(?i){keywords}"

    def parse_legal_sentences(text: Column) -> Column:
        legal_sentences = F.filter(
            F.split(text, _SENTENCE_END),
            lambda sentence: sentence.rlike(keyword_pattern),
        )
        parsed = F.transform(
            F.transform(legal_sentences, _normalise_sentence),
            lambda s: _match_known_sentences(s, sentence_patterns),
        )
        return F.when(text.rlike(keyword_pattern), parsed).otherwise(F.array())

    def build_summary(parsed: Column) -> Column:
        sentence_ids = F.flatten(parsed["ids"])
        unknown_sentences = F.filter(
            parsed, lambda sentence: F.size(sentence["ids"]) == 0
        )["sentence"]
        licenses = F.when(
            F.size(sentence_ids) > 0, _match_rules(sentence_ids, rules)
        ).otherwise(F.array())
        return F.struct(
            licenses.alias("licenses"),
            sentence_ids.alias("sentence_ids"),
            F.array_distinct(unknown_sentences).alias("unknown_sentences"),
        )

    summary = let(let(text_of(), parse_legal_sentences), build_summary)
    results = documents.select("doc_id", F.inline(F.array(summary)))
    category = _strictest_category(rules).alias("category")
    return results.select(
        "doc_id", "licenses", category, "sentence_ids", "unknown_sentences"
    )


def _normalise_sentence(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _match_known_sentences(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the sentence and its matching pattern IDs, sorted by position, then pattern order."""
    candidates = (
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("position"),
            F.lit(index).alias("number"),
            F.lit(name).alias("name"),
        )
        for index, (name, pattern) in enumerate(sentence_patterns.items())
    )
    matches = F.sort_array(
        F.filter(F.array(*candidates), lambda match: match["position"] > 0)
    )
    return F.struct(sentence.alias("sentence"), matches["name"].alias("ids"))


def _match_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Replace each rule's ID sequence with its license, in order; return the distinct licenses."""

    def build_pattern(rule: Rule) -> str:
        tokens = (token.partition("?") for token in rule.sentences.split())
        return "".join(f"(?:<{name}>){quantifier}" for name, quantifier, _ in tokens)

    rewrites = F.lit([[build_pattern(rule), f"[{rule.license}]"] for rule in rules])
    encoded_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    rewritten = F.aggregate(
        rewrites,
        encoded_ids,
        lambda acc, rewrite: F.regexp_replace(acc, rewrite[0], rewrite[1]),
    )
    return F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[(.+?)\]")))


def _strictest_category(rules: Sequence[Rule]) -> Column:
    def has_category(category: str) -> Column:
        license_names = [rule.license for rule in rules if rule.category == category]
        return F.exists("licenses", lambda name: name.isin(license_names))

    has_legal_sentences = F.size("sentence_ids") + F.size("unknown_sentences") > 0
    return F.coalesce(
        *(
            F.when(has_category(category), category)
            for category in [*CATEGORIES, RESERVED]
        ),
        F.when(has_legal_sentences, "unknown").otherwise("none"),
    )
