"""Column expressions for tokenization, line and path handling, and TF-IDF weighting."""

import keyword
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketloom.functions.arrays import let, tally

_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
_IDENTIFIER_CHAR = r"[\p{L}\p{N}_]"
_KEYWORD_PATTERN = rf"(?:{'|'.join(keyword.kwlist)})(?!{_IDENTIFIER_CHAR})"
_IDENTIFIER_PATTERN = (
    rf"(?<!{_IDENTIFIER_CHAR})(?!{_KEYWORD_PATTERN})[\p{{L}}_]{_IDENTIFIER_CHAR}*+"
)
# Matches Python string literals, regular or triple-quoted, with either quote character.
_STRING_LITERAL_PATTERN = "|".join(
    rf"{q * 3}(?:[^{q}\\]|\\.|{q}(?!{q * 2}))*+{q * 3}|{q}(?:[^{q}\\\n]|\\.)*+{q}"
    for q in "\"'"
)
_SHAPE_LINES = 3

# IDF of a term that appears in only one of two documents. A shared term has an IDF of 1.
_UNSHARED_IDF = 1 + math.log(3 / 2)


def terms(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores; empty for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TERM_PATTERN), 0
    )


def term_counts(text: Column | str) -> Column:
    """Return ``(term, occurrences)`` for each distinct term in the text."""
    return tally(terms(text))


def code_shapes(text: Column | str) -> Column:
    """Split normalized source code into three-line shingles.

    Identifiers and strings are masked, and comments and whitespace are removed. Keywords, numbers
    and symbols are preserved. Unlike terms, these shingles are unaffected by variable renaming.
    A program of one or two lines yields a single shingle.
    """
    stripped_code = F.regexp_replace(
        F.coalesce(text, F.lit("")), rf"(?s)({_STRING_LITERAL_PATTERN})|#[^\n]*+", "$1"
    )
    masked_code = F.regexp_replace(
        F.regexp_replace(stripped_code, f"(?s){_STRING_LITERAL_PATTERN}", '""'),
        _IDENTIFIER_PATTERN,
        "_",
    )

    def build_shingles(lines: Column) -> Column:
        start_lines = F.slice(
            lines, 1, F.greatest(F.size(lines) - _SHAPE_LINES + 1, F.lit(1))
        )
        windows = F.transform(
            start_lines, lambda _, i: F.slice(lines, i + 1, _SHAPE_LINES)
        )
        return F.transform(windows, lambda window: F.array_join(window, "\n"))

    return let(
        F.array_remove(split_raw_lines(F.translate(masked_code, " \t\r", "")), ""),
        build_shingles,
    )


def split_raw_lines(text: Column | str) -> Column:
    """Split the text on line feeds."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def trimmed(line: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(line, F.lit(" \t\r"))


def digest(text: Column | str) -> Column:
    """Hash text with SHA-256 to get a fixed-size, collision-resistant grouping or join key."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def folder_of(path: Column | str) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def smooth_idf(num_docs: Column, doc_freq: Column) -> Column:
    """Compute inverse document frequency, smoothed so a term in every document has weight 1."""
    return 1 + F.log((1 + num_docs) / (1 + doc_freq))


def pairwise_tfidf_cosine(
    dot_product: Column,
    sq_norms: tuple[Column, Column],
    shared_sq_norms: tuple[Column, Column],
) -> Column:
    """Compute TF-IDF cosine similarity, treating the pair as a two-document corpus.

    All arguments are computed from raw term counts: the dot product, each document's squared norm,
    and each document's squared norm over shared terms only. Returns 0 if no terms are shared.
    """
    sq_norm_a, sq_norm_b = (
        shared + _UNSHARED_IDF**2 * (total - shared)
        for total, shared in zip(sq_norms, shared_sq_norms)
    )
    return F.when(
        dot_product > 0, dot_product / F.sqrt(sq_norm_a * sq_norm_b)
    ).otherwise(0.0)
