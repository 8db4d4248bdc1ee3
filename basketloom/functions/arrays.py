"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def tally(terms: Column) -> Column:
    """Return ``(term, occurrences)`` for each distinct array element, counted within the row."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def build_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: F.struct(
                    sorted_terms[end - 1].alias("term"),
                    (end - F.zeroifnull(F.get(run_ends, i - 1)))
                    .cast("long")
                    .alias("occurrences"),
                ),
            )

        def mark_run_end(term: Column, i: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i + 1)

        return let(
            F.array_compact(F.transform(sorted_terms, mark_run_end)), build_counts
        )

    return let(F.sort_array(terms), run_length_encode)
