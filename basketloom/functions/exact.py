"""Integer arithmetic for thresholds and orderings that floating point would get wrong."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGIT_GROUP = 10**18


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Integer division."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_fraction_of(count: Column, share: Fraction) -> Column:
    """The least integer that is at least ``share * count``.

    In doubles ``7 / 25 * 25`` exceeds 7, which would lose a count exactly at a threshold.
    """
    return integer_divide(
        count * share.numerator + (share.denominator - 1), share.denominator
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """A sort key that orders non-negative fractions exactly, with equal fractions tying.

    It holds the whole part and 36 decimals, which tell apart any two different fractions whose
    denominators are below 10**18.
    """
    divisor = denominator.cast("decimal(18,0)")
    rest = numerator.cast("decimal(38,0)")
    groups = []
    for _ in range(3):
        groups.append(integer_divide(rest, divisor))
        rest = (rest % divisor) * F.lit(_DIGIT_GROUP).cast("decimal(19,0)")
    return F.array(*groups)
