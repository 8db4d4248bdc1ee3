"""Validation, normalization and hashing of string IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_filled(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return F.isnotnull(text) & ~F.equal_null(text, F.lit(""))


def is_number(text: Column | str) -> Column:
    """Check that the text is ASCII digits, optionally padded with spaces. Never returns null."""
    return F.isnotnull(text) & F.rlike(text, F.lit(r"\A *+[0-9]++ *+\z"))


def normalize_numeric_id(text: Column) -> Column:
    """Strip padding and leading zeros from text that satisfies ``is_number``.

    The result stays a string because barcodes can overflow every integer type.
    """
    digits = F.trim(text)
    return F.when(digits >= "1", digits).otherwise(
        F.regexp_replace(digits, r"\A0+(?=.)", "")
    )


def number_text(text: Column) -> Column:
    """Apply ``normalize_numeric_id``, returning null for non-numeric text."""
    return F.when(is_number(text), normalize_numeric_id(text))


def strict_int(text: Column) -> Column:
    """Parse an optional minus sign and ASCII digits as a 32-bit integer, or return null."""
    return F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("int"))


def md5_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Compute a bucket ID from the key's MD5 hash, so other systems can reproduce it."""
    leading_bits = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return (leading_bits % num_buckets).cast("int")


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)
