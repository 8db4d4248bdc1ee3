"""Test column expressions on edge-case values."""

from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from basketloom.functions.dates import week_start, month_day_year
from basketloom.functions.exact import fraction_sort_key, ceil_fraction_of
from basketloom.functions.ids import is_filled, number_text, strict_int
from basketloom.functions.text import code_shapes, folder_of, terms, trimmed
from tests.brute_force import frame

CASES = {
    number_text: {
        " 0078 ": "78",
        "000": "0",
        "100": "100",
        "0" + "9" * 25: "9" * 25,
        **dict.fromkeys(
            ["", " ", "1 2", "-1", "+1", "1.0", "12\n", "\t12", "١٢", None]
        ),
    },
    strict_int: {
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
        **dict.fromkeys(["2147483648", "+1", " 1", "1.5", "1e3", "-", "", None]),
    },
    is_filled: {"a": True, " ": True, "": False, None: False},
    month_day_year: {
        "10/7/2023": date(2023, 10, 7),
        "02/29/2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["2/29/2023", "2023-10-07", "1/1/23", "1/1/2023 ", "1/1/0000", "", None]
        ),
    },
    terms: {
        "Été x_1, a+b\ufeffÉTÉ 42": ["été", "x_1", "été", "42"],
        "a + b": [],
        None: [],
    },
    trimmed: {" \t a b\r": "a b", "\u00a0a": "\u00a0a"},
    folder_of: {"a/b/c.py": "a/b", "c.py": "", "/c.py": "", "a\nb/c": "a\nb"},
    code_shapes: {
        "a = 1\n\n# it's\nif iffy:\r\n\tb(a)\nend": [
            "_=1\nif_:\n_(_)",
            "if_:\n_(_)\n_",
        ],
        'a = \'#\' + "\\"#"  # note\nb = None': ['_=""+""\n_=None'],
        '"""two\n# "lines" """': ['""'],
        "# only a note": [],
        None: [],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    texts_df = frame(spark, [(text,) for text in CASES[function]], "text STRING")
    assert (
        dict(texts_df.select("text", function(F.col("text"))).collect())
        == CASES[function]
    )


def test_week_starts_on_monday(spark):
    days_df = frame(spark, [(date(2024, 1, day),) for day in (1, 7, 8)], "day DATE")
    assert [row[0].day for row in days_df.select(week_start("day")).collect()] == [
        1,
        1,
        8,
    ]


def test_ceil_fraction_does_not_round_up_exact_integers(spark):
    counts_df = frame(spark, [(25,), (26,), (0,)], "n BIGINT")
    result_df = counts_df.select(ceil_fraction_of(F.col("n"), Fraction(7, 25)))
    assert [row[0] for row in result_df.collect()] == [7, 8, 0]


def test_fraction_sort_key_orders_beyond_double_precision_and_preserves_ties(spark):
    large_int = 10**17
    rows = [(large_int, large_int + 1), (large_int + 1, large_int + 2), (7, 3), (14, 6)]
    fractions_df = frame(spark, rows, "a LONG, b LONG")
    keys = [
        row[0]
        for row in fractions_df.select(
            fraction_sort_key(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert keys[0] < keys[1] < keys[2] == keys[3]
