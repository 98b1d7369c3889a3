"""Tests that number and name formatting matches Python's built-in formatting."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from quarterbook.functions import names
from quarterbook.functions.arithmetic import percent_of_total
from quarterbook.sources.literals import create_local_df

_rng = random.Random(3)
MAGNITUDES = [
    0.0,
    0.004,
    0.005,
    0.05,
    0.125,
    0.375,
    0.5,
    1.005,
    2.5,
    2.675,
    999.5,
    1e3,
    999_999.5,
    1e6,
    999_999_999.0,
    1e9,
    562949953421312.25,
    70368744177664.984375,
    2.0**53 + 2,
    1.2345678901234567e18,
    *(i / 1000 for i in range(5, 3000, 10)),
    *(10 ** _rng.uniform(-4, 18.5) for _ in range(2000)),
]
VALUES = [None, *MAGNITUDES, *(-magnitude for magnitude in MAGNITUDES)]


def format_money(amount: float) -> str:
    return (
        f"${amount / 1e9:.2f} B"
        if amount >= 1e9
        else f"${amount / 1e6:.2f} M" if amount >= 1e6 else f"${amount:,.0f}"
    )


def format_compact_money(amount: float) -> str:
    for unit, decimals, suffix in ((1e9, 2, "B"), (1e6, 1, "M"), (1e3, 0, "K")):
        if amount >= unit:
            return f"${amount / unit:.{decimals}f}{suffix}"
    return f"${amount:.0f}"


def evaluate_sql_expr(spark, values, sql_type, sql_expr) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.selectExpr(sql_expr).collect()]


def test_percent_of_total_rounds_half_to_even(spark):
    counts = list(range(0, 4001, 3))
    expected = [float(round(Fraction(100 * count, 4000), 2)) for count in counts]
    assert (
        evaluate_sql_expr(spark, counts, "bigint", percent_of_total("x", "4000"))
        == expected
    )


def test_title_case(spark):
    texts = [
        "D'ÉCO-3X L.P.",
        "ZORBA.COM, INC.",
        "mcKAY & o'NEIL",
        "",
        " A  B ",
        "ΟΔΟΣ ΑΣ",
        "STRAßE",
        "東京ABC",
        "A_B/C",
    ]
    assert evaluate_sql_expr(spark, texts, "string", names.title_case("x")) == [
        text.title() for text in texts
    ]


def test_short_names(spark):
    cases = {
        "ZORBA HOLDINGS INC.": "Zorba",
        "ZORBA HOLDINGS, INC.": "Zorba Holdings,",
        "Group co": "Group Co",
        " ONE\xa0TWO  inc THREE FOUR": "One Two Three",
        " ": "",
    }
    assert evaluate_sql_expr(spark, cases, "string", names.short_name("x")) == list(
        cases.values()
    )


def test_first_word(spark):
    assert evaluate_sql_expr(
        spark, ["\xa0ÉCO SA", " ", ""], "string", names.first_word("x")
    ) == ["éco", None, None]
