"""Tests string parsing against a Python reference implementation. The malformed inputs are synthetic."""

from __future__ import annotations

import math
import re
from datetime import date, datetime, timezone

import pytest

from quarterbook.functions.parsing import WHITE_SPACE, parse_as_type
from quarterbook.sources.literals import create_local_df
from tests.compare import settings

EDGE_CASE_STRINGS = [
    "",
    "0",
    "-0",
    "+7",
    "007",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775808",
    "1.5",
    "-.5",
    "5.",
    ".",
    "+",
    "--1",
    "12E+3",
    "1e-400",
    "1e308",
    "1e309",
    "9" * 400,
    "1,250",
    "(500)",
    "12d",
    "3f",
    "0x1p3",
    "NaN",
    "Infinity",
    "inf",
    "1 2",
    "1\x01",
    "\x1f1",
    "١٢٣",
    "1_000",
    "20240229",
    "20230229",
    "00000101",
    "00010101",
    "99991231",
    "2024131",
    "+2024013",
    "+20240131",
    "020240131",
    "2024-01-31",
    "~x~",
    "é",
    "NA",
    "a  b",
    "\u200bx",
    "2024-03-10 02:30:00",
    "2024-02-30 10:00:00",
    "2024-05-01 24:00:00",
    "2024-05-01T10:00:00",
    "2024-05-01 10:00:00.5",
]
PADDINGS = [("", ""), (" ", "\n"), ("\xa0", "\N{IDEOGRAPHIC SPACE}")]
PADDED_STRINGS = [
    None,
    *(left + text + right for text in EDGE_CASE_STRINGS for left, right in PADDINGS),
]


def parse_in_python(text: str | None, sql_type: str):
    if text is None:
        return None
    text = text.strip(WHITE_SPACE)
    try:
        if sql_type == "string":
            return text
        if sql_type in ("int", "bigint") and re.fullmatch("[+-]?[0-9]+", text):
            limit = 2**31 if sql_type == "int" else 2**63
            return int(text) if -limit <= int(text) < limit else None
        if sql_type == "double" and re.fullmatch("[-+.0-9eE]+", text):
            return float(text) if math.isfinite(float(text)) else None
        if sql_type == "date" and re.fullmatch("[0-9]{8}", text):
            return date(int(text[:4]), int(text[4:6]), int(text[6:]))
        if sql_type == "timestamp":
            return int(
                datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
                .replace(tzinfo=timezone.utc)
                .timestamp()
            )
    except ValueError:
        pass
    return None


def parse_in_spark(spark, texts, sql_type, use_fast_paths=True) -> dict:
    sql_expr = parse_as_type("text", sql_type, use_fast_paths)
    sql_expr = f"unix_seconds({sql_expr})" if sql_type == "timestamp" else sql_expr
    df = create_local_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return dict(df.selectExpr("text", sql_expr).collect())


@pytest.mark.parametrize("shortcuts", [True, False])
@pytest.mark.parametrize(
    "sql_type", ["string", "int", "bigint", "double", "date", "timestamp"]
)
def test_parses_edge_case_strings(spark, sql_type, shortcuts):
    assert parse_in_spark(spark, PADDED_STRINGS, sql_type, shortcuts) == {
        text: parse_in_python(text, sql_type) for text in PADDED_STRINGS
    }


def test_date_parsing_for_all_month_and_day_combinations(spark):
    years = 1900, 2000, 2023, 2024
    texts = [
        f"{year}{month:02d}{day:02d}"
        for year in years
        for month in range(15)
        for day in range(34)
    ]
    assert parse_in_spark(spark, texts, "date") == {
        text: parse_in_python(text, "date") for text in texts
    }


@pytest.mark.parametrize("sql_type", ["int", "double", "date", "timestamp"])
def test_parsing_is_independent_of_time_zone_and_ansi_mode(spark, sql_type):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert parse_in_spark(spark, PADDED_STRINGS, sql_type) == {
            text: parse_in_python(text, sql_type) for text in PADDED_STRINGS
        }


def test_all_whitespace_characters_are_trimmed(spark):
    texts = [f"{space}a{space}b{space}" for space in WHITE_SPACE]
    assert parse_in_spark(spark, texts, "string") == {
        text: text[1:-1] for text in texts
    }
