"""Strict parsers for raw string columns. Malformed values become null instead of raising an error.

Trimming by a character set and regex matching both copy every value. The parsers used on the facts table
therefore try a cheap fast path for the common format and fall back to the general path for other values.
"""

from __future__ import annotations

from quarterbook.functions.arithmetic import finite_or_default
from quarterbook.functions.sql import quoted

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_INTEGER_PATTERN = "[+-]?[0-9]++"
_DECIMAL_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_PLAIN_DECIMAL_PATTERN = r"^-?[0-9]{1,30}+[.]?[0-9]{0,30}+\z"
_DATE_PATTERN = "(?!0000)[0-9]{8}"
_DAYS_IN_MONTH = "31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31"
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _trim_whitespace(text: str) -> str:
    return f"btrim({text}, {quoted(WHITE_SPACE)})"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z'"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    last_byte = f"substring(CAST({text} AS BINARY), -1)"
    has_visible_ascii_ends = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"IF({has_visible_ascii_ends}, {text}, {_trim_whitespace(text)})"


def parse_integer(text: str, sql_type: str = "int") -> str:
    """Parse an optionally signed integer that fits in `sql_type`."""
    return f"IF({_matches_pattern(text, _INTEGER_PATTERN)}, try_cast({_trim_whitespace(text)} AS {sql_type}), NULL)"


def to_double(text: str) -> str:
    """Parse a finite decimal number with an optional sign, fraction and exponent."""
    fallback = finite_or_default(f"try_cast({_trim_whitespace(text)} AS DOUBLE)")
    return (
        f"CASE WHEN {text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' THEN CAST({text} AS DOUBLE) "
        f"WHEN {_matches_pattern(text, _DECIMAL_PATTERN)} THEN {fallback} END"
    )


def _parse_date(text: str) -> str:
    iso_date = f"overlay(overlay({_trim_whitespace(text)} PLACING '-' FROM 7 FOR 0) PLACING '-' FROM 5 FOR 0)"
    return f"IF({_matches_pattern(text, _DATE_PATTERN)}, try_cast({iso_date} AS DATE), NULL)"


def to_date(text: str) -> str:
    """Parse a valid calendar date in yyyyMMdd format."""
    date_int = f"try_cast({text} AS INT)"
    year = f"{date_int} DIV 10000"
    month = f"{date_int} DIV 100 % 100"
    day = f"{date_int} % 100"
    # An eight-byte string that casts to an eight-digit integer can only contain digits.
    is_eight_digits = f"{date_int} >= 10000000 AND octet_length({text}) = 8"
    is_valid_every_year = (
        f"{day} > 0 AND {day} <= get(array(0, {_DAYS_IN_MONTH}), int({month}))"
    )
    return f"IF({is_eight_digits} AND {is_valid_every_year}, make_date({year}, {month}, {day}), {_parse_date(text)})"


def to_timestamp(text: str) -> str:
    """Parse a valid yyyy-MM-dd HH:mm:ss timestamp as UTC, regardless of the session time zone."""
    return f"IF({_matches_pattern(text, _TIMESTAMP_PATTERN)}, try_cast(concat({_trim_whitespace(text)}, 'Z') AS TIMESTAMP), NULL)"


def parse_as_type(text: str, sql_type: str, use_fast_path: bool = True) -> str:
    """Parse the text as `sql_type`. Disabling `use_fast_path` gives a shorter expression with the same results."""
    if sql_type in ("int", "bigint"):
        return parse_integer(text, sql_type)
    parsers = {
        "string": strip if use_fast_path else _trim_whitespace,
        "date": to_date if use_fast_path else _parse_date,
        "double": to_double,
        "timestamp": to_timestamp,
    }
    return parsers[sql_type](text)
