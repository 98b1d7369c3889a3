"""Safe arithmetic expressions: undefined results yield null instead of an error or infinity."""

from __future__ import annotations


def finite_or_default(value: str, otherwise: str = "NULL") -> str:
    """Return the value, or `otherwise` if it is null, infinite or NaN."""
    return f"IF(abs({value}) < double('Infinity'), {value}, {otherwise})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null if either operand is null or the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage."""
    return f"({safe_divide(numerator, denominator)} * 100)"


def percent_change(current: str, previous: str) -> str:
    """Return the percent change relative to `abs(previous)`, so a smaller loss counts as an increase."""
    return percent(f"({current}) - ({previous})", f"abs({previous})")


def percent_of_total(count: str, total: str) -> str:
    """Return a count as a percentage of a total, rounded half to even to two decimal places."""
    return f"bround(try_divide(100D * {count}, {total}), 2)"


def zero_if_null(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0D)"


def one_if_null_or_zero(value: str) -> str:
    """Replace null or 0 with 1 so the value is safe to divide by."""
    return f"IF({value} != 0, {value}, 1D)"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp the value to [low, high]. Unlike `greatest` and `least`, this preserves nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
