"""SQL helpers shared by the expression builders and the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(
    exprs: Mapping[str, str] | None = None, **extra_exprs: str
) -> list[Column]:
    """Return one column per expression, aliased to its key, for `select` and `agg`."""
    return [
        F.expr(f"{expr} AS `{name}`")
        for name, expr in {**(exprs or {}), **extra_exprs}.items()
    ]


def quoted(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(quoted, values))


def matching_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in the given order."""
    names = ", ".join(
        f"IF({condition}, {quoted(name)}, '')" for name, condition in conditions.items()
    )
    return f"array_remove(array({names}), '')"


def first_matching_name(conditions: Mapping[str, str], otherwise: str) -> str:
    """Build a CASE expression that returns the first name whose condition is true, or `otherwise`."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {quoted(otherwise)} END"


def case_by_key(key: str, exprs: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up the string value of `key` in `exprs`. Unmatched keys yield null."""
    branches = " ".join(
        f"WHEN {quoted(name)} THEN {expr}" for name, expr in exprs.items()
    )
    return f"CASE {key} {branches} END"


def map_expr(exprs: Mapping[str, str]) -> str:
    """Build a map from each name to the value of its expression."""
    return (
        "map("
        + ", ".join(f"{quoted(name)}, {expr}" for name, expr in exprs.items())
        + ")"
    )


def bit_mask(conditions: Iterable[str]) -> str:
    """Build a bigint bitmask in which bit n is set when the n-th condition is true."""
    return (
        "("
        + " | ".join(
            f"IF({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(conditions)
        )
        + ")"
    )


def record(fields: Mapping[str, str]) -> str:
    """Build a struct with one named field per expression."""
    return (
        "struct("
        + ", ".join(f"{expr} AS `{name}`" for name, expr in fields.items())
        + ")"
    )


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into one row per record, for unpivoting from wide to long format."""
    return F.expr(f"inline(array({', '.join(map(record, records))}))")


def pushdown_barrier(**exprs: str) -> Column:
    """Wrap expressions in a single-row generator to block predicate pushdown through them.

    Catalyst otherwise inlines a column's expression into every filter on it, evaluating expensive ones twice.
    """
    return explode_records([exprs])
