"""Clean raw tables by standardising column names, trimming strings and enforcing types.

Cleaning is a single projection. It never drops, merges or shuffles rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DataType, NumericType, StringType

from quarterbook.catalog import TableSpec
from quarterbook.functions.arithmetic import finite_or_default
from quarterbook.functions.parsing import WHITE_SPACE, parse_as_type, strip
from quarterbook.functions.sql import map_expr, aliased_columns

Tables = Mapping[TableSpec, DataFrame]

# Holds source columns that are not in the catalogue, keyed by name. A map accepts any column name
# and keeps the schema the same across source layouts.
EXTRAS_COLUMN = "extra_columns"
EXTRAS_COLUMN_TYPE = "map<string, string>"

# Strings that common CSV readers treat as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# With more columns, fast-path parsing would make the generated method too long for the JIT compiler.
_MAX_FAST_PATH_COLUMNS = 12


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def standardise_column_name(name: str, spec: TableSpec) -> str:
    """Trim a header name, replace spaces with underscores, lower-case it, then apply the spec's renames."""
    name = name.strip(WHITE_SPACE).replace(" ", "_").lower()
    return spec.renames.get(name, name)


def standardise_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Standardise column names and add missing optional columns as null, leaving values unchanged.

    Raises `SchemaError` if a required column is missing.
    """
    column_names = [standardise_column_name(name, spec) for name in df.columns]
    missing_required = [name for name in spec.required if name not in column_names]
    if missing_required:
        raise SchemaError(
            f"Table '{spec.name}' lacks the required columns: {', '.join(missing_required)}"
        )
    renamed_df = df if column_names == df.columns else df.toDF(*column_names)
    missing_optional = {
        name: "string(NULL)" for name in spec.columns if name not in column_names
    }
    return (
        renamed_df.select("*", *aliased_columns(missing_optional))
        if missing_optional
        else renamed_df
    )


def cast_expr(
    name: str, source_type: DataType, target: str, use_fast_path: bool = True
) -> str:
    """Build the SQL expression that casts a column to the `target` type, without reparsing already typed values."""
    if isinstance(source_type, NumericType) and target == "double":
        return finite_or_default(f"double({name})")
    if isinstance(source_type, NumericType) and target in ("int", "bigint"):
        return f"try_cast({name} AS {target})"
    if isinstance(source_type, StringType):
        return parse_as_type(name, target, use_fast_path)
    return (
        name
        if source_type.simpleString() == target
        else parse_as_type(f"string({name})", target, use_fast_path)
    )


def build_cleaning_exprs(standardised_df: DataFrame, spec: TableSpec) -> dict[str, str]:
    """Map each catalogue column of a standardised table to the SQL expression that cleans it."""
    use_fast_path = len(spec.fields) <= _MAX_FAST_PATH_COLUMNS
    source_types = {field.name: field.dataType for field in standardised_df.schema}
    return {
        name: cast_expr(name, source_types[name], target_type, use_fast_path)
        for name, target_type in spec.types.items()
    }


def clean_table(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ("quarter",)
) -> DataFrame:
    """Return the cleaned columns, followed by the `keep` columns unchanged. Cleaning is idempotent."""
    standardised_df = standardise_columns(df, spec)
    return standardised_df.select(
        *aliased_columns(build_cleaning_exprs(standardised_df, spec)), *keep
    )


def with_extra_columns(standardised_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `EXTRAS_COLUMN` if it is missing, populated with the unknown columns as trimmed strings."""
    if EXTRAS_COLUMN in standardised_df.columns:
        return standardised_df
    unknown_columns = [
        name
        for name in standardised_df.columns
        if name not in (*spec.columns, "quarter")
    ]
    extras_expr = map_expr(
        {
            name: strip(f"string(`{name.replace('`', '``')}`)")
            for name in unknown_columns
        }
    )
    return standardised_df.withColumn(
        EXTRAS_COLUMN, expr(extras_expr).cast(EXTRAS_COLUMN_TYPE)
    )


def replace_null_tokens(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null. This is opt-in, since NA is also a country code."""
    string_columns = [
        name
        for name, sql_type in df.dtypes
        if sql_type == "string" and name != "quarter"
    ]
    return df.withColumns(
        {name: when(~df[name].isin(*tokens), df[name]) for name in string_columns}
    )
