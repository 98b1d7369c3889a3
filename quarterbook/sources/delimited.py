"""Parse tab-separated files with a header, where the columns and their order vary between files.

Spark's CSV reader matches columns by position across files and interprets quote characters, so
lines are split here instead. There is no type inference: all fields remain strings until cleaning.
"""

from __future__ import annotations

import logging
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from quarterbook.catalog import TABLES, TableSpec
from quarterbook.functions.parsing import strip
from quarterbook.functions.sql import (
    case_by_key,
    pushdown_barrier,
    map_expr,
    aliased_columns,
    quoted,
    quoted_list,
)
from quarterbook.operators.cleaning import EXTRAS_COLUMN, SchemaError
from quarterbook.operators.joins import join_lookup, build_sized_lookup
from quarterbook.sources import unzip
from quarterbook.sources.files import Location
from quarterbook.sources.workspace import materialise

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = case_by_key(
    "table_name", {spec.name: f"array({quoted_list(spec.required)})" for spec in TABLES}
)

_RENAMES = case_by_key(
    "table_name",
    {
        spec.name: map_expr({raw: quoted(name) for raw, name in spec.renames.items()})
        for spec in TABLES
    },
)


def parse_headers(df: DataFrame) -> DataFrame:
    """Replace `header` with normalised `column_names` and the `missing_columns` for the row's `table_name`."""
    normalised_expr = f"transform(split(header, '\t'), name -> lower(replace({strip('name')}, ' ', '_')))"
    renamed_expr = f"transform({normalised_expr}, name -> coalesce(try_element_at({_RENAMES}, name), name))"
    missing_expr = f"array_except({REQUIRED_COLUMNS}, column_names)"
    return (
        df.select("*", *aliased_columns(column_names=renamed_expr))
        .select("*", *aliased_columns(missing_columns=missing_expr))
        .drop("header")
    )


def locate_fields(headers: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each column's index in `column_names`, computed once per header rather than once per line."""
    index_exprs = {
        f"{name}_at": f"int(array_position(column_names, {quoted(name)})) - 1"
        for name in spec.columns
    }
    return headers.select(
        "*", *aliased_columns(index_exprs, expected_fields="size(column_names)")
    )


def field_count_expr(line_col: str) -> str:
    """Build a SQL expression that counts a line's fields. Empty lines are not data and evaluate to null."""
    return f"IF({line_col} != '', octet_length({line_col}) - octet_length(replace({line_col}, '\t', '')) + 1, NULL)"


def split_lines(
    lines: DataFrame, spec: TableSpec, *passthrough_cols: str, keep_extra: bool = False
) -> DataFrame:
    """Split each `line` into the table's columns, converting empty fields to null.

    Lines whose field count does not match the header are dropped.
    """
    column_exprs = {
        name: f"nullif(get(fields, {name}_at), '')" for name in spec.columns
    }
    if keep_extra:
        extra_names_expr = (
            f"array_except(column_names, array({quoted_list(spec.columns)}))"
        )
        value_expr = strip("nullif(fields[array_position(column_names, name) - 1], '')")
        column_exprs[EXTRAS_COLUMN] = (
            f"map_from_entries(transform({extra_names_expr}, name -> struct(name, {value_expr})))"
        )
    split_df = lines.select("*", pushdown_barrier(fields="split(line, '\t')"))
    return split_df.filter("size(fields) = expected_fields").select(
        *aliased_columns(column_exprs), *passthrough_cols
    )


class TextFiles:
    """Reader for `<table>.txt` files at any depth under `<root>/<quarter>/`, for one quarter or all of them.

    Unlike archives, large text files are split across tasks. Every data line of a file with a valid header
    goes to either `rows` or `quarantine`, and `manifest` reports on every file.
    """

    def __init__(self, root: Location, spec: TableSpec, quarter: str | None = None):
        self._spec = spec
        lines = _read_lines(root, spec, quarter)
        header_cols = aliased_columns(
            first_line="min_by(line, place)",
            header="trim(LEADING '\N{BYTE ORDER MARK}' FROM min_by(line, place))",
            table_name=quoted(spec.name),
            quarter=_quarter_from_path("file", root),
        )
        first_split_lines = _with_line_position(lines.filter("split_start = 0"))
        self._headers = materialise(
            locate_fields(
                parse_headers(first_split_lines.groupBy("file").agg(*header_cols)), spec
            )
        )
        valid_headers = build_sized_lookup(
            self._headers.filter("size(missing_columns) = 0").drop("missing_columns")
        )
        self._data = join_lookup(lines, valid_headers, ["file"])

        # Header lines repeated later in the file are not data either.
        is_valid = "found_fields = expected_fields AND line != first_line"
        lines_with_counts = join_lookup(
            _with_line_position(lines), valid_headers, ["file"]
        ).withColumn("found_fields", F.expr(field_count_expr("line")))
        rejected_cols = aliased_columns(
            odd=f"IF(line != '' AND NOT ({is_valid}), struct(place, found_fields, line), NULL)"
        )
        grouped_lines = lines_with_counts.groupBy(
            "file", "table_name", "expected_fields", "split_start", *rejected_cols
        )
        self._tally = materialise(
            grouped_lines.agg(
                *aliased_columns(
                    lines="count(*)", first="min(place)", good=f"count_if({is_valid})"
                )
            )
        )

    def rows(self, keep_extra: bool = False) -> DataFrame:
        """Return a raw table of the well-formed lines from files that have all required columns."""
        return split_lines(
            self._data.filter("line != first_line"),
            self._spec,
            "quarter",
            keep_extra=keep_extra,
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, with line numbers, from files that have all required columns."""
        splits = self._tally.groupBy("file", "split_start").agg(
            *aliased_columns(size="sum(lines)", first="min(first)")
        )
        offset_expr = (
            "sum(size) OVER (PARTITION BY file ORDER BY split_start) - size - first + 1"
        )
        line_offsets = splits.select(
            "file", "split_start", *aliased_columns(shift=offset_expr)
        )
        rejected_lines = self._tally.filter("odd IS NOT NULL").join(
            line_offsets, ["file", "split_start"]
        )
        columns = (
            "odd.place + shift AS line_no",
            "expected_fields",
            "odd.found_fields",
            "odd.line AS line_text",
        )
        return rejected_lines.selectExpr("file", "table_name", *columns).filter(
            "line_no > 1"
        )

    def manifest(self) -> DataFrame:
        """Return each file's status ('loaded' or 'schema_failed') and its accepted and rejected line counts."""
        counts = self._tally.groupBy("file").agg(
            *aliased_columns(good="sum(good)", rejected="count(odd) - 1")
        )
        summary_cols = aliased_columns(
            status="IF(size(missing_columns) > 0, 'schema_failed', 'loaded')",
            rows_written="coalesce(good, 0)",
            lines_rejected="coalesce(rejected, 0)",
        )
        files = self._headers.join(counts, "file", "left")
        return files.select(
            "file", "table_name", "quarter", *summary_cols, "missing_columns"
        )

    def check(self) -> None:
        """Raise `SchemaError` if a file lacks a required column, and log a warning if lines were rejected."""
        schema_failure_expr = "min(IF(status = 'loaded', NULL, struct(file, array_join(missing_columns, ', ') AS missing)))"
        schema_failure, rejected_count = (
            self.manifest()
            .selectExpr(schema_failure_expr, "sum(lines_rejected)")
            .first()
        )
        if schema_failure:
            raise SchemaError(
                f"{schema_failure.file} lacks the required columns: {schema_failure.missing}"
            )
        if rejected_count:
            log.warning(
                "Left out %d malformed lines of %s; a load quarantines them",
                rejected_count,
                self._spec.name,
            )


def _read_lines(root: Location, spec: TableSpec, quarter: str | None) -> DataFrame:
    reader = root.spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"{spec.name}.txt", lineSep="\n"
    )
    lines = reader.text(root.path).select(
        *aliased_columns(
            file="_metadata.file_path",
            line="IF(endswith(value, '\r'), left(value, length(value) - 1), value)",
            split_start="_metadata.file_block_start",
        )
    )
    if quarter is None:
        return lines
    # Spark uses the path filter to prune the file listing, so non-matching files are never opened.
    quarter_path = urlparse((root / unzip.safe_name(quarter)).uri()).path
    return lines.filter(col("file").contains(f"{quarter_path}/"))


def _with_line_position(lines: DataFrame) -> DataFrame:
    """Add a `place` column that numbers lines consecutively within each file split."""
    return lines.withColumn("place", monotonically_increasing_id())


def _quarter_from_path(path_col: str, root: Location) -> str:
    """Build a SQL expression for a file's top-level folder under `root`, decoding URI and extraction escapes."""
    folder_expr = f"split_part(parse_url({path_col}, 'PATH'), '/', {urlparse(root.uri()).path.count('/') + 2})"
    decoded_expr = rf"regexp_replace(url_decode(replace({folder_expr}, '+', '%2B')), r'^%(?=\.*\z)', '')"
    escapes = unzip.PATH_ESCAPES.items()
    return reduce(
        lambda expr, escape: f"replace({expr}, '{escape[1]}', chr({ord(escape[0])}))",
        escapes,
        decoded_expr,
    )
