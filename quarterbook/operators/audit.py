"""Audit reports on delivered archives and stored data, built from the warehouse manifest and tables."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import DataFrame

from quarterbook.catalog import TableSpec
from quarterbook.functions.sql import (
    case_by_key,
    first_matching_name,
    aliased_columns,
    quoted,
    quoted_list,
    explode_records,
)
from quarterbook.operators import integrity
from quarterbook.operators.cleaning import EXTRAS_COLUMN, Tables
from quarterbook.operators.joins import union_all
from quarterbook.sources.literals import create_local_df

_COLUMN_KEY = ["table_name", "quarter", "column_name"]


def deliveries(
    manifest_df: DataFrame, tables: Tables, expected_by_quarter: Mapping[str, bool]
) -> DataFrame:
    """Return total, corrupt and resent archive counts and the integrity status for each quarter.

    Covers every delivered quarter and every key of `expected_by_quarter`, whose values say whether a
    delivery is expected. A quarter with no archives has status 'NO_ARCHIVE'. An archive counts as resent
    if another has the same SHA-256.
    """
    archive_aggs = aliased_columns(
        corrupt="every(status = 'corrupt')",
        sha256="max(sha256)",
        failed="count_if(status = 'schema_failed')",
    )
    count_exprs = {
        "archive_count": "count(*)",
        "corrupt_count": "count_if(corrupt)",
        "resent_count": "count(sha256) - count(DISTINCT sha256)",
        "schema_failures": "sum(failed)",
    }
    delivered_df = (
        manifest_df.groupBy("quarter", "archive_id")
        .agg(*archive_aggs)
        .groupBy("quarter")
        .agg(*aliased_columns(count_exprs))
    )
    calendar_df = create_local_df(
        manifest_df.sparkSession,
        list(expected_by_quarter.items()),
        "quarter string, expected boolean",
    )
    quarters_df = calendar_df.join(delivered_df, "quarter", "full").join(
        integrity.check_integrity(tables), "quarter", "left"
    )
    all_tables_expr = (
        f"array({quoted_list(spec.name for spec in integrity.LINKED_TABLES)})"
    )
    report_columns = aliased_columns(
        expected="expected IS TRUE",
        status="IF(archive_count IS NULL, 'NO_ARCHIVE', coalesce(status, 'SKIPPED'))",
        **{name: f"coalesce({name}, 0)" for name in count_exprs},
        missing_tables=f"coalesce(missing_tables, {all_tables_expr})",
    )
    return quarters_df.select(
        "quarter", *report_columns, "duplicate_filing_ids", "num_orphans", "pre_orphans"
    )


def audit_stored_columns(manifest_df: DataFrame, tables: Tables) -> DataFrame:
    """Profile each column in the loaded headers by table and quarter: its kind, archive count and non-null count.

    The tables must include `EXTRAS_COLUMN`. Minimum and maximum values are computed only for extra columns.
    """

    def profile_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("quarter").agg(
            *aliased_columns({name: f"count({name})" for name in spec.columns})
        )
        unpivot_expr = explode_records(
            {"column_name": quoted(name), "filled_rows": name} for name in spec.columns
        )
        agg_exprs = aliased_columns(
            filled_rows="count(value)", min_value="min(value)", max_value="max(value)"
        )
        extra_values_df = df.selectExpr(
            "quarter", f"explode({EXTRAS_COLUMN}) AS (column_name, value)"
        )
        extra_stats_df = extra_values_df.groupBy("quarter", "column_name").agg(
            *agg_exprs
        )
        stats_df = extra_stats_df.unionByName(
            counts_df.select("quarter", unpivot_expr), allowMissingColumns=True
        )
        return stats_df.select("*", *aliased_columns(table_name=quoted(spec.name)))

    def build_kind_expr(spec: TableSpec) -> str:
        columns_by_kind = {"required": spec.required, "optional": spec.columns}
        return first_matching_name(
            {
                kind: f"column_name IN ({quoted_list(columns)})"
                for kind, columns in columns_by_kind.items()
            },
            "extra",
        )

    headers_df = manifest_df.filter("status = 'loaded'").selectExpr(
        "*", "explode(column_names) AS column_name"
    )
    profile_df = (
        headers_df.groupBy(_COLUMN_KEY)
        .count()
        .join(union_all(starmap(profile_columns, tables.items())), _COLUMN_KEY, "left")
    )
    report_columns = aliased_columns(
        kind=case_by_key(
            "table_name", {spec.name: build_kind_expr(spec) for spec in tables}
        ),
        archive_count="count",
        filled_rows="coalesce(filled_rows, 0)",
    )
    return profile_df.select(*_COLUMN_KEY, *report_columns, "min_value", "max_value")
