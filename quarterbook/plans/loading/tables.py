"""Jobs that clean the raw tables and write them partitioned by quarter."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.catalog import (
    FACTS,
    FILINGS,
    PRESENTATION,
    TABLES,
    TAXONOMY,
    TableSpec,
    select_tables,
)
from quarterbook.functions.sql import case_by_key, aliased_columns, quoted
from quarterbook.operators.cleaning import (
    EXTRAS_COLUMN,
    clean_table,
    replace_null_tokens,
    standardise_columns,
    with_extra_columns,
)
from quarterbook.operators.joins import union_all
from quarterbook.operators.profiling import downcast_numeric_types
from quarterbook.operators.quality import validate
from quarterbook.session import run_concurrently, tuned
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.warehouse import (
    TEXT_MANIFEST,
    TEXT_QUARANTINE,
    VALIDATION,
    Load,
    Warehouse,
)
from quarterbook.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# (quarter, table), where None selects all.
Selection = tuple[str | None, str | None]

# Staged rollout for the initial load: one table of one quarter, then progressively wider selections.
ROLLOUT: Sequence[Selection] = (
    ("2024q1", "num"),
    ("2024q1", None),
    ("1999q1", None),
    (None, "sub"),
    (None, None),
)


def load_raw_tables(
    source: DataFolder,
    warehouse: Warehouse,
    quarter: str | None = None,
    table: str | None = None,
    checks: bool = False,
    keep_extra: bool = False,
) -> str | None:
    """Clean and write each selected table and quarter, skipping any that are empty or already stored.

    With `checks`, the validation report for those rows is also written. For text files, the load includes
    their manifest and malformed lines. Returns the load name, or None if there was nothing to write.
    Raises `SchemaError` before anything is written if a table is missing a required column.
    """
    standardised_tables = {
        spec: standardise_columns(raw_df, spec)
        for spec, raw_df in source.all_delivered(select_tables(table)).items()
    }
    load = Load(warehouse)
    loaded_tables = {}
    manifest_dfs = []
    quarantine_dfs = []

    def write_table(spec: TableSpec) -> None:
        stored_quarters = warehouse.quarters(spec)
        text_files = source.text_files.get(spec)
        if quarter in stored_quarters:
            log.info("Quarter %s of %s is stored already", quarter, spec.name)
            return
        is_new = (
            ~col("quarter").isin(*stored_quarters)
            if quarter is None
            else col("quarter") == quarter
        )
        new_rows_df = (
            text_files.rows(keep_extra) if text_files else standardised_tables[spec]
        ).filter(is_new)
        if not new_rows_df.isEmpty():
            prepared_df = (
                with_extra_columns(new_rows_df, spec) if keep_extra else new_rows_df
            )
            load.add_table(
                spec,
                clean_table(
                    prepared_df,
                    spec,
                    keep=(EXTRAS_COLUMN, "quarter") if keep_extra else ("quarter",),
                ),
            )
            loaded_tables[spec] = new_rows_df
        elif quarter is not None:
            log.warning("Quarter %s of %s was not delivered", quarter, spec.name)
        if text_files:
            new_files_df = (
                text_files.manifest()
                .filter(is_new)
                .subtract(warehouse.records(TEXT_MANIFEST).drop("load"))
            )
            if not new_files_df.isEmpty():
                manifest_dfs.append(new_files_df)
                quarantine_dfs.append(
                    text_files.quarantine().join(
                        new_files_df.select("file"), "file", "left_semi"
                    )
                )

    run_concurrently(
        source.spark, *(partial(write_table, spec) for spec in standardised_tables)
    )
    if manifest_dfs:
        load.add_records(TEXT_MANIFEST, union_all(manifest_dfs))
        load.add_records(TEXT_QUARANTINE, union_all(quarantine_dfs))
    if checks and loaded_tables:
        with tuned(source.spark, source.task_settings(list(loaded_tables))):
            load.add_records(VALIDATION, validate(loaded_tables))
    return load.name if load.publish() else None


def _count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows by table, quarter and the `load` that wrote them."""
    table_dfs = (
        warehouse.table(spec).select(
            *aliased_columns(table_name=quoted(spec.name)), "quarter", "load"
        )
        for spec in TABLES
    )
    return (
        union_all(table_dfs)
        .groupBy("table_name", "quarter", "load")
        .agg(*aliased_columns(rows_stored="count(*)"))
    )


def load_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarter: str | None = None,
    table: str | None = None,
    keep_extra: bool = False,
) -> DataFrame:
    """Validate, clean and write the raw tables, optionally for one quarter or table, and return stored row counts."""
    warehouse = Warehouse(resolve_output_folder(spark, output))
    source = DataFolder(spark, data_dir, quarter)
    load_name = load_raw_tables(
        source, warehouse, quarter, table, checks=True, keep_extra=keep_extra
    )
    is_new = col("load").eqNullSafe(load_name).alias("is_new")
    return _count_stored_rows(warehouse).select(
        "table_name", "quarter", is_new, "rows_stored"
    )


def load_selected_quarters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selections: Sequence[Selection] = ROLLOUT,
) -> DataFrame:
    """Load the selections in order, and list each stored table and quarter with the call that wrote it."""
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(resolve_output_folder(spark, output))
    call_by_load = {}
    for call_number, (quarter, table) in enumerate(selections, 1):
        call_by_load[load_raw_tables(source, warehouse, quarter, table) or ""] = str(
            call_number
        )
    written_by_call = aliased_columns(written_by_call=case_by_key("load", call_by_load))
    return _count_stored_rows(warehouse).select(
        "table_name", "quarter", *written_by_call, "rows_stored"
    )


def _clean_and_store(
    spark: SparkSession, data_dir: str, output: str | None, spec: TableSpec
) -> DataFrame:
    warehouse = Warehouse(resolve_output_folder(spark, output))
    load_raw_tables(DataFolder(spark, data_dir), warehouse, table=spec.name)
    return warehouse.table(spec).select(*spec.columns, "quarter")


def clean_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rename, trim and cast the raw filings, write them by quarter and return the stored table."""
    return _clean_and_store(spark, data_dir, output, FILINGS)


def clean_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rename, trim and cast the raw facts, write them by quarter and return the stored table."""
    return _clean_and_store(spark, data_dir, output, FACTS)


def clean_taxonomy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rename and trim the raw tag definitions, write them by quarter and return the stored table."""
    return _clean_and_store(spark, data_dir, output, TAXONOMY)


def clean_presentation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rename and trim the raw statement lines, write them by quarter and return the stored table."""
    return _clean_and_store(spark, data_dir, output, PRESENTATION)


def compact_table(
    spark: SparkSession, data_dir: str, table: str = FACTS.name
) -> DataFrame:
    """Clean a raw table for memory-constrained readers, converting null tokens to null and downcasting numbers."""
    (spec,) = select_tables(table)
    return downcast_numeric_types(
        clean_table(
            replace_null_tokens(DataFolder(spark, data_dir).delivered(spec)), spec
        )
    )
