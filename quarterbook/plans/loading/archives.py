"""Jobs that ingest, extract and audit the quarterly zip archives."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from quarterbook.catalog import FACTS, TABLES, TableSpec, select_tables
from quarterbook.functions.sql import case_by_key, aliased_columns
from quarterbook.operators import audit
from quarterbook.operators.cleaning import EXTRAS_COLUMN, clean_table
from quarterbook.operators.joins import join_lookup, build_sized_lookup, union_all
from quarterbook.operators.quality import validate
from quarterbook.session import run_concurrently
from quarterbook.sources import archives
from quarterbook.sources.data_folder import EXTRACTED, DataFolder
from quarterbook.sources.delimited import TextFiles
from quarterbook.sources.literals import create_empty_df
from quarterbook.sources.published import ReportTable
from quarterbook.sources.warehouse import (
    MANIFEST,
    QUARANTINE,
    VALIDATION,
    Load,
    Warehouse,
)
from quarterbook.sources.workspace import (
    ScratchFolder,
    materialise,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

BACKFILL_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)

EXPECTED_QUARTERS = tuple(
    f"{year}q{number}" for year in range(2023, 2026) for number in range(1, 5)
)

# Quarters are added to a batch until its archives reach this size. An interruption loses at most one batch.
LOAD_BYTES = 16 * 1024**3


def _find_pending_archives(
    archives_df: DataFrame, warehouse: Warehouse, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the metadata of pending archives, with the `tables` still to be loaded from each.

    A corrupt archive is retried once its version has changed.
    """
    requested_df = archives.with_requested_tables(
        archives_df.select("archive_id", "file_name", "version", "size_bytes"), specs
    )
    attempt_aggs = aliased_columns(
        tried="collect_list(struct(table_name, status, version))"
    )
    processed_tables_sql = "filter(tried, attempt -> attempt.status != 'corrupt' OR attempt.version <=> version).table_name"
    with_attempts_df = requested_df.join(
        warehouse.records(MANIFEST).groupBy("archive_id").agg(*attempt_aggs),
        "archive_id",
        "left",
    )
    pending_tables = aliased_columns(
        tables=f"coalesce(array_except(tables, {processed_tables_sql}), tables)"
    )
    return with_attempts_df.select(*requested_df.columns[:-1], *pending_tables).filter(
        "size(tables) > 0"
    )


def _iter_pending_batches(
    archives_df: DataFrame,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    load_bytes: int,
    scratch: ScratchFolder,
) -> Iterator[DataFrame]:
    """Yield the pending archives, with their content and `tables`, in batches of whole quarters."""
    is_incremental = warehouse.exists()
    pending_df = (
        scratch.keep(_find_pending_archives(archives_df, warehouse, specs))
        if is_incremental
        else archives_df
    )
    quarter_sizes = sorted(pending_df.groupBy("file_name").sum("size_bytes").collect())
    file_names, batch_bytes = [], 0
    for position, (file_name, quarter_bytes) in enumerate(quarter_sizes, 1):
        file_names = [*file_names, file_name]
        batch_bytes = batch_bytes + quarter_bytes
        if batch_bytes >= load_bytes or position == len(quarter_sizes):
            # This predicate is pushed down to the scan, which can then skip the files of other quarters.
            in_batch = col("file_name").isin(file_names)
            if is_incremental:
                pending_lookup = build_sized_lookup(
                    pending_df.filter(in_batch).select(
                        "archive_id", "version", "tables"
                    )
                )
                yield join_lookup(
                    archives_df.filter(in_batch),
                    pending_lookup,
                    ["archive_id", "version"],
                )
            else:
                yield archives.with_requested_tables(
                    archives_df.filter(in_batch), specs
                )
            file_names, batch_bytes = [], 0


def load_archives(
    archives_df: DataFrame,
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = TABLES,
    settings: archives.Settings | None = None,
    keep_extra: bool = False,
    load_bytes: int = LOAD_BYTES,
) -> list[str]:
    """Load the pending members of the archives from `filter_quarter_archives`, and return the load names.

    A backlog is published in several batches, so a restart resumes after the last completed one. A
    quarter's pending archives always share a batch, so duplicates are counted across all of them.
    """
    with ScratchFolder(warehouse.spark) as scratch:
        batches = _iter_pending_batches(
            archives_df, warehouse, specs, load_bytes, scratch
        )
        load_names = [
            _load_batch(
                archives.member_blocks(batch_df, settings), warehouse, specs, keep_extra
            )
            for batch_df in batches
        ]
    if not load_names:
        log.info("No archive is waiting to be loaded")
    return load_names


def _load_batch(
    blocks_df: DataFrame,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    keep_extra: bool,
) -> str:
    """Stage the blocks, write the tables and audit records concurrently, and publish them as one load."""
    load = Load(warehouse)
    with ScratchFolder(warehouse.spark) as scratch:
        blocks_df = scratch.keep(blocks_df, partition_by="table_name")
        read_tasks = (
            partial(archives.table_rows, blocks_df, spec, keep_extra) for spec in specs
        )
        raw_tables = dict(zip(specs, run_concurrently(warehouse.spark, *read_tasks)))
        passthrough_columns = [
            "archive_id",
            "quarter",
            *([EXTRAS_COLUMN] if keep_extra else []),
        ]

        def write_table(spec: TableSpec) -> None:
            load.add_table(
                spec, clean_table(raw_tables[spec], spec, keep=passthrough_columns)
            )

        def write_quarantine_and_manifest() -> None:
            line_checks_df = scratch.keep(archives.validate_lines(blocks_df))
            records = {
                QUARANTINE: archives.quarantine(line_checks_df),
                MANIFEST: archives.manifest(line_checks_df, keep_extra),
            }
            run_concurrently(
                warehouse.spark,
                *(partial(load.add_records, *record) for record in records.items()),
            )

        def write_validation_report() -> None:
            load.add_records(VALIDATION, validate(raw_tables))

        run_concurrently(
            warehouse.spark,
            write_validation_report,
            write_quarantine_and_manifest,
            *(partial(write_table, spec) for spec in specs),
        )
    load.publish()
    _log_load(warehouse, load.name)
    return load.name


def _log_load(warehouse: Warehouse, name: str) -> None:
    if not log.isEnabledFor(logging.INFO):
        return
    load_filter = col("load") == name
    totals = aliased_columns(
        members="count(*)", rows="sum(rows_written)", rejected="sum(lines_rejected)"
    )
    manifest_df = warehouse.records(MANIFEST).filter(load_filter)
    for row in sorted(
        manifest_df.groupBy("table_name", "status").agg(*totals).collect()
    ):
        log.info("%s %s: %d members, %d rows written, %d lines quarantined", *row)
    checks_df = (
        warehouse.records(VALIDATION)
        .filter(load_filter)
        .filter("stage = 'after' AND check_name != 'distinct'")
    )
    for row in sorted(
        checks_df.groupBy("table_name", "check_name").sum("value").collect()
    ):
        log.info("%s %s: %d", *row)


def _read_deliveries(source: DataFolder, quarter: str | None = None) -> DataFrame:
    archives_df = archives.filter_quarter_archives(source.archives(), quarter)
    if quarter is not None and archives_df.isEmpty():
        log.warning("Quarter %s has no archive in %s", quarter, source.root.path)
    return archives_df


def ingest_archives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarter: str | None = None,
    table: str | None = None,
    keep_extra: bool = False,
    load_bytes: int = LOAD_BYTES,
) -> DataFrame:
    """Ingest the archives into the four cleaned tables and return the manifest.

    A bad archive or member is recorded without failing the job. A rerun loads only new data and
    corrupt archives that have since been replaced.
    """
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(resolve_output_folder(spark, output))
    settings = archives.task_settings(source.root)
    load_archives(
        _read_deliveries(source, quarter),
        warehouse,
        select_tables(table),
        settings,
        keep_extra,
        load_bytes,
    )
    return warehouse.manifest().drop("version", "sha256", "column_names", "load")


def ingest_extra_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archives, preserving columns not in the catalogue, and list each stored quarter's columns.

    Extra values are stored by name in the `extra_columns` map, so later loads can add new columns.
    """
    output_folder = resolve_output_folder(spark, output)
    ingest_archives(spark, data_dir, output_folder.path, keep_extra=True)
    warehouse = Warehouse(output_folder)
    return audit.audit_stored_columns(
        warehouse.manifest(),
        {spec: warehouse.table(spec, with_extra=True) for spec in TABLES},
    )


def audit_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    expected: Sequence[str] = EXPECTED_QUARTERS,
    quarter: str | None = None,
) -> DataFrame:
    """Ingest the archives and report missing, corrupt or duplicate deliveries and table integrity per quarter.

    If `quarter` is given, only that quarter is loaded, checked and listed.
    """
    output_folder = resolve_output_folder(spark, output)
    ingest_archives(spark, data_dir, output_folder.path, quarter)
    warehouse = Warehouse(output_folder)
    quarter_filter = lit(True) if quarter is None else col("quarter") == quarter
    tables = {spec: warehouse.table(spec).filter(quarter_filter) for spec in TABLES}
    is_expected_by_quarter = {
        name: name in expected for name in (expected if quarter is None else [quarter])
    }
    return audit.deliveries(
        warehouse.manifest().filter(quarter_filter), tables, is_expected_by_quarter
    )


def archive_validation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archives and return each load's validation results from before and after cleaning."""
    output_folder = resolve_output_folder(spark, output)
    ingest_archives(spark, data_dir, output_folder.path)
    return (
        Warehouse(output_folder)
        .records(VALIDATION)
        .withColumn("load", expr("int(substring(load, 2, 6))"))
    )


def resume_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime | None] = (BACKFILL_CUTOFF, None, None),
) -> DataFrame:
    """Ingest the archives over several runs and return, for each archive, the run that loaded it and its row count.

    Each run reads the archives received before its cutoff, or all of them if it is None. The default
    is a backfill, a catch-up, and a final run that confirms nothing is pending.
    """
    warehouse = Warehouse(resolve_output_folder(spark, output))
    source = DataFolder(spark, data_dir)
    files_df = source.archives()
    settings = archives.task_settings(source.root)
    run_by_load = {"": "int(NULL)"}
    for run_number, cutoff in enumerate(cutoffs, 1):
        received_df = (
            files_df if cutoff is None else files_df.filter(col("received_at") < cutoff)
        )
        run_by_load |= dict.fromkeys(
            load_archives(
                archives.filter_quarter_archives(received_df),
                warehouse,
                settings=settings,
            ),
            str(run_number),
        )

    row_counts_df = (
        union_all(warehouse.table(spec).select("archive_id") for spec in TABLES)
        .groupBy("archive_id")
        .count()
    )
    loaded_in_run = aliased_columns(
        loaded_in_run=f"min(IF(status = 'corrupt', NULL, {case_by_key('load', run_by_load)}))"
    )
    archive_runs_df = (
        warehouse.records(MANIFEST).groupBy("archive_id", "quarter").agg(*loaded_in_run)
    )
    return archive_runs_df.join(row_counts_df, "archive_id", "left").select(
        *archive_runs_df.columns, *aliased_columns(rows_stored="coalesce(count, 0)")
    )


def unpack_archives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarter: str | None = None,
) -> DataFrame:
    """Extract every archive to `extracted/<quarter>/<archive_id>/` and list its members.

    Corrupt archives are flagged and produce no files. Archives that are already extracted are skipped.
    """
    source = DataFolder(spark, data_dir)
    target = resolve_output_folder(spark, output) / EXTRACTED
    return materialise(
        archives.extract_members(_read_deliveries(source, quarter), source.root, target)
    )


def read_extracted_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the archives and read cleaned facts from the text files, which are splittable across tasks.

    As with archives, a bad file or line does not fail the job. In the output folder, `extracted_manifest`
    lists every file and `extracted_quarantine` holds the malformed lines.
    """
    output_folder = resolve_output_folder(spark, output)
    if (
        unpack_archives(spark, data_dir, output_folder.path)
        .filter("status = 'extracted'")
        .isEmpty()
    ):
        return create_empty_df(spark, FACTS.schema)
    text_files = TextFiles(output_folder / EXTRACTED, FACTS)
    run_concurrently(
        spark,
        lambda: ReportTable(output_folder / "extracted_manifest").replace(
            text_files.manifest()
        ),
        lambda: ReportTable(output_folder / "extracted_quarantine").replace(
            text_files.quarantine()
        ),
    )
    return clean_table(text_files.rows(), FACTS)


def _read_member_blocks(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[TableSpec],
    headers_only: bool = False,
) -> DataFrame:
    source = DataFolder(spark, data_dir)
    requested_df = archives.with_requested_tables(_read_deliveries(source), specs)
    return archives.member_blocks(
        requested_df, archives.task_settings(source.root), headers_only
    )


def archive_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the header of every table file in the archives and report missing and extra columns."""
    return archives.check_headers(
        _read_member_blocks(spark, data_dir, TABLES, headers_only=True)
    )


def read_archive_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned facts directly from the archives, handling both old and new schemas."""
    # Rebalance the blocks so that a very large archive is spread across all tasks, avoiding skew.
    raw_facts_df = archives.table_rows(
        _read_member_blocks(spark, data_dir, [FACTS]).hint("rebalance"), FACTS
    )
    return clean_table(raw_facts_df, FACTS, keep=("archive_id", "quarter")).select(
        "archive_id", "quarter", *FACTS.columns
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines with the wrong number of fields, along with the metadata needed to trace their source."""
    quarantine_table = ReportTable(
        resolve_output_folder(spark, output) / "malformed_lines"
    )
    quarantine_table.replace(
        archives.malformed_lines(_read_member_blocks(spark, data_dir, TABLES))
    )
    return quarantine_table.read()
