"""Jobs that write the KPI table (`kpi_history` in the output folder), its version history, and the statements."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quarterbook.catalog import FILINGS, KPI_TABLE_KEY, TABLES
from quarterbook.operators import consolidation, facts, integrity, statements
from quarterbook.operators.cleaning import Tables
from quarterbook.operators.consolidation import Consolidation
from quarterbook.operators.joins import join_null_safe
from quarterbook.plans.kpis.stages import build_consolidation
from quarterbook.plans.loading.archives import ingest_archives
from quarterbook.session import DEFAULT_SPARK_CONF, run_concurrently, tuned
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.files import Location
from quarterbook.sources.published import (
    KeyedTable,
    SnapshotStore,
    ReportTable,
    get_kpi_table,
)
from quarterbook.sources.warehouse import Warehouse
from quarterbook.sources.workspace import (
    ScratchFolder,
    materialise,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _store_kpis(
    cleaned_tables: Tables,
    settings: DataFolder,
    output_folder: Location,
    stamp: str | None = None,
) -> None:
    """Overwrite the KPI table and `consolidation_report`. Skip both writes if there are no KPI rows."""
    spark = output_folder.spark
    pipeline = Consolidation.of(
        cleaned_tables, settings.tag_dictionary(), settings.tag_rules()
    )
    inventory_df = integrity.build_quarter_inventory(cleaned_tables)
    with ScratchFolder(spark) as scratch:
        filing_kpis_df, quarters = run_concurrently(
            spark,
            lambda: scratch.keep(pipeline.filing_kpis(scratch)),
            inventory_df.collect,
        )
        skipped_folders = {
            row.quarter: row.status for row in sorted(quarters) if row.status != "ready"
        }
        if skipped_folders:
            log.warning("Folders left out of the consolidation: %s", skipped_folders)
        if filing_kpis_df.isEmpty():
            log.warning("No quarter yields any KPI; nothing is written")
            return

        def write_report() -> None:
            summary = {
                **consolidation.summarise_consolidation(filing_kpis_df)
                .first()
                .asDict(),
                "skipped_folders": skipped_folders,
            }
            log.info("Consolidated: %s", summary)
            report_store = SnapshotStore(output_folder / "consolidation_report")
            report_store.replace_with(
                lambda snapshot_dir: (snapshot_dir / "report.json").create_json(summary)
            )

        run_concurrently(
            spark,
            lambda: get_kpi_table(output_folder).replace(
                consolidation.deduplicate_company_periods(filing_kpis_df), stamp
            ),
            write_report,
        )


def consolidate_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate all quarters into the stored KPI table, one row per company and period, and return it."""
    source = DataFolder(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    _store_kpis(source.all_cleaned(), source, output_folder)
    return get_kpi_table(output_folder).read()


def archives_to_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archives, write each quarter's integrity result, consolidate, and return the KPI table.

    Failed integrity checks do not fail the job. A rerun repeats only the stages whose input has changed.
    """
    source = DataFolder(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    ingest_archives(spark, data_dir, output_folder.path)
    warehouse = Warehouse(output_folder)
    warehouse_stamp = warehouse.edition().stamp
    cleaned_tables = {spec: warehouse.table(spec) for spec in TABLES}
    integrity_table = ReportTable(output_folder / "integrity")
    kpi_table = get_kpi_table(output_folder)
    if warehouse_stamp is None:
        log.warning("No archive has been delivered to %s", data_dir)
        return kpi_table.read()

    def run_integrity_checks() -> None:
        if not integrity_table.made_from(warehouse_stamp):
            integrity_table.replace(
                integrity.check_integrity(cleaned_tables), warehouse_stamp
            )
        for failure in integrity_table.read().filter("status = 'FAIL'").collect():
            log.warning("Integrity check failed: %s", failure.asDict())

    def consolidate_if_stale() -> None:
        stamp = f"{warehouse_stamp} {source.fingerprint('kpi_tags', 'kpi_rules')}"
        if not kpi_table.made_from(stamp):
            _store_kpis(cleaned_tables, source, output_folder, stamp)

    run_concurrently(spark, run_integrity_checks, consolidate_if_stale)
    return kpi_table.read()


def merge_deliveries(
    source: DataFolder, table: KeyedTable, stamp: str | None = None
) -> DataFrame:
    """Consolidate the source quarters, upsert rows that take precedence, and return each incoming row with its action.

    If the table does not exist yet, it is initialised from the source folder's KPI history.
    """

    def initialise_table() -> None:
        if not table.exists():
            table.replace(consolidation.deduplicate_company_periods(source.kpis()))

    def consolidate() -> DataFrame:
        return materialise(
            consolidation.deduplicate_company_periods(
                build_consolidation(source).filing_kpis()
            )
        )

    _, incoming_df = run_concurrently(source.spark, initialise_table, consolidate)
    actions_df = materialise(
        consolidation.classify_merge_actions(
            table.read(table.partitions_of(incoming_df)), incoming_df
        )
    )
    table.upsert(actions_df.filter("action != 'kept'").drop("action"), stamp)
    return actions_df


def merge_kpi_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly consolidated quarters into the stored KPI table, and return it with each row's `action`.

    Rows are kept or replaced whole. Only changed year partitions are rewritten, all in a single snapshot.
    """
    table = get_kpi_table(resolve_output_folder(spark, output))
    actions_df = merge_deliveries(DataFolder(spark, data_dir), table).select(
        *KPI_TABLE_KEY, "action"
    )
    return join_null_safe(table.read(), actions_df, KPI_TABLE_KEY, "left").fillna(
        {"action": "untouched"}
    )


def point_in_time_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the point-in-time (SCD Type 2) history of the KPI table, so that backtests avoid look-ahead bias.

    `valid_from` is inclusive and `valid_to` is exclusive. Filings without a filing date are excluded.
    """
    source = DataFolder(spark, data_dir)
    table = ReportTable(resolve_output_folder(spark, output) / "kpi_versions")
    with ScratchFolder(spark) as scratch:
        filing_kpis_df = build_consolidation(source).filing_kpis(scratch)
        table.replace(
            consolidation.build_version_history(
                filing_kpis_df, facts.deduplicate_filings(source.cleaned(FILINGS))
            )
        )
    return table.read()


def rebuild_statements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarter: str | None = None,
) -> DataFrame:
    """Rebuild and write the financial statements for one or all quarters, with each line's labels and value."""
    table = ReportTable(resolve_output_folder(spark, output) / "statements")
    with ScratchFolder(spark) as scratch:
        lines_df = statements.rebuild(
            DataFolder(spark, data_dir, quarter).all_cleaned(), scratch
        )
        # Keep one writer open per quarter partition so that tasks can skip the sort before writing.
        max_writers = (
            int(spark.conf.get(_MAX_WRITERS_SETTING))
            or DEFAULT_SPARK_CONF[_MAX_WRITERS_SETTING]
        )
        with tuned(spark, {_MAX_WRITERS_SETTING: str(max_writers)}):
            table.replace(lines_df, partition_by="quarter")
    return table.read(lines_df.schema)
