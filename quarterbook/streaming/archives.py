"""Streaming ingestion of archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.catalog import ARCHIVES_SCHEMA, TABLES
from quarterbook.functions.sql import aliased_columns, quoted
from quarterbook.operators.joins import union_all
from quarterbook.plans.loading.archives import load_archives
from quarterbook.sources.archives import filter_quarter_archives
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.warehouse import MANIFEST, Warehouse
from quarterbook.sources.workspace import resolve_output_folder
from quarterbook.streaming.drain import run_to_completion


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new archives into the cleaned tables, and return total archive and row counts per quarter and table.

    The manifest is committed atomically with the rows, so a replayed batch loads nothing twice.
    """
    folder = resolve_output_folder(spark, output)
    warehouse = Warehouse(folder)
    stream_df = filter_quarter_archives(
        DataFolder(spark, data_dir).stream(
            "quarter_zips", ARCHIVES_SCHEMA, files_per_batch
        )
    )
    run_to_completion(
        stream_df.writeStream.foreachBatch(
            lambda batch, _: load_archives(batch, warehouse)
        ),
        folder,
        "archives",
    )

    loaded_df = warehouse.records(MANIFEST).filter("status = 'loaded'")
    members_df = loaded_df.selectExpr("quarter", "table_name", "true AS is_member")
    table_dfs = (
        warehouse.table(spec).select(
            "quarter", *aliased_columns(table_name=quoted(spec.name), is_member="false")
        )
        for spec in TABLES
    )
    count_columns = aliased_columns(
        archives_loaded="count_if(is_member)", rows_stored="count_if(NOT is_member)"
    )
    return (
        union_all([members_df, *table_dfs])
        .groupBy("quarter", "table_name")
        .agg(*count_columns)
    )
