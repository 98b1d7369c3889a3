"""Streaming jobs over KPI rows, which may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarterbook.catalog import KPI_TABLE_SCHEMA
from quarterbook.functions.finance import ALERT_REPORT, KPI_PRESENCE_MASK
from quarterbook.functions.sql import aliased_columns
from quarterbook.operators import distress
from quarterbook.operators.companies import is_eligible
from quarterbook.operators.joins import build_sized_lookup
from quarterbook.operators.risk_model import PROBABILITIES
from quarterbook.plans.risk.model import pinned_model
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.files import Location
from quarterbook.sources.published import KeyedTable
from quarterbook.sources.workspace import ScratchFolder, resolve_output_folder
from quarterbook.streaming.drain import run_to_completion

_COMPANY_BUCKETS = 16

_PERIOD_STRUCT = (
    "struct(report_period, filing_id, revenue, gross_profit, operating_income)"
)
_PERIOD_TYPE = "struct<report_period date, filing_id string, revenue double, gross_profit double, operating_income double>"
_ALERTS_SCHEMA = (
    f"company_name string, seen bigint, latest {_PERIOD_TYPE}, previous {_PERIOD_TYPE}, "
    "report_period date, previous_period date, revenue_growth_pct double, opex_growth_pct double, "
    "margin_compression boolean, negative_leverage boolean, sales_contraction boolean, alert_count int"
)


def get_alerts_table(folder: Location) -> KeyedTable:
    """Return the table with one row per company: its KPI presence bitmask (`seen`), latest two periods and alerts."""
    bucket_expr = f"pmod(hash(company_name), {_COMPANY_BUCKETS})"
    return KeyedTable(
        folder / "operating_alerts", _ALERTS_SCHEMA, ["company_name"], bucket_expr
    )


def update_alerts(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of KPI rows with the stored state, upserting only the companies in the batch."""
    batch_marker = f"batch {batch_id}"
    if table.made_from(batch_marker):
        return
    period_columns = aliased_columns(
        seen=KPI_PRESENCE_MASK,
        period=f"IF(report_period IS NULL, NULL, {_PERIOD_STRUCT})",
    )
    periods_df = batch.filter("company_name IS NOT NULL").select(
        "company_name", *period_columns
    )
    with ScratchFolder(table.spark) as scratch:
        if table.exists():
            existing_df = table.read(
                matching=build_sized_lookup(
                    scratch.keep(periods_df.select("company_name").distinct())
                )
            )
            periods_df = periods_df.union(
                existing_df.selectExpr(
                    "company_name", "seen", "explode(array(latest, previous))"
                )
            )
        table.append(_build_alert_rows(periods_df), batch_marker)


def _build_alert_rows(periods_df: DataFrame) -> DataFrame:
    # Aggregate to one row per company and date, so the number of dates bounds each window partition.
    daily_df = periods_df.groupBy("company_name", "period.report_period").agg(
        *aliased_columns(seen="bit_or(seen)", latest="max(period)")
    )
    window_spec = "PARTITION BY company_name ORDER BY report_period DESC NULLS LAST"
    window_columns = aliased_columns(
        seen=f"bit_or(seen) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        previous=f"lead(latest) OVER ({window_spec})",
        place=f"row_number() OVER ({window_spec})",
    )
    state_columns = "company_name", "seen", "latest", "previous"
    companies_df = (
        daily_df.select("company_name", "latest", *window_columns)
        .filter("place = 1")
        .select(*state_columns, "latest.*")
    )
    return companies_df.select(
        *state_columns, "report_period", *aliased_columns(ALERT_REPORT)
    )


def stream_operating_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each company's latest-period alerts, and return the alerts for eligible companies."""
    folder = resolve_output_folder(spark, output)
    table = get_alerts_table(folder)
    stream_df = DataFolder(spark, data_dir).stream(
        "kpi_history", KPI_TABLE_SCHEMA, files_per_batch
    )
    run_to_completion(
        stream_df.writeStream.foreachBatch(partial(update_alerts, table)),
        folder,
        "operating_alerts",
    )
    eligible_df = table.read().filter(
        f"{is_eligible('seen')} AND report_period IS NOT NULL"
    )
    return eligible_df.select("company_name", "report_period", *ALERT_REPORT)


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score new filings with the saved distress model, append them to a table, and return that table.

    The first run copies the model into the output folder, and later runs score with that copy.
    Spark's file sink logs the files of each committed batch, so a restart does not duplicate rows.
    """
    source = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    stream_df = distress.serving_inputs(
        source.stream("kpi_history", KPI_TABLE_SCHEMA, files_per_batch)
    )
    predictions_df = pinned_model(source, model, folder).score(stream_df)
    scores_df = predictions_df.select(
        "filing_id", "risk_label", "predicted_label", *PROBABILITIES
    )
    path = (folder / "filing_scores").path
    run_to_completion(
        scores_df.writeStream.format("parquet").option("path", path),
        folder,
        "filing_scores",
    )
    return spark.read.schema(scores_df.schema).parquet(path)
