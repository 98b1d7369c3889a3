"""Market analyses of the eligible companies in the KPI table. Quarters use the format '2022Q3'."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.catalog import FILINGS
from quarterbook.operators import industries, market
from quarterbook.sources.data_folder import DataFolder


def market_overview(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    current: str | None = None,
    prior: str | None = None,
) -> DataFrame:
    """Rank the top ten companies by growth and by stability, for all or selected quarters and metrics."""
    return market.build_leaderboards(
        DataFolder(spark, data_dir).kpis(), metric, current, prior
    )


def metric_matrix(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    current: str | None = None,
    prior: str | None = None,
) -> DataFrame:
    """Return all metrics for the latest or selected quarter's top companies, each rated good, bad or neutral."""
    return market.build_metric_matrix(
        DataFolder(spark, data_dir).kpis(), metric, current, prior
    )


def leader_tables(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    current: str | None = None,
    prior: str | None = None,
) -> DataFrame:
    """Pivot the latest or selected quarter's leaderboards, with metrics as rows and the top ten as columns."""
    return market.pivot_metric_matrix(
        metric_matrix(spark, data_dir, metric, current, prior)
    )


def market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 14 market metrics and the calendar quarter for every company and period."""
    return market.metrics(DataFolder(spark, data_dir).kpis())


def market_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available quarters, each with its prior quarter and trailing four quarters."""
    return market.build_calendar(DataFolder(spark, data_dir).kpis())


def quarter_snapshot(
    spark: SparkSession,
    data_dir: str,
    current: str | None = None,
    companies: Sequence[str] | None = None,
) -> DataFrame:
    """Return the 14 market metrics per company and calendar quarter, optionally filtered by either."""
    kpis_df = DataFolder(spark, data_dir).kpis()
    return market.build_snapshot(
        (
            kpis_df
            if companies is None
            else kpis_df.filter(col("company_name").isin(*companies))
        ),
        current,
    )


def market_movers(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    current: str | None = None,
    prior: str | None = None,
) -> DataFrame:
    """Compute every company's change in each ranking metric, quarter over quarter or between two given quarters."""
    return market.compute_metric_changes(
        DataFolder(spark, data_dir).kpis(), metric=metric, current=current, prior=prior
    )


def market_movers_year_ago(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    current: str | None = None,
) -> DataFrame:
    """Compute every company's year-over-year change in each ranking metric."""
    return market.compute_metric_changes(
        DataFolder(spark, data_dir).kpis(),
        quarters_back=4,
        metric=metric,
        current=current,
    )


def market_stability(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    current: str | None = None,
) -> DataFrame:
    """Compute each company's trailing four-quarter stability, for all or selected ranking metrics and quarters."""
    return market.compute_stability(DataFolder(spark, data_dir).kpis(), metric, current)


def industry_benchmarks(
    spark: SparkSession, data_dir: str, current: str | None = None
) -> DataFrame:
    """Return each company's rank within its industry and the industry median, per quarter and ranking metric."""
    source = DataFolder(spark, data_dir)
    return industries.compute_benchmarks(
        source.kpis(), source.cleaned(FILINGS), current
    )
