"""Company analyses over the KPI table. Each covers all eligible companies unless `company` is specified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.catalog import FILINGS
from quarterbook.operators import (
    commentary,
    company_analysis,
    identity,
    peers,
    trailing,
)
from quarterbook.sources.csv_export import CsvExport
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import resolve_output_folder

# Default peers, in order of preference, for requests that do not specify one.
PREFERRED_PEERS = ("QUORVANDEL SYSTEMS INC", "HALDRIMOVE CORP")


def _load_assessment(
    spark: SparkSession, data_dir: str, company: str | None
) -> DataFrame:
    return company_analysis.assess_companies(DataFolder(spark, data_dir).kpis(company))


def company_overview(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Return each company's latest headline figures, earnings quality, alerts, type, strengths and concerns."""
    return _load_assessment(spark, data_dir, company).select(
        *company_analysis.OVERVIEW_COLUMNS
    )


def company_scorecard(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Format each company's heading and latest headline figures as display strings."""
    return company_analysis.format_scorecard(_load_assessment(spark, data_dir, company))


def strengths_and_concerns(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """List each company's strengths and concerns from its latest returns, leverage, margins and alerts."""
    return _load_assessment(spark, data_dir, company).select(
        "company_name", "report_period", "strengths", "concerns"
    )


def company_commentary(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Generate commentary on each company's type, data gaps, earnings quality, strengths and concerns."""
    return commentary.sentences(_load_assessment(spark, data_dir, company))


def company_history_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    company: str | None = None,
) -> DataFrame:
    """Export the statement histories as CSV, grouped by company and sorted oldest first, and return them."""
    history_df = company_analysis.build_history(
        DataFolder(spark, data_dir).kpis(company)
    )
    export = CsvExport(resolve_output_folder(spark, output) / "company_history")
    export.replace(
        history_df.repartition("company_name").sortWithinPartitions(
            "company_name", "report_period"
        )
    )
    return export.read(history_df.schema)


def company_history_display(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Format the statement histories for display as currency amounts, percentages and multiples."""
    return company_analysis.display(
        company_analysis.build_history(DataFolder(spark, data_dir).kpis(company))
    )


def company_growth(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Compare each company's latest period with its previous one, metric by metric."""
    return company_analysis.compute_growth(DataFolder(spark, data_dir).kpis(company))


def dupont_analysis(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Decompose return on equity into margin, asset turnover and leverage for every period."""
    return company_analysis.compute_dupont(DataFolder(spark, data_dir).kpis(company))


def accrual_quality(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Grade the earnings quality of every period by its accruals."""
    return company_analysis.compute_accruals(DataFolder(spark, data_dir).kpis(company))


def operating_alerts(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Flag margin compression, negative operating leverage and declining sales in every period."""
    return company_analysis.compute_alerts(DataFolder(spark, data_dir).kpis(company))


def company_type_profile(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Classify each company by name and form type, and indicate whether its missing core metrics are expected."""
    return company_analysis.build_type_profile(
        DataFolder(spark, data_dir).kpis(company)
    )


def trend_series(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Return the income, cash and capital time series in long format for charting."""
    return company_analysis.build_trend_series(
        DataFolder(spark, data_dir).kpis(company)
    )


def trailing_year_income(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Convert mixed annual and quarterly income figures to single-quarter and trailing-year values."""
    return trailing.compute_trailing_income(DataFolder(spark, data_dir).kpis(company))


def peer_comparison(
    spark: SparkSession,
    data_dir: str,
    preferred_peers: Sequence[str] = PREFERRED_PEERS,
    company: str | None = None,
    peer: str | None = None,
) -> DataFrame:
    """Compare two companies' latest figures, selecting a peer where needed.

    Compares `company` with `peer`, or processes the folder's `peer_requests` if no company is given. If both
    are specified, only their rows are read, and the result is empty unless both are eligible.
    """
    source = DataFolder(spark, data_dir)
    if company is None and peer is not None:
        raise ValueError("A peer needs a company to be compared with")
    if company is None:
        return peers.compare(source.kpis(), source.peer_requests(), preferred_peers)
    kpis_df = (
        source.kpis()
        if peer is None
        else source.kpis().filter(col("company_name").isin(company, peer))
    )
    request_df = create_local_df(
        spark,
        [(1, company, peer)],
        "request_id bigint, focus_name string, peer_name string",
    )
    return peers.compare(kpis_df, request_df, preferred_peers)


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted company directory with display names, short names and export file names."""
    return company_analysis.build_company_directory(DataFolder(spark, data_dir).kpis())


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link names and IDs across renames and re-registrations to identify histories that are split when grouped by name."""
    source = DataFolder(spark, data_dir)
    columns = "company_id", "company_name"
    return identity.assign_identity_groups(
        source.cleaned(FILINGS).select(*columns).union(source.kpis().select(*columns))
    )
