"""Reports on KPI completeness by company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.operators import companies, missingness
from quarterbook.sources.csv_export import CsvExport
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.files import Location
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import resolve_output_folder

_STATISTICS_TABLE = "company_missingness"


def company_missingness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each company's missing-KPI statistics to CSV, then read them back and return them."""
    export = CsvExport(resolve_output_folder(spark, output) / _STATISTICS_TABLE)
    export.replace(missingness.compute_statistics(DataFolder(spark, data_dir).kpis()))
    return export.read(missingness.STATISTICS_SCHEMA)


def company_kpi_gaps(
    spark: SparkSession,
    data_dir: str,
    statistics: str | None = None,
    company: str | None = None,
) -> DataFrame:
    """Report which KPIs are always missing, sometimes missing or complete, for one or all companies.

    `statistics` is the output folder of an earlier `company_missingness` run. If omitted, the statistics
    are read from the data folder, falling back to running that job when there are none.
    """
    export = CsvExport(Location(spark, statistics or data_dir) / _STATISTICS_TABLE)
    if statistics is None and not export.exists():
        statistics_df = company_missingness(spark, data_dir)
    else:
        statistics_df = export.read(missingness.STATISTICS_SCHEMA)
    return missingness.unpivot_kpi_gaps(
        statistics_df
        if company is None
        else statistics_df.filter(col("company_name") == company)
    )


def _load_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies.summarise_companies(DataFolder(spark, data_dir).kpis())


def eligible_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the companies that report enough KPIs to appear on the company and market pages."""
    return companies.get_eligible_companies(DataFolder(spark, data_dir).kpis())


def empty_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all companies that never report any KPI."""
    return missingness.find_empty_companies(_load_company_totals(spark, data_dir))


def sparse_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies missing 15 or more KPIs by their missing-KPI count, and list ten from each group."""
    return missingness.find_sparse_companies(_load_company_totals(spark, data_dir))


def complete_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies that report every KPI at least once, and list the first 30."""
    return missingness.find_complete_companies(_load_company_totals(spark, data_dir))


def company_search(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Search companies by name, returning no match, one match or a short list for each search.

    Uses the regex `pattern` if given, then the literal `text`, and otherwise the folder's `name_searches`.
    """
    if pattern is not None:
        return missingness.search_pattern(
            _load_company_totals(spark, data_dir), pattern
        )
    if text is None:
        searches_df = DataFolder(spark, data_dir).name_searches()
    else:
        searches_df = create_local_df(
            spark, [(1, text)], "search_id bigint, search_text string"
        )
    return missingness.search(_load_company_totals(spark, data_dir), searches_df)
