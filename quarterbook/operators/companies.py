"""Company eligibility filters and the base views of the KPI table used by the analyses.

Companies are identified by an exact match on a non-null name. A company is ineligible if 15 or more
KPIs are missing from all of its filings, which is typical of funds and shell companies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterbook.catalog import KPIS
from quarterbook.functions.finance import KPI_PRESENCE_MASK
from quarterbook.functions.sql import aliased_columns, record
from quarterbook.operators.ranking import top_n_per_group

MISSING_KPI_THRESHOLD = 15

_HAS_COMPANY_NAME = "company_name IS NOT NULL"
_HAS_REPORT_PERIOD = "report_period IS NOT NULL"
_LATEST_FIRST_ORDER = "report_period DESC, filing_id DESC"
_COMPANY_WINDOW = f"PARTITION BY company_name ORDER BY {_LATEST_FIRST_ORDER}"


def unreported_kpi_count(presence_mask: str) -> str:
    """Build the SQL expression that counts the KPIs missing from a company's bitmask of reported KPIs."""
    return f"({len(KPIS)} - bit_count({presence_mask}))"


def is_eligible(presence_mask: str) -> str:
    return f"{unreported_kpi_count(presence_mask)} < {MISSING_KPI_THRESHOLD}"


def summarise_companies(kpis_df: DataFrame) -> DataFrame:
    """Return each company's filing count, number of never-reported KPIs and latest period."""
    agg_exprs = aliased_columns(
        total_filings="count(*)",
        fully_missing_kpis_count=unreported_kpi_count(f"bit_or({KPI_PRESENCE_MASK})"),
        latest_period="max(report_period)",
    )
    return kpis_df.filter(_HAS_COMPANY_NAME).groupBy("company_name").agg(*agg_exprs)


def get_eligible_companies(kpis_df: DataFrame) -> DataFrame:
    """Return the `summarise_companies` rows for eligible companies."""
    return summarise_companies(kpis_df).filter(
        f"fully_missing_kpis_count < {MISSING_KPI_THRESHOLD}"
    )


def get_ineligible_companies(kpis_df: DataFrame) -> DataFrame:
    return summarise_companies(kpis_df).filter(
        f"fully_missing_kpis_count >= {MISSING_KPI_THRESHOLD}"
    )


def filter_eligible_rows(kpis_df: DataFrame, require_period: bool = True) -> DataFrame:
    """Return the rows of eligible companies, for row-level analyses.

    The few ineligible companies are the small side of an anti-join, so the KPI rows are not shuffled
    as long as Spark considers that side small enough to broadcast.
    """
    filtered_df = kpis_df.filter(
        f"{_HAS_COMPANY_NAME} AND {_HAS_REPORT_PERIOD}"
        if require_period
        else _HAS_COMPANY_NAME
    )
    return filtered_df.join(
        get_ineligible_companies(kpis_df), "company_name", "left_anti"
    )


def get_latest_rows(kpis_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns for each eligible company's latest non-null period, using one partial aggregation."""
    fields = dict.fromkeys(["report_period", "filing_id", *columns])
    agg_exprs = aliased_columns(
        seen=f"bit_or({KPI_PRESENCE_MASK})",
        latest=f"max(IF({_HAS_REPORT_PERIOD}, struct({', '.join(fields)}), NULL))",
    )
    companies_df = (
        kpis_df.filter(_HAS_COMPANY_NAME).groupBy("company_name").agg(*agg_exprs)
    )
    return companies_df.filter(f"{is_eligible('seen')} AND latest IS NOT NULL").select(
        "company_name", "latest.*"
    )


def with_previous_period(
    periods_df: DataFrame, columns: Sequence[str] = KPIS
) -> DataFrame:
    """Add `previous`, a struct with the company's previous report period and that period's values for `columns`.

    Rows must have a non-null company name and report period. The KPI table has one row per company
    and period, so the number of periods bounds each window partition. Catalyst prunes unused fields.
    """
    previous_exprs = {
        name: f"lead({name}) OVER ({_COMPANY_WINDOW})"
        for name in ("report_period", *columns)
    }
    return periods_df.select("*", *aliased_columns(previous=record(previous_exprs)))


def get_latest_with_previous_period(
    kpis_df: DataFrame, columns: Sequence[str] = KPIS
) -> DataFrame:
    """Return the row for each eligible company's latest non-null period, with the `previous` struct added.

    See `with_previous_period`. Each task shuffles at most two rows per company.
    """
    latest_two_df = top_n_per_group(
        kpis_df.filter(f"{_HAS_COMPANY_NAME} AND {_HAS_REPORT_PERIOD}"),
        ["company_name"],
        _LATEST_FIRST_ORDER,
        2,
    )
    latest_df = (
        with_previous_period(latest_two_df, columns)
        .filter("position = 1")
        .drop("position")
    )
    return latest_df.join(
        get_ineligible_companies(kpis_df), "company_name", "left_anti"
    )
