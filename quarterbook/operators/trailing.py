"""Derive single-quarter and trailing-year income figures from a mix of quarterly and annual periods.

Companies file three quarterly reports and one annual report, so Q4 is the annual value minus the first three quarters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.functions.sql import aliased_columns, quoted, record, explode_records
from quarterbook.operators.companies import filter_eligible_rows

INCOME_KPIS = (
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_income",
    "income_before_tax",
    "net_income",
)

_MONTHS_BACK = (3, 6, 9)
_IS_ANNUAL = "fiscal_period = 'FY'"
_IS_QUARTERLY = "fiscal_period IN ('Q1', 'Q2', 'Q3', 'Q4')"


def _with_prior_quarter_sums(
    df: DataFrame, prefix: str, value_exprs: dict[str, str]
) -> DataFrame:
    """Add `<prefix>_<kpi>` columns that sum each value over the company's latest rows from 3, 6 and 9 months earlier."""
    period_struct = record({"report_period": "report_period", **value_exprs})
    window_spec = "PARTITION BY company_name ORDER BY month_no"
    lag_exprs = {
        f"back_{months}": f"max({period_struct}) OVER ({window_spec} RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"
        for months in _MONTHS_BACK
    }
    sum_exprs = {
        f"{prefix}_{kpi}": " + ".join(f"{lag_column}.{kpi}" for lag_column in lag_exprs)
        for kpi in value_exprs
    }
    return df.select("*", *aliased_columns(lag_exprs)).select(
        *df.columns, *aliased_columns(sum_exprs)
    )


def compute_trailing_income(kpis_df: DataFrame) -> DataFrame:
    """Return the stored, single-quarter and trailing-year values per eligible company, period and income KPI.

    A derived value is null if it depends on a missing period or value, or if its row is neither
    quarterly nor annual. Each company's window size is bounded by the number of calendar periods.
    """
    month_index = aliased_columns(
        month_no="year(report_period) * 12 + month(report_period)"
    )
    income_df = filter_eligible_rows(kpis_df).select(
        "company_name", "report_period", "fiscal_period", *INCOME_KPIS, *month_index
    )
    income_df = _with_prior_quarter_sums(
        income_df,
        "filed",
        {kpi: f"IF({_IS_QUARTERLY}, {kpi}, NULL)" for kpi in INCOME_KPIS},
    )
    quarter_exprs = {
        kpi: f"CASE WHEN {_IS_QUARTERLY} THEN {kpi} WHEN {_IS_ANNUAL} THEN {kpi} - filed_{kpi} END"
        for kpi in INCOME_KPIS
    }
    unpivot_expr = explode_records(
        {
            "kpi": quoted(kpi),
            "stored_value": kpi,
            "quarter_value": quarter_exprs[kpi],
            "trailing_value": f"CASE WHEN {_IS_ANNUAL} THEN {kpi} WHEN {_IS_QUARTERLY} THEN {kpi} + earlier_{kpi} END",
        }
        for kpi in INCOME_KPIS
    )
    return _with_prior_quarter_sums(income_df, "earlier", quarter_exprs).select(
        "company_name", "report_period", unpivot_expr
    )
