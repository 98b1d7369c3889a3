"""Row-level financial metric expressions for the KPI table."""

from __future__ import annotations

from quarterbook.catalog import KPIS
from quarterbook.functions.arithmetic import (
    one_if_null_or_zero,
    zero_if_null,
    percent,
    percent_change,
    safe_divide,
)
from quarterbook.functions.sql import bit_mask, first_matching_name

# Bit n is set when the n-th KPI is not null.
KPI_PRESENCE_MASK = bit_mask(f"{kpi} IS NOT NULL" for kpi in KPIS)

FISCAL_LABEL = "concat('FY', fiscal_year, ' ', fiscal_period)"

FREE_CASH_FLOW = f"(operating_cash_flow - {zero_if_null('capex')})"

RATIOS = {
    "gross_margin_pct": percent("gross_profit", "revenue"),
    "ebitda_margin_pct": percent("ebitda", "revenue"),
    "net_margin_pct": percent("net_income", "revenue"),
    "roa_pct": percent("net_income", "total_assets"),
    "debt_to_equity": safe_divide("total_liabilities", "equity"),
}

CASH_CONVERSION = {
    "fcf_or_zero": zero_if_null(FREE_CASH_FLOW),
    "fcf_conversion_pct": percent(zero_if_null(FREE_CASH_FLOW), "ebitda"),
}

# DuPont decomposition of return on equity. `defaulted` flags rows where a null or zero amount was replaced with 1.
DUPONT = {
    "margin_pct": percent(zero_if_null("net_income"), one_if_null_or_zero("revenue")),
    "asset_turnover": safe_divide(
        one_if_null_or_zero("revenue"), one_if_null_or_zero("total_assets")
    ),
    "equity_multiplier": safe_divide(
        one_if_null_or_zero("total_assets"), one_if_null_or_zero("equity")
    ),
    "roe_pct": percent(zero_if_null("net_income"), one_if_null_or_zero("equity")),
    "defaulted": "(revenue != 0 AND total_assets != 0 AND equity != 0) IS NOT TRUE",
}

_ACCRUAL_PCT = percent("net_income - operating_cash_flow", "total_assets")

ACCRUALS = {
    "accrual_pct": _ACCRUAL_PCT,
    "accrual_status": first_matching_name(
        {
            "INSUFFICIENT DATA": f"{_ACCRUAL_PCT} IS NULL",
            "ACCRUAL WARNING": f"{_ACCRUAL_PCT} > 10",
            "CASH ACCRETIVE": f"{_ACCRUAL_PCT} < -10",
        },
        otherwise="SAFE",
    ),
}

# The expressions below also require `previous`, a struct column with the company's preceding period.
OPERATING_GROWTH = {
    "revenue_growth_pct": percent_change("revenue", "previous.revenue"),
    "opex_growth_pct": percent_change(
        "revenue - operating_income", "previous.revenue - previous.operating_income"
    ),
}

PREVIOUS_GROSS_MARGIN = percent("previous.gross_profit", "previous.revenue")

ALERTS = {
    "margin_compression": f"({RATIOS['gross_margin_pct']} < {PREVIOUS_GROSS_MARGIN}) IS TRUE",
    "negative_leverage": f"({OPERATING_GROWTH['opex_growth_pct']} > {OPERATING_GROWTH['revenue_growth_pct']}) IS TRUE",
    "sales_contraction": f"({OPERATING_GROWTH['revenue_growth_pct']} < 0) IS TRUE",
}

ALERT_REPORT = {
    "previous_period": "previous.report_period",
    **OPERATING_GROWTH,
    **ALERTS,
    "alert_count": " + ".join(f"int({flag})" for flag in ALERTS.values()),
}
