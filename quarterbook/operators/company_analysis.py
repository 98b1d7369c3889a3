"""Metrics for the company page, computed for all eligible companies in a KPI table at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.functions import names
from quarterbook.functions.arithmetic import zero_if_null, percent_change
from quarterbook.functions.finance import (
    ACCRUALS,
    ALERT_REPORT,
    ALERTS,
    CASH_CONVERSION,
    DUPONT,
    FISCAL_LABEL,
    FREE_CASH_FLOW,
    RATIOS,
)
from quarterbook.functions.formatting import money, multiple, percentage
from quarterbook.functions.sql import (
    first_matching_name,
    aliased_columns,
    matching_names,
    quoted,
    quoted_list,
    explode_records,
)
from quarterbook.operators.companies import (
    get_eligible_companies,
    filter_eligible_rows,
    get_latest_rows,
    get_latest_with_previous_period,
    with_previous_period,
)
from quarterbook.operators.ranking import number_rows

_COMPANY_PERIOD_KEY = ("company_name", "report_period")
_METRIC_EXPRS = {**RATIOS, **CASH_CONVERSION}

# The display formatter for each metric in the statement history.
HISTORY_FORMATTERS = {
    "revenue": money,
    "gross_margin_pct": percentage,
    "ebitda_margin_pct": percentage,
    "net_margin_pct": percentage,
    "total_assets": money,
    "total_liabilities": money,
    "equity": money,
    "debt_to_equity": multiple,
    "operating_cash_flow": money,
    "fcf_or_zero": money,
    "fcf_conversion_pct": percentage,
}

GROWTH_METRICS = (
    "revenue",
    "net_income",
    "gross_margin_pct",
    "ebitda_margin_pct",
    "net_margin_pct",
    "debt_to_equity",
    "fcf_or_zero",
    "fcf_conversion_pct",
)

CHART_SERIES = {
    "income": {
        "revenue": "revenue",
        "gross_profit": "gross_profit",
        "net_income": "net_income",
    },
    "cash": {
        "operating_cash_flow": "operating_cash_flow",
        "capex_outflow": f"0 - {zero_if_null('capex')}",
        "fcf": FREE_CASH_FLOW,
    },
    "capital": {"total_liabilities": "total_liabilities", "equity": "equity"},
}

STRENGTH_RULES = {
    "earnings_quality": "accrual_status = 'SAFE'",
    "strong_roe": "roe_pct > 15",
    "low_leverage": "debt_to_equity < 0.5",
    "high_ebitda_margin": "ebitda_margin_pct > 20",
}

CONCERN_RULES = {
    "accrual_warning": "accrual_status = 'ACCRUAL WARNING'",
    "low_roe": "roe_pct < 5",
    "high_leverage": "debt_to_equity > 1.5",
    "low_ebitda_margin": "ebitda_margin_pct < 5",
    **{alert: alert for alert in ALERTS},
}

# The metrics that an ordinary operating company is expected to report.
CORE_METRICS = (
    "revenue",
    "cost_of_revenue",
    "receivables",
    "payables",
    "inventory",
    "capex",
)

# Company types that explain missing metrics, in order of precedence. Each maps to the column to
# check and the substrings to match.
SPECIAL_TYPE_RULES = {
    "ETF / Investment Trust": (
        "company_name",
        ("ETF", "TRUST", "FUND", "POOL", "GRANTOR"),
    ),
    "Foreign Private Issuer (IFRS)": ("form_type", ("20-F",)),
    "SPAC / Shell Entity": (
        "company_name",
        ("ACQUISITION", "SPAC", "SHELL", "BLANK CHECK"),
    ),
    "Financial Institution": (
        "company_name",
        (
            "BANK",
            "INSURANCE",
            "FINANCIAL",
            "INVESTMENT",
            "MUTUAL",
            "CAPITAL",
            "LENDING",
            "CREDIT",
            "SAVINGS",
        ),
    ),
}
SERVICE_TYPE = "Service / Technology Firm"
STANDARD_TYPE = "Standard Operating Corporation"

OVERVIEW_COLUMNS = (
    "company_name",
    "company_id",
    "form_type",
    "report_period",
    "total_assets",
    "revenue",
    "net_income",
    "net_income_change_pct",
    "gross_margin_pct",
    "ebitda_margin_pct",
    "net_margin_pct",
    "debt_to_equity",
    "fcf_conversion_pct",
    "accrual_pct",
    "accrual_status",
    "roe_pct",
    "alert_count",
    "company_type",
    "strengths",
    "concerns",
)


def compute_statement_metrics(kpis_df: DataFrame) -> DataFrame:
    """Compute the fiscal label, amounts and ratios for each KPI row."""
    metric_exprs = {name: _METRIC_EXPRS.get(name, name) for name in HISTORY_FORMATTERS}
    return kpis_df.select(
        *_COMPANY_PERIOD_KEY,
        *aliased_columns(fiscal_label=FISCAL_LABEL, **metric_exprs),
    )


def build_history(kpis_df: DataFrame) -> DataFrame:
    """Return the statement metrics for every eligible company and period."""
    return compute_statement_metrics(filter_eligible_rows(kpis_df))


def display(metrics_df: DataFrame) -> DataFrame:
    """Format statement metrics as currency amounts, percentages and multiples."""
    # One loop per formatter keeps the generated code small enough for the JIT compiler.
    array_exprs = {}
    display_exprs = dict.fromkeys(HISTORY_FORMATTERS)
    for formatter in dict.fromkeys(HISTORY_FORMATTERS.values()):
        metric_names = [
            name
            for name, metric_formatter in HISTORY_FORMATTERS.items()
            if metric_formatter is formatter
        ]
        array_exprs[formatter.__name__] = (
            f"transform(array({', '.join(metric_names)}), figure -> {formatter('figure')})"
        )
        display_exprs |= {
            name: f"{formatter.__name__}[{index}]"
            for index, name in enumerate(metric_names)
        }
    return metrics_df.select("*", *aliased_columns(array_exprs)).select(
        *_COMPANY_PERIOD_KEY, "fiscal_label", *aliased_columns(display_exprs)
    )


def compute_dupont(kpis_df: DataFrame) -> DataFrame:
    """Decompose return on equity into margin, asset turnover and leverage, per company and period."""
    return filter_eligible_rows(kpis_df).select(
        *_COMPANY_PERIOD_KEY, *aliased_columns(DUPONT)
    )


def compute_accruals(kpis_df: DataFrame) -> DataFrame:
    """Compute accruals (earnings minus cash flow) as a percentage of assets, per company and period."""
    return filter_eligible_rows(kpis_df).select(
        *_COMPANY_PERIOD_KEY, *aliased_columns(ACCRUALS)
    )


def compute_alerts(kpis_df: DataFrame) -> DataFrame:
    """Flag margin compression, negative operating leverage and declining sales, per company and period."""
    return with_previous_period(filter_eligible_rows(kpis_df)).select(
        *_COMPANY_PERIOD_KEY, *aliased_columns(ALERT_REPORT)
    )


def build_trend_series(kpis_df: DataFrame) -> DataFrame:
    """Return the chart series in long format. Null values are kept so that charts can show gaps."""
    unpivot_expr = explode_records(
        {"series": quoted(name), "chart": quoted(chart), "value": expr}
        for chart, series in CHART_SERIES.items()
        for name, expr in series.items()
    )
    return filter_eligible_rows(kpis_df).select(*_COMPANY_PERIOD_KEY, unpivot_expr)


def compute_growth(kpis_df: DataFrame) -> DataFrame:
    """Compare each company's latest period with its previous one, returning one row per metric."""
    unpivot_expr = explode_records(
        {
            "metric": quoted(name),
            "current_value": name,
            "previous_value": f"previous.{name}",
        }
        for name in GROWTH_METRICS
    )
    latest_df = get_latest_with_previous_period(
        kpis_df.select("*", *aliased_columns(_METRIC_EXPRS)), GROWTH_METRICS
    )
    change_expr = percent_change("current_value", "previous_value")
    return latest_df.select(
        *_COMPANY_PERIOD_KEY,
        *aliased_columns(previous_period="previous.report_period"),
        unpivot_expr,
    ).select(
        "company_name",
        "metric",
        "report_period",
        "previous_period",
        "current_value",
        "previous_value",
        *aliased_columns(
            change_pct=change_expr,
            favourable=f"({change_expr} < 0) = (metric = 'debt_to_equity')",
        ),
    )


def _with_company_type(df: DataFrame) -> DataFrame:
    """Add `company_type`, `missing_metrics` and `gap_reason`, which says whether the type explains the missing metrics."""
    type_conditions = {
        name: names.contains_any(column, substrings)
        for name, (column, substrings) in SPECIAL_TYPE_RULES.items()
    }
    profile_columns = aliased_columns(
        company_type=first_matching_name(
            {**type_conditions, SERVICE_TYPE: "inventory IS NULL"},
            otherwise=STANDARD_TYPE,
        ),
        missing_metrics=matching_names(
            {metric: f"{metric} IS NULL" for metric in CORE_METRICS}
        ),
    )
    reason_conditions = {
        "none": "size(missing_metrics) = 0",
        "expected": f"company_type IN ({quoted_list(SPECIAL_TYPE_RULES)}) OR missing_metrics = array('inventory')",
    }
    return df.select("*", *profile_columns).select(
        "*",
        *aliased_columns(
            gap_reason=first_matching_name(reason_conditions, otherwise="undisclosed")
        ),
    )


def build_type_profile(kpis_df: DataFrame) -> DataFrame:
    """Return each company's type, its missing core metrics, and whether they are expected to be missing."""
    latest_df = get_latest_rows(kpis_df, ["form_type", *CORE_METRICS])
    return _with_company_type(latest_df).select(
        "company_name", "company_type", "missing_metrics", "gap_reason"
    )


def _findings_expr(conditions: dict[str, str], default_finding: str) -> str:
    return matching_names(
        {
            **conditions,
            default_finding: f"({' OR '.join(conditions.values())}) IS NOT TRUE",
        }
    )


def assess_companies(kpis_df: DataFrame) -> DataFrame:
    """Return each company's latest row with all metrics and findings for the company page."""
    metric_columns = aliased_columns(
        {**_METRIC_EXPRS, **ACCRUALS, **ALERT_REPORT},
        roe_pct=DUPONT["roe_pct"],
        net_income_change_pct=percent_change("net_income", "previous.net_income"),
    )
    finding_columns = aliased_columns(
        strengths=_findings_expr(STRENGTH_RULES, "stable_baseline"),
        concerns=_findings_expr(CONCERN_RULES, "no_alerts"),
    )
    return _with_company_type(
        get_latest_with_previous_period(kpis_df)
        .select("*", *metric_columns)
        .select("*", *finding_columns)
    )


def format_scorecard(assessment_df: DataFrame) -> DataFrame:
    """Format the header fields and headline metrics from `assess_companies` as display strings."""
    display_columns = aliased_columns(
        display_name=names.title_case("company_name"),
        fiscal_label=FISCAL_LABEL,
        net_income=money("net_income"),
        net_income_change=percentage("net_income_change_pct", plus=True),
        total_assets=money("total_assets"),
        revenue=money("revenue"),
        gross_margin=percentage("gross_margin_pct"),
        ebitda_margin=percentage("ebitda_margin_pct"),
        net_margin=percentage("net_margin_pct"),
        debt_to_equity=multiple("debt_to_equity"),
        fcf_conversion=percentage("fcf_conversion_pct"),
        accruals=percentage("accrual_pct", decimals=2, plus=True),
        roe=percentage("nullif(roe_pct, 0)", decimals=2),
        website=names.website("company_name"),
        registry_link=names.registry_link("company_id"),
    )
    return assessment_df.select(
        "company_name", "company_id", "form_type", "report_period", *display_columns
    )


def build_company_directory(kpis_df: DataFrame) -> DataFrame:
    """Return all eligible companies numbered in name order, with the name variants used for pages and export files."""
    name_columns = aliased_columns(
        display_name=names.title_case("company_name"),
        short_name=names.short_name("company_name"),
        first_word=names.first_word("company_name"),
        export_file=names.export_file_name("company_name"),
    )
    return number_rows(
        get_eligible_companies(kpis_df).select("company_name"), [], ["company_name"]
    ).select("*", *name_columns)
