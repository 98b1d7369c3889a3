"""Benchmark companies against their industry peers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.functions.sql import aliased_columns, quoted, explode_records
from quarterbook.operators import market
from quarterbook.operators.companies import get_latest_rows
from quarterbook.operators.joins import Lookup, join_lookup, build_sized_lookup
from quarterbook.operators.ranking import number_rows
from quarterbook.session import run_concurrently
from quarterbook.sources.workspace import materialise

_GROUP_KEY = ("quarter_label", "metric", "industry")


def get_company_industries(kpis: DataFrame, filings: DataFrame) -> DataFrame:
    """Return each eligible company's `industry`: the major group of the SIC code last filed under its latest id."""
    latest_sic_expr = (
        "min(struct(filing_date IS NULL, -unix_date(filing_date), sic_code)).sic_code"
    )
    industry_columns = aliased_columns(industry=f"int(floor({latest_sic_expr} / 100))")
    industries = (
        filings.filter("sic_code IS NOT NULL")
        .groupBy("company_id")
        .agg(*industry_columns)
    )
    return (
        get_latest_rows(kpis, ["company_id"])
        .join(industries, "company_id")
        .select("company_name", "industry")
    )


def compute_benchmarks(
    kpis: DataFrame, filings: DataFrame, current_quarter: str | None = None
) -> DataFrame:
    """Return each ranking metric in the market snapshot with its industry's size, exact median and the company's rank.

    Values are ranked in descending order, and ties share a rank. The sort is distributed even within an industry.
    """
    unpivot_expr = explode_records(
        {"metric": quoted(metric), "value": metric} for metric in market.RANKING_METRICS
    )
    snapshot = market.build_snapshot(kpis, current_quarter).join(
        get_company_industries(kpis, filings), "company_name"
    )
    metric_values = materialise(
        snapshot.select(
            "company_name", "quarter_label", "industry", unpivot_expr
        ).filter("value IS NOT NULL")
    )
    numbered = materialise(
        number_rows(
            metric_values, _GROUP_KEY, ["value", "company_name"], descending=["value"]
        )
    )

    def compute_medians() -> Lookup:
        group_sizes = build_sized_lookup(
            materialise(metric_values.groupBy(*_GROUP_KEY).count())
        )
        middle_rows = join_lookup(
            numbered, group_sizes, _GROUP_KEY, counts=group_sizes.rows
        ).filter("abs(2 * position - count - 1) <= 1")
        median_columns = aliased_columns(
            industry_median="min(value) / 2 + max(value) / 2"
        )
        return Lookup(
            middle_rows.groupBy(*_GROUP_KEY, "count").agg(*median_columns),
            group_sizes.is_small,
        )

    def compute_tied_ranks() -> Lookup:
        value_ranks = numbered.groupBy(*_GROUP_KEY, "value").agg(
            *aliased_columns(shared="min(position)", equals="count(*)")
        )
        return build_sized_lookup(materialise(value_ranks.filter("equals > 1")))

    medians, ties = run_concurrently(
        kpis.sparkSession, compute_medians, compute_tied_ranks
    )
    ranked = join_lookup(
        join_lookup(numbered, ties, [*_GROUP_KEY, "value"], "left"),
        medians,
        _GROUP_KEY,
        counts=medians.rows,
    )
    benchmark_columns = aliased_columns(
        company_count="count",
        industry_median="industry_median",
        position="coalesce(shared, position)",
    )
    return ranked.select("company_name", *_GROUP_KEY, "value", *benchmark_columns)
