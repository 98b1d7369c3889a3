"""Tests for company and missing-data reports on small KPI tables."""

from __future__ import annotations

import csv
from datetime import date
from itertools import groupby

import pytest

from quarterbook.plans.companies import reports
from quarterbook.plans.missing_data import reports as missing_data
from tests.builders import write_input_tables, make_kpi_row
from tests.compare import LARGE_DATA_CONF, assert_same_rows, index_by, settings

HEALTHY_FINANCIALS = {
    "revenue": 1e6,
    "gross_profit": 4e5,
    "operating_income": 2e5,
    "ebitda": 2.5e5,
    "net_income": 1e5,
    "total_assets": 2e6,
    "total_liabilities": 1.5e6,
    "equity": 5e5,
    "operating_cash_flow": 1.2e5,
    "capex": 2e4,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    prior_financials = {
        **HEALTHY_FINANCIALS,
        "revenue": 1.25e6,
        "gross_profit": 6.25e5,
        "operating_income": 4.5e5,
        "net_income": -2e5,
    }
    history = [
        make_kpi_row(
            "ZORBA SOFTWARE INC", "2022-06-30", **HEALTHY_FINANCIALS, inventory=None
        ),
        make_kpi_row("ZORBA SOFTWARE INC", "2021-12-31", **prior_financials),
        make_kpi_row("ZORBA SOFTWARE INC", None, revenue=9e9),
        make_kpi_row(
            "FOUR AEROSPACE", "2022-06-30", None, revenue=0.0, equity=0.0, payables=1.0
        ),
        make_kpi_row("FOUR AEROSPACE", None, None, capex=1.0),
        make_kpi_row("THREE", "2022-06-30", None, revenue=1.0, equity=1.0, capex=1.0),
        make_kpi_row("UNDATED", None),
        make_kpi_row(None, "2022-06-30"),
    ]
    return write_input_tables(tmp_path_factory.mktemp("companies"), kpi_history=history)


def test_overview(spark, folder):
    overview = index_by(reports.company_overview(spark, folder), "company_name")
    assert set(overview) == {"ZORBA SOFTWARE INC", "FOUR AEROSPACE"}
    zorba = overview["ZORBA SOFTWARE INC"]
    aerospace = overview["FOUR AEROSPACE"]
    assert (zorba.net_income_change_pct, zorba.accrual_pct) == (150, -1)
    assert (zorba.roe_pct, zorba.fcf_conversion_pct) == (20, 40)
    assert zorba.strengths == ["earnings_quality", "strong_roe", "high_ebitda_margin"]
    assert zorba.concerns == [
        "high_leverage",
        "margin_compression",
        "negative_leverage",
        "sales_contraction",
    ]
    assert (
        aerospace.company_type,
        aerospace.accrual_status,
        aerospace.alert_count,
    ) == ("SPAC / Shell Entity", "INSUFFICIENT DATA", 0)
    assert (aerospace.gross_margin_pct, aerospace.strengths) == (
        None,
        ["stable_baseline"],
    )
    assert reports.company_overview(spark, folder, "ZORBA SOFTWARE INC").collect() == [
        zorba
    ]


def test_dupont(spark, folder):
    actual = index_by(
        reports.dupont_analysis(spark, folder), "company_name", "report_period"
    )
    assert actual["ZORBA SOFTWARE INC", date(2022, 6, 30)][2:] == (
        10,
        0.5,
        4,
        20,
        False,
    )
    assert actual["FOUR AEROSPACE", date(2022, 6, 30)][2:] == (0, 1, 1, 0, True)


def test_undated_row_is_not_used_as_previous_period(spark, folder):
    earliest = index_by(
        reports.operating_alerts(spark, folder, "ZORBA SOFTWARE INC"), "report_period"
    )[date(2021, 12, 31)]
    assert (
        earliest.previous_period,
        earliest.revenue_growth_pct,
        earliest.alert_count,
    ) == (None, None, 0)


def test_scorecard(spark, folder):
    scorecards = index_by(reports.company_scorecard(spark, folder), "display_name")
    assert scorecards["Zorba Software Inc"][5:-2] == (
        "FY2022 Q1",
        "$100,000",
        "+150.0%",
        "$2.00 M",
        "$1.00 M",
        "40.0%",
        "25.0%",
        "10.0%",
        "3.00x",
        "40.0%",
        "-1.00%",
        "20.00%",
    )
    assert scorecards["Zorba Software Inc"].website == "https://www.zorba.com"
    assert scorecards["Zorba Software Inc"].registry_link.endswith("CIK=1")
    assert (scorecards["Four Aerospace"].revenue, scorecards["Four Aerospace"].roe) == (
        "$0",
        "N/A",
    )


def test_commentary_includes_metric_values(spark, folder):
    lines = sorted(
        reports.company_commentary(spark, folder, "ZORBA SOFTWARE INC").collect()
    )
    assert [line.position for line in lines] == list(range(1, 11))
    sections = (
        ["type", "data_gaps", "earnings_quality"] + ["strength"] * 3 + ["concern"] * 4
    )
    assert [line.section for line in lines] == sections
    sentences = {line.code: line.sentence for line in lines}
    assert sentences["Service / Technology Firm"].startswith(
        "Zorba Software Inc reports no inventory"
    )
    assert "2022-06-30 lacks inventory" in sentences["expected"]
    assert sentences["margin_compression"] == "Gross margin fell from 50.0% to 40.0%."
    assert (
        sentences["sales_contraction"]
        == "Revenue is 20.0% lower than in the period ended 2021-12-31."
    )


def test_commentary_has_complete_sentence_for_every_finding(spark, sample):
    lines = sorted(reports.company_commentary(spark, sample).collect())
    assert all(
        line.sentence.endswith(".") and "N/A" not in line.sentence for line in lines
    )
    codes = {
        name: [line.code for line in group]
        for name, group in groupby(lines, lambda line: line.company_name)
    }
    overview = reports.company_overview(spark, sample).collect()
    assert len(codes) == len(overview)
    for row in overview:
        company_type, _, *findings = codes[row.company_name]
        assert [company_type, *findings] == [
            row.company_type,
            row.accrual_status,
            *row.strengths,
            *row.concerns,
        ]


def test_export_is_grouped_by_company_and_sorted_by_period(spark, sample, tmp_path):
    with settings(spark, LARGE_DATA_CONF):
        reports.company_history_export(spark, sample, str(tmp_path))
    companies = []
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            for name, rows in groupby(
                csv.DictReader(csv_file), lambda row: row["company_name"]
            ):
                periods = [date.fromisoformat(row["report_period"]) for row in rows]
                assert periods == sorted(periods)
                companies.append(name)
    assert len(companies) == len(set(companies)) > 8


def test_peer_selection(spark, tmp_path):
    pairs = [
        ("B", "A"),
        ("A", None),
        ("C", "C"),
        ("B", "unknown"),
        ("a", "B"),
        (None, "B"),
    ]
    requests = [
        {"request_id": n, "focus_name": focus, "peer_name": peer}
        for n, (focus, peer) in enumerate(pairs)
    ]
    history = [make_kpi_row(name, "2022-03-31") for name in "ABC"]
    folder = write_input_tables(
        tmp_path / "three", kpi_history=history, peer_requests=requests
    )
    comparisons = reports.peer_comparison(
        spark, folder, preferred_peers=["absent", "C"]
    )
    selected_peers = comparisons.groupBy("request_id", "peer_name").count()
    assert_same_rows(
        selected_peers, [(0, "A", 11), (1, "C", 11), (2, "A", 11), (3, "C", 11)]
    )
    single_company_folder = write_input_tables(
        tmp_path / "one",
        kpi_history=[make_kpi_row("A", "2022-03-31")],
        peer_requests=requests,
    )
    assert reports.peer_comparison(spark, single_company_folder).isEmpty()


def test_company_search_by_substring_and_regex(spark, folder):
    assert_same_rows(
        missing_data.company_search(spark, folder, " soft"),
        [(1, 1, "one", 1, "ZORBA SOFTWARE INC", 3)],
    )
    assert_same_rows(
        missing_data.company_search(spark, folder, "Z.RBA"),
        [(1, 0, "none", 0, None, None)],
    )
    regex_matches = missing_data.company_search(
        spark, folder, pattern="^(three|z.rba)"
    ).select("position", "company_name")
    assert_same_rows(regex_matches, [(1, "THREE"), (2, "ZORBA SOFTWARE INC")])


def test_kpi_gaps_are_read_from_statistics_file(spark, folder, tmp_path):
    with pytest.raises(FileNotFoundError, match="company_missingness"):
        missing_data.company_kpi_gaps(spark, folder, statistics=str(tmp_path))
    missing_data.company_missingness(spark, folder, str(tmp_path))
    gaps = index_by(
        missing_data.company_kpi_gaps(
            spark, "unused", str(tmp_path), "ZORBA SOFTWARE INC"
        ),
        "kpi",
    )
    assert gaps["inventory"][2:] == (3, 1, 33.33, "partially_missing")


def test_missing_kpi_table_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No KPI table"):
        reports.company_overview(spark, str(tmp_path))
