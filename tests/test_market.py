"""Tests for market reports on a small KPI table with missing quarters."""

from __future__ import annotations

import pytest

from quarterbook.plans.market import reports
from tests.builders import write_input_tables, make_kpi_row
from tests.compare import assert_same_rows, index_by

REVENUES = {
    "STEADY": {
        "2020-12-31": 200_000.1,
        "2021-06-30": 200_000.1,
        "2021-09-30": 200_000.1,
        "2021-12-31": 200_000.1,
    },
    "ROCKET": {
        "2020-12-31": 4e5,
        "2021-06-30": 1000.0,
        "2021-09-30": 2000.0,
        "2021-10-31": 4e5,
        "2021-12-31": 8e5,
    },
    "SKIPPER": {"2020-12-31": 1e6, "2021-06-30": 1e6, "2021-12-31": 5e5},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    history = [
        make_kpi_row(name, period_end, revenue=amount)
        for name, revenues in REVENUES.items()
        for period_end, amount in revenues.items()
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("market"),
        kpi_history=[*history, make_kpi_row("INELIGIBLE", "2021-03-31", None)],
    )


def test_market_quarters_skips_quarters_without_eligible_companies(spark, folder):
    quarters = index_by(reports.market_quarters(spark, folder), "quarter_label")
    assert quarters["2021Q2"].prior_label == "2020Q4"
    assert quarters["2021Q4"][1:] == (
        1,
        "2021Q3",
        ["2021Q4", "2021Q3", "2021Q2", "2020Q4"],
        3,
    )


def test_movers_apply_floor_and_cap_and_require_consecutive_quarters(spark, folder):
    movers_df = reports.market_movers(spark, folder).filter(
        "metric = 'revenue' AND quarter_label >= '2021Q3'"
    )
    expected = [
        ("2021Q3", "STEADY", 0.0),
        ("2021Q4", "STEADY", 0.0),
        ("2021Q4", "ROCKET", 999.0),
    ]
    assert_same_rows(
        movers_df.select("quarter_label", "company_name", "delta"), expected
    )


def test_constant_values_have_exactly_zero_std_dev(spark, folder):
    stability = index_by(
        reports.market_stability(spark, folder).filter("metric = 'revenue'"),
        "company_name",
    )
    assert set(stability) == {"STEADY", "ROCKET"} and stability["STEADY"].std_dev == 0.0


def test_leaderboards_for_selected_metric_and_quarters(spark, folder):
    leaderboards_df = reports.market_overview(
        spark, folder, metric="revenue", current="2021Q4", prior="2020Q4"
    )
    rising_df = leaderboards_df.filter("board = 'rising'").select(
        "quarter_label", "position", "company_name", "score"
    )
    expected = [
        ("2021Q4", 1, "ROCKET", 50.0),
        ("2021Q4", 2, "STEADY", 0.0),
        ("2021Q4", 3, "SKIPPER", -50.0),
    ]
    assert_same_rows(rising_df, expected)


def test_metric_matrix_for_earlier_quarter(spark, folder):
    cells = index_by(
        reports.metric_matrix(spark, folder, metric="revenue", current="2021Q2"),
        "short_name",
        "metric",
    )
    assert (cells["Rocket", "delta"].display, cells["Rocket", "delta"].tone) == (
        "-99.75%",
        "bad",
    )
    assert (cells["Rocket", "revenue"].display, cells["Rocket", "revenue"].tone) == (
        "$1K",
        "neutral",
    )


def test_leader_tables(spark, folder):
    rows = index_by(
        reports.leader_tables(spark, folder, metric="revenue"), "board", "line_no"
    )
    assert [rows["rising", line_no][3:7] for line_no in (1, 2, 3)] == [
        ("company", "Rocket", "Steady", None),
        ("delta", "+999.00%", "0.00%", None),
        ("revenue", "$600K", "$200K", None),
    ]
    assert len(rows) == 16 + 15 and ("consistent", 2) not in rows


@pytest.mark.parametrize(
    "choice",
    [
        {"metric": "equity"},
        {"current": "Q4"},
        {"prior": "2020Q4"},
        {"current": "2020Q4", "prior": "2020Q4"},
    ],
)
def test_invalid_options_raise_value_error(spark, folder, choice):
    with pytest.raises(ValueError):
        reports.market_overview(spark, folder, **choice)
