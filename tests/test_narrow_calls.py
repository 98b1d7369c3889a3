"""Tests that job filters return the matching subset of the full result and are pushed down to the scan."""

from __future__ import annotations

import re

import pytest
from quarterbook.plans.companies.reports import peer_comparison
from quarterbook.plans.market import reports as market
from quarterbook.plans.missing_data.reports import company_kpi_gaps, company_missingness
from tests.builders import write_input_tables, make_kpi_row
from tests.compare import assert_same_rows, get_executed_plan, settings

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}
QUARTER_FILTER = "quarter_label = '2022Q2'"


def test_company_filter_is_pushed_down(spark, tmp_path):
    folder = write_input_tables(
        tmp_path, kpi_history=[make_kpi_row(name, "2022-03-31") for name in "ABC"]
    )
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        filtered_df = market.quarter_snapshot(spark, folder, companies=["A", "C"])
        assert (
            "In(company_name, [A,C])" in get_executed_plan(filtered_df)
            and filtered_df.count() == 2
        )
    for peer, expected in (("C", [("B", "C")]), (None, [("B", "A")]), ("unknown", [])):
        pairs_df = peer_comparison(spark, folder, company="B", peer=peer).select(
            "focus_name", "peer_name"
        )
        assert_same_rows(pairs_df.distinct(), expected)
    assert market.market_stability(spark, folder, current="1999Q1").isEmpty()


def test_latest_quarter_handles_max_date(spark, tmp_path):
    folder = write_input_tables(
        tmp_path,
        kpi_history=[make_kpi_row("A", "2022-03-31"), make_kpi_row("A", "9999-12-31")],
    )
    assert_same_rows(
        market.metric_matrix(spark, folder, "ocf").select("board").distinct(),
        [("rising",)],
    )


def test_saved_statistics_are_loaded_from_data_folder(spark, tmp_path):
    company_missingness(
        spark,
        write_input_tables(tmp_path / "in", kpi_history=[make_kpi_row("A", None)]),
        str(tmp_path / "book"),
    )
    assert company_kpi_gaps(spark, str(tmp_path / "book")).count() == 18
