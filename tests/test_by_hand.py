"""Small test cases with hand-calculated expected results, independent of the library's DuckDB queries."""

from __future__ import annotations

from datetime import date

from quarterbook.plans.companies import reports as companies
from quarterbook.plans.kpis import jobs as kpi_jobs
from quarterbook.plans.kpis import stages
from quarterbook.plans.market import reports as market
from quarterbook.plans.missing_data import reports as missing_data
from quarterbook.plans.quality import reports as quality
from tests.builders import (
    make_tag_definition,
    write_input_tables,
    make_fact,
    filing,
    make_kpi_row,
    make_statement_line,
)
from tests.compare import assert_same_rows, index_by


def test_reports_orphans_duplicate_keys_null_tokens_and_cardinality(spark, tmp_path):
    facts = [
        make_fact("Assets", 5),
        make_fact("Assets", "5.0", " f1 "),
        make_fact("Assets", 6, coreg=""),
        make_fact("Assets", 7, segments="NA"),
        make_fact("assets", "n/a", "f2"),
        make_fact("Cash", "NaN", None),
        make_fact("Cash", None, None, uom=None),
        make_fact("Cash", " null", "f1", quarter="2024q3"),
    ]
    filings = [filing(), filing(), filing("f2", quarter="2024q3")]
    folder = write_input_tables(
        tmp_path,
        raw_sub=filings,
        raw_num=facts,
        raw_pre=[make_statement_line("Cash", None, adsh="F1")],
    )

    orphans = [
        ("num", "2024q2", "f2", 1),
        ("num", "2024q2", None, 2),
        ("num", "2024q3", "f1", 1),
    ]
    assert_same_rows(
        quality.orphan_filing_ids(spark, folder), [*orphans, ("pre", "2024q2", "F1", 1)]
    )
    expected_duplicate = (
        "2024q2",
        "f1",
        "Assets",
        "std/2024",
        date(2024, 3, 31),
        1,
        "USD",
        4,
        3,
        2,
    )
    assert_same_rows(quality.duplicate_fact_keys(spark, folder), [expected_duplicate])
    tokens = index_by(
        quality.null_token_audit(spark, folder, table="num"), "column_name"
    )
    assert tokens["value"][2:] == (1, 2, 3, ["NaN", "n/a"]) and tokens["coreg"][2:] == (
        7,
        1,
        8,
        [""],
    )
    assert tokens["tag"][2:] == (0, 0, 0, [])
    profile = quality.categorical_profile(spark, folder, "2024q2", "num").drop(
        "table_name", "quarter"
    )
    expected = [
        ("financial_tag", 3, 0),
        ("taxonomy_version", 1, 0),
        ("unit", 1, 1),
        ("co_registrant", 1, 6),
    ]
    assert_same_rows(
        profile,
        [(name, 7, distinct, nulls, True) for name, distinct, nulls in expected],
    )
    assert not any(
        row.low_cardinality
        for row in quality.categorical_profile(spark, folder, "2024q3").collect()
    )


def test_filing_deduplication_keeps_latest_record(spark, tmp_path):
    records = [
        filing(name="UNDATED", filed=None),
        filing(name="EARLY", filed="20240430", accepted="2024-06-01 00:00:00"),
        filing(name="MORNING"),
        filing(" f1", name="EVENING B", accepted="2024-05-01 18:00:00"),
        filing(name="EVENING A", accepted="2024-05-01 18:00:00"),
        filing(name="RESENT", quarter="stray"),
    ]
    actual = stages.unique_filings(
        spark, write_input_tables(tmp_path, raw_sub=records)
    ).select("quarter", "company_name", "copies")
    assert_same_rows(actual, [("2024q2", "EVENING A", 5), ("stray", "RESENT", 1)])


def test_kpi_source_coverage_and_unmapped_tags(spark, tmp_path):
    facts = [
        make_fact("Revenues", 9),
        make_fact("Ours", 4),
        make_fact("Takings", 8, "f2"),
        make_fact("WebSales", 7, "f3"),
    ]
    facts += [
        make_fact("Revenues", None, "f4"),
        *[make_fact("Goodwill", 1)] * 3,
        make_fact("Rent", 1),
        make_fact("Rent", 1, "f2"),
    ]
    facts += [make_fact("Stale", 1, ddate="20230331"), make_fact("Advertising", 1)]
    write_input_tables(tmp_path, raw_pre=[make_statement_line("Ours", "Cost of sales")])
    write_input_tables(
        tmp_path, raw_tag=[make_tag_definition("Takings", "Total revenues")]
    )
    folder = write_input_tables(
        tmp_path,
        raw_sub=[filing(f"f{number}") for number in range(1, 5)],
        raw_num=facts,
    )

    coverage = index_by(stages.kpi_source_coverage(spark, folder), "kpi")
    assert coverage["revenue"][2:] == (4, 1, 0, 1, 1, 0, 1) and coverage[
        "cost_of_revenue"
    ][2:] == (4, 0, 1, 0, 0, 2, 1)
    assert coverage["ebitda"][2:] == (4, 0, 0, 0, 0, 0, 4) and len(coverage) == 18
    unmapped = stages.top_unmapped_tags(spark, folder).drop("quarter")
    assert_same_rows(
        unmapped, [(1, "Rent", 2, 2), (2, "Advertising", 1, 1), (3, "Goodwill", 1, 3)]
    )


def test_tag_map_handles_large_rule_set(spark, tmp_path):
    rules = [
        {"rule_no": n, "applies_to": "tag", "kpi": "capex", "pattern": f"^Own{n}$"}
        for n in range(2000)
    ]
    rules.append(
        {"rule_no": 2000, "applies_to": "tag", "kpi": "revenue", "pattern": "Own"}
    )
    facts = [make_fact(tag, 1) for tag in ("Own3", "Own1999", "OwnLast", "Other")]
    actual = stages.tag_map(
        spark,
        write_input_tables(
            tmp_path, raw_sub=[filing()], raw_num=facts, kpi_rules=rules
        ),
    )
    expected = [("Own3", "capex"), ("Own1999", "capex"), ("OwnLast", "revenue")]
    assert_same_rows(actual.select("financial_tag", "kpi"), expected)


def test_sparse_and_complete_companies(spark, tmp_path):
    history = [make_kpi_row(f"EMPTY {number:02}", None, None) for number in range(12)]
    history += [make_kpi_row(f"FULL {number:02}", "2022-03-31") for number in range(31)]
    history += [
        make_kpi_row("A SPLIT", "2022-03-31", capex=None),
        make_kpi_row("A SPLIT", None, None, capex=0.0),
    ]
    three_kpis = {"revenue": 1.0, "equity": 1.0, "capex": 1.0}
    history += [
        make_kpi_row("THREE", None, None, **three_kpis),
        make_kpi_row("FOUR", None, None, ebitda=1.0, **three_kpis),
    ]
    folder = write_input_tables(
        tmp_path,
        kpi_history=[
            *history,
            make_kpi_row(None, None),
            make_kpi_row("ALMOST", None, capex=None),
        ],
    )

    sparse = [(18, number + 1, f"EMPTY {number:02}", 1, 12, 2) for number in range(10)]
    assert_same_rows(
        missing_data.sparse_companies(spark, folder),
        [*sparse, (15, 1, "THREE", 1, 1, 0)],
    )
    complete = [(number + 2, f"FULL {number:02}", 1, 32, 2) for number in range(29)]
    assert_same_rows(
        missing_data.complete_companies(spark, folder),
        [(1, "A SPLIT", 2, 32, 2), *complete],
    )


def test_company_growth_and_year_over_year_movers(spark, tmp_path):
    history = [
        make_kpi_row("A", "2021-03-31", revenue=2000.0),
        make_kpi_row(
            "A",
            "2021-12-31",
            revenue=4000.0,
            net_income=-10.0,
            total_liabilities=4.0,
            operating_cash_flow=1.0,
        ),
        make_kpi_row(
            "A",
            "2022-02-28",
            revenue=3000.0,
            net_income=5.0,
            total_liabilities=1.0,
            operating_cash_flow=8.0,
        ),
        make_kpi_row("SMALL", "2021-03-31", revenue=1000.0),
        make_kpi_row("SMALL", "2022-03-31", revenue=5000.0),
        make_kpi_row("SOARING", "2021-03-31", revenue=1001.0),
        make_kpi_row("SOARING", "2022-03-31", revenue=1e6),
    ]
    folder = write_input_tables(tmp_path, kpi_history=history)
    growth = index_by(companies.company_growth(spark, folder, "A"), "metric")
    assert growth["revenue"][2:] == (
        date(2022, 2, 28),
        date(2021, 12, 31),
        3000,
        4000,
        -25,
        False,
    )
    assert growth["net_income"][6:] == (150, True) and growth["debt_to_equity"][6:] == (
        -75,
        True,
    )
    assert growth["fcf_or_zero"][4:] == (7, 0, None, None)
    movers = market.market_movers_year_ago(spark, folder).filter(
        "metric = 'revenue' OR metric = 'ocf' AND delta != 0"
    )
    expected = [
        ("revenue", "A", 50.0),
        ("revenue", "SOARING", 999.0),
        ("ocf", "A", 7.0),
    ]
    assert_same_rows(movers.select("metric", "company_name", "delta"), expected)


def test_commentary_handles_non_positive_or_missing_equity(spark, tmp_path):
    equities = {"NEGATIVE": -10.0, "ZERO": 0.0, "MISSING": None, "SOUND": 100.0}
    history = [
        make_kpi_row(name, "2022-03-31", equity=equity, net_income=30.0)
        for name, equity in equities.items()
    ]
    actual = companies.company_commentary(
        spark, write_input_tables(tmp_path, kpi_history=history)
    )
    expected = [
        (
            "NEGATIVE",
            "low_leverage",
            "Equity is negative, so nothing of it stands behind the liabilities.",
        ),
        (
            "NEGATIVE",
            "low_roe",
            "Return on equity cannot be judged, as equity is negative.",
        ),
        ("ZERO", "strong_roe", "Return on equity cannot be judged, as equity is zero."),
        (
            "MISSING",
            "strong_roe",
            "Return on equity cannot be judged, as no equity is reported.",
        ),
        (
            "SOUND",
            "strong_roe",
            "Shareholders' capital earns a strong return of 30.0%.",
        ),
        ("SOUND", "low_leverage", "Liabilities are low against equity, at 0.01x."),
    ]
    assert_same_rows(
        actual.filter("code RLIKE '_roe|_leverage'").select(
            "company_name", "code", "sentence"
        ),
        expected,
    )


def test_statement_lines_use_preferred_duration_and_standard_label(spark, tmp_path):
    custom = {"version": "own/2024"}
    facts = [
        make_fact("Sales", 90, qtrs=3, **custom),
        make_fact("Sales", 40, uom="EUR", **custom),
        make_fact("Sales", 30, **custom),
    ]
    facts += [
        make_fact("Sales", 99, segments="East", **custom),
        make_fact("Rent", 5, ddate="20230331", **custom),
        make_fact("Rent", 6),
    ]
    facts += [
        make_fact("Tax", 1, qtrs=None, **custom),
        make_fact("Tax", 2, qtrs=2, **custom),
        make_fact(None, 3, **custom),
    ]
    lines = [
        make_statement_line(tag, "Printed", line=n)
        for n, tag in enumerate(["Sales", "Rent", "Tax", None])
    ] * 2
    lines += [
        make_statement_line("Sales", "Lost", adsh="unknown"),
        make_statement_line("Sales", "No facts", quarter="2024q3"),
    ]
    tags = [
        make_tag_definition("Sales", label) for label in (None, "Turnover", "Net sales")
    ]
    folder = write_input_tables(
        tmp_path,
        raw_sub=[filing(), filing(quarter="2024q3")],
        raw_num=facts,
        raw_pre=lines,
        raw_tag=tags,
    )
    actual = kpi_jobs.rebuild_statements(spark, folder, str(tmp_path / "out"))
    expected = [
        (0, "Net sales", 1, "USD", 30.0),
        (1, *[None] * 4),
        (2, None, 2, "USD", 2.0),
        (3, *[None] * 4),
    ]
    assert_same_rows(
        actual.select(
            "line_number", "standard_label", "quarters", "unit", "reported_value"
        ),
        expected,
    )
    assert [path.name for path in (tmp_path / "out").rglob("quarter=*")] == [
        "quarter=2024q2"
    ]


def test_point_in_time_kpis_are_versioned_by_filing_date(spark, tmp_path):
    filing_dates = {
        "a": "20240501",
        "b": "20240510",
        "c": "20240520",
        "d": "20240520",
        "e": None,
    }
    filings = [
        filing(adsh, filed=filed, form="8-K" if adsh == "b" else "10-Q")
        for adsh, filed in filing_dates.items()
    ]
    facts = [make_fact("Assets", 5, adsh, qtrs=0) for adsh in filing_dates]
    facts += [make_fact("InventoryNet", 2, adsh, qtrs=0) for adsh in "cde"]
    actual = kpi_jobs.point_in_time_kpis(
        spark, write_input_tables(tmp_path, raw_sub=filings, raw_num=facts)
    )
    expected = [
        ("a", 1, date(2024, 5, 1), date(2024, 5, 20), []),
        ("d", 2, date(2024, 5, 20), None, ["inventory"]),
    ]
    assert_same_rows(
        actual.select("filing_id", "version", "valid_from", "valid_to", "changed_kpis"),
        expected,
    )


def test_trailing_year_income_derives_q4_and_is_null_across_gaps(spark, tmp_path):
    periods = [
        ("2021-03-31", "Q1", 10.0, 10.0, None),
        ("2021-06-01", "Q2", 99.0, 99.0, None),
        ("2021-06-30", "Q2", 20.0, 20.0, None),
        ("2021-09-30", "Q3", 30.0, 30.0, None),
        ("2021-12-31", "FY", 55.0, -5.0, 55.0),
        ("2022-03-31", "Q1", 15.0, 15.0, 60.0),
        ("2022-06-30", None, 25.0, None, None),
        ("2022-12-31", "FY", 80.0, None, 80.0),
    ]
    history = [
        make_kpi_row("A", end_date, fiscal_period=period, revenue=revenue)
        for end_date, period, revenue, *_ in periods
    ]
    actual = companies.trailing_year_income(
        spark, write_input_tables(tmp_path, kpi_history=history)
    ).filter("kpi = 'revenue'")
    assert_same_rows(
        actual,
        [
            ("A", date.fromisoformat(end_date), "revenue", *values)
            for end_date, _, *values in periods
        ],
    )


def test_industry_ranks_and_medians(spark, tmp_path):
    revenues = {"A": 10.0, "B": 30.0, "C": 30.0, "D": 5.0, "ALONE": 7.0, "UNCODED": 1.0}
    history = [
        make_kpi_row(name, "2022-03-31", company_id=n, revenue=revenues[name])
        for n, name in enumerate(revenues)
    ]
    filings = [
        filing(f"f{n}", cik=n, sic=sic)
        for n, sic in enumerate([2810, 2899, 2800, 2834, 7372, None])
    ]
    filings += [
        filing("old", cik=0, sic=100, filed="20200101"),
        filing("undated", cik=1, sic=100, filed=None),
    ]
    actual = market.industry_benchmarks(
        spark, write_input_tables(tmp_path, kpi_history=history, raw_sub=filings)
    )
    expected = [
        (name, 28, revenues[name], 4, 20.0, rank)
        for name, rank in zip("ABCD", (3, 1, 1, 4))
    ]
    actual = actual.filter("metric = 'revenue'").drop("quarter_label", "metric")
    assert_same_rows(actual, [*expected, ("ALONE", 73, 7.0, 1, 7.0, 1)])
