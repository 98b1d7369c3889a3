"""Tests for consolidating facts into the KPI table, using small inputs that can be verified by hand."""

from __future__ import annotations

import pytest

from quarterbook.catalog import FACTS, FILINGS, PRESENTATION
from quarterbook.operators import joins
from quarterbook.plans.kpis import jobs, stages
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.files import Location
from quarterbook.sources.published import (
    KeyedTable,
    SnapshotStore,
    ReportTable,
    get_kpi_table,
)
from tests.builders import (
    make_archive,
    make_tag_definition,
    write_input_tables,
    make_fact,
    get_file_mtimes,
    filing,
    make_kpi_row,
    make_statement_line,
    to_tsv,
    make_zip_bytes,
)
from tests.compare import assert_same_rows, index_by, get_executed_plan


def stop(*_):
    raise InterruptedError


def test_fact_selection_and_accounting_identities(spark, tmp_path):
    cases = {
        "second tag": [("SalesRevenueNet", 600)],
        "best tag": [("SalesRevenueNet", 600), ("Revenues", 500)],
        "null wins": [("SalesRevenueNet", 600), ("Revenues", None)],
        "parts": [
            ("Revenues", 500),
            ("Revenues", 900, {"segments": "East"}),
            ("Revenues", 900, {"coreg": "Unit"}),
        ],
        "last year": [("Revenues", 900, {"ddate": "20230331"})],
        "currency": [("Revenues", 900, {"uom": "EUR"}), ("Revenues", 500)],
        "10-K": [("Revenues", 100), ("SalesRevenueNet", 400, {"qtrs": 4})],
        "10-K/A": [("Revenues", 100), ("SalesRevenueNet", 400, {"qtrs": 4})],
        "identities": [
            ("Revenues", 500_000),
            ("CostOfGoodsAndServicesSold", 300_000),
            ("Assets", 1_000_000, {"qtrs": 0}),
            ("Assets", 7),
            ("Liabilities", 600_000, {"qtrs": 0}),
            ("OperatingIncomeLoss", 800_000),
            ("DepreciationDepletionAndAmortization", 20_000),
        ],
        "upwards": [("GrossProfit", 2), ("CostOfRevenue", 3), ("NetIncomeLoss", -1)],
    }
    filings = [
        filing(name, name=name, form=name if name.startswith("10") else "10-Q")
        for name in cases
    ]
    facts = [
        make_fact(tag, value, name, **dict(*overrides))
        for name, case_facts in cases.items()
        for tag, value, *overrides in case_facts
    ]
    kpis = index_by(
        jobs.consolidate_kpis(
            spark, write_input_tables(tmp_path, raw_sub=filings * 2, raw_num=facts)
        ),
        "company_name",
    )

    assert {name: row.revenue for name, row in kpis.items()} == {
        "second tag": 600,
        "best tag": 500,
        "null wins": None,
        "parts": 500,
        "currency": 500,
        "10-K": 400,
        "10-K/A": 100,
        "identities": 500_000,
        "upwards": 5,
    }
    derived = kpis["identities"]
    assert (derived.gross_profit, derived.equity, derived.ebitda) == (
        200_000,
        400_000,
        820_000,
    )
    assert (kpis["best tag"].gross_profit, kpis["best tag"].cost_of_revenue) == (500, 0)
    assert (kpis["upwards"].ebitda, kpis["upwards"].income_before_tax) == (-1, -1)


def test_tag_map_source_precedence(spark, tmp_path):
    tags = [
        "Revenues",
        "WearSales",
        "FleetSales",
        "OwnSales",
        "ProceedsFromSales",
        "Outlay",
    ]
    folder = write_input_tables(
        tmp_path,
        raw_sub=[filing(), filing(quarter="2024q3")],
        raw_num=[
            *(make_fact(tag, 1) for tag in tags),
            make_fact("WearSales", 1, quarter="2024q3"),
        ],
        raw_pre=[
            make_statement_line("Revenues", "Gross profit"),
            make_statement_line("WearSales", "Operating loss", adsh="another filing"),
            make_statement_line("WearSales", "GROSS MARGIN"),
            make_statement_line("Outlay", "Capital expenditure", "IS"),
            make_statement_line("Unused", "Gross profit"),
        ],
        raw_tag=[
            make_tag_definition("WearSales", "Total revenues"),
            make_tag_definition("FleetSales", "Fleet depreciation expense"),
        ],
    )
    assert_same_rows(
        stages.tag_map(spark, folder),
        [
            ("2024q2", "Revenues", "revenue", 0, "dictionary"),
            ("2024q2", "WearSales", "gross_profit", 90, "plabel"),
            ("2024q2", "FleetSales", "depreciation_amortization", 95, "tlabel"),
            ("2024q2", "OwnSales", "revenue", 99, "tag"),
            ("2024q3", "WearSales", "revenue", 99, "tag"),
        ],
    )


def test_tag_map_uses_only_dictionary_when_rules_are_empty(spark, tmp_path):
    folder = write_input_tables(
        tmp_path,
        raw_sub=[filing()],
        raw_num=[make_fact("Revenues", 1), make_fact("OwnSales", 1)],
        kpi_rules=[],
    )
    assert stages.tag_rule_matches(spark, folder).isEmpty()
    assert_same_rows(
        stages.tag_map(spark, folder),
        [("2024q2", "Revenues", "revenue", 0, "dictionary")],
    )


def test_salted_join_matches_broadcast_join(spark, sample, monkeypatch):
    broadcast_df = stages.best_facts(spark, sample)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    salted_df = stages.best_facts(spark, sample)
    assert "_salt" in get_executed_plan(salted_df) and "_salt" not in get_executed_plan(
        broadcast_df
    )
    assert_same_rows(salted_df, broadcast_df)


def test_filing_ranking_selects_one_filing_per_period(spark, tmp_path):
    forms = {"a": "8-K", "b": "10-Q", "c": "10-q/A", "d": "S-1", "e": "8-K"}
    filings = [filing(adsh, form=form, name=None) for adsh, form in forms.items()]
    facts = [
        *(make_fact("Revenues", 1, adsh) for adsh in forms),
        make_fact("NetIncomeLoss", 1, "a"),
    ]
    ranking = index_by(
        stages.period_filing_ranking(
            spark, write_input_tables(tmp_path, raw_sub=filings, raw_num=facts)
        ),
        "position",
    )
    assert [ranking[rank].filing_id for rank in range(1, 6)] == [
        "a",
        "c",
        "b",
        "d",
        "e",
    ]
    assert {row.kept_filing_id for row in ranking.values()} == {"a"}


def test_consolidation_overwrites_table_unless_result_is_empty(spark, tmp_path, caplog):
    output = str(tmp_path / "out")
    for value in (1, 2):
        folder = write_input_tables(
            tmp_path / str(value),
            raw_sub=[filing(name=str(value))],
            raw_num=[make_fact("Revenues", value)],
        )
        assert [
            row.revenue
            for row in jobs.consolidate_kpis(spark, folder, output).collect()
        ] == [value]
    mtimes_before = get_file_mtimes(tmp_path / "out")
    filings = [filing(), filing(quarter="old")]
    invalid_folder = write_input_tables(
        tmp_path / "stray",
        raw_sub=filings,
        raw_num=[make_fact("Revenues", 3, quarter="old")],
    )
    jobs.consolidate_kpis(spark, invalid_folder, output)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    assert "{'2024q2': 'incomplete', 'old': 'ignored'}" in caplog.text
    report = (
        SnapshotStore(Location(spark, output) / "consolidation_report").folder("report")
        / "report.json"
    ).read_json()
    assert (report["kept_rows"], report["company_count"], report["removed_rows"]) == (
        1,
        1,
        0,
    )


def test_kpi_history_upsert_is_resumable_and_idempotent(spark, tmp_path, monkeypatch):
    revenue_only = {
        "others": None,
        "revenue": 7.0,
        "gross_profit": 7.0,
        "cost_of_revenue": 0.0,
    }
    history = [
        make_kpi_row("fuller", "2024-03-31"),
        make_kpi_row("emptier", "2024-03-31", None, capex=7.0),
        make_kpi_row("tie", "2024-03-31", filing_id="tie", **revenue_only),
        make_kpi_row(None, "2024-03-31", form_type="8-K", **revenue_only),
        make_kpi_row("old", "2020-03-31"),
        make_kpi_row("undated", None),
    ]
    names = ["fuller", "emptier", "tie", "new", None]
    folder = write_input_tables(
        tmp_path / "in",
        kpi_history=history,
        raw_sub=[filing(str(name), name=name) for name in names],
        raw_num=[make_fact("Revenues", 5, str(name)) for name in names],
    )
    output = tmp_path / "out"

    def fail_after_first_publish(table, base, *args):
        return stop() if base.number else SnapshotStore.publish(table, base, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "publish", fail_after_first_publish)
        jobs.merge_kpi_history(spark, folder, str(output))
    assert_same_rows(
        get_kpi_table(Location(spark, output)).read(), DataFolder(spark, folder).kpis()
    )

    assert_same_rows(
        jobs.merge_kpi_history(spark, folder, str(output)).select(
            "company_name", "action", "revenue", "capex"
        ),
        [
            ("fuller", "kept", 1.0, 1.0),
            ("emptier", "replaced", 5.0, None),
            ("tie", "kept", 7.0, None),
            (None, "replaced", 5.0, None),
            ("new", "inserted", 5.0, None),
            ("old", "untouched", 1.0, 1.0),
            ("undated", "untouched", 1.0, 1.0),
        ],
    )
    mtimes_before = get_file_mtimes(output)
    assert {
        row.action
        for row in jobs.merge_kpi_history(spark, folder, str(output)).collect()
    } == {"kept", "untouched"}
    assert get_file_mtimes(output) == mtimes_before


def test_archives_to_kpis_resumes_after_failure_between_stages(
    spark, tmp_path, monkeypatch
):
    facts_zip = make_zip_bytes(
        {
            "sub.txt": to_tsv(FILINGS, [filing()]),
            "num.txt": to_tsv(FACTS, [make_fact("Own", 5)]),
        }
    )
    labels_zip = make_zip_bytes(
        {
            "pre.txt": to_tsv(
                PRESENTATION,
                [make_statement_line("Own", "Gross profit", adsh="orphan")],
            )
        }
    )
    files = [
        make_archive(1, facts_zip),
        make_archive(2, facts_zip),
        make_archive(3, labels_zip),
        make_archive(4, b""),
        make_archive(5, facts_zip, "notes.zip"),
    ]
    folder = write_input_tables(tmp_path / "in", quarter_zips=files)
    output = tmp_path / "out"

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", stop)
        jobs.archives_to_kpis(spark, folder, str(output))
    cleaned_mtimes = get_file_mtimes(output / "cleaned")

    kpis = jobs.archives_to_kpis(spark, folder, str(output))
    assert_same_rows(kpis.select("filing_id", "gross_profit"), [("f1", 5.0)])
    assert get_file_mtimes(output / "cleaned") == cleaned_mtimes
    integrity_statuses = (
        ReportTable(Location(spark, output / "integrity"))
        .read()
        .select("quarter", "status")
    )
    assert_same_rows(integrity_statuses, [("2024q2", "FAIL"), ("notes", "SKIPPED")])

    final_mtimes = get_file_mtimes(output)
    assert jobs.archives_to_kpis(spark, folder, str(output)).count() == 1
    assert get_file_mtimes(output) == final_mtimes
