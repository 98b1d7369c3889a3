"""Tests for data quality checks and profiling on small tables with known defects."""

from __future__ import annotations

import pytest

from quarterbook.catalog import FACTS, TABLES
from quarterbook.operators import joins, profiling, quality
from quarterbook.operators.cleaning import SchemaError
from quarterbook.plans.quality import reports
from quarterbook.sources.data_folder import DataFolder
from tests.builders import (
    make_tag_definition,
    write_input_tables,
    make_fact,
    filing,
    make_statement_line,
)
from tests.compare import assert_same_rows, index_by, run_duckdb_query


def test_validation_before_and_after_cleaning(spark, tmp_path):
    filings = [
        filing(),
        filing(),
        filing(form=" 10-Q"),
        filing("f2", filed="not-a-date", fy="not-a-number"),
    ]
    report_df = reports.validation_report(
        spark, write_input_tables(tmp_path, raw_sub=filings, raw_num=[])
    )
    results = index_by(report_df, "stage", "check_name", "column_name")

    def get_stage_results(check, column):
        return [results[stage, check, column][-2:] for stage in ("before", "after")]

    assert get_stage_results("duplicate_rows", "*") == [(1, False), (2, False)]
    assert get_stage_results("duplicate_keys", "*") == [(3, False), (3, False)]
    assert get_stage_results("missing", "filing_date") == [(0, None), (1, None)]
    assert get_stage_results("invalid_date", "filing_date") == [(1, False), (1, False)]
    assert get_stage_results("invalid_date", "accepted") == [(0, True), (0, True)]
    assert get_stage_results("invalid_number", "fiscal_year") == [
        (1, False),
        (1, False),
    ]
    assert get_stage_results("distinct", "form_type") == [(2, None), (1, None)]
    assert get_stage_results("distinct", "country") == [(0, None), (0, None)]


@pytest.mark.parametrize("full_filter", [False, True])
def test_duplicate_counts_with_null_keys_and_format_variants(
    spark, tmp_path, monkeypatch, full_filter
):
    if full_filter:
        monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    # The padded and unparseable values are synthetic.
    facts_by_quarter = {
        "unique": [make_fact(f"Tag{i}", 1) for i in range(200)],
        "twice": [make_fact(f"Tag{i}", 1) for i in range(200)] * 2,
        "nulls": [{}, {}, {"footnote": ""}, make_fact(None, None, None)],
        "padded": [
            make_fact("A", 1),
            make_fact(" A", 1),
            make_fact(" A", 1),
            make_fact("B ", 1),
        ],
        "amounts": [
            make_fact("A", amount) for amount in ("1", "1.0", "1.00", "1e0", "1e0", "2")
        ],
        "unreadable": [
            make_fact("A", 1, ddate=raw_date) for raw_date in ("soon", "later", None)
        ],
    }
    facts = [
        {**row, "quarter": quarter}
        for quarter, rows in facts_by_quarter.items()
        for row in rows
    ]
    report_df = reports.validation_report(
        spark, write_input_tables(tmp_path, raw_sub=[], raw_num=facts)
    )
    results = index_by(
        report_df.filter("column_name = '*'"), "quarter", "check_name", "stage"
    )
    checks = [
        (check, stage)
        for check in ("duplicate_rows", "duplicate_keys")
        for stage in ("before", "after")
    ]
    assert {
        quarter: [results[(quarter, *check)].value for check in checks]
        for quarter in facts_by_quarter
    } == {
        "unique": [0, 0, 0, 0],
        "twice": [200, 200, 400, 400],
        "nulls": [1, 1, 3, 3],
        "padded": [1, 2, 2, 3],
        "amounts": [1, 4, 6, 6],
        "unreadable": [0, 2, 0, 3],
    }


def test_rows_with_nulls_in_different_columns_are_not_duplicates(spark, tmp_path):
    variants = [
        {"segments": "x"},
        {"coreg": "x"},
        {"footnote": "x"},
        {"segments": "x", "coreg": ""},
    ]
    facts = [make_fact("A", 1, **overrides) for overrides in variants]
    summary = reports.quality_summary(
        spark, write_input_tables(tmp_path, raw_sub=[], raw_num=facts)
    ).first()
    assert (summary.duplicate_rows, summary.duplicate_keys) == (0, 4)


def test_missing_required_column_fails_validation_but_is_reported_in_overview(
    spark, tmp_path
):
    invalid_tables = {
        FACTS: DataFolder(
            spark, write_input_tables(tmp_path, raw_num=[make_fact("A", 1)] * 2)
        )
        .delivered(FACTS)
        .drop("uom")
    }
    with pytest.raises(SchemaError, match="unit"):
        quality.validate(invalid_tables)
    row = profiling.build_overview(invalid_tables).first()
    assert (row.row_count, row.column_count, row.passed) == (2, 9, False)
    assert (row.missing_columns, row.unexpected_columns) == (["unit"], ["segment"])
    assert dict(zip(row.column_names, row.column_types))["quarters"] == "int"


def test_quarter_integrity_statuses(spark, tmp_path):
    complete_quarters = ["sound", "repeat", "orphan"]
    folder = write_input_tables(
        tmp_path,
        raw_sub=[
            filing(quarter=quarter)
            for quarter in [*complete_quarters, "repeat", "no lines"]
        ],
        raw_num=[
            *(
                make_fact("A", 1, quarter=quarter)
                for quarter in [*complete_quarters, "no lines"]
            ),
            make_fact("A", 1, None, quarter="orphan"),
        ],
        raw_pre=[
            make_statement_line("A", "a", quarter=quarter)
            for quarter in complete_quarters
        ],
        raw_tag=[make_tag_definition("A", "a", quarter="only tags")],
    )
    assert_same_rows(
        reports.quarter_integrity(spark, folder),
        [
            ("sound", "PASS", [], 1, 1, 1, 0, 0, 0),
            ("repeat", "FAIL", [], 2, 1, 1, 1, 0, 0),
            ("orphan", "FAIL", [], 1, 2, 1, 0, 1, 0),
            ("no lines", "SKIPPED", ["pre"], 1, 1, 0, None, None, None),
            ("only tags", "SKIPPED", ["sub", "num", "pre"], 0, 0, 0, None, None, None),
        ],
    )


def test_approx_cardinalities_are_within_tolerance(spark, sample):
    cells = run_duckdb_query(sample, "cleaned_cells")
    agg_exprs = "count(*), count(*) - count(cell), count(DISTINCT cell)"
    exact_counts = cells.aggregate(f"table_name, column_name, {agg_exprs}").fetchall()
    profile = index_by(
        reports.approx_cardinality_profile(spark, sample), "table_name", "column_name"
    )
    assert len(profile) == len(exact_counts) == sum(len(spec.fields) for spec in TABLES)
    for table, column, row_count, null_count, distinct_count in exact_counts:
        row = profile[table, column]
        assert (row.row_count, row.null_count) == (row_count, null_count)
        assert abs(row.approx_distinct - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_cardinality_of_nulls_empty_strings_and_empty_tables(spark, tmp_path):
    folder = write_input_tables(
        tmp_path,
        raw_sub=[],
        raw_num=[make_fact("A", 1, segments=""), make_fact("A", 1)],
    )
    profile = index_by(
        reports.approx_cardinality_profile(spark, folder), "table_name", "column_name"
    )
    assert profile["num", "segment"][2:] == (2, 1, 1)
    assert profile["num", "footnote"][2:] == (2, 2, 0)
    assert profile["sub", "city"][2:] == (0, 0, 0)
