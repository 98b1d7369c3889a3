"""Tests that the data each task sorts, buffers and shuffles does not grow with the input table size."""

from __future__ import annotations

import re

import pytest

from quarterbook.plans.kpis import stages
from quarterbook.plans.loading import tables
from quarterbook.plans.quality import reports
from quarterbook.sources import data_folder
from tests.builders import write_input_tables, make_fact, filing, make_statement_line
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_executed_plan,
    recorded_plans,
    settings,
    count_shuffled_rows,
)


@pytest.fixture
def labelled_facts(tmp_path) -> str:
    """Write input tables with three tags sharing a label; only `Own` has a fact in its filing's reporting period."""
    return write_input_tables(
        tmp_path,
        raw_sub=[filing(), filing()],
        raw_num=[
            make_fact("Own", 1),
            make_fact("Own", 2),
            make_fact("Earlier", 3, ddate="20230331"),
            make_fact("Orphan", 4, None),
        ],
        raw_pre=[
            make_statement_line(tag, "Net sales")
            for tag in ("Own", "Earlier", "Orphan")
        ],
        kpi_rules=[
            {
                "rule_no": 1,
                "applies_to": "plabel",
                "kpi": "revenue",
                "stmt": "IS",
                "pattern": "sales",
            }
        ],
    )


def test_tag_map_joins_large_filings_table_without_sorting_facts(spark, labelled_facts):
    with settings(spark, LARGE_DATA_CONF):
        tag_map_df = stages.tag_map(spark, labelled_facts)
        assert not re.search(r"Sort \[.*filing_id", get_executed_plan(tag_map_df))
        assert_same_rows(tag_map_df, [("2024q2", "Own", "revenue", 90, "plabel")])


def test_rule_matching_joins_large_filings_table_without_sorting_facts(
    spark, labelled_facts
):
    with settings(spark, LARGE_DATA_CONF):
        matches_df = stages.tag_rule_matches(spark, labelled_facts)
        assert not re.search(r"Sort \[.*filing_id", get_executed_plan(matches_df))
        assert_same_rows(matches_df, [("2024q2", "Own", 1, "plabel", "revenue")])


def test_duplicate_detection_excludes_unique_keys_from_exact_grouping(spark, tmp_path):
    duplicate_facts = [
        make_fact(None, 1),
        make_fact(None, 1),
        make_fact(None, 2),
        make_fact(None, 3, segments="East"),
    ]
    input_dir = write_input_tables(
        tmp_path,
        raw_num=[*duplicate_facts, *(make_fact(f"Tag{i}", 1) for i in range(5000))],
    )
    with settings(spark, LARGE_DATA_CONF):
        duplicates_df = reports.duplicate_fact_keys(spark, input_dir)
        assert count_shuffled_rows(duplicates_df) < 50
        assert [(row.financial_tag, *row[-3:]) for row in duplicates_df.collect()] == [
            (None, 4, 3, 2)
        ]


def test_validation_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    input_dir = write_input_tables(
        tmp_path, raw_num=[make_fact(f"Tag{i % 190}", 1) for i in range(200)]
    )
    expected_rows = reports.validation_report(spark, input_dir, table="num").collect()
    original_conf = spark.conf.getAll
    monkeypatch.setattr(data_folder, "ROWS_PER_TASK", 10, raising=False)
    with recorded_plans(spark) as plans:
        assert_same_rows(
            tables.load_tables(spark, input_dir, table="num"),
            [("num", "2024q2", True, 200)],
        )
        assert_same_rows(
            reports.validation_report(spark, input_dir, table="num"), expected_rows
        )
    assert re.findall(
        r"Exchange hashpartitioning\(.*rest_b#\w+, (\d+)\)", "".join(plans)
    ) == ["20", "20"]
    assert spark.conf.getAll == original_conf


UNTUNED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "0",
    "spark.sql.optimizer.plannedWrite.enabled": "true",
}


def test_facts_are_written_without_sorting_in_untuned_session(spark, tmp_path):
    facts = [make_fact("A", i, quarter=f"2024q{i % 4 + 1}") for i in range(40)]
    with settings(spark, UNTUNED_WRITE_CONF), recorded_plans(spark) as plans:
        clean_facts_df = tables.clean_facts(
            spark, write_input_tables(tmp_path, raw_num=facts)
        )
    assert "WriteFiles" in "".join(plans) and "Sort [" not in "".join(plans)
    expected_rows = [(row["quarter"], float(row["value"])) for row in facts]
    assert_same_rows(clean_facts_df.select("quarter", "reported_value"), expected_rows)


def test_concurrent_table_writes_skip_sorting_and_preserve_session_conf(
    spark, tmp_path
):
    facts = [
        make_fact("A", 1, quarter=quarter)
        for quarter in ("2024q1", "2024q2", "2024q3", "2024q2")
    ]
    input_dir = write_input_tables(
        tmp_path,
        raw_sub=[filing()],
        raw_num=facts,
        raw_pre=[make_statement_line("A", "a")],
    )
    with settings(spark, UNTUNED_WRITE_CONF), recorded_plans(spark) as plans:
        original_conf = spark.conf.getAll
        load_summary_df = tables.load_selected_quarters(spark, input_dir)
        assert spark.conf.getAll == original_conf
    assert "WriteFiles" in "".join(plans) and "Sort [" not in "".join(plans)
    expected_num_table_rows = [
        ("num", "2024q1", 1, 1),
        ("num", "2024q2", 5, 2),
        ("num", "2024q3", 5, 1),
    ]
    assert_same_rows(
        load_summary_df,
        [*expected_num_table_rows, ("sub", "2024q2", 4, 1), ("pre", "2024q2", 5, 1)],
    )
