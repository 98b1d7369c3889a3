"""Tests for rebuilding statements: shuffle counts and handling of nulls, duplicates and skew."""

from __future__ import annotations

import re

import pytest

from quarterbook.operators import statements
from quarterbook.plans.kpis import jobs
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.workspace import ScratchFolder
from tests.builders import (
    make_tag_definition,
    write_input_tables,
    make_fact,
    filing,
    make_statement_line,
)
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_executed_plan,
    run_duckdb_query,
    recorded_plans,
    settings,
    count_shuffled_rows,
)
from tests.test_task_sizes import UNTUNED_WRITE_CONF

CUSTOM_TAG_FIELDS = {"version": "own/2024"}


def rebuild_statements(spark, folder: str):
    return statements.rebuild(
        DataFolder(spark, folder).all_cleaned(), ScratchFolder(spark)
    )


def test_line_deduplication_shares_shuffle_with_value_join(spark, sample):
    shuffle_keys = re.findall(
        r"- Exchange hashpartitioning\((.*)",
        get_executed_plan(rebuild_statements(spark, sample)),
    )
    assert (
        sum("filing_id" in key and "financial_tag" in key for key in shuffle_keys) == 2
    )
    assert not any("line_number" in key for key in shuffle_keys)


def test_statement_write_skips_sort_and_preserves_session_conf(spark, sample):
    with settings(spark, UNTUNED_WRITE_CONF), recorded_plans(spark) as plans:
        original_conf = spark.conf.getAll
        jobs.rebuild_statements(spark, sample)
        assert spark.conf.getAll == original_conf
    assert "WriteFiles" in plans[-1] and not re.search(
        r"Sort \[quarter#\d+ ASC NULLS FIRST\]", plans[-1]
    )


@pytest.mark.parametrize("tag", ["Sales", None])
def test_skewed_lines_are_deduplicated_before_shuffle(spark, tmp_path, tag):
    lines = [make_statement_line(tag, "Printed")] * 30_000 + [
        make_statement_line("Rent", "Printed", line=2)
    ] * 2
    folder = write_input_tables(
        tmp_path,
        raw_sub=[filing()],
        raw_num=[make_fact("Sales", 5, **CUSTOM_TAG_FIELDS)] * 30_000,
        raw_pre=lines,
    )
    result_df = rebuild_statements(spark, folder)
    assert count_shuffled_rows(result_df) < 50
    assert {row.line_number: row.reported_value for row in result_df.collect()} == {
        1: tag and 5.0,
        2: None,
    }
    assert result_df.count() == 2


@pytest.mark.parametrize(
    "changed", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_handles_nulls_and_duplicates(spark, tmp_path, changed):
    filings = [
        filing(),
        filing(),
        filing("undated", period=None, name=None),
        filing(None),
    ]
    facts = [
        make_fact("Sales", amount, **CUSTOM_TAG_FIELDS) for amount in (-3, -2, -2, None)
    ]
    facts += [
        make_fact("Rent", None, **CUSTOM_TAG_FIELDS),
        make_fact(None, 1, **CUSTOM_TAG_FIELDS),
        make_fact("Sales", 7, version=None),
        make_fact("Sales", 8, None),
    ]
    lines = [
        make_statement_line(tag, label)
        for tag in ("Sales", "Rent", None)
        for label in ("Printed", "", None)
    ]
    lines += [
        make_statement_line("Sales", "Printed", adsh=adsh)
        for adsh in ("undated", "unknown", None)
    ]
    lines += [
        make_statement_line("Sales", None, None, report=None, line=None, version=None)
    ]
    tags = [
        make_tag_definition("Sales", "Turnover"),
        make_tag_definition("Sales", "Turnover"),
        make_tag_definition("Rent", None),
    ]
    folder = write_input_tables(
        tmp_path, raw_sub=filings, raw_num=facts, raw_pre=lines * 2, raw_tag=tags
    )
    with settings(spark, changed):
        actual = rebuild_statements(spark, folder).collect()
    assert (
        len(actual) == 11
        and [row.reported_value for row in actual if row.reported_value] == [-2.0] * 3
    )
    assert_same_rows(actual, run_duckdb_query(folder, "rebuild_statements").fetchall())


def test_result_is_empty_without_statement_lines(spark, tmp_path):
    assert (
        rebuild_statements(
            spark,
            write_input_tables(
                tmp_path, raw_sub=[filing()], raw_num=[make_fact("Sales", 1)]
            ),
        ).collect()
        == []
    )
