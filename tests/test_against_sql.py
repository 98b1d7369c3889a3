"""Test that each job with a DuckDB reference query returns the same rows as that query."""

from __future__ import annotations

import pytest

from quarterbook import check_sql
from quarterbook.cli import discover_jobs
from tests.awkward_data import write_edge_case_data
from tests.compare import LARGE_DATA_CONF, assert_same_rows, run_duckdb_query, settings

JOBS_WITH_REFERENCE_SQL = [
    name for name in discover_jobs() if name in check_sql.names()
]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


def check(spark, data_dir, job_name):
    actual_df = discover_jobs()[job_name](spark, data_dir)
    expected = run_duckdb_query(data_dir, job_name)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_duckdb_on_sample_data(spark, sample, name):
    check(spark, sample, name)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_duckdb_on_edge_case_data_with_shuffle_joins(spark, awkward, name):
    with settings(spark, LARGE_DATA_CONF):
        check(spark, awkward, name)
