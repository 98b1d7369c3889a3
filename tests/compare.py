"""Helpers for order-insensitive result comparison, query plan inspection and running the library's DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from quarterbook import check_sql


def rows(result: DataFrame | Iterable) -> list[tuple]:
    """Convert a result to plain tuples, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    ]


def index_by(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by `key_cols`, asserting that the key is unique."""
    records = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in records
    }
    assert len(rows_by_key) == len(records)
    return rows_by_key


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_rows(found: DataFrame | Iterable, wanted: DataFrame | Iterable) -> None:
    found = sorted(rows(found), key=_sort_key)
    wanted = sorted(rows(wanted), key=_sort_key)
    for found_row, wanted_row in zip(found, wanted):
        assert len(found_row) == len(wanted_row) and all(
            map(_values_match, found_row, wanted_row)
        ), (found_row, wanted_row)
    assert len(found) == len(wanted)


def run_duckdb_query(data_dir: str | Path, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run the named query in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(check_sql.build_query(query_name))


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        plans.append(
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .split("+- == Initial Plan ==")[0]
        )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
