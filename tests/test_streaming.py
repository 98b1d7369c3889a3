"""Tests that final streaming results match batch results regardless of arrival order, batching, restarts and replays."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterbook.plans.kpis.jobs import consolidate_kpis
from quarterbook.streaming.companies import stream_operating_alerts
from quarterbook.streaming.facts import stream_fact_quality, stream_kpi_upsert
from tests.awkward_data import write_edge_case_data
from tests.builders import (
    write_input_tables,
    make_fact,
    get_file_mtimes,
    filing,
    make_kpi_row,
    count_rows_added,
)
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_duckdb_query,
    recorded_plans,
    settings,
)


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = output_dir.glob("_progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_fact_quality, "raw_num"),
        (stream_kpi_upsert, "raw_num"),
        (stream_operating_alerts, "kpi_history"),
    ],
)
def test_out_of_order_input_with_restart_and_replay(spark, tmp_path, job, table):
    full_data_dir = Path(write_edge_case_data(tmp_path / "whole", seed=2))
    tables = {
        path.stem: pq.read_table(path).to_pylist() for path in full_data_dir.iterdir()
    }
    stream_rows = tables.pop(table)
    random.Random(0).shuffle(stream_rows)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"

    folder = write_input_tables(input_dir, **tables, **{table: stream_rows[0::3]})
    assert_same_rows(
        job(spark, folder, str(output_dir)),
        run_duckdb_query(folder, job.__name__).fetchall(),
    )

    remove_last_checkpoint_commit(output_dir)
    write_input_tables(input_dir, **{table: stream_rows[1::3]})
    write_input_tables(input_dir, **{table: stream_rows[2::3]})
    assert_same_rows(
        job(spark, folder, str(output_dir), files_per_batch=1),
        run_duckdb_query(full_data_dir, job.__name__).fetchall(),
    )


def test_late_arriving_null_can_change_selected_filing_for_period(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_facts = [
        make_fact("SalesRevenueNet", 5, "original"),
        make_fact("Assets", 9, "amendment", qtrs=0),
    ]
    folder = write_input_tables(
        tmp_path / "in",
        raw_sub=[filing("original"), filing("amendment")],
        raw_num=initial_facts,
    )
    assert_same_rows(
        stream_kpi_upsert(spark, folder, output_dir).select("filing_id", "revenue"),
        [("original", 5.0)],
    )
    write_input_tables(
        tmp_path / "in", raw_num=[make_fact("Revenues", None, "original")]
    )
    assert_same_rows(
        stream_kpi_upsert(spark, folder, output_dir).select("filing_id", "revenue"),
        [("amendment", None)],
    )


def test_small_kpi_batch_writes_only_affected_companies(spark, tmp_path):
    output_dir = tmp_path / "out"
    folder = write_input_tables(
        tmp_path / "in",
        kpi_history=[make_kpi_row(f"FIRM {n}", "2022-03-31") for n in range(5000)],
    )
    stream_operating_alerts(spark, folder, str(output_dir))
    mtimes_before = get_file_mtimes(output_dir)
    write_input_tables(
        tmp_path / "in",
        kpi_history=[
            make_kpi_row(f"FIRM {n}", "2022-06-30", revenue=0.5) for n in range(60)
        ],
    )
    alerts_df = stream_operating_alerts(spark, folder, str(output_dir))
    assert (
        alerts_df.count(),
        alerts_df.filter("sales_contraction").count(),
        count_rows_added(output_dir, mtimes_before),
    ) == (5000, 60, 60)


def test_small_fact_batch_writes_only_affected_periods(spark, tmp_path):
    output_dir = tmp_path / "out"
    filings = [filing(f"f{n}", name=f"FIRM {n}") for n in range(2000)]
    folder = write_input_tables(
        tmp_path / "in",
        raw_sub=filings,
        raw_num=[make_fact("Revenues", 5, f"f{n}") for n in range(2000)],
    )
    stream_kpi_upsert(spark, folder, str(output_dir))
    mtimes_before = get_file_mtimes(output_dir)
    write_input_tables(
        tmp_path / "in",
        raw_num=[make_fact("NetIncomeLoss", 1, f"f{n}") for n in range(60)],
    )
    with settings(spark, LARGE_DATA_CONF):
        totals_df = (
            stream_kpi_upsert(spark, folder, str(output_dir))
            .groupBy()
            .sum("revenue", "net_income")
        )
    assert_same_rows(totals_df, [(10_000.0, 60.0)])
    assert (
        count_rows_added(output_dir / "kpi_history", mtimes_before)
        == count_rows_added(output_dir / "chosen_facts", mtimes_before)
        == 60
    )


def test_filings_are_read_once_across_micro_batches(spark, tmp_path):
    for adsh in ("f1", "unknown", None):
        write_input_tables(tmp_path, raw_num=[make_fact("Assets", 5, adsh)])
    with recorded_plans(spark) as plans:
        totals_df = stream_fact_quality(
            spark,
            write_input_tables(tmp_path, raw_sub=[filing()] * 2),
            files_per_batch=1,
        )
    assert_same_rows(totals_df, [("2024q2", 3, 0, 0, 2)])
    assert sum("raw_sub.parquet" in plan for plan in plans) == 1


def test_fact_stream_rejects_table_written_by_another_job(spark, tmp_path):
    folder = write_input_tables(
        tmp_path / "in", raw_sub=[filing()], raw_num=[make_fact("Revenues", 500)]
    )
    output_dir = tmp_path / "book"
    consolidate_kpis(spark, folder, str(output_dir))
    mtimes_before = get_file_mtimes(output_dir)
    with pytest.raises(ValueError, match="not this stream's own"):
        stream_kpi_upsert(spark, folder, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before
