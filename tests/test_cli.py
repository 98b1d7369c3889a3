"""Tests for the CLI, including chaining jobs through their output folders."""

from __future__ import annotations

import logging
import os
import subprocess
import sys
from pathlib import Path

import pytest

from quarterbook.catalog import FACTS
from quarterbook.cli import main
from tests.builders import write_input_tables, make_fact, filing, to_tsv, make_zip_bytes


@pytest.fixture(autouse=True)
def restore_log_level():
    yield
    logging.getLogger("quarterbook").setLevel(logging.NOTSET)


def test_pipeline_from_raw_tables_to_company_scorecard(spark, tmp_path, capsys):
    facts = [make_fact("Revenues", 2_500_000), make_fact("NetIncomeLoss", 100)]
    folder = write_input_tables(tmp_path / "in", raw_sub=[filing()], raw_num=facts)
    output = str(tmp_path / "out")
    main(["load_tables", folder, "--output", output])
    main(["quality_summary", output])
    main(
        [
            "consolidate_kpis",
            output,
            "--output",
            output,
            "--save",
            str(tmp_path / "copy"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 1
    main(["company_scorecard", output, "--company", "ACME INC"])
    assert "$2.50 M" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_missing_table_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["market_overview", str(tmp_path)])
    assert exc_info.value.code == 1 and "No KPI table" in capsys.readouterr().err


def test_runs_in_new_session_with_default_config(tmp_path):
    (tmp_path / "2024q2.zip").write_bytes(
        make_zip_bytes({"num.txt": to_tsv(FACTS, [make_fact("Assets", 5)])})
    )
    # Only the driver can import the package here, as on a cluster where it is not installed on the executors.
    script = f"import sys; sys.path.append({str(Path(__file__).parents[1])!r}); import quarterbook.cli as c; c.main()"
    command = [sys.executable, "-c", script, "read_extracted_facts", "."]
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": ""}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0 and "|Assets" in result.stdout, result.stderr
