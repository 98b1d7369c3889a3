"""Tests for text file ingestion, repaired and resent archives, batched loads, extra columns and the delivery audit.

All corrupt files and malformed lines are synthetic.
"""

from __future__ import annotations

import zipfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs

from quarterbook.catalog import FACTS, PRESENTATION
from quarterbook.operators.cleaning import EXTRAS_COLUMN, SchemaError
from quarterbook.plans.loading import archives as jobs
from quarterbook.plans.loading.tables import clean_facts, load_tables
from quarterbook.plans.quality.reports import validation_report
from quarterbook.sources import archives, unzip
from quarterbook.sources.files import Location
from quarterbook.sources.published import ReportTable
from quarterbook.sources.warehouse import (
    TEXT_MANIFEST,
    TEXT_QUARANTINE,
    Load,
    Warehouse,
)
from tests.builders import (
    make_archive,
    write_input_tables,
    make_fact,
    get_file_mtimes,
    make_statement_line,
    to_tsv,
    make_zip_bytes,
)
from tests.compare import assert_same_rows, index_by, settings
from tests.test_archives import VALID_ARCHIVE_FILES, ReferenceArchiveReader


def write(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def append_tsv_columns(text: str, *suffixes: str) -> str:
    return "".join(
        f"{line}\t{suffix}\n"
        for line, suffix in zip(text.splitlines(), suffixes, strict=True)
    )


def test_text_file_lines_are_loaded_or_quarantined(spark, tmp_path):
    lines = to_tsv(
        FACTS, [make_fact("Assets", number) for number in range(1000)]
    ).splitlines()
    lines[2], lines[500], lines[700], lines[900] = (
        "too\tshort",
        "",
        lines[0],
        lines[900] + "\tlong",
    )
    write(tmp_path / "extracted/2024q2/num.txt", "\n".join(lines))
    write(tmp_path / "extracted/2024q3/num.txt", f"{lines[0]}\nonly a bad line\n")
    output = tmp_path / "out"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert clean_facts(spark, str(tmp_path), str(output)).count() == 996
    warehouse = Warehouse(Location(spark, output))
    counts = warehouse.records(TEXT_MANIFEST).select(
        "quarter", "status", "rows_written", "lines_rejected"
    )
    assert_same_rows(counts, [("2024q2", "loaded", 996, 3), ("2024q3", "loaded", 0, 1)])
    expected = [
        (3, 2, lines[2]),
        (701, 10, lines[0]),
        (901, 11, lines[900]),
        (2, 1, "only a bad line"),
    ]
    assert_same_rows(
        warehouse.records(TEXT_QUARANTINE).select(
            "line_no", "found_fields", "line_text"
        ),
        expected,
    )
    mtimes_before = get_file_mtimes(output)
    assert (
        clean_facts(spark, str(tmp_path), str(output)).count() == 996
        and get_file_mtimes(output) == mtimes_before
    )


def test_text_file_missing_required_column_fails_jobs_that_read_it(spark, tmp_path):
    write(tmp_path / "extracted/2024q2/num.txt", VALID_ARCHIVE_FILES["num.txt"])
    write(
        tmp_path / "extracted/2024q3/num.txt",
        VALID_ARCHIVE_FILES["num.txt"].replace("uom", "measure"),
    )
    for job in (
        clean_facts,
        lambda *args: load_tables(*args, table="num"),
        validation_report,
    ):
        with pytest.raises(
            SchemaError, match="2024q3/num.txt lacks the required columns: unit"
        ):
            job(spark, str(tmp_path))
    assert_same_rows(
        load_tables(spark, str(tmp_path), quarter="2024q2", table="num"),
        [("num", "2024q2", True, 2)],
    )


def test_read_extracted_facts_writes_manifest_and_quarantine(spark, sample, tmp_path):
    jobs.read_extracted_facts(spark, sample, str(tmp_path))
    reference = ReferenceArchiveReader.of(sample)
    manifest = (
        ReportTable(Location(spark, tmp_path / "extracted_manifest"))
        .read()
        .drop("file", "missing_columns")
    )
    expected_manifest = [
        row[1:]
        for row in reference.manifest
        if row[1] == "num" and row[3] in ("loaded", "schema_failed")
    ]
    assert_same_rows(manifest, expected_manifest)
    quarantine = (
        ReportTable(Location(spark, tmp_path / "extracted_quarantine"))
        .read()
        .drop("file")
    )
    assert_same_rows(
        quarantine, [row[1:] for row in reference.quarantine if row[1] == "num"]
    )


def test_repaired_archive_is_loaded_exactly_once(spark, tmp_path):
    inbox = tmp_path / "my inbox"
    output = tmp_path / "out"
    for content, expected in (
        (make_zip_bytes(VALID_ARCHIVE_FILES)[:-30], ("corrupt", 0)),
        (make_zip_bytes(VALID_ARCHIVE_FILES), ("loaded", 2)),
    ):
        write(inbox / "2024q2.zip", content)
        jobs.ingest_archives(spark, str(inbox), str(output), table="num")
        mtimes_before = get_file_mtimes(output)
        manifest = jobs.ingest_archives(spark, str(inbox), str(output), table="num")
        assert_same_rows(manifest.select("status", "rows_written"), [expected])
        assert get_file_mtimes(output) == mtimes_before
    assert Warehouse(Location(spark, output)).table(FACTS).count() == 2


def test_archive_over_2gb_is_read_in_place(spark, tmp_path):
    # The file is sparse, so the padding before the archive uses no disk space.
    with (tmp_path / "2024q2.zip").open("wb") as file:
        file.seek(2**31)
        with zipfile.ZipFile(file, "w") as zip_file:
            zip_file.writestr("num.txt", VALID_ARCHIVE_FILES["num.txt"])
    assert_same_rows(
        jobs.archive_schema_check(spark, str(tmp_path)).select("table_name", "passed"),
        [("num", True)],
    )


def test_storage_failure_is_not_reported_as_corrupt_archive():
    class FailingReader(pa.BufferReader):
        def read_at(self, *_):
            raise OSError("timed out")

    with pytest.raises(unzip.StorageError):
        unzip._open_verified(
            unzip._StoredFile(FailingReader(make_zip_bytes(VALID_ARCHIVE_FILES)))
        )


def test_hadoop_paths_resolve_to_pyarrow_file_systems():
    # Dummy credentials; no network requests are made.
    options = {
        "fs.s3a.access.key": "made",
        "fs.s3a.secret.key": "up",
        "fs.s3a.endpoint.region": "eu-west-1",
    }
    file_system, path = unzip.resolve_file_system(
        "s3a://example/my book/extracted", options
    )
    assert isinstance(file_system, fs.S3FileSystem) and (file_system.region, path) == (
        "eu-west-1",
        "example/my book/extracted",
    )
    assert options.keys() <= set(unzip.get_hadoop_setting_names("s3a://example/book"))
    with pytest.raises(ValueError, match="Tasks cannot open ftp://"):
        unzip.resolve_file_system("ftp://example/book", {})


def test_restart_resumes_after_last_published_batch(spark, tmp_path, monkeypatch):
    files = [
        make_archive(1, make_zip_bytes(VALID_ARCHIVE_FILES)),
        make_archive(2, make_zip_bytes(VALID_ARCHIVE_FILES)),
        make_archive(3, make_zip_bytes(VALID_ARCHIVE_FILES), "2024q3.zip"),
    ]
    folder = write_input_tables(tmp_path / "in", quarter_zips=files)
    output = str(tmp_path / "out")
    original_publish = Load.publish
    original_member_blocks = archives.member_blocks
    decompressed_batches = []

    def fail_after_first_publish(load):
        if not load.name.startswith("v000001"):
            raise InterruptedError
        return original_publish(load)

    def spy_member_blocks(batch, *args):
        decompressed_batches.append(sorted(row.archive_id for row in batch.collect()))
        return original_member_blocks(batch, *args)

    monkeypatch.setattr(archives, "member_blocks", spy_member_blocks)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Load, "publish", fail_after_first_publish)
        jobs.ingest_archives(spark, folder, output, load_bytes=1)
    report = jobs.archive_validation_report(spark, folder, output)
    assert decompressed_batches == [[1, 2], [3], [3]]
    duplicate_checks = report.filter(
        "table_name = 'num' AND stage = 'after' AND check_name = 'duplicate_rows'"
    )
    assert_same_rows(
        duplicate_checks.select("load", "quarter", "value"),
        [(1, "2024q2", 3), (2, "2024q3", 1)],
    )


def test_archive_validation_counts_before_and_after_cleaning(spark, tmp_path):
    values = ["5", "5", "5.00", " 5", "05", "x", None]
    facts = [make_fact("Assets", value) for value in values] + [
        make_fact(" Assets", 5),
        make_fact("Cash", 1, ddate="20240231"),
    ]
    folder = write_input_tables(
        tmp_path,
        quarter_zips=[
            make_archive(1, make_zip_bytes({"num.txt": to_tsv(FACTS, facts)}))
        ],
    )
    report = index_by(
        jobs.archive_validation_report(spark, folder),
        "check_name",
        "column_name",
        "stage",
    )
    expected = {
        ("duplicate_rows", "*"): (1, 6),
        ("duplicate_keys", "*"): (7, 8),
        ("missing", "reported_value"): (1, 2),
        ("missing", "report_date"): (0, 1),
        ("missing", "segment"): (9, 9),
        ("invalid_number", "reported_value"): (2, 2),
        ("invalid_number", "quarters"): (0, 0),
        ("invalid_date", "report_date"): (1, 1),
        ("distinct", "financial_tag"): (3, 2),
    }
    assert {
        check: (report[(*check, "before")].value, report[(*check, "after")].value)
        for check in expected
    } == expected


def test_extra_columns_are_preserved_on_request_across_schema_changes(spark, tmp_path):
    output = str(tmp_path / "out")
    initial_files = {
        "num.txt": append_tsv_columns(
            VALID_ARCHIVE_FILES["num.txt"], " Desk Note\tquarter", " b \tx", "\t "
        )
    }
    folder = write_input_tables(
        tmp_path / "in",
        quarter_zips=[
            make_archive(1, make_zip_bytes(initial_files)),
            make_archive(2, make_zip_bytes(VALID_ARCHIVE_FILES)),
        ],
    )
    jobs.ingest_extra_columns(spark, folder, output)
    new_schema_files = {
        "num.txt": append_tsv_columns(
            VALID_ARCHIVE_FILES["num.txt"], "a.b\tdesk_note", "\ta", "\té"
        )
    }
    write_input_tables(
        tmp_path / "in",
        quarter_zips=[make_archive(3, make_zip_bytes(new_schema_files))],
    )
    actual = index_by(
        jobs.ingest_extra_columns(spark, folder, output).filter("table_name = 'num'"),
        "column_name",
    )
    assert len(actual) == 13
    assert actual["desk_note"][3:] == ("extra", 2, 3, "a", "é") and actual["quarter"][
        3:
    ] == ("extra", 1, 2, "", "x")
    assert actual["a.b"][3:] == ("extra", 1, 0, None, None)
    assert actual["unit"][3:] == ("required", 3, 6, None, None)
    assert actual["segment"][3:] == ("optional", 3, 0, None, None)


def test_extra_columns_are_preserved_from_parquet_input(spark, tmp_path):
    raw_df = spark.read.parquet(
        f"{write_input_tables(tmp_path / 'plain', raw_num=[make_fact('Assets', 5)])}/raw_num.parquet"
    )
    raw_df.selectExpr("*", "7 AS `Desk No.`").write.parquet(
        str(tmp_path / "raw_num.parquet")
    )
    load_tables(
        spark, str(tmp_path), str(tmp_path / "out"), table="num", keep_extra=True
    )
    stored = Warehouse(Location(spark, tmp_path / "out")).table(FACTS, with_extra=True)
    assert stored.first()[EXTRAS_COLUMN] == {"desk_no.": "7"}


def test_delivery_audit_reports_status_per_quarter(spark, tmp_path, caplog):
    complete_zip = make_zip_bytes(
        {
            **VALID_ARCHIVE_FILES,
            "pre.txt": to_tsv(PRESENTATION, [make_statement_line("Assets", "Assets")]),
        }
    )
    deliveries = [
        (complete_zip, "2024q1"),
        (complete_zip, "2024q2"),
        (complete_zip, "2024q2"),
        (b"", "2024q2"),
        (b"", "2024q2"),
        (b"", "2024Q4"),
    ]
    deliveries.append(
        (
            make_zip_bytes(
                {**VALID_ARCHIVE_FILES, "pre.txt": "adsh\n", "tag.txt": "tag\n"}
            ),
            "2024q3",
        )
    )
    files = [
        make_archive(archive_id, content, f"{name}.zip")
        for archive_id, (content, name) in enumerate(deliveries)
    ]
    folder = write_input_tables(tmp_path / "in", quarter_zips=files)
    expected_quarters = ["2024q1", "2024q2", "2024q3", "2024q4"]
    all_tables_missing = (["sub", "num", "pre"], None, None, None)
    expected = [
        ("2024q1", True, "PASS", 1, 0, 0, 0, [], 0, 0, 0),
        ("2024q2", True, "FAIL", 4, 2, 1, 0, [], 1, 0, 0),
        ("2024q3", True, "SKIPPED", 1, 0, 0, 2, ["pre"], None, None, None),
        ("2024q4", True, "NO_ARCHIVE", 0, 0, 0, 0, *all_tables_missing),
        ("2024Q4", False, "SKIPPED", 1, 1, 0, 0, *all_tables_missing),
    ]
    output = tmp_path / "out"
    assert_same_rows(
        jobs.audit_deliveries(spark, folder, str(output), expected_quarters, "2024q4"),
        expected[3:4],
    )
    assert "Quarter 2024q4 has no archive" in caplog.text and not output.exists()
    assert_same_rows(
        jobs.audit_deliveries(spark, folder, str(output), expected_quarters, "2024q1"),
        expected[:1],
    )
    assert Counter(path.name for path in output.rglob("quarter=*")) == {
        "quarter=2024q1": 3
    }
    assert_same_rows(
        jobs.audit_deliveries(spark, folder, str(output), expected_quarters), expected
    )
