"""Test archive jobs against a line-by-line Python reference reader, and check their restart behaviour."""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarterbook.catalog import FACTS, FILINGS, PRESENTATION, TABLES, TableSpec
from quarterbook.operators.cleaning import standardise_column_name
from quarterbook.plans.kpis.jobs import archives_to_kpis
from quarterbook.plans.loading import archives as jobs
from quarterbook.sources import unzip
from quarterbook.sources.files import Location
from quarterbook.sources.warehouse import QUARANTINE, Load, Warehouse
from quarterbook.streaming.archives import stream_archive_ingest
from tests.builders import (
    INTEGER_COLUMN_TYPES,
    make_archive,
    write_input_tables,
    make_fact,
    get_file_mtimes,
    filing,
    to_tsv,
    make_zip_bytes,
)
from tests.compare import assert_same_rows, index_by, run_duckdb_query
from tests.test_parsing import parse_in_python


@dataclass
class ReferenceArchiveReader:
    """Parse the archives in a data directory without Spark to build the expected job outputs."""

    members: list = field(default_factory=list)
    headers: list = field(default_factory=list)
    manifest: list = field(default_factory=list)
    quarantine: list = field(default_factory=list)
    facts: list = field(default_factory=list)
    delivered: dict = field(default_factory=lambda: defaultdict(list))

    @classmethod
    def of(cls, data_dir: str) -> ReferenceArchiveReader:
        reader = cls()
        for archive in pq.read_table(
            Path(data_dir) / "quarter_zips.parquet"
        ).to_pylist():
            if archive["file_name"].endswith(".zip"):
                reader._add_archive(
                    archive["archive_id"], archive["file_name"][:-4], archive["content"]
                )
        return reader

    def _add_archive(self, archive_id: int, quarter: str, content: bytes) -> None:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
                files = {
                    name: zip_file.read(name)
                    for name in zip_file.namelist()
                    if not name.endswith("/")
                }
        except zipfile.BadZipFile:
            self.members.append((archive_id, None, quarter, "corrupt", None, None))
            self.manifest += [
                (archive_id, spec.name, quarter, "corrupt", 0, 0) for spec in TABLES
            ]
            return
        for name, data in files.items():
            self.members.append(
                (
                    archive_id,
                    name,
                    quarter,
                    "extracted",
                    len(data),
                    hashlib.sha256(data).hexdigest(),
                )
            )
        for spec in TABLES:
            data = files.get(f"{spec.name}.txt")
            load_result = (
                ("missing", 0, 0)
                if data is None
                else self._add_member(archive_id, quarter, spec, data.decode())
            )
            self.manifest.append((archive_id, spec.name, quarter, *load_result))

    def _add_member(
        self, archive_id: int, quarter: str, spec: TableSpec, text: str
    ) -> tuple:
        header, *lines = text.replace("\r\n", "\n").split("\n")
        columns = [standardise_column_name(name, spec) for name in header.split("\t")]
        missing_columns = sorted(set(spec.required) - set(columns))
        extra_columns = sorted(set(columns) - set(spec.required))
        self.headers.append(
            (
                archive_id,
                spec.name,
                columns,
                missing_columns,
                extra_columns,
                not missing_columns,
            )
        )
        if missing_columns:
            return "schema_failed", 0, 0
        counts = Counter()
        for line_no, line in enumerate(lines, 2):
            if line:
                fields = line.split("\t")
                counts[len(fields) == len(columns)] += 1
                if len(fields) != len(columns):
                    self.quarantine.append(
                        (
                            archive_id,
                            spec.name,
                            line_no,
                            len(columns),
                            len(fields),
                            line,
                        )
                    )
                else:
                    self._add_row(
                        archive_id,
                        quarter,
                        spec,
                        {name: value or None for name, value in zip(columns, fields)},
                    )
        return "loaded", counts[True], counts[False]

    def _add_row(
        self, archive_id: int, quarter: str, spec: TableSpec, raw_values: dict
    ) -> None:
        parsed_values = {
            name: parse_in_python(raw_values.get(name), sql_type)
            for name, sql_type in spec.types.items()
        }
        row = {
            raw_name: (
                parsed_values if raw_name in INTEGER_COLUMN_TYPES else raw_values
            ).get(name)
            for raw_name, name in spec.renames.items()
        }
        self.delivered[f"raw_{spec.name}"].append({**row, "quarter": quarter})
        if spec is FACTS:
            self.facts.append((archive_id, quarter, *parsed_values.values()))


VALID_ARCHIVE_FILES = {
    "sub.txt": to_tsv(FILINGS, [filing()]),
    "num.txt": to_tsv(FACTS, [make_fact("Assets", 5)] * 2),
}


@pytest.fixture(scope="module")
def odd_archives(tmp_path_factory) -> str:
    # The corruption in these archives is synthetic.
    fact_rows = [make_fact(f"Tag{i}", i, footnote="é" * (i % 50)) for i in range(3000)]
    large_tsv = to_tsv(FACTS, fact_rows, "\r\n")
    large_tsv = large_tsv.replace("Tag2900\t", "Tag2900\t\t").replace(
        "Tag7\t", "\r\n\r\n"
    )
    legacy_schema_tsv = (
        " VALUE \tDesk  Note\tadsh\ttag\tversion\tcoreg\tddate\tqtrs\tuom\tfootnote\n"
        '1\t"a\tf1\tNA\t \t\tx\t1\tUSD\ta\rb'
    )
    malformed_tsv = VALID_ARCHIVE_FILES["num.txt"] + "\n \n\t\n" + "x" * 100_000
    uncompressed_zip = make_zip_bytes(
        {**VALID_ARCHIVE_FILES, "readme.htm": "all is well"}, zipfile.ZIP_STORED
    )
    contents = [
        make_zip_bytes(VALID_ARCHIVE_FILES),
        make_zip_bytes(VALID_ARCHIVE_FILES),
        make_zip_bytes({"num.txt": large_tsv}),
        make_zip_bytes(
            {
                "num.txt": legacy_schema_tsv,
                "sub.txt": "adsh\tcik\nf1\t1\n",
                "tag.txt": "",
                "d/": "",
                "d/a b.txt": "x",
            }
        ),
        make_zip_bytes(
            {"num.txt": malformed_tsv, "pre.txt": to_tsv(PRESENTATION, [], "")}
        ),
        make_zip_bytes({}),
        b"",
        b"not a zip",
        make_zip_bytes(VALID_ARCHIVE_FILES)[:-30],
        uncompressed_zip.replace(b"all is well", b"all is lost"),
    ]
    archives = [
        make_archive(archive_id, content, year=2024 + archive_id % 2)
        for archive_id, content in enumerate(contents)
    ]
    file_names = ["a.ZIP", "a.zip.tmp", ".zip", "b c.zip", "a%2Fb.zip"]
    archives += [
        make_archive(archive_id, make_zip_bytes(VALID_ARCHIVE_FILES), name)
        for archive_id, name in enumerate(file_names, 20)
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("archives"), quarter_zips=archives
    )


@pytest.fixture(scope="module", params=["sample", "odd_archives"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_archive_jobs_match_reference(spark, folder):
    reference = ReferenceArchiveReader.of(folder)
    assert_same_rows(jobs.unpack_archives(spark, folder), reference.members)
    assert_same_rows(jobs.archive_schema_check(spark, folder), reference.headers)
    assert_same_rows(jobs.read_archive_facts(spark, folder), reference.facts)
    assert_same_rows(
        jobs.read_extracted_facts(spark, folder),
        [(*row[2:], row[1]) for row in reference.facts],
    )
    assert_same_rows(
        jobs.quarantine_malformed_lines(spark, folder), reference.quarantine
    )


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_archives_never_raise_or_return_altered_text(method):
    # Truncate a synthetic archive at every length, and corrupt each of its bytes in turn.
    valid_zip = make_zip_bytes(VALID_ARCHIVE_FILES, method)
    corrupt_zips = [valid_zip[:offset] for offset in range(len(valid_zip))]
    for xor_mask in (1, 8, 255):
        corrupt_zips += [
            valid_zip[:offset] + bytes([byte ^ xor_mask]) + valid_zip[offset + 1 :]
            for offset, byte in enumerate(valid_zip)
        ]
    rows = [
        {"archive_id": 1, "quarter": "q", "content": content, "tables": ["num"]}
        for content in corrupt_zips
    ]
    blocks = pa.Table.from_batches(
        unzip.read_blocks([pa.RecordBatch.from_pylist(rows)])
    ).to_pylist()
    outcomes = {
        block["problem"] or block["header"] + "\n" + block["text"] for block in blocks
    }
    assert len(blocks) == len(corrupt_zips) and outcomes <= {
        "corrupt",
        "missing",
        VALID_ARCHIVE_FILES["num.txt"],
    }


def test_incremental_ingest_matches_reference_and_is_idempotent(
    spark, folder, tmp_path
):
    reference = ReferenceArchiveReader.of(folder)
    ingest_log = index_by(
        jobs.resume_archive_ingest(spark, folder, str(tmp_path)), "archive_id"
    )
    archives = pq.read_table(f"{folder}/quarter_zips.parquet").to_pylist()
    received_at_by_id = {
        archive["archive_id"]: archive["received_at"] for archive in archives
    }
    expected_row_counts = Counter()
    for archive_id, _, quarter, status, rows_written, _ in reference.manifest:
        expected_run = (
            None
            if status == "corrupt"
            else 1 if received_at_by_id[archive_id].year < 2025 else 2
        )
        assert ingest_log[archive_id][1:3] == (quarter, expected_run)
        expected_row_counts[archive_id] += rows_written
    assert {
        archive_id: row.rows_stored for archive_id, row in ingest_log.items()
    } == dict(expected_row_counts)

    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(
        jobs.ingest_archives(spark, folder, str(tmp_path)), reference.manifest
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    warehouse = Warehouse(Location(spark, tmp_path))
    assert_same_rows(
        warehouse.table(FACTS).select("archive_id", "quarter", *FACTS.columns),
        reference.facts,
    )
    assert_same_rows(warehouse.records(QUARANTINE).drop("load"), reference.quarantine)


def test_archive_kpis_match_duckdb_on_raw_tables(spark, sample, tmp_path):
    mapping_tables = {
        name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        for name in ("kpi_tags", "kpi_rules")
    }
    data_dir = write_input_tables(
        tmp_path, **ReferenceArchiveReader.of(sample).delivered, **mapping_tables
    )
    assert_same_rows(
        archives_to_kpis(spark, sample),
        run_duckdb_query(data_dir, "consolidate_kpis").fetchall(),
    )


def test_interrupted_load_is_not_committed(spark, tmp_path, monkeypatch):
    data_dir = write_input_tables(
        tmp_path / "in",
        quarter_zips=[make_archive(1, make_zip_bytes(VALID_ARCHIVE_FILES))],
    )
    output_dir = tmp_path / "out"

    def interrupt_publish(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Load, "publish", interrupt_publish)
        jobs.ingest_archives(spark, data_dir, str(output_dir))
    warehouse = Warehouse(Location(spark, output_dir))
    assert list(output_dir.rglob("*.parquet")) and warehouse.table(FACTS).isEmpty()

    report_df = jobs.archive_validation_report(spark, data_dir, str(output_dir))
    report = index_by(report_df, "table_name", "stage", "check_name", "column_name")
    assert warehouse.table(FACTS).count() == 2
    assert report["num", "after", "duplicate_rows", "*"].value == 1
    assert report["num", "before", "missing", "segment"].value == 2


def test_full_ingest_after_partial_ingest_loads_only_remaining_data(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in",
        quarter_zips=[
            make_archive(1, make_zip_bytes(VALID_ARCHIVE_FILES)),
            make_archive(2, make_zip_bytes(VALID_ARCHIVE_FILES), "2024q3.zip"),
        ],
    )
    output_dir = str(tmp_path / "out")
    partial_manifest_df = jobs.ingest_archives(
        spark, data_dir, output_dir, "2024q3", "num"
    )
    assert_same_rows(partial_manifest_df, [(2, "num", "2024q3", "loaded", 2, 0)])
    assert_same_rows(
        jobs.ingest_archives(spark, data_dir, output_dir),
        ReferenceArchiveReader.of(data_dir).manifest,
    )
    assert Warehouse(Location(spark, output_dir)).table(FACTS).count() == 4


def test_extraction_prevents_path_traversal_and_is_idempotent(spark, tmp_path):
    # Synthetic member and archive names that attempt path traversal (Zip Slip).
    content = make_zip_bytes(
        {
            "sub.txt": b"\xff\r\n",
            "../../up.txt": "x",
            "/root.txt": "y",
            "résumé (1).txt": "z",
        }
    )
    archives = [
        make_archive(1, content),
        make_archive(2, content, "...zip"),
        make_archive(3, b""),
    ]
    data_dir = write_input_tables(tmp_path / "in", quarter_zips=archives)
    output_dir = tmp_path / "the output"
    first_run_rows = jobs.unpack_archives(spark, data_dir, str(output_dir)).collect()
    assert (output_dir / "extracted/2024q2/1/sub.txt").read_bytes() == b"\xff\r\n"
    assert (output_dir / "extracted/2024q2/1/résumé (1).txt").exists()
    assert {
        path.relative_to(output_dir).parts[2] for path in tmp_path.rglob("*.txt")
    } == {"1", "2"}
    mtimes_before = get_file_mtimes(output_dir)
    assert_same_rows(
        jobs.unpack_archives(spark, data_dir, str(output_dir)), first_run_rows
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_reads_zip_files_from_directory_recursively(spark, tmp_path):
    (tmp_path / "late").mkdir()
    for name in ("2024q2.zip", "late/2024q2.zip", "2024q3.txt"):
        (tmp_path / name).write_bytes(make_zip_bytes(VALID_ARCHIVE_FILES))
    counts_df = (
        jobs.read_archive_facts(spark, str(tmp_path))
        .groupBy("archive_id", "quarter")
        .count()
    )
    assert_same_rows(counts_df.drop("archive_id"), [("2024q2", 2), ("2024q2", 2)])


def test_stream_loads_each_archive_once(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    data_dir = write_input_tables(
        tmp_path / "in",
        quarter_zips=[
            make_archive(1, make_zip_bytes(VALID_ARCHIVE_FILES)),
            make_archive(2, b""),
        ],
    )
    assert_same_rows(
        stream_archive_ingest(spark, data_dir, output_dir),
        [("2024q2", "sub", 1, 1), ("2024q2", "num", 1, 2)],
    )
    header_only = make_zip_bytes(
        {**VALID_ARCHIVE_FILES, "pre.txt": to_tsv(PRESENTATION, [])}
    )
    write_input_tables(
        tmp_path / "in",
        quarter_zips=[
            make_archive(1, make_zip_bytes(VALID_ARCHIVE_FILES)),
            make_archive(3, header_only),
        ],
    )
    expected = [
        ("2024q2", "sub", 2, 2),
        ("2024q2", "num", 2, 4),
        ("2024q2", "pre", 1, 0),
    ]
    assert_same_rows(stream_archive_ingest(spark, data_dir, output_dir), expected)


def test_stream_matches_reference(spark, sample):
    row_counts = defaultdict(list)
    for _, table, quarter, status, rows_written, _ in ReferenceArchiveReader.of(
        sample
    ).manifest:
        if status == "loaded":
            row_counts[quarter, table].append(rows_written)
    assert_same_rows(
        stream_archive_ingest(spark, sample),
        [(*key, len(counts), sum(counts)) for key, counts in row_counts.items()],
    )
