"""Builders for small test datasets. All companies, filings and amounts are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterbook.catalog import KPIS, TABLES, TableSpec

INTEGER_COLUMN_TYPES = {
    **dict.fromkeys(
        ("cik", "company_id", "archive_id", "request_id", "search_id", "rule_no"),
        pa.int64(),
    ),
    **dict.fromkeys(
        ("sic", "qtrs", "custom", "abstract", "report", "line", "inpth"), pa.int32()
    ),
    **dict.fromkeys(("fiscal_year", "priority"), pa.int32()),
}
_TYPES = {
    **INTEGER_COLUMN_TYPES,
    **dict.fromkeys(KPIS, pa.float64()),
    "report_period": pa.date32(),
    "received_at": pa.timestamp("us", "UTC"),
    "content": pa.binary(),
}
_COLUMNS = {
    **{f"raw_{spec.name}": [*spec.renames, "quarter"] for spec in TABLES},
    "kpi_history": [
        "filing_id",
        "company_id",
        "company_name",
        "fiscal_year",
        "fiscal_period",
        "form_type",
        "report_period",
        *KPIS,
    ],
    "quarter_zips": ["archive_id", "file_name", "received_at", "content"],
    "kpi_tags": ["financial_tag", "kpi", "priority"],
    "kpi_rules": ["rule_no", "applies_to", "kpi", "stmt", "pattern", "unless_pattern"],
    "peer_requests": ["request_id", "focus_name", "peer_name"],
    "name_searches": ["search_id", "search_text"],
}

_serial = count(1)


def write_input_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table under `data_dir` and return the directory path."""
    for name, rows in tables.items():
        schema = pa.schema(
            {column: _TYPES.get(column, pa.string()) for column in _COLUMNS[name]}
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{next(_serial)}.parquet",
        )
    return str(data_dir)


def filing(adsh: str = "f1", **fields) -> dict:
    defaults = {
        "cik": 1,
        "name": "ACME INC",
        "period": "20240331",
        "fy": "2024",
        "fp": "Q1",
        "form": "10-Q",
    }
    submission_fields = {
        "filed": "20240501",
        "accepted": "2024-05-01 10:00:00",
        "quarter": "2024q2",
    }
    return {**defaults, **submission_fields, "adsh": adsh, **fields}


def make_fact(tag: str | None, value, adsh: str | None = "f1", **fields) -> dict:
    defaults = {
        "version": "std/2024",
        "ddate": "20240331",
        "qtrs": 1,
        "uom": "USD",
        "quarter": "2024q2",
    }
    return {
        **defaults,
        "adsh": adsh,
        "tag": tag,
        "value": None if value is None else str(value),
        **fields,
    }


def make_tag_definition(tag: str, tlabel: str | None, **fields) -> dict:
    return {
        "tag": tag,
        "version": "own/2024",
        "custom": 1,
        "tlabel": tlabel,
        "quarter": "2024q2",
        **fields,
    }


def make_statement_line(
    tag: str, plabel: str | None, stmt: str = "IS", **fields
) -> dict:
    defaults = {
        "adsh": "f1",
        "report": 1,
        "line": 1,
        "inpth": 0,
        "rfile": "H",
        "version": "own/2024",
        "quarter": "2024q2",
    }
    return {**defaults, "tag": tag, "plabel": plabel, "stmt": stmt, **fields}


def make_kpi_row(
    name: str | None, period: str | None, others: float | None = 1.0, **fields
) -> dict:
    """Build a KPI table row, defaulting unspecified KPIs to `others`."""
    defaults = {
        "filing_id": f"h{next(_serial):06d}",
        "company_id": 1,
        "fiscal_year": 2022,
        "fiscal_period": "Q1",
    }
    report_fields = {
        "company_name": name,
        "report_period": period and date.fromisoformat(period),
        "form_type": "10-Q",
    }
    return {**defaults, **report_fields, **dict.fromkeys(KPIS, others), **fields}


def to_tsv(spec: TableSpec, rows: Iterable[Mapping], line_ending: str = "\n") -> str:
    """Serialise rows as TSV with a header, for use as an archive member."""
    data = (
        ["" if row.get(name) is None else str(row[name]) for name in spec.renames]
        for row in rows
    )
    lines = [list(spec.renames), *data]
    return "".join("\t".join(line) + line_ending for line in lines)


def make_zip_bytes(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archive(
    archive_id: int, content: bytes, file_name: str = "2024q2.zip", year: int = 2024
) -> dict:
    received_at = datetime(year, 7, 1, tzinfo=timezone.utc)
    return {
        "archive_id": archive_id,
        "file_name": file_name,
        "received_at": received_at,
        "content": content,
    }


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file to its modification time, to detect whether a run wrote anything."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def count_rows_added(directory: Path, existing_files: Iterable[Path]) -> int:
    """Count the rows in all Parquet files under `directory`, excluding `existing_files`."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(directory.rglob("*.parquet")) - set(existing_files)
    )
