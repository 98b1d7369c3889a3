"""Zip decoding on executors: the only ingestion step that has no built-in Spark operator.

An archive is passed either as its `content` or as the `uri` of its file, which is read in place and may be
of any size. Members are streamed, never fully loaded into memory. This module imports nothing from the
package, so it can be shipped to executors with the tasks that use it.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import json
import lzma
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyarrow import fs

BLOCK_BYTES = 32 * 1024
_COPY_BYTES = 1024 * 1024
_ROWS_PER_BATCH = 512
PATH_ESCAPES = {character: f"%{ord(character):02X}" for character in "/\\\0%"}

# Maps Hadoop S3 settings to the equivalent PyArrow options.
_S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}

# Exceptions that zipfile raises for corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

BLOCKS_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "quarter": pa.string(),
        "version": pa.string(),
        "sha256": pa.string(),
        "table_name": pa.string(),
        "problem": pa.string(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)

MEMBERS_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member_name": pa.string(),
        "quarter": pa.string(),
        "status": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)


class StorageError(Exception):
    """A storage read failed. This fails the task so it can be retried, and does not mean the archive is corrupt."""


def get_hadoop_setting_names(uri: str) -> list[str]:
    """Return the names of the Hadoop settings that `resolve_file_system` reads for a URI."""
    scheme, authority, _ = _split_uri(uri)
    return (
        list(_S3_OPTIONS)
        if scheme.startswith("s3")
        else [f"fs.azure.account.key.{authority.partition('@')[2]}"]
    )


def resolve_file_system(
    uri: str, settings: Mapping[str, str]
) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop path. Raises ValueError if unsupported."""
    scheme, authority, path = _split_uri(uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme in ("s3", "s3a", "s3n"):
        options = {
            option: settings[name]
            for name, option in _S3_OPTIONS.items()
            if settings.get(name)
        }
        return fs.S3FileSystem(**options), authority + path
    if scheme == "gs":
        return fs.GcsFileSystem(), authority + path
    if scheme in ("abfs", "abfss", "wasb", "wasbs"):
        container, _, host = authority.partition("@")
        key = settings.get(f"fs.azure.account.key.{host}")
        return (
            fs.AzureFileSystem(host.partition(".")[0], account_key=key),
            container + path,
        )
    if scheme == "hdfs":
        try:
            return fs.HadoopFileSystem.from_uri(f"hdfs://{authority}"), path
        except OSError as exc:
            raise ValueError(f"Tasks cannot open {uri}: {exc}") from exc
    raise ValueError(
        f"Tasks cannot open {uri}; use a file, hdfs, s3a, gs, abfss or wasbs path"
    )


def read_blocks(
    batches: Iterable[pa.RecordBatch],
    headers_only: bool = False,
    settings: Mapping[str, str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Decode rows of (archive_id, quarter, content or uri, tables) into blocks of complete lines."""

    def iter_blocks():
        for row in _rows(batches):
            with _source(row, settings or {}) as source:
                archive = _open_verified(source)
                digest = None if archive is None or headers_only else _sha256(source)
                for table in row["tables"]:
                    for block in _iter_member_blocks(
                        archive, f"{table}.txt", headers_only
                    ):
                        yield row["archive_id"], row["quarter"], row.get(
                            "version"
                        ), digest, table, *block

    return _iter_record_batches(iter_blocks(), BLOCKS_SCHEMA)


def extract(
    batches: Iterable[pa.RecordBatch], target: str, settings: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Extract (archive_id, quarter, content or uri) rows to `<target>/<quarter>/<archive_id>/` and list the members."""
    filesystem, root = resolve_file_system(target, settings)

    def iter_members():
        for row in _rows(batches):
            archive_id = row["archive_id"]
            quarter = row["quarter"]
            with _source(row, settings) as source:
                listing = _extract_once(
                    filesystem, f"{root}/{safe_name(quarter)}/{archive_id}", source
                )
            if listing is None:
                yield archive_id, None, quarter, "corrupt", None, None
            for name, size, digest in listing or ():
                yield archive_id, name, quarter, "extracted", size, digest

    return _iter_record_batches(iter_members(), MEMBERS_SCHEMA)


def _split_uri(uri: str) -> tuple[str, str, str]:
    """Return (scheme, authority, path). Hadoop paths have no query or fragment, and are not percent-encoded."""
    return re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL).groups("")


class _StoredFile(io.RawIOBase):
    """A seekable file wrapper that raises StorageError to distinguish read failures from zip decoding errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._place, self._size)[whence]
        if position < 0:
            raise OSError("Cannot seek to before the start of a file")
        self._place = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._place)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._place)
                if bytes_to_read > 0
                else b""
            )
        except OSError as exc:
            raise StorageError(str(exc)) from exc
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def _source(row: Mapping, settings: Mapping[str, str]) -> io.BufferedIOBase:
    if row.get("uri") is None:
        return io.BytesIO(row["content"])
    filesystem, path = resolve_file_system(row["uri"], settings)
    return io.BufferedReader(_StoredFile(filesystem.open_input_file(path)), _COPY_BYTES)


def _sha256(source: io.BufferedIOBase) -> str:
    digest = hashlib.sha256()
    source.seek(0)
    while chunk := source.read(_COPY_BYTES):
        digest.update(chunk)
    return digest.hexdigest()


def _open_verified(source: io.BufferedIOBase) -> zipfile.ZipFile | None:
    """Open the archive, or return None unless every member is fully readable and passes its checksum."""
    try:
        archive = zipfile.ZipFile(source)
        return archive if archive.testzip() is None else None
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def _iter_member_blocks(
    archive: zipfile.ZipFile | None, name: str, headers_only: bool
) -> Iterator[tuple]:
    """Yield at least one (problem, header, first_line_no, text) tuple for the requested member."""
    if archive is None or name not in archive.namelist():
        yield "corrupt" if archive is None else "missing", None, None, None
        return
    with archive.open(name) as member:
        header = _decode(member.readline().removeprefix(codecs.BOM_UTF8)).removesuffix(
            "\n"
        )
        line_no = 2
        block = b"" if headers_only else member.read(BLOCK_BYTES) + member.readline()
        while True:
            yield None, header, line_no, _decode(block)
            line_no += block.count(b"\n")
            if headers_only or not (
                block := member.read(BLOCK_BYTES) + member.readline()
            ):
                return


def _decode(lines: bytes) -> str:
    return lines.replace(b"\r\n", b"\n").decode("utf-8", errors="replace")


def _extract_once(
    filesystem: fs.FileSystem, folder: str, source: io.BufferedIOBase
) -> list | None:
    """Extract the archive idempotently and return each member's (name, size, SHA-256), or None if it is corrupt.

    The listing file is written last and serves as the completion marker.
    """
    listing_file = f"{folder}.json"
    if filesystem.get_file_info(listing_file).is_file:
        with filesystem.open_input_stream(listing_file) as stream:
            return json.loads(stream.read())
    archive = _open_verified(source)
    if archive is None:
        return None
    listing = []
    for member in archive.infolist():
        if not member.is_dir():
            path = "/".join([folder, *map(safe_name, member.filename.split("/"))])
            with archive.open(member) as member_stream:
                listing.append(
                    (
                        member.filename,
                        *_save_via_temp_file(filesystem, path, member_stream),
                    )
                )
    _save_via_temp_file(
        filesystem, listing_file, io.BytesIO(json.dumps(listing).encode())
    )
    return listing


def safe_name(name: str) -> str:
    """Escape a path component to prevent path traversal through archive member names."""
    return (
        name.translate(str.maketrans(PATH_ESCAPES)) if name.strip(".") else "%" + name
    )


def _save_via_temp_file(
    filesystem: fs.FileSystem, path: str, source: io.BufferedIOBase
) -> tuple[int, str]:
    """Copy via a unique temporary file, so that concurrent task attempts cannot interleave their writes."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    size, digest = 0, hashlib.sha256()
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as target:
        while chunk := source.read(_COPY_BYTES):
            target.write(chunk)
            digest.update(chunk)
            size += len(chunk)
    filesystem.move(temp_path, path)
    return size, digest.hexdigest()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield {name: value.as_py() for name, value in zip(batch.column_names, row)}


def _iter_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
