"""Storage for the cleaned tables and their load audit records.

Layout: `cleaned/<table>/load=<name>/quarter=<quarter>/`. A load adds folders to several tables and
publishes them atomically, so an interrupted load is not visible to readers or later loads.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterbook.catalog import TableSpec
from quarterbook.operators.cleaning import EXTRAS_COLUMN, EXTRAS_COLUMN_TYPE
from quarterbook.operators.ranking import first_per_group
from quarterbook.session import DEFAULT_SPARK_CONF, tuned
from quarterbook.sources.files import Location
from quarterbook.sources.literals import create_empty_df
from quarterbook.sources.published import SnapshotStore

MANIFEST = "manifest"
QUARANTINE = "quarantine"
VALIDATION = "validation"
TEXT_MANIFEST = "text_manifest"
TEXT_QUARANTINE = "text_quarantine"

_OUTCOME_SCHEMA = "table_name string, quarter string, status string, rows_written bigint, lines_rejected bigint"
_MALFORMED_LINE_SCHEMA = "table_name string, line_no bigint, expected_fields int, found_fields int, line_text string"

_RECORD_SCHEMAS = {
    MANIFEST: f"archive_id bigint, {_OUTCOME_SCHEMA}, version string, sha256 string, column_names array<string>",
    QUARANTINE: f"archive_id bigint, {_MALFORMED_LINE_SCHEMA}",
    TEXT_MANIFEST: f"file string, {_OUTCOME_SCHEMA}, missing_columns array<string>",
    TEXT_QUARANTINE: f"file string, {_MALFORMED_LINE_SCHEMA}",
    VALIDATION: (
        "table_name string, quarter string, stage string, check_name string, column_name string, "
        "value bigint, passed boolean"
    ),
}

# The folder name that Spark gives to an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# When this is 0 (Spark's default), each task sorts all its rows by quarter before writing.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class Warehouse(SnapshotStore):
    """The cleaned tables stored in an output folder."""

    def __init__(self, folder: Location):
        super().__init__(folder / "cleaned")

    def table(self, spec: TableSpec, with_extra: bool = False) -> DataFrame:
        """Read a cleaned table with its lineage columns: `load`, and `archive_id` for rows from archives.

        `with_extra` adds the map of extra columns, which is null for loads that did not retain any.
        """
        df = self._read(
            spec.name,
            f"archive_id bigint, {EXTRAS_COLUMN} {EXTRAS_COLUMN_TYPE}, {spec.schema}",
        )
        lineage_columns = expr("coalesce(quarter, '') AS quarter"), "archive_id", "load"
        return df.select(
            *spec.columns, *lineage_columns, *([EXTRAS_COLUMN] if with_extra else [])
        )

    def manifest(self) -> DataFrame:
        """Return one row per archive and table, keeping the latest load if a corrupt archive was retried."""
        df = self.records(MANIFEST)
        return (
            df
            if self.edition().number <= 1
            else first_per_group(df, ["archive_id", "table_name"], "load DESC")
        )

    def records(self, name: str) -> DataFrame:
        """Read the manifest, quarantine or validation rows of all loads, including the `load` column."""
        return self._read(name, _RECORD_SCHEMAS[name])

    def quarters(self, spec: TableSpec) -> set[str]:
        """Return the quarters in a table, using only its partition folder names."""
        names = {
            name
            for folder in self._folders(spec.name)
            for name in folder.names("quarter=*")
        }
        partition_values = {unquote(name.removeprefix("quarter=")) for name in names}
        return {
            "" if value == _HIVE_DEFAULT_PARTITION else value
            for value in partition_values
        }

    def _folders(self, table: str) -> list[Location]:
        return [
            self.root / folder
            for folder in self.edition().folders
            if folder.startswith(f"{table}/")
        ]

    def _read(self, table: str, schema: str) -> DataFrame:
        schema = f"{schema}, load string"
        paths = [folder.path for folder in self._folders(table)]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", (self.root / table).path)
            .parquet(*paths)
        )


class Load:
    """A set of warehouse writes that are committed atomically by `publish`."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._base = warehouse.edition()
        self._written: list[str] = []
        self.name = self._base.next_name()

    def add_table(self, spec: TableSpec, df: DataFrame) -> None:
        """Write cleaned rows partitioned by quarter, without a shuffle or a sort."""
        spark = df.sparkSession
        max_writers = (
            int(spark.conf.get(_MAX_WRITERS_SETTING))
            or DEFAULT_SPARK_CONF[_MAX_WRITERS_SETTING]
        )
        with tuned(spark, {_MAX_WRITERS_SETTING: str(max_writers)}):
            self._write(spec.name, df, ["quarter"])

    def add_records(self, name: str, df: DataFrame) -> None:
        self._write(name, df, None)

    def publish(self) -> bool:
        """Commit the staged writes, and return whether there were any."""
        if self._written:
            self._warehouse.publish(
                self._base,
                [*self._base.folders, *sorted(self._written)],
                stamp=self.name,
            )
        return bool(self._written)

    def _write(self, table: str, df: DataFrame, partition_by: list[str] | None) -> None:
        folder = f"{table}/load={self.name}"
        df.write.parquet(
            (self._warehouse.root / folder).path,
            partitionBy=partition_by,
            compression="snappy",
        )
        self._written.append(folder)
