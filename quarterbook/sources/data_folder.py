"""Locate and read the input tables in a data folder.

Inputs are Parquet files or folders named `<table>.parquet`. A job's output folder can also be the
data folder of a downstream job, in which case its stored tables are used in place of their sources.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.catalog import ARCHIVES_SCHEMA, KPI_TABLE_SCHEMA, TABLES, TableSpec
from quarterbook.operators.cleaning import Tables, clean_table
from quarterbook.session import run_concurrently, tuned
from quarterbook.sources.archives import list_zip_files
from quarterbook.sources.delimited import TextFiles
from quarterbook.sources.files import Location, fingerprint
from quarterbook.sources.literals import create_empty_df, create_local_df
from quarterbook.sources.published import get_kpi_table
from quarterbook.sources.warehouse import Warehouse
from quarterbook.sources.workspace import materialise
from quarterbook.standard_tags import STANDARD_RULES, STANDARD_TAGS, TagRule

EXTRACTED = "extracted"

# Maximum input bytes per micro-batch, so that a backlog is committed incrementally.
BATCH_BYTES = 16 * 1024**3

# Approximate limit on raw rows for a task that holds per-row state in memory.
ROWS_PER_TASK = 1_000_000


class DataFolder:
    """Reader for the tables in a folder. Each raw table is listed once, giving a job a consistent view of it.

    If `quarter` is set, the filter is pushed down to the raw table scans.
    """

    def __init__(self, spark: SparkSession, path: str, quarter: str | None = None):
        self.spark = spark
        self.root = Location(spark, path)
        self.quarter = quarter
        self.text_files: dict[TableSpec, TextFiles] = {}
        self._delivered: dict[TableSpec, DataFrame] = {}
        self._cleaned: dict[TableSpec, DataFrame] = {}

    def delivered(self, spec: TableSpec) -> DataFrame:
        """Read a raw table from `raw_<name>.parquet`, falling back to the text files under `extracted`.

        If neither exists, reads the table from this folder's warehouse. A missing optional table is
        returned empty. Raises `SchemaError` if a text file lacks a required column.
        """
        if spec not in self._delivered:
            self._delivered[spec] = self._find_delivered(spec)
        return self._delivered[spec]

    def cleaned(self, spec: TableSpec) -> DataFrame:
        """Return the cleaned version of a raw table."""
        raw_df = self.delivered(spec)
        if spec not in self._cleaned:
            self._cleaned[spec] = clean_table(raw_df, spec)
        return self._cleaned[spec]

    def all_delivered(self, specs: Sequence[TableSpec] = TABLES) -> Tables:
        return self._each(self.delivered, specs)

    def all_cleaned(self, specs: Sequence[TableSpec] = TABLES) -> Tables:
        return self._each(self.cleaned, specs)

    def task_settings(self, specs: Sequence[TableSpec]) -> dict[str, str]:
        """Return the config overrides needed to scan and shuffle these tables at `ROWS_PER_TASK` rows per task.

        Spark sizes tasks by bytes, and raw rows compress so well in Parquet that one split can hold tens
        of millions of them. Row counts come from the Parquet footers.
        """
        locations = [
            location
            for location in (self._place(f"raw_{spec.name}") for spec in specs)
            if location.exists()
        ]
        tables = (
            self.spark.read.schema("quarter string").parquet(location.path)
            for location in locations
        )
        num_tasks = math.ceil(
            sum(run_concurrently(self.spark, *(table.count for table in tables)))
            / ROWS_PER_TASK
        )
        default_parallelism = str(self.spark.sparkContext.defaultParallelism)
        current_conf = {
            "spark.sql.files.minPartitionNum": self.spark.conf.get(
                "spark.sql.files.minPartitionNum", default_parallelism
            ),
            "spark.sql.shuffle.partitions": self.spark.conf.get(
                "spark.sql.shuffle.partitions"
            ),
        }
        return {
            key: str(num_tasks)
            for key, value in current_conf.items()
            if int(value) < num_tasks
        }

    def in_small_tasks(
        self, specs: Sequence[TableSpec], report: Callable[[], DataFrame]
    ) -> DataFrame:
        """Build a report. If its tables need `task_settings` overrides, materialise it eagerly while they apply."""
        settings = self.task_settings(specs)
        with tuned(self.spark, settings):
            return materialise(report()) if settings else report()

    def archives(self) -> DataFrame:
        """Read the `quarter_zips` table, falling back to a recursive listing of the folder's zip files."""
        if self._place("quarter_zips").exists():
            return self._read("quarter_zips", ARCHIVES_SCHEMA)
        return list_zip_files(self.root)

    def kpis(self, company: str | None = None) -> DataFrame:
        """Read the KPI table, optionally filtered to one company."""
        kpi_table = get_kpi_table(self.root)
        if kpi_table.exists():
            df = kpi_table.read()
        elif self._place("kpi_history").exists():
            df = self._read("kpi_history", KPI_TABLE_SCHEMA)
        else:
            raise FileNotFoundError(
                f"No KPI table in {self.root.path}; run consolidate_kpis first"
            )
        return df if company is None else df.filter(col("company_name") == company)

    def tag_dictionary(self) -> DataFrame:
        """Read `kpi_tags` (financial_tag, kpi, priority), falling back to the standard dictionary."""
        schema = "financial_tag string, kpi string, priority int"
        if self._place("kpi_tags").exists():
            return self._read("kpi_tags", schema)
        entries = [
            (tag, kpi, priority)
            for kpi, tags in STANDARD_TAGS.items()
            for priority, tag in enumerate(tags)
        ]
        return create_local_df(self.spark, entries, schema)

    def tag_rules(self) -> Sequence[TagRule]:
        """Read `kpi_rules`, falling back to the standard rules.

        The rules are configuration that is inlined into the query, so they are collected to the driver.
        """
        if not self._place("kpi_rules").exists():
            return STANDARD_RULES
        schema = "rule_no bigint, applies_to string, kpi string, pattern string, unless_pattern string, stmt string"
        rules = self._read("kpi_rules", schema).collect()
        return sorted((TagRule(*rule) for rule in rules), key=lambda rule: rule.rule_no)

    def peer_requests(self) -> DataFrame:
        return self._read(
            "peer_requests", "request_id bigint, focus_name string, peer_name string"
        )

    def name_searches(self) -> DataFrame:
        return self._read("name_searches", "search_id bigint, search_text string")

    def stream(
        self, name: str, schema: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream that picks up both existing and newly added files."""
        location = self._require(name)
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        # The file source requires a directory or a glob, so pass a single file as a glob.
        return reader.parquet(
            location.path
            if location.is_folder()
            else (self.root / f"{{{name}}}.parquet").path
        )

    def fingerprint(self, *names: str) -> str:
        """Return a short hash that changes whenever any of the named tables changes."""
        locations = [self._place(name) for name in names]
        hash_inputs = []
        if "kpi_history" in names:
            hash_inputs += get_kpi_table(self.root).edition().folders
        if any(name.startswith("raw_") for name in names):
            locations.append(self.root / EXTRACTED)
            hash_inputs += Warehouse(self.root).edition().folders
        hash_inputs.insert(
            0,
            fingerprint(
                self.spark,
                *(location.path for location in locations if location.exists()),
            ),
        )
        return hashlib.sha256(" ".join(hash_inputs).encode()).hexdigest()[:24]

    def _each(
        self, read_table: Callable[[TableSpec], DataFrame], specs: Sequence[TableSpec]
    ) -> Tables:
        """Read several tables concurrently to parallelise file listing and footer reads."""
        return dict(
            zip(
                specs,
                run_concurrently(
                    self.spark, *(partial(read_table, spec) for spec in specs)
                ),
            )
        )

    def _find_delivered(self, spec: TableSpec) -> DataFrame:
        parquet_location = self._place(f"raw_{spec.name}")
        text_location = self.root / EXTRACTED
        if parquet_location.exists():
            return self._in_quarter(self.spark.read.parquet(parquet_location.path))
        if text_location.exists():
            files = self.text_files[spec] = TextFiles(text_location, spec, self.quarter)
            files.check()
            return files.rows()
        warehouse = Warehouse(self.root)
        if warehouse.exists():
            self._cleaned[spec] = self._in_quarter(
                warehouse.table(spec).drop("archive_id", "load")
            )
            return self._cleaned[spec]
        if spec.optional:
            return create_empty_df(self.spark, spec.schema)
        raise FileNotFoundError(f"No table raw_{spec.name} at {parquet_location.path}")

    def _in_quarter(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.quarter is None
            else rows.filter(col("quarter") == self.quarter)
        )

    def _place(self, name: str) -> Location:
        return self.root / f"{name}.parquet"

    def _require(self, name: str) -> Location:
        location = self._place(name)
        if not location.exists():
            raise FileNotFoundError(f"No table {name} at {location.path}")
        return location

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._require(name).path)
