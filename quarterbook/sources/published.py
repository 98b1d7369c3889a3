"""Publish output atomically as versioned snapshots.

A job writes to a new subfolder, then commits by adding a numbered JSON file to `_published` that lists
the subfolders in the snapshot. Readers use the highest-numbered snapshot, so an interrupted run
leaves the previous output current. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from quarterbook.catalog import KPI_TABLE_KEY, KPI_TABLE_SCHEMA
from quarterbook.operators.joins import Lookup, join_null_safe, join_lookup
from quarterbook.operators.ranking import first_per_group
from quarterbook.sources.files import Location
from quarterbook.sources.literals import create_empty_df

# Compact a partition once appends push its layer count above this threshold.
MOST_LAYERS = 8


@dataclass(frozen=True)
class Snapshot:
    """A published version of the output. `stamp` identifies its input, so a restarted job can reuse it."""

    number: int = 0
    folders: Sequence[str] = ()
    stamp: str | None = None

    def next_name(self) -> str:
        """Generate a unique folder name for the next snapshot, avoiding collisions with interrupted runs."""
        return f"v{self.number + 1:06d}-{uuid.uuid4().hex[:12]}"


class SnapshotStore:
    """A folder of versioned snapshots."""

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark

    def edition(self) -> Snapshot:
        """Return the current snapshot, or an empty snapshot numbered 0 if nothing has been published."""
        name = (self.root / "_published").last_name("*.json")
        return (
            Snapshot(**(self.root / "_published" / name).read_json())
            if name
            else Snapshot()
        )

    def exists(self) -> bool:
        return self.edition().number > 0

    def made_from(self, stamp: str) -> bool:
        return self.edition().stamp == stamp

    def publish(
        self, base: Snapshot, folders: Sequence[str], stamp: str | None = None
    ) -> None:
        """Commit the folders as the next snapshot after `base`. Fails if another run committed first."""
        snapshot = Snapshot(base.number + 1, list(folders), stamp)
        (self.root / "_published" / f"{snapshot.number:012d}.json").create_json(
            asdict(snapshot)
        )

    def replace_with(
        self, write: Callable[[Location], None], stamp: str | None = None
    ) -> None:
        """Call `write` on a new folder, then publish a snapshot containing only that folder."""
        base = self.edition()
        folder_name = base.next_name()
        write(self.root / folder_name)
        self.publish(base, [folder_name], stamp)

    def folder(self, description: str) -> Location:
        """Return the folder last published by `replace_with`. If there is none, the error uses `description`."""
        folders = self.edition().folders
        if not folders:
            raise FileNotFoundError(
                f"No {description} at {self.root.path}; run the job that writes it first"
            )
        return self.root / folders[0]


class ReportTable(SnapshotStore):
    """A Parquet table that is fully replaced on each run."""

    def replace(
        self, rows: DataFrame, stamp: str | None = None, partition_by: str | None = None
    ) -> None:
        writer = rows.write.option("compression", "snappy")
        self.replace_with(
            lambda folder: writer.parquet(folder.path, partitionBy=partition_by), stamp
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot. Partitioned tables need `schema`, since partition paths are untyped."""
        if schema is None:
            return self.spark.read.parquet(self.folder("table").path)
        return (
            self.spark.read.schema(schema)
            .parquet(self.folder("table").path)
            .select(*schema.names)
        )


class KeyedTable(SnapshotStore):
    """A partitioned Parquet table with one row per key, using null-safe key comparison.

    `partition` is a SQL expression for a non-null, low-cardinality integer that never changes for a key.
    Each partition has a base folder, and `append` adds delta layers that are merged on read, with later
    layers taking precedence.
    """

    def __init__(self, root: Location, schema: str, key: Sequence[str], partition: str):
        super().__init__(root)
        self.schema = schema
        self.key = list(key)
        self.partition = partition

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of the given rows."""
        return {row[0] for row in rows.selectExpr(self.partition).distinct().collect()}

    def read(
        self, partitions: set[int] | None = None, matching: Lookup | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions.

        `matching` filters the rows by joining on its columns, whose values must never change for a key.
        """
        return self._read(_get_partition_folders(self.edition(), partitions), matching)

    def replace(self, rows: DataFrame, stamp: str | None = None) -> None:
        base = self.edition()
        self.publish(base, self._write(base, rows), stamp)

    def upsert(self, rows: DataFrame, stamp: str | None = None) -> None:
        """Upsert a large batch by rewriting the affected partitions (copy-on-write).

        `rows` is evaluated more than once, so it should be cheap to compute.
        """
        base = self.edition()
        affected_partitions = self.partitions_of(rows)
        replaced_folders = _get_partition_folders(base, affected_partitions)
        folders = [folder for folder in base.folders if folder not in replaced_folders]
        if affected_partitions:
            folders += self._write(
                base, self._overlay(self._read(replaced_folders), rows)
            )
        if affected_partitions or stamp != base.stamp:
            self.publish(base, folders, stamp)

    def append(self, rows: DataFrame, stamp: str | None = None) -> None:
        """Upsert a small batch by writing it as a new delta layer (merge-on-read).

        Partitions with more than `MOST_LAYERS` layers are then compacted, skipping leading layers that are
        larger than all later ones combined. This limits write amplification: a row is rewritten only when
        the data written after it has roughly doubled.
        """
        base = self.edition()
        self.publish(base, [*base.folders, *self._write(base, rows)], stamp)
        base, layers_to_compact = self.edition(), []
        for partition, layer_count in Counter(
            map(_parse_partition_value, base.folders)
        ).items():
            if layer_count > MOST_LAYERS:
                layers = _get_partition_folders(base, {partition})
                sizes = [(self.root / layer).size() for layer in layers]
                layers_to_compact += layers[
                    next(
                        (
                            i
                            for i in range(layer_count)
                            if sizes[i] <= sum(sizes[i + 1 :])
                        ),
                        layer_count - 2,
                    ) :
                ]
        if layers_to_compact:
            retained_folders = [
                folder for folder in base.folders if folder not in layers_to_compact
            ]
            self.publish(
                base,
                retained_folders + self._write(base, self._read(layers_to_compact)),
                stamp,
            )

    def _read(
        self, folders: Sequence[str], matching: Lookup | None = None
    ) -> DataFrame:
        def scan(layers: Sequence[str], *extra_exprs: str) -> DataFrame:
            df = self.spark.read.schema(self.schema).parquet(
                *((self.root / folder).path for folder in layers)
            )
            df = df.selectExpr("*", *extra_exprs) if extra_exprs else df
            return (
                df
                if matching is None
                else join_lookup(df, matching, matching.rows.columns)
            )

        if not folders:
            return create_empty_df(self.spark, self.schema)
        base_layers = {
            _parse_partition_value(folder): folder for folder in reversed(folders)
        }.values()
        delta_layers = [folder for folder in folders if folder not in base_layers]
        if not delta_layers:
            return scan(folders)
        updates = scan(
            delta_layers, "split_part(_metadata.file_path, '/', -3) AS layer"
        )
        latest_updates = first_per_group(
            updates, self.key, "length(layer) DESC, layer DESC"
        ).drop("layer")
        return self._overlay(scan(list(base_layers)), latest_updates)

    def _overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return join_null_safe(
            existing, updates.select(self.key), self.key, "left_anti"
        ).unionByName(updates)

    def _write(self, base: Snapshot, rows: DataFrame) -> list[str]:
        folder_name = base.next_name()
        # Rebalance to split large partitions across tasks and avoid many tiny files in small partitions.
        rebalanced_df = rows.withColumn("part", expr(self.partition)).hint(
            "rebalance", "part"
        )
        rebalanced_df.write.parquet(
            (self.root / folder_name).path, partitionBy="part", compression="snappy"
        )
        return [
            f"{folder_name}/{partition_folder}"
            for partition_folder in (self.root / folder_name).names("part=*")
        ]


def _get_partition_folders(
    snapshot: Snapshot, partitions: set[int] | None
) -> list[str]:
    return [
        folder
        for folder in snapshot.folders
        if partitions is None or _parse_partition_value(folder) in partitions
    ]


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


# Late filings and amendments only go back a few years, so older partitions are not rewritten.
PERIOD_YEAR = "coalesce(year(report_period), 0)"


def get_kpi_table(folder: Location) -> KeyedTable:
    """Return the KPI table stored in an output folder."""
    return KeyedTable(
        folder / "kpi_history", KPI_TABLE_SCHEMA, KPI_TABLE_KEY, PERIOD_YEAR
    )
