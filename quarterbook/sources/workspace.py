"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. That cuts their lineage, lets them outlive any
executor, and tells the optimiser their true size when it chooses a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterbook-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def resolve_output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return the job's output folder: `path` if given, otherwise a new one under the shared folder."""
    return (
        Location(spark, path)
        if path
        else get_shared_folder(spark) / f"output-{uuid.uuid4().hex}"
    )


class ScratchFolder(Location):
    """A new, uniquely named folder for intermediate tables.

    It is deleted when its `with` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark).path}/scratch-{uuid.uuid4().hex}"
        )
        filesystem, path = self._open()
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *error) -> None:
        filesystem, path = self._open()
        filesystem.cancelDeleteOnExit(path)
        filesystem.delete(path, True)

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialise the DataFrame as Parquet in this folder and read it back."""
        path = (self / uuid.uuid4().hex).path
        df.write.parquet(path, partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame in a scratch folder that is deleted when the application ends."""
    return ScratchFolder(df.sparkSession).keep(df)
