"""Human-readable, spreadsheet-compatible CSV exports that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarterbook.sources.published import SnapshotStore

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvExport(SnapshotStore):
    """A folder of CSV files with headers, fully replaced on each run."""

    def replace(self, df: DataFrame) -> None:
        self.replace_with(lambda folder: df.write.csv(folder.path, **_CSV_OPTIONS))

    def read(self, schema: StructType | str) -> DataFrame:
        # Unquoted empty fields always read as null. Overriding nullValue preserves a quoted "" as an empty string.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, nullValue="\0", multiLine=True, mode="FAILFAST"
        )
        return reader.schema(schema).csv(self.folder("CSV export").path)
