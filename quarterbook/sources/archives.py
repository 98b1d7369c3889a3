"""Read the tab-separated members of zip archives into DataFrames.

Python only handles decompression: it splits each member into small blocks of complete lines, each
with the member's header. Spark expressions then parse the headers, lines and fields. Blocks are
independent, so a single large archive can be parsed in parallel by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.catalog import TABLES, TableSpec
from quarterbook.functions.sql import case_by_key, aliased_columns, quoted, quoted_list
from quarterbook.sources import delimited, unzip
from quarterbook.sources.files import Location

cloudpickle.register_pickle_by_value(unzip)

Settings = Mapping[str, str]

_MEMBER_COLUMNS = ("archive_id", "table_name", "quarter", "status")

# Estimated size of an archive stored in a table, used to size a load. The actual size is unknown until it is read.
_ASSUMED_BYTES = 16 * 1024 * 1024


def task_settings(*places: Location) -> Settings:
    """Return the Hadoop settings that tasks need to open files in the given locations."""
    return {
        key: location.setting(key)
        for location in places
        for key in unzip.get_hadoop_setting_names(location.qualified())
    }


def require_task_access(place: Location) -> None:
    """Fail fast on the driver with ValueError if tasks cannot open files in the location."""
    unzip.resolve_file_system(place.qualified(), task_settings(place))


def list_zip_files(folder: Location) -> DataFrame:
    """List zip files recursively. `archive_id` hashes the relative path, so it is stable if the folder moves.

    Files are referenced by `uri`. If tasks cannot access the file system directly, Spark reads each
    file into `content` instead, which is limited to 2 GB per file.
    """
    try:
        require_task_access(folder)
        source_cols = aliased_columns(uri="path", content="binary(NULL)")
    except ValueError:
        source_cols = aliased_columns(uri="string(NULL)", content="content")
    metadata_cols = aliased_columns(
        archive_id=f"shiftrightunsigned(xxhash64(substring(path, {len(folder.qualified()) + 1})), 1)",
        file_name="substring_index(path, '/', -1)",
        received_at="modificationTime",
        size_bytes="length",
    )
    files = folder.spark.read.load(
        folder.path, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return files.select(*metadata_cols, *source_cols)


def filter_quarter_archives(files: DataFrame, quarter: str | None = None) -> DataFrame:
    """Filter to files named `<quarter>.zip`, adding `quarter` and a `version` that changes with the file."""
    if "uri" not in files.columns:
        files = files.select(
            "*", *aliased_columns(size_bytes=f"{_ASSUMED_BYTES}L", uri="string(NULL)")
        )
    file_name = col("file_name")
    name_matches = (
        file_name.endswith(".zip") if quarter is None else file_name == f"{quarter}.zip"
    )
    derived_cols = aliased_columns(
        quarter="left(file_name, length(file_name) - 4)",
        version="concat(size_bytes, '@', unix_micros(received_at))",
    )
    return files.where(name_matches).select("*", *derived_cols)


def with_requested_tables(
    archives: DataFrame, specs: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Add a `tables` column listing the tables to read from each archive."""
    return archives.withColumn("tables", lit([spec.name for spec in specs]))


def extract_members(
    archives: DataFrame, source: Location, target: Location
) -> DataFrame:
    """Extract members to `target`, returning one row per member or corrupt archive.

    Extraction is lazy: the files are written when the DataFrame is evaluated.
    """
    require_task_access(target)
    extract = partial(
        unzip.extract, target=target.qualified(), settings=task_settings(source, target)
    )
    input_df = archives.select("archive_id", "quarter", "content", "uri")
    return input_df.mapInArrow(extract, from_arrow_schema(unzip.MEMBERS_SCHEMA))


def member_blocks(
    archives: DataFrame, settings: Settings | None = None, headers_only: bool = False
) -> DataFrame:
    """Read members as blocks of lines, with at least one block per archive and requested table.

    Each block has the member's normalised `column_names`, its `missing_columns` and its `status`:
    'corrupt', 'missing', 'schema_failed' or 'loaded'. `text` is null unless the status is 'loaded'.
    """
    read_blocks = partial(
        unzip.read_blocks, headers_only=headers_only, settings=settings
    )
    input_df = archives.select(
        "archive_id", "quarter", "version", "content", "uri", "tables"
    )
    return (
        delimited.parse_headers(
            input_df.mapInArrow(read_blocks, from_arrow_schema(unzip.BLOCKS_SCHEMA))
        )
        .select(
            "*",
            *aliased_columns(
                status="coalesce(problem, IF(size(missing_columns) > 0, 'schema_failed', 'loaded'))"
            ),
        )
        .withColumn("text", expr("IF(status = 'loaded', text, NULL)"))
        .drop("problem")
    )


def check_headers(blocks: DataFrame) -> DataFrame:
    """Return the normalised header of each readable member, with its missing and unexpected columns."""
    return blocks.where("first_line_no = 2").selectExpr(
        "archive_id",
        "table_name",
        "column_names",
        "missing_columns",
        f"sort_array(array_except(column_names, {delimited.REQUIRED_COLUMNS})) AS unexpected_columns",
        "size(missing_columns) = 0 AS passed",
    )


def table_rows(
    blocks: DataFrame, spec: TableSpec, keep_extra: bool = False
) -> DataFrame:
    """Parse one table's well-formed lines into string columns with normalised names."""
    loaded_blocks = delimited.locate_fields(
        blocks.where(f"table_name = {quoted(spec.name)} AND status = 'loaded'"), spec
    )
    lines = loaded_blocks.selectExpr("*", "explode(split(text, '\n')) AS line")
    return delimited.split_lines(
        lines, spec, "archive_id", "quarter", keep_extra=keep_extra
    )


def _count_fields_per_line(blocks: DataFrame) -> DataFrame:
    """Explode blocks into lines with a field count, which is null for empty lines and members without text."""
    return (
        blocks.selectExpr("*", "size(column_names) AS expected_fields")
        .selectExpr(
            "*", "posexplode_outer(split(text, '\n')) AS (line_in_block, line_text)"
        )
        .selectExpr("*", f"{delimited.field_count_expr('line_text')} AS found_fields")
    )


def malformed_lines(blocks: DataFrame) -> DataFrame:
    """Return the data lines whose field count does not match the header."""
    return (
        _count_fields_per_line(blocks)
        .where("found_fields != expected_fields")
        .selectExpr(
            "archive_id",
            "table_name",
            "first_line_no + line_in_block AS line_no",
            "expected_fields",
            "found_fields",
            "line_text",
        )
    )


def validate_lines(blocks: DataFrame) -> DataFrame:
    """Validate field counts in one pass, returning each member's `accepted` counts and a row per `rejected` line."""
    rejected_struct = "struct(first_line_no + line_in_block AS line_no, expected_fields, found_fields, line_text)"
    group_cols = *_MEMBER_COLUMNS, *aliased_columns(
        rejected=f"IF(found_fields != expected_fields, {rejected_struct}, NULL)"
    )
    # Attach member metadata to the first line only, to keep the grouping keys small for all other lines.
    is_first_line = "coalesce(first_line_no, 2) + coalesce(line_in_block, 0) = 2"
    metadata_cols = aliased_columns(
        about=f"IF({is_first_line}, struct(version, sha256, column_names), NULL)"
    )
    grouped_lines = _count_fields_per_line(blocks).groupBy(*group_cols, *metadata_cols)
    return grouped_lines.agg(
        *aliased_columns(accepted="count_if(found_fields = expected_fields)")
    )


def manifest(validation_results: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Summarise `validate_lines` output per archive and table.

    Each row has the status, the accepted and rejected line counts, and the stored columns.
    """
    aggregations = aliased_columns(
        rows_written="sum(accepted)",
        lines_rejected="count(rejected)",
        about="max(about)",
    )
    known_cols_expr = case_by_key(
        "table_name",
        {spec.name: f"array({quoted_list(spec.columns)})" for spec in TABLES},
    )
    stored_cols = aliased_columns(
        column_names=f"array_intersect(about.column_names, {'about.column_names' if keep_extra else known_cols_expr})"
    )
    members = validation_results.groupBy(*_MEMBER_COLUMNS).agg(*aggregations)
    return members.select("*", "about.version", "about.sha256", *stored_cols).drop(
        "about"
    )


def quarantine(validation_results: DataFrame) -> DataFrame:
    """Return the rejected lines from `validate_lines` output, with the same schema as `malformed_lines`."""
    return validation_results.where("rejected IS NOT NULL").select(
        "archive_id", "table_name", "rejected.*"
    )
