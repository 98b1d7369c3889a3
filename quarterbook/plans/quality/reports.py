"""Data quality reports for the source tables, per table and quarter.

The `quarter` and `table` filters apply at scan time, so checking a new delivery does not read the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.catalog import FACTS, FILINGS, PRESENTATION, select_tables
from quarterbook.operators import integrity, profiling, quality
from quarterbook.sources.data_folder import DataFolder


def discover_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source folder, the tables it contains, and whether it is ready for consolidation."""
    return integrity.build_quarter_inventory(DataFolder(spark, data_dir).all_cleaned())


def table_overview(
    spark: SparkSession,
    data_dir: str,
    quarter: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Summarise each raw table and quarter: rows, columns, types and missing required columns."""
    return profiling.build_overview(
        DataFolder(spark, data_dir, quarter).all_delivered(select_tables(table))
    )


def quarter_integrity(
    spark: SparkSession, data_dir: str, quarter: str | None = None
) -> DataFrame:
    """Check each quarter for duplicate filings and for orphaned facts and statement lines."""
    return integrity.check_integrity(DataFolder(spark, data_dir, quarter).all_cleaned())


def orphan_filing_ids(
    spark: SparkSession, data_dir: str, quarter: str | None = None
) -> DataFrame:
    """List the filing IDs referenced by facts or statement lines but missing from that quarter's filings."""
    return integrity.find_orphan_filing_ids(
        DataFolder(spark, data_dir, quarter).all_cleaned([FILINGS, FACTS, PRESENTATION])
    )


def validation_report(
    spark: SparkSession,
    data_dir: str,
    quarter: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run all data checks per table and quarter, before and after cleaning, and return a long-format report."""
    source = DataFolder(spark, data_dir, quarter)
    specs = select_tables(table)
    return source.in_small_tasks(
        specs, lambda: quality.validate(source.all_delivered(specs))
    )


def quality_summary(
    spark: SparkSession,
    data_dir: str,
    quarter: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Summarise each cleaned table and quarter: size, null cells, duplicate rows and duplicate keys."""
    return quality.summarise_quality(
        DataFolder(spark, data_dir, quarter).all_delivered(select_tables(table))
    )


def missing_value_profile(
    spark: SparkSession,
    data_dir: str,
    quarter: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Count missing values per column and rank the columns, for each cleaned table and quarter."""
    return quality.profile_missing_values(
        DataFolder(spark, data_dir, quarter).all_delivered(select_tables(table))
    )


def duplicate_fact_keys(
    spark: SparkSession, data_dir: str, quarter: str | None = None
) -> DataFrame:
    """List duplicate fact keys, distinguishing exact duplicates and segment breakdowns from conflicting values."""
    source = DataFolder(spark, data_dir, quarter)
    return source.in_small_tasks(
        [FACTS], lambda: quality.find_duplicate_fact_keys(source.cleaned(FACTS))
    )


def invalid_values(
    spark: SparkSession, data_dir: str, quarter: str | None = None
) -> DataFrame:
    """Count missing and unparseable dates and numbers per table, quarter and column."""
    return quality.count_invalid_values(
        DataFolder(spark, data_dir, quarter).all_delivered(
            [FILINGS, FACTS, PRESENTATION]
        )
    )


def categorical_profile(
    spark: SparkSession,
    data_dir: str,
    quarter: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Count distinct and missing values in the categorical columns and flag those with low cardinality."""
    return quality.profile_categorical_columns(
        DataFolder(spark, data_dir, quarter).all_delivered(select_tables(table))
    )


def null_token_audit(
    spark: SparkSession,
    data_dir: str,
    quarter: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Report which raw string values would be lost if the common null tokens were parsed as null."""
    return profiling.count_null_tokens(
        DataFolder(spark, data_dir, quarter).all_delivered(select_tables(table))
    )


def integer_narrowing(
    spark: SparkSession,
    data_dir: str,
    quarter: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Find the smallest type that each integer column can be downcast to, per table and quarter."""
    return profiling.profile_integer_ranges(
        DataFolder(spark, data_dir, quarter).all_cleaned(select_tables(table))
    )


def float_narrowing(
    spark: SparkSession, data_dir: str, quarter: str | None = None
) -> DataFrame:
    """Measure the precision lost per quarter by downcasting reported values to single-precision floats."""
    return profiling.measure_float_precision_loss(
        DataFolder(spark, data_dir, quarter).cleaned(FACTS), "reported_value"
    )


def approx_cardinality_profile(
    spark: SparkSession,
    data_dir: str,
    quarter: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Estimate each column's cardinality across all quarters, for when exact counts are too expensive."""
    return profiling.estimate_cardinality(
        DataFolder(spark, data_dir, quarter).all_cleaned(select_tables(table))
    )
