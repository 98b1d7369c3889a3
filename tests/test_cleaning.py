"""Tests for cleaning raw tables and writing them partitioned by quarter."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from quarterbook.catalog import FACTS, FILINGS
from quarterbook.operators.cleaning import (
    SchemaError,
    clean_table,
    standardise_column_name,
)
from quarterbook.plans.loading.tables import clean_facts, compact_table, load_tables
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.files import Location
from quarterbook.sources.warehouse import VALIDATION, Warehouse
from tests.builders import (
    write_input_tables,
    make_fact,
    get_file_mtimes,
    filing,
    to_tsv,
)
from tests.compare import assert_same_rows, settings


def test_header_names_are_standardised():
    raw_names = ["  Column A  ", "COLUMN  D", " ADSH\xa0", "filing_id"]
    assert [standardise_column_name(name, FILINGS) for name in raw_names] == [
        "column_a",
        "column__d",
        "filing_id",
        "filing_id",
    ]


def test_strings_are_trimmed_without_coercion(spark, tmp_path):
    padded = filing(
        name="\xa0Acme  Inc ", countryba="NA", zipba="00701", bas2=" ", fy="n/a"
    )
    folder = write_input_tables(tmp_path, raw_sub=[padded])
    row = DataFolder(spark, folder).cleaned(FILINGS).first()
    assert (row.company_name, row.country, row.zip_code, row.address_line2) == (
        "Acme  Inc",
        "NA",
        "00701",
        "",
    )
    assert (row.fiscal_year, row.report_period) == (None, date(2024, 3, 31))


def test_cleaning_is_idempotent(spark, sample):
    for spec in (FILINGS, FACTS):
        cleaned_df = DataFolder(spark, sample).cleaned(spec)
        assert clean_table(cleaned_df, spec).exceptAll(cleaned_df).isEmpty()


def test_missing_optional_and_required_columns(spark, tmp_path):
    raw_df = DataFolder(
        spark, write_input_tables(tmp_path, raw_num=[make_fact("Assets", 5)])
    ).delivered(FACTS)
    assert clean_table(raw_df.drop("segments"), FACTS).first().segment is None
    with pytest.raises(SchemaError, match="'num'.*reported_value, unit"):
        clean_table(raw_df.drop("uom", "value"), FACTS)


def test_cleans_numeric_input_columns(spark, tmp_path):
    raw_df = DataFolder(
        spark,
        write_input_tables(
            tmp_path, raw_num=[make_fact("A", "1.5"), make_fact("B", "NaN")]
        ),
    ).delivered(FACTS)
    typed_df = raw_df.withColumns(
        {"ddate": raw_df.ddate.cast("int"), "value": raw_df.value.cast("double")}
    )
    actual = clean_table(typed_df, FACTS).select("report_date", "reported_value")
    assert_same_rows(actual, [(date(2024, 3, 31), 1.5), (date(2024, 3, 31), None)])


def test_writes_snappy_parquet_partitioned_by_quarter(spark, tmp_path):
    quarters = ["2024q2", "2024Q2", "0012", "", "a/b=c%41"]
    folder = write_input_tables(
        tmp_path / "in",
        raw_num=[make_fact("Assets", 5, quarter=quarter) for quarter in quarters],
    )
    for _ in range(2):
        stored = clean_facts(spark, folder, str(tmp_path / "out"))
        assert sorted(row.quarter for row in stored.collect()) == sorted(quarters)
    (file,) = (tmp_path / "out").glob("cleaned/num/*/quarter=2024q2/*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "SNAPPY"


def test_selective_loads_preserve_existing_partitions(spark, tmp_path, caplog):
    output = tmp_path / "out"
    facts = [make_fact("Assets", 5), make_fact("Assets", 6, quarter="2024q3")]
    folder = write_input_tables(tmp_path / "in", raw_sub=[filing()], raw_num=facts)

    assert load_tables(spark, folder, str(output), quarter="1999q1").isEmpty()
    assert "1999q1 of num was not delivered" in caplog.text and not output.exists()

    assert_same_rows(
        load_tables(spark, folder, str(output), "2024q2", "num"),
        [("num", "2024q2", True, 1)],
    )
    mtimes_before = get_file_mtimes(output)
    write_input_tables(tmp_path / "in", raw_num=[make_fact("Assets", 7)])
    expected = [
        ("num", "2024q2", False, 1),
        ("num", "2024q3", True, 1),
        ("sub", "2024q2", True, 1),
    ]
    assert_same_rows(load_tables(spark, folder, str(output)), expected)
    assert mtimes_before.items() <= get_file_mtimes(output).items()

    with pytest.raises(ValueError, match="Unknown table"):
        load_tables(spark, folder, str(output), table="numbers")


def test_load_falls_back_to_extracted_text_files(spark, tmp_path):
    quarter_dir = tmp_path / "my data" / "extracted" / "2024q2"
    quarter_dir.mkdir(parents=True)
    (quarter_dir / "sub.txt").write_text(
        to_tsv(FILINGS, [filing()]), encoding="utf-8-sig"
    )
    (quarter_dir / "num.txt").write_text(
        to_tsv(FACTS, [make_fact("Assets", n) for n in range(2000)], "\r\n")
    )
    output = tmp_path / "out"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        load_summary = load_tables(spark, str(tmp_path / "my data"), str(output))
    assert_same_rows(
        load_summary, [("sub", "2024q2", True, 1), ("num", "2024q2", True, 2000)]
    )
    report = Warehouse(Location(spark, output)).records(VALIDATION)
    failed_checks = report.filter("NOT passed").select(
        "table_name", "stage", "check_name", "value"
    )
    assert_same_rows(
        failed_checks,
        [("num", stage, "duplicate_keys", 2000) for stage in ("before", "after")],
    )


def test_compact_table_downcasts_only_when_values_fit(spark, tmp_path):
    small_df = compact_table(
        spark,
        write_input_tables(
            tmp_path / "small",
            raw_num=[make_fact("A", 1.1, footnote="n/a"), make_fact("NA", 2.2)],
        ),
    )
    assert (
        dict(small_df.dtypes)["quarters"],
        dict(small_df.dtypes)["reported_value"],
    ) == ("tinyint", "float")
    assert_same_rows(
        small_df.select("financial_tag", "footnote"), [("A", None), (None, None)]
    )
    large_df = compact_table(
        spark,
        write_input_tables(
            tmp_path / "large", raw_num=[make_fact("A", 16777217, qtrs=128)]
        ),
    )
    assert (
        dict(large_df.dtypes)["quarters"],
        dict(large_df.dtypes)["reported_value"],
    ) == ("smallint", "double")
