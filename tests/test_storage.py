"""Tests for published output, keyed tables, CSV exports and the shared working folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from quarterbook.sources import published
from quarterbook.sources.csv_export import CsvExport
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.files import Location
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.published import KeyedTable, ReportTable
from quarterbook.sources.workspace import (
    SHARED_FOLDER_SETTING,
    ScratchFolder,
    get_shared_folder,
)
from quarterbook.standard_tags import STANDARD_RULES
from tests.builders import write_input_tables, make_kpi_row
from tests.compare import assert_same_rows

SCHEMA = "name string, year int, amount int"


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(Location(spark, tmp_path), SCHEMA, ["name", "year"], "year")
    assert table.read().isEmpty()
    table.replace(
        create_local_df(spark, [("a", 1, 0), (None, 2, 0), ("b", 2, 0)], SCHEMA)
    )
    initial_snapshot = table.edition()
    initial_df = table.read()
    table.upsert(create_local_df(spark, [(None, 2, 9), ("c", 3, 9)], SCHEMA))
    assert_same_rows(
        table.read(), [("a", 1, 0), (None, 2, 9), ("b", 2, 0), ("c", 3, 9)]
    )
    assert [
        folder[-6:]
        for folder in initial_snapshot.folders
        if folder in table.edition().folders
    ] == ["part=1"]
    assert initial_df.count() == 3


def test_append_overrides_existing_keys_and_compacts_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "MOST_LAYERS", 3)
    table = KeyedTable(Location(spark, tmp_path), SCHEMA, ["name", "year"], "year")
    expected = {(f"name {i}", 1): 0 for i in range(5000)}
    table.replace(
        create_local_df(
            spark, [(*key, amount) for key, amount in expected.items()], SCHEMA
        )
    )
    (base_folder,) = table.edition().folders
    for batch in range(1, 6):
        updates = dict.fromkeys(
            [(None, 1), ("name 0", 1), (f"name {batch}", 1), (f"new {batch % 2}", 2)],
            batch,
        )
        table.append(
            create_local_df(
                spark, [(*key, amount) for key, amount in updates.items()], SCHEMA
            )
        )
        expected |= updates
        assert_same_rows(
            table.read(), [(*key, amount) for key, amount in expected.items()]
        )
        assert (
            base_folder in table.edition().folders and len(table.edition().folders) <= 6
        )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = ReportTable(Location(spark, tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert table.read().count() == 3


def test_conflicting_publish_is_rejected(spark, tmp_path):
    table = ReportTable(Location(spark, tmp_path))
    base_snapshot = table.edition()
    table.publish(base_snapshot, ["one"])
    with pytest.raises(FileExistsError):
        table.publish(base_snapshot, ["other"])
    assert table.edition().folders == ["one"]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        'a "quote", a comma',
        '""',
        "#hash",
        "\\",
        "null",
        "é",
    ]
    texts += ["two\nlines", "cr\r\nlf", "cr\r"]
    rows = [(text, 0.1 + i / 3, text) for i, text in enumerate(texts)] + [
        ("x", None, None)
    ]
    export = CsvExport(Location(spark, tmp_path))
    schema = "first string, amount double, last string"
    export.replace(create_local_df(spark, rows, schema))
    assert sorted(map(tuple, export.read(schema).collect()), key=repr) == sorted(
        rows, key=repr
    )


def test_scratch_folder_is_created_in_shared_folder_and_removes_only_itself(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_folder.iterdir())
    with ScratchFolder(spark) as scratch:
        assert scratch.keep(spark.range(4)).count() == 4
        assert set(shared_folder.iterdir()) - paths_before == {Path(scratch.path)}
    assert set(shared_folder.iterdir()) == paths_before


def test_shared_folder_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    source = DataFolder(
        spark,
        write_input_tables(tmp_path, kpi_history=[make_kpi_row("A", "2022-03-31")]),
    )
    initial_fingerprint = source.fingerprint("kpi_history")
    assert source.fingerprint("kpi_history") == initial_fingerprint
    write_input_tables(tmp_path, kpi_history=[make_kpi_row("B", "2022-03-31")])
    assert source.fingerprint("kpi_history") != initial_fingerprint


def test_default_tag_dictionary_and_rules_match_sample_data(spark, sample, tmp_path):
    sample_source = DataFolder(spark, sample)
    empty_source = DataFolder(spark, str(tmp_path))
    assert_same_rows(empty_source.tag_dictionary(), sample_source.tag_dictionary())
    assert (
        list(empty_source.tag_rules())
        == list(sample_source.tag_rules())
        == list(STANDARD_RULES)
    )
