"""Tests for physical plan properties that affect performance on large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from quarterbook.catalog import FACTS
from quarterbook.operators.joins import (
    estimate_hot_key_counts,
    join_lookup,
    build_sized_lookup,
    prefilter_by_keys,
)
from quarterbook.plans.companies import reports as companies
from quarterbook.plans.kpis import jobs as kpi_jobs
from quarterbook.plans.kpis import stages
from quarterbook.plans.loading import archives
from quarterbook.plans.market import reports as market
from quarterbook.plans.quality import reports as quality
from quarterbook.sources.data_folder import DataFolder
from tests.builders import make_tag_definition, write_input_tables, make_fact, filing
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_executed_plan,
    recorded_plans,
    settings,
    count_shuffled_rows,
)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_cleaning_needs_no_shuffle(spark, sample):
    assert (
        count_shuffles(get_executed_plan(DataFolder(spark, sample).cleaned(FACTS))) == 0
    )


def test_integrity_check_reads_two_columns_without_joins(spark, sample):
    plan = get_executed_plan(quality.quarter_integrity(spark, sample))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "adsh:string,quarter:string",
        "quarter:string",
    }
    assert "Join" not in plan


@pytest.mark.parametrize(
    "report",
    [companies.company_overview, companies.company_growth, market.quarter_snapshot],
)
def test_company_rows_are_reduced_map_side_before_every_shuffle(spark, sample, report):
    exchange_children = re.findall(
        r"- Exchange .*\n(.*)", get_executed_plan(report(spark, sample))
    )
    assert len(exchange_children) == 2
    assert all(
        re.search("partial_|WindowGroupLimit .* Partial", node)
        for node in exchange_children
    )


def test_single_company_filter_is_pushed_down(spark, sample):
    plan = get_executed_plan(
        companies.company_overview(spark, sample, "HALDRIMOVE CORP")
    )
    assert "EqualTo(company_name,HALDRIMOVE CORP)" in plan


@pytest.mark.parametrize(
    "changed", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    "report",
    [
        archives.read_archive_facts,
        quality.validation_report,
        quality.duplicate_fact_keys,
        stages.current_period_facts,
        stages.tag_map,
        stages.filing_kpis_derived,
        companies.company_history_display,
        market.market_overview,
    ],
)
def test_codegen_method_size_is_below_jit_limit(spark, sample, capsys, report, changed):
    with settings(spark, changed):
        result_df = report(spark, sample)
        get_executed_plan(result_df)
        result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_skewed_filing_is_partially_aggregated_before_shuffle(spark, tmp_path):
    for part in range(4):
        skewed_facts = [make_fact("Revenues", part * 10_000 + i) for i in range(3000)]
        write_input_tables(
            tmp_path,
            raw_num=skewed_facts
            + [make_fact("Assets", part, f"f{i}", qtrs=0) for i in range(40)],
        )
    folder = write_input_tables(tmp_path, raw_sub=[filing(f"f{i}") for i in range(40)])
    result_df = stages.filing_kpis_reported(spark, folder)
    (exchange_child,) = re.findall(r"- Exchange .*\n(.*)", get_executed_plan(result_df))
    assert "partial_min" in exchange_child
    assert {
        row.filing_id: row.revenue for row in result_df.collect() if row.revenue
    } == {"f1": 32_999}
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(stages.filing_kpis_reported(spark, folder), result_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_keys_are_spread_across_partitions_without_aqe(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(600_000, numPartitions=20).selectExpr("id", key_expr)
    lookup_df = spark.range(100_000).selectExpr("id AS key", "id * 2 AS doubled")
    with settings(
        spark,
        {
            **LARGE_DATA_CONF,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        },
    ):
        joined_df = join_lookup(skewed_df, build_sized_lookup(lookup_df), ["key"], how)
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
        expected_df = skewed_df.join(lookup_df, "key", how).select(joined_df.columns)
        assert (
            joined_df.exceptAll(expected_df).isEmpty()
            and joined_df.count() == expected_df.count()
        )
    assert max(row_count for _, row_count in partition_sizes) < 100_000


def test_sampling_detects_hot_keys_and_prefilter_has_no_false_negatives(spark):
    skewed_df = spark.range(600_000).selectExpr("IF(id % 3 = 0, -7, id) AS key")
    ((key, count),) = estimate_hot_key_counts(skewed_df, ["key"]).collect()
    assert key == -7 and count == pytest.approx(200_000, rel=0.1)
    keys_df = spark.range(-7, 3000).toDF("key")
    filtered_df = prefilter_by_keys(skewed_df, keys_df, ["key"])
    assert (
        filtered_df.filter("key < 3000").count() == 202_000
        and filtered_df.count() < 202_100
    )


def test_large_consolidation_scans_facts_three_times_and_prunes_invalid_partitions(
    spark, sample
):
    with settings(spark, LARGE_DATA_CONF), recorded_plans(spark) as plans:
        kpi_jobs.consolidate_kpis(spark, sample)
    scans = re.findall(
        r"(?s)FileScan parquet \[(.*?)\] (.*?)Location: .*?\[(.*?)\]", "".join(plans)
    )
    assert sum("/raw_num" in path for *_, path in scans) == 3
    # Only the quarter listing, which reads just the folder names, includes invalid quarter folders.
    assert all(
        "RLIKE(quarter" in filters
        for columns, filters, path in scans
        if "/raw_" in path and "," in columns
    )


def test_large_consolidation_splits_skewed_filing_across_partitions(spark, tmp_path):
    for _ in range(8):
        write_input_tables(tmp_path, raw_num=[make_fact("Revenues", 5)] * 10_000)
    source = DataFolder(spark, write_input_tables(tmp_path, raw_sub=[filing()]))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with settings(spark, LARGE_DATA_CONF | no_aqe_conf):
        candidates_df = stages.build_consolidation(source).candidates()
        partition_sizes = [
            row_count
            for _, row_count in candidates_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) <= 40_000


def test_large_consolidation_shuffles_only_current_facts_without_sorting(
    spark, tmp_path
):
    filing_ids = [f"f{i}" for i in range(100)]
    facts = [
        make_fact("Revenues", 5, filing_id, ddate=f"{year}0331")
        for filing_id in filing_ids
        for year in range(2005, 2025)
    ]
    folder = write_input_tables(
        tmp_path, raw_sub=map(filing, filing_ids), raw_num=facts
    )
    with settings(spark, LARGE_DATA_CONF):
        assert count_shuffled_rows(
            stages.filing_kpis_derived(spark, folder)
        ) < 3.1 * len(filing_ids)
        summary_df = stages.consolidation_summary(spark, folder)
        assert not re.search(r"Sort \[.*filing_id", get_executed_plan(summary_df))
        assert_same_rows(summary_df, [(1, 100, 1, 99, 1)])


def test_labels_matching_no_rule_are_shuffled_once(spark, tmp_path):
    tags = [
        make_tag_definition("Own", "Total revenues"),
        make_tag_definition("Assets", None),
        make_tag_definition(None, "Total revenues"),
    ]
    tags += [make_tag_definition(f"Tag{i}", "Sundry") for i in range(1000)]
    facts = [make_fact(tag, 1) for tag in ("Own", "Assets", "Tag1", None)]
    source = DataFolder(
        spark,
        write_input_tables(
            tmp_path, raw_sub=[filing()], raw_num=facts, raw_tag=tags * 2
        ),
    )
    tag_map_df = stages.build_consolidation(source).tag_map()
    assert count_shuffled_rows(tag_map_df) < 1.2 * len(tags)
    assert_same_rows(
        tag_map_df.select("financial_tag", "source"),
        [("Own", "tlabel"), ("Assets", "dictionary")],
    )


@pytest.mark.parametrize("copies", [2, 30_000], ids=["even", "hot"])
def test_large_consolidation_handles_nulls_and_duplicates(spark, tmp_path, copies):
    filings = [
        filing(),
        filing(),
        filing("again"),
        filing("unnamed", name=None),
        filing("undated", period=None),
    ]
    facts = [make_fact("Revenues", 5)] * copies + [
        make_fact("Revenues", None, filing_id)
        for filing_id in ("again", "unnamed", None)
    ]
    facts += [
        make_fact("Revenues", 1, "undated", ddate=None),
        make_fact("Revenues", 1, "unknown"),
        make_fact(None, 1),
    ]
    folder = write_input_tables(
        tmp_path, raw_sub=[*filings, filing(None)], raw_num=facts
    )
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(stages.consolidation_summary(spark, folder), [(1, 3, 2, 1, 1)])


def test_large_consolidation_handles_empty_input(spark, tmp_path):
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            stages.consolidation_summary(
                spark, write_input_tables(tmp_path, raw_sub=[], raw_num=[])
            ),
            [(0,) * 5],
        )


def test_validation_shuffle_volume_is_proportional_to_input(spark, sample):
    input_row_count = sum(
        df.count() for df in DataFolder(spark, sample).all_delivered().values()
    )
    assert (
        input_row_count
        < count_shuffled_rows(quality.validation_report(spark, sample))
        <= 2.5 * input_row_count
    )


def test_validation_shuffles_facts_with_unique_keys_once(spark, tmp_path):
    facts = [make_fact("A", 1, f"f{i}") for i in range(5000)]
    folder = write_input_tables(tmp_path, raw_num=[*facts, facts[0]])
    assert (
        5000
        <= count_shuffled_rows(quality.validation_report(spark, folder, table="num"))
        < 5100
    )


@pytest.mark.parametrize("narrowed", [{}, {"table": "num", "quarter": "2024q1"}])
def test_validation_reuses_key_counts_for_both_duplicate_checks(
    spark, sample, narrowed
):
    plan = get_executed_plan(quality.validation_report(spark, sample, **narrowed))
    assert (
        len(
            set(
                re.findall(r"- Exchange hashpartitioning\(.*key_b.*plan_id=(\d+)", plan)
            )
        )
        == 1
    )
