"""One report per consolidation stage, for tracing the lineage of a KPI value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.catalog import FACTS, FILINGS
from quarterbook.operators import consolidation, coverage, facts, tag_mapping
from quarterbook.operators.consolidation import Consolidation
from quarterbook.sources.data_folder import DataFolder


def build_consolidation(source: DataFolder) -> Consolidation:
    """Build a `Consolidation` from the folder's cleaned tables, tag dictionary and tag rules."""
    return Consolidation.of(
        source.all_cleaned(), source.tag_dictionary(), source.tag_rules()
    )


def unique_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate filings to one row per quarter and filing, so that joins to facts do not fan out."""
    return facts.deduplicate_filings(DataFolder(spark, data_dir).cleaned(FILINGS))


def current_period_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-level facts for each filing's own reporting period."""
    cleaned_tables = DataFolder(spark, data_dir).all_cleaned([FILINGS, FACTS])
    current_facts_df = consolidation.get_current_period_facts(
        cleaned_tables[FACTS], facts.get_valid_filings(cleaned_tables[FILINGS])
    )
    return current_facts_df.select(
        *facts.FILING_KEY,
        "company_name",
        "form_type",
        "report_period",
        *facts.FACT_COLUMNS,
    )


def tag_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all label and name rules that match each tag in each quarter, before precedence is applied."""
    pipeline = build_consolidation(DataFolder(spark, data_dir))
    return tag_mapping.find_rule_matches(
        pipeline.current_facts(), pipeline.labels, pipeline.rules
    )


def tag_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each quarter's reported tags to KPIs by dictionary, then statement label, taxonomy label and name."""
    pipeline = build_consolidation(DataFolder(spark, data_dir))
    return tag_mapping.tag_map(
        pipeline.current_facts(), pipeline.labels, pipeline.dictionary, pipeline.rules
    )


def best_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-ranked fact for each filing and KPI, with its lineage columns."""
    columns = (
        "kpi",
        "financial_tag",
        "priority",
        "span_score",
        "quarters",
        "unit",
        "reported_value",
    )
    best_facts_df = facts.select_best_fact_per_kpi(
        build_consolidation(DataFolder(spark, data_dir)).candidates()
    )
    return best_facts_df.select(*facts.FILING_KEY, *columns)


def filing_kpis_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the selected facts into one row per filing with the 17 KPIs as reported."""
    return consolidation.pivot_kpis(
        build_consolidation(DataFolder(spark, data_dir)).candidates()
    )


def filing_kpis_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each filing's missing KPIs using accounting identities and derive EBITDA."""
    return build_consolidation(DataFolder(spark, data_dir)).filing_kpis()


def period_filing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank original, amended and other filings per company and period, showing why each was selected or not."""
    return consolidation.rank_filings_within_period(
        filing_kpis_derived(spark, data_dir)
    )


def consolidation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of a consolidation and how many duplicate period rows it removes."""
    return consolidation.summarise_consolidation(filing_kpis_derived(spark, data_dir))


def kpi_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each KPI's coverage per quarter by source: dictionary, rules, accounting identities or missing."""
    return coverage.count_kpi_sources(
        build_consolidation(DataFolder(spark, data_dir)).candidates()
    )


def top_unmapped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each quarter's 20 most widely used unmapped tags, as candidates for the tag dictionary."""
    pipeline = build_consolidation(DataFolder(spark, data_dir))
    return coverage.find_unmapped_tags(pipeline.current_facts(), pipeline.tag_map())
