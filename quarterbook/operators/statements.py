"""Reconstruct each filing's financial statements from the four source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from quarterbook.catalog import FACTS, FILINGS, PRESENTATION, TAXONOMY
from quarterbook.functions.sql import aliased_columns
from quarterbook.operators import facts
from quarterbook.operators.cleaning import Tables
from quarterbook.operators.facts import FILING_KEY, IS_VALID_QUARTER
from quarterbook.operators.joins import (
    Lookup,
    estimate_hot_key_counts,
    join_null_safe,
    join_lookup,
    build_sized_lookup,
)
from quarterbook.operators.ranking import first_per_group
from quarterbook.session import run_concurrently
from quarterbook.sources.workspace import ScratchFolder

_TAG_KEY = ("financial_tag", "taxonomy_version")
_LINE_COLUMNS = (
    "report_number",
    "line_number",
    "statement_type",
    *_TAG_KEY,
    "presentation_label",
)

# Join key for lines and facts. The tag comes first because sorting by it clusters long strings, improving compression.
_VALUE_KEY = (*_TAG_KEY, *FILING_KEY)
_LABEL_KEY = ("quarter", *_TAG_KEY)

# Maximum number of hot value keys to broadcast. Any other key has less than 1 / _MAX_HOT_VALUES of the lines.
_MAX_HOT_VALUES = 10_000

# The fact with the smallest struct is selected per filing and tag. The form's standard duration ranks first.
_FACT_RANK = """struct(
    (quarters IN (0, IF(form_type = '10-K', 4, 1))) IS NOT TRUE, NOT unit <=> 'USD', quarters IS NULL, quarters,
    reported_value IS NULL, -reported_value AS negated_value, unit IS NULL, unit)"""
_VALUE_EXPRS = {
    "quarters": "fact.quarters",
    "unit": "fact.unit",
    "reported_value": "-fact.negated_value",
}


def _deduplicate_lines(lines_df: DataFrame, key_counts_df: DataFrame) -> DataFrame:
    """Deduplicate lines, leaving them partitioned and sorted by `_VALUE_KEY` to avoid a reshuffle in the fact join.

    Lines with hot keys in `key_counts_df` are deduplicated first, since all their duplicates would go to one task.
    """
    hot_keys_df = broadcast(
        key_counts_df.orderBy(desc("count"), *_VALUE_KEY).limit(_MAX_HOT_VALUES)
    )
    non_hot_lines_df = join_null_safe(lines_df, hot_keys_df, _VALUE_KEY, "left_anti")
    distinct_hot_lines_df = join_null_safe(
        lines_df, hot_keys_df, _VALUE_KEY, "left_semi"
    ).distinct()
    partitioned_df = (
        non_hot_lines_df.unionByName(distinct_hot_lines_df)
        .sortWithinPartitions(*_TAG_KEY, "presentation_label")
        .repartition(*_VALUE_KEY)
    )
    return first_per_group(
        partitioned_df,
        [*_VALUE_KEY, *(name for name in _LINE_COLUMNS if name not in _TAG_KEY)],
        "line_number",
    )


def rebuild(cleaned_tables: Tables, scratch: ScratchFolder) -> DataFrame:
    """Return the distinct statement lines of known filings, with their standard labels and current-period values.

    Only validly named quarters with both filings and facts are included. Lines without a matching fact or
    definition are kept with nulls. Facts are deduplicated to one per filing and tag before the join, and
    standard labels and company names are joined last to keep them out of the shuffles.
    """
    tables = {spec: df.filter(IS_VALID_QUARTER) for spec, df in cleaned_tables.items()}
    filings_df = facts.deduplicate_filings(tables[FILINGS]).filter(
        "filing_id IS NOT NULL"
    )
    labels_df = (
        tables[TAXONOMY]
        .groupBy(*_LABEL_KEY)
        .agg(*aliased_columns(standard_label="min(label)"))
        .dropna()
    )
    (
        filings_lookup,
        labels_lookup,
        hot_value_counts_df,
        hot_label_counts_df,
        fact_quarters,
    ) = run_concurrently(
        scratch.spark,
        lambda: build_sized_lookup(
            scratch.keep(
                filings_df.select(
                    *FILING_KEY, "company_name", "report_period", "form_type"
                )
            )
        ),
        # Filers define custom tags, so the label lookup grows with the data and is not broadcast.
        lambda: Lookup(scratch.keep(labels_df), is_small=False),
        lambda: scratch.keep(
            estimate_hot_key_counts(cleaned_tables[PRESENTATION], _VALUE_KEY)
        ),
        lambda: scratch.keep(
            estimate_hot_key_counts(cleaned_tables[PRESENTATION], _LABEL_KEY)
        ),
        cleaned_tables[FACTS].select("quarter").distinct().collect,
    )
    dated_filings_lookup = Lookup(
        filings_lookup.rows.filter("report_period IS NOT NULL"), filings_lookup.is_small
    )
    current_facts_df = facts.filter_current_period_facts(
        facts.filter_company_level_facts(tables[FACTS]), dated_filings_lookup
    )
    values_df = current_facts_df.groupBy(*_VALUE_KEY).agg(
        *aliased_columns(fact=f"min({_FACT_RANK})")
    )

    presentation_df = tables[PRESENTATION].filter(
        col("quarter").isin([row.quarter for row in fact_quarters])
    )
    lines_df = _deduplicate_lines(
        presentation_df.select(*FILING_KEY, *_LINE_COLUMNS), hot_value_counts_df
    )
    with_values_df = lines_df.join(values_df, list(_VALUE_KEY), "left").select(
        *lines_df.columns, *aliased_columns(_VALUE_EXPRS)
    )
    with_labels_df = join_lookup(
        with_values_df,
        labels_lookup,
        _LABEL_KEY,
        "left",
        counts=hot_label_counts_df,
        streamed=True,
    )
    with_filings_df = join_lookup(
        with_labels_df,
        filings_lookup,
        FILING_KEY,
        counts=presentation_df.groupBy(*FILING_KEY).count(),
    )
    return with_filings_df.select(
        *FILING_KEY,
        "company_name",
        "report_period",
        *_LINE_COLUMNS,
        "standard_label",
        *_VALUE_EXPRS,
    )
