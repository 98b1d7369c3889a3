"""Filter to company-level facts for each filing's reporting period and select the best fact per KPI."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from quarterbook.catalog import FILING_METADATA_COLUMNS, BALANCE_SHEET_KPIS
from quarterbook.functions.sql import aliased_columns, quoted_list
from quarterbook.operators.joins import Lookup, join_lookup

IS_VALID_QUARTER = r"(quarter RLIKE r'^[0-9]{4}[qQ][0-9]\z')"
IS_COMPANY_LEVEL = "(coalesce(segment, '') = '' AND coalesce(co_registrant, '') = '')"

FILING_KEY = ("quarter", "filing_id")
FACT_COLUMNS = (
    "financial_tag",
    "taxonomy_version",
    "quarters",
    "unit",
    "reported_value",
)

PERIOD_KEY = (*FILING_KEY, "report_period")
_RECORD_TIE_BREAKERS = (
    "company_id",
    "company_name",
    "report_period",
    "form_type",
    "fiscal_year",
    "fiscal_period",
)

# Stock (balance sheet) KPIs are point-in-time values. Flow KPIs are expected to span four quarters
# in a 10-K and one quarter in any other form.
_IS_STOCK = f"kpi IN ({quoted_list(BALANCE_SHEET_KPIS)})"
_IS_VALID_DURATION = f"IF({_IS_STOCK}, quarters = 0, quarters > 0)"
_EXPECTED_DURATION = (
    f"CASE WHEN {_IS_STOCK} THEN 0 WHEN form_type = '10-K' THEN 4 ELSE 1 END"
)

# Sort key for a filing's facts for one KPI (lower is better). It defines a total order, so the
# selection is deterministic regardless of input order or partitioning.
FACT_RANK = """struct(
    span_score, priority, NOT unit <=> 'USD', quarters, financial_tag, taxonomy_version IS NULL, taxonomy_version,
    reported_value IS NULL, -reported_value, unit IS NULL, unit, reported_value, source)"""


def deduplicate_filings(filings: DataFrame) -> DataFrame:
    """Keep the last filed and accepted record per quarter and filing, with the original row count in `copies`."""
    newest_first = ["-unix_date(filing_date)", "-unix_micros(accepted)"]
    nulls_last = ", ".join(
        f"{key} IS NULL, {key}" for key in (*newest_first, *_RECORD_TIE_BREAKERS)
    )
    aggregations = aliased_columns(
        record=f"min(struct({nulls_last}, filing_date))", copies="count(*)"
    )
    latest_records = filings.groupBy(*FILING_KEY).agg(*aggregations)
    return latest_records.select(
        *FILING_KEY,
        *(f"record.{name}" for name in (*FILING_METADATA_COLUMNS, "filing_date")),
        "copies",
    )


def get_valid_filings(filings: DataFrame) -> DataFrame:
    """Return the metadata of deduplicated filings that have an id, a reporting period and a valid quarter name."""
    is_valid = (
        f"{IS_VALID_QUARTER} AND filing_id IS NOT NULL AND report_period IS NOT NULL"
    )
    return (
        deduplicate_filings(filings)
        .filter(is_valid)
        .select(*FILING_KEY, *FILING_METADATA_COLUMNS)
    )


def filter_company_level_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with no segment or co-registrant, renaming `report_date` to `report_period`."""
    return facts.filter(IS_COMPANY_LEVEL).selectExpr(
        *FILING_KEY, "report_date AS report_period", *FACT_COLUMNS
    )


def filter_current_period_facts(facts: DataFrame, filings: Lookup) -> DataFrame:
    """Keep facts that match their filing's reporting period, adding the metadata from `get_valid_filings`."""
    return join_lookup(facts, filings, PERIOD_KEY, streamed=True)


def candidates(
    mapped_facts: DataFrame, filings: Lookup, hot_key_counts: DataFrame | None = None
) -> DataFrame:
    """Return the candidate facts for each KPI, with a `span_score` of 0 for the expected duration and 1 otherwise.

    `hot_key_counts` supplies the skewed values of `PERIOD_KEY`, which avoids recomputing the mapping to find them.
    """
    current_facts = join_lookup(
        mapped_facts.filter(_IS_VALID_DURATION),
        filings,
        PERIOD_KEY,
        counts=hot_key_counts,
        streamed=True,
    )
    return current_facts.select(
        "*", *aliased_columns(span_score=f"int(quarters != {_EXPECTED_DURATION})")
    )


def group_by_filing(facts: DataFrame, *extra_keys: str) -> GroupedData:
    """Group facts by filing key, filing metadata and any extra keys.

    Taking the min of a struct uses a sort-based aggregation. Filing ids share long prefixes, so a
    hash is prepended to the grouping key to short-circuit most comparisons.
    """
    hash_prefix = aliased_columns(
        group_hash=f"xxhash64({', '.join([*FILING_KEY, *extra_keys])})"
    )
    return facts.groupBy(
        *hash_prefix, *FILING_KEY, *FILING_METADATA_COLUMNS, *extra_keys
    )


def select_best_fact_per_kpi(candidate_facts: DataFrame) -> DataFrame:
    """Select the top-ranked row from `candidates` per filing and KPI. Safe to reapply to combined partial results."""
    best_fact_columns = [
        f"best.{name}" for name in (*FACT_COLUMNS, "priority", "source", "span_score")
    ]
    best_facts = group_by_filing(candidate_facts, "kpi").agg(
        *aliased_columns(best=f"min({FACT_RANK})")
    )
    return best_facts.select(
        *FILING_KEY, *FILING_METADATA_COLUMNS, "kpi", *best_fact_columns
    )
