"""Consolidate the cleaned tables into the KPI table: one row of 18 KPIs per company and period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterbook.catalog import (
    FACTS,
    FILING_METADATA_COLUMNS,
    FILINGS,
    KPI_TABLE_COLUMNS,
    KPI_TABLE_KEY,
    KPIS,
    PRESENTATION,
    REPORTED_KPIS,
    TAXONOMY,
)
from quarterbook.functions.arithmetic import zero_if_null
from quarterbook.functions.finance import KPI_PRESENCE_MASK
from quarterbook.functions.names import contains_any
from quarterbook.functions.sql import (
    first_matching_name,
    aliased_columns,
    matching_names,
    quoted,
)
from quarterbook.operators import facts, tag_mapping
from quarterbook.operators.cleaning import Tables
from quarterbook.operators.facts import FILING_KEY, PERIOD_KEY, IS_VALID_QUARTER
from quarterbook.operators.joins import (
    Lookup,
    estimate_hot_key_counts,
    join_null_safe,
    join_lookup,
    build_sized_lookup,
    prefilter_by_keys,
)
from quarterbook.operators.ranking import first_per_group, number_rows
from quarterbook.session import run_concurrently
from quarterbook.sources.workspace import ScratchFolder, materialise
from quarterbook.standard_tags import TagRule

# Accounting identities, applied in order. Each pass fills only nulls and can use values from earlier passes.
_ACCOUNTING_IDENTITIES = (
    {
        "gross_profit": f"revenue - {zero_if_null('cost_of_revenue')}",
        "equity": "total_assets - total_liabilities",
        "income_before_tax": "coalesce(operating_income, net_income)",
    },
    {
        "cost_of_revenue": "revenue - gross_profit",
        "total_liabilities": "total_assets - equity",
    },
    {
        "revenue": "gross_profit + cost_of_revenue",
        "total_assets": "total_liabilities + equity",
    },
)
_EBITDA_EXPR = f"coalesce(operating_income + {zero_if_null('depreciation_amortization')}, net_income)"

# Form types, including their amendments, ranked by reliability (lower is better). Other forms rank 3.
_FORM_RANKS = {0: ("10-K", "20-F"), 1: ("10-Q",), 2: ("6-K",), 4: ("8-K",)}
_DEFAULT_FORM_RANK = 3

_FORM_WHEN_CLAUSES = " ".join(
    f"WHEN {contains_any('form_type', forms)} THEN {rank}"
    for rank, forms in _FORM_RANKS.items()
)
_FORM_RANK_EXPR = f"CASE {_FORM_WHEN_CLAUSES} ELSE {_DEFAULT_FORM_RANK} END"
_KPI_COUNT_EXPR = f"bit_count({KPI_PRESENCE_MASK})"

# When several filings cover the same company period, the one with the highest priority is kept.
_FILING_PRIORITY_EXPR = (
    f"struct({_KPI_COUNT_EXPR} AS kpi_count, -{_FORM_RANK_EXPR} AS form, filing_id)"
)


def get_current_period_facts(
    cleaned_facts: DataFrame, valid_filings: DataFrame
) -> DataFrame:
    """Return the company-level facts for each filing's reporting period, with the filing metadata."""
    return facts.filter_current_period_facts(
        facts.filter_company_level_facts(cleaned_facts),
        build_sized_lookup(materialise(valid_filings)),
    )


def pivot_kpis(candidates: DataFrame, with_sources: bool = False) -> DataFrame:
    """Pivot to one row per filing with each KPI's top-ranked value and, optionally, its `<kpi>_source`.

    Selection and pivoting share one aggregation, so each task shuffles one row per filing regardless of
    how many facts the filing has.
    """
    best_fact_exprs = {
        kpi: f"min(rank) FILTER (WHERE kpi = {quoted(kpi)})" for kpi in REPORTED_KPIS
    }
    kpi_exprs = {kpi: f"{kpi}.reported_value" for kpi in REPORTED_KPIS}
    if with_sources:
        kpi_exprs |= {
            f"{kpi}_source": f"IF({kpi_exprs[kpi]} IS NULL, NULL, {kpi}.source)"
            for kpi in REPORTED_KPIS
        }
    filings = facts.group_by_filing(
        candidates.select("*", *aliased_columns(rank=facts.FACT_RANK))
    ).agg(*aliased_columns(best_fact_exprs))
    return filings.select(
        *FILING_KEY, *FILING_METADATA_COLUMNS, *aliased_columns(kpi_exprs)
    )


def derive_kpis(filing_kpis: DataFrame) -> DataFrame:
    """Fill missing KPIs using accounting identities and add EBITDA. Reported values are never overwritten."""
    for identities in _ACCOUNTING_IDENTITIES:
        filing_kpis = filing_kpis.withColumns(
            {
                kpi: expr(f"coalesce({kpi}, {formula})")
                for kpi, formula in identities.items()
            }
        )
    return filing_kpis.select("*", *aliased_columns(ebitda=_EBITDA_EXPR))


def deduplicate_company_periods(filing_kpis: DataFrame) -> DataFrame:
    """Keep the most complete filing per company period, breaking ties by form rank, then highest filing id."""
    order_by = (
        "merit DESC, quarter" if "quarter" in filing_kpis.columns else "merit DESC"
    )
    return first_per_group(
        filing_kpis.select("*", *aliased_columns(merit=_FILING_PRIORITY_EXPR)),
        KPI_TABLE_KEY,
        order_by,
    ).select(*KPI_TABLE_COLUMNS)


def rank_filings_within_period(filing_kpis: DataFrame) -> DataFrame:
    """Rank the filings in each company period and add the id of the one `deduplicate_company_periods` keeps."""
    ranking_columns = aliased_columns(
        kpi_count=_KPI_COUNT_EXPR, form_rank=_FORM_RANK_EXPR
    )
    scored_filings = filing_kpis.select(
        *FILING_KEY, *KPI_TABLE_KEY, "form_type", *ranking_columns
    )
    # All unnamed filers in a period form one group, so groups cannot be assumed to be small.
    order_by = ["kpi_count", "form_rank", "filing_id", "quarter"]
    ranked = number_rows(
        scored_filings, KPI_TABLE_KEY, order_by, descending=["kpi_count", "filing_id"]
    )
    top_filings = ranked.filter("position = 1").select(
        *KPI_TABLE_KEY, *aliased_columns(kept_filing_id="filing_id")
    )
    filing_ranks = ranked.withColumn("position", expr("int(position)"))
    return join_lookup(
        filing_ranks, build_sized_lookup(materialise(top_filings)), KPI_TABLE_KEY
    )


def build_version_history(
    filing_kpis: DataFrame, unique_filings: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of each company period's highest-priority filing as of each filing date.

    Adds `version`, `valid_from`, `valid_to`, and the `changed_kpis` since the previous version. Only each
    day's best filing is passed to the window functions, so the number of dates bounds each window partition.
    """
    filing_dates = unique_filings.filter("filing_date IS NOT NULL").selectExpr(
        *FILING_KEY, "filing_date AS valid_from"
    )
    dated_filings = filing_kpis.join(filing_dates, list(FILING_KEY)).select(
        "*", *aliased_columns(merit=_FILING_PRIORITY_EXPR)
    )
    partition_clause = f"PARTITION BY {', '.join(KPI_TABLE_KEY)}"
    priority_order = "merit DESC, quarter"
    date_window = f"OVER ({partition_clause} ORDER BY valid_from)"
    versions = (
        first_per_group(dated_filings, [*KPI_TABLE_KEY, "valid_from"], priority_order)
        .select(
            "*",
            *aliased_columns(
                place=f"row_number() OVER ({partition_clause} ORDER BY {priority_order})"
            ),
        )
        .select("*", *aliased_columns(best_so_far=f"min(place) {date_window}"))
        .filter("place = best_so_far")
    )
    history_columns = aliased_columns(
        version=f"row_number() {date_window}",
        valid_to=f"lead(valid_from) {date_window}",
        before=f"lag(struct({', '.join(KPIS)})) {date_window}",
    )
    change_columns = aliased_columns(
        changed_kpis=matching_names(
            {kpi: f"version > 1 AND NOT {kpi} <=> before.{kpi}" for kpi in KPIS}
        )
    )
    return versions.select("*", *history_columns).select(
        *filing_kpis.columns, "version", "valid_from", "valid_to", *change_columns
    )


def summarise_consolidation(filing_kpis: DataFrame) -> DataFrame:
    """Return a single row with the counts of quarters, filings, kept and removed rows, and companies."""
    period_count_expr = f"count(DISTINCT struct({', '.join(KPI_TABLE_KEY)}))"
    return filing_kpis.agg(
        *aliased_columns(
            quarter_count="count(DISTINCT quarter)",
            filing_rows="count(*)",
            kept_rows=period_count_expr,
            removed_rows=f"count(*) - {period_count_expr}",
            company_count="count(DISTINCT company_name)",
        )
    )


def classify_merge_actions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add each incoming row's upsert `action`: 'inserted', 'replaced', or 'kept' if the existing row ranks no lower."""
    existing_priorities = existing.select(
        *KPI_TABLE_KEY, *aliased_columns(stored_merit=_FILING_PRIORITY_EXPR)
    )
    action_expr = first_matching_name(
        {
            "inserted": "stored_merit IS NULL",
            "replaced": f"{_FILING_PRIORITY_EXPR} > stored_merit",
        },
        "kept",
    )
    return join_null_safe(incoming, existing_priorities, KPI_TABLE_KEY, "left").select(
        *KPI_TABLE_COLUMNS, *aliased_columns(action=action_expr)
    )


@dataclass(frozen=True)
class Consolidation:
    """Pipeline stages for consolidating all quarters at once. Create an instance with `of`."""

    cleaned_facts: DataFrame
    filings: DataFrame
    labels: DataFrame
    dictionary: DataFrame
    rules: Sequence[TagRule]
    stored_filings: Lookup | None = None

    @classmethod
    def of(
        cls, cleaned_tables: Tables, dictionary: DataFrame, rules: Sequence[TagRule]
    ) -> Consolidation:
        """Create a consolidation from the four cleaned tables. Invalid quarter folders are filtered out at scan time."""
        labels = tag_mapping.get_candidate_labels(
            cleaned_tables[PRESENTATION], cleaned_tables[TAXONOMY], rules
        ).filter(IS_VALID_QUARTER)
        filings = facts.get_valid_filings(cleaned_tables[FILINGS])
        return cls(
            cleaned_tables[FACTS].filter(IS_VALID_QUARTER),
            filings,
            labels,
            dictionary,
            rules,
        )

    def prepared(self) -> Consolidation:
        """Return a copy with the filings and matching labels materialised, for reuse across batches of facts."""
        filings, labels = run_concurrently(
            self.filings.sparkSession,
            lambda: build_sized_lookup(materialise(self.filings)),
            lambda: materialise(
                tag_mapping.filter_matching_labels(self.labels, self.rules)
            ),
        )
        return replace(self, stored_filings=filings, labels=labels)

    def with_facts(self, cleaned_facts: DataFrame) -> Consolidation:
        """Return a copy that uses the given facts with the same filings, labels and rules."""
        return replace(self, cleaned_facts=cleaned_facts.filter(IS_VALID_QUARTER))

    def current_facts(self) -> DataFrame:
        """Return the company-level facts for each filing's reporting period."""
        return get_current_period_facts(self.cleaned_facts, self.filings)

    def tag_map(self) -> DataFrame:
        """Map every tag in use. Ignoring the period means reading only two fact columns, with no join to filings."""
        return tag_mapping.tag_map(
            self.cleaned_facts, self.labels, self.dictionary, self.rules
        )

    def candidates(self, scratch: ScratchFolder | None = None) -> DataFrame:
        """Return the candidate facts for each KPI. The tag map and filings are materialised and sized first.

        If either is too large to broadcast, the facts are still scanned only once more: they are
        prefiltered by tag and filing period and materialised with only the required columns. Hot keys
        are then estimated from a sample of that result.
        """
        scratch = scratch or ScratchFolder(self.filings.sparkSession)
        mapping, filings = run_concurrently(
            scratch.spark,
            lambda: build_sized_lookup(scratch.keep(self.tag_map())),
            lambda: self.stored_filings
            or build_sized_lookup(scratch.keep(self.filings)),
        )
        company_facts = facts.filter_company_level_facts(self.cleaned_facts)
        if mapping.is_small and filings.is_small:
            return facts.candidates(
                tag_mapping.map_facts_to_kpis(company_facts, mapping, self.dictionary),
                filings,
            )

        prefiltered = prefilter_by_keys(
            company_facts, mapping.rows, tag_mapping.TAG_KEY
        )
        # For a single batch of facts, building a key filter over all filings would cost more than it saves.
        prefiltered = scratch.keep(
            prefiltered
            if self.stored_filings
            else prefilter_by_keys(prefiltered, filings.rows, PERIOD_KEY)
        )
        if self.stored_filings and not filings.is_small:
            # A batch references few filings, so prune the rest to avoid shuffling them for every batch.
            period_keys = build_sized_lookup(
                scratch.keep(prefiltered.select(*PERIOD_KEY).distinct())
            )
            filings = build_sized_lookup(
                scratch.keep(join_lookup(filings.rows, period_keys, PERIOD_KEY))
            )
        hot_tags, hot_filings = run_concurrently(
            scratch.spark,
            lambda: scratch.keep(
                estimate_hot_key_counts(prefiltered, tag_mapping.TAG_KEY)
            ),
            lambda: scratch.keep(estimate_hot_key_counts(prefiltered, PERIOD_KEY)),
        )
        return facts.candidates(
            tag_mapping.map_facts_to_kpis(
                prefiltered, mapping, self.dictionary, hot_tags
            ),
            filings,
            hot_filings,
        )

    def filing_kpis(self, scratch: ScratchFolder | None = None) -> DataFrame:
        """Return one row of reported and derived KPIs per quarter and filing."""
        return derive_kpis(pivot_kpis(self.candidates(scratch)))
