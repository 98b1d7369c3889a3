"""Coverage reports for maintainers of the tag dictionary and mapping rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.catalog import KPIS, REPORTED_KPIS
from quarterbook.functions.sql import aliased_columns, quoted, explode_records
from quarterbook.operators.consolidation import derive_kpis, pivot_kpis
from quarterbook.operators.ranking import top_n_per_group
from quarterbook.operators.tag_mapping import RULE_PRIORITIES, TAG_KEY

_SOURCES = ("dictionary", *RULE_PRIORITIES)


def count_kpi_sources(candidates: DataFrame) -> DataFrame:
    """Count filings per quarter and KPI by the value's source: each mapping type, derived, or missing."""
    unpivot_expr = explode_records(
        {
            "kpi": quoted(kpi),
            "value": kpi,
            "source": f"{kpi}_source" if kpi in REPORTED_KPIS else "string(NULL)",
        }
        for kpi in KPIS
    )
    count_exprs = {
        "filing_count": "count(*)",
        **{
            f"from_{source}": f"count_if(source = {quoted(source)})"
            for source in _SOURCES
        },
        "derived": "count_if(source IS NULL AND value IS NOT NULL)",
        "missing": "count_if(value IS NULL)",
    }
    filing_kpis = derive_kpis(pivot_kpis(candidates, with_sources=True))
    return (
        filing_kpis.select("quarter", unpivot_expr)
        .groupBy("quarter", "kpi")
        .agg(*aliased_columns(count_exprs))
    )


def find_unmapped_tags(
    current_facts: DataFrame, tag_map: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each quarter's top `limit` tags that map to no KPI, ranked by descending filing count."""
    tag_usage = current_facts.groupBy(TAG_KEY).agg(
        *aliased_columns(
            filing_count="count(DISTINCT filing_id)", fact_count="count(*)"
        )
    )
    unmapped = (
        tag_usage.filter("financial_tag IS NOT NULL")
        .join(tag_map, TAG_KEY, "left")
        .filter("kpi IS NULL")
    )
    ranked = top_n_per_group(
        unmapped, ["quarter"], "filing_count DESC, financial_tag", limit
    )
    return ranked.select(
        "quarter", "position", "financial_tag", "filing_count", "fact_count"
    )
