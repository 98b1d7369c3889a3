"""Missing-KPI statistics per company, and company name search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from quarterbook.catalog import KPIS
from quarterbook.functions.arithmetic import percent_of_total
from quarterbook.functions.parsing import strip
from quarterbook.functions.sql import (
    first_matching_name,
    aliased_columns,
    quoted,
    quoted_list,
    explode_records,
)
from quarterbook.operators.companies import MISSING_KPI_THRESHOLD
from quarterbook.operators.joins import join_lookup, build_sized_lookup
from quarterbook.operators.ranking import top_n_per_group
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import materialise

STATISTICS_SCHEMA = (
    "company_name string, total_filings bigint, fully_missing_kpis_count int, "
    "always_missing_kpis string, partially_missing_kpis string, "
    + ", ".join(f"{kpi}_missing_count bigint, {kpi}_missing_pct double" for kpi in KPIS)
)

_NGRAM_LENGTH = 3


def compute_statistics(kpis: DataFrame) -> DataFrame:
    """Compute each KPI's null count and percentage per company, and list the always and partially missing KPIs."""
    agg_exprs = aliased_columns(
        total_filings="count(*)", **{kpi: f"count(*) - count({kpi})" for kpi in KPIS}
    )
    kpi_names = f"array({quoted_list(KPIS)})"
    missing_count = f"array({', '.join(KPIS)})[place]"
    always_missing = (
        f"filter({kpi_names}, (kpi, place) -> {missing_count} = total_filings)"
    )
    partially_missing = f"filter({kpi_names}, (kpi, place) -> {missing_count} NOT IN (0, total_filings))"
    columns = {
        "fully_missing_kpis_count": f"size({always_missing})",
        "always_missing_kpis": f"nullif(array_join({always_missing}, ', '), '')",
        "partially_missing_kpis": f"nullif(array_join({partially_missing}, ', '), '')",
    }
    for kpi in KPIS:
        columns[f"{kpi}_missing_count"] = kpi
        columns[f"{kpi}_missing_pct"] = percent_of_total(kpi, "total_filings")
    companies = (
        kpis.filter("company_name IS NOT NULL").groupBy("company_name").agg(*agg_exprs)
    )
    return companies.select("company_name", "total_filings", *aliased_columns(columns))


def unpivot_kpi_gaps(company_statistics: DataFrame) -> DataFrame:
    """Unpivot `compute_statistics` output to one row per company and KPI, with a completeness status."""
    unpivot_expr = explode_records(
        {
            "kpi": quoted(kpi),
            "missing_count": f"{kpi}_missing_count",
            "missing_pct": f"{kpi}_missing_pct",
        }
        for kpi in KPIS
    )
    status = first_matching_name(
        {
            "complete": "missing_count = 0",
            "always_missing": "missing_count = total_filings",
        },
        "partially_missing",
    )
    gaps = company_statistics.select("company_name", "total_filings", unpivot_expr)
    return gaps.select(
        "company_name",
        "kpi",
        "total_filings",
        "missing_count",
        "missing_pct",
        *aliased_columns(status=status),
    )


def _group_by_missing_count(
    company_summary: DataFrame, missing_counts: Sequence[int], limit: int | None
) -> DataFrame:
    """Return companies whose number of always-missing KPIs is in `missing_counts`, with each count's `group_size`.

    If `limit` is set, keep only that many companies per group, ordered by name.
    """
    group_key = "fully_missing_kpis_count"
    companies = company_summary.select(
        "company_name", "total_filings", group_key
    ).filter(col(group_key).isin(*missing_counts))
    # Safe to broadcast: at most one row per count. Referencing `total_filings` lets both join sides share a shuffle.
    group_sizes = broadcast(
        companies.groupBy(group_key).agg(
            *aliased_columns(group_size="count_if(total_filings > 0)")
        )
    )
    if limit is None:
        return companies.join(group_sizes, group_key)
    top_companies = top_n_per_group(companies, [group_key], "company_name", limit).join(
        group_sizes, group_key
    )
    return top_companies.select(
        "*", *aliased_columns(not_shown=f"greatest(group_size - {limit:d}, 0)")
    )


def find_empty_companies(company_summary: DataFrame) -> DataFrame:
    """Return all companies in `summarise_companies` output that never report any KPI, with their total count."""
    companies = _group_by_missing_count(company_summary, [len(KPIS)], limit=None)
    return companies.selectExpr(
        "company_name", "total_filings", "group_size AS company_count"
    )


def find_sparse_companies(company_summary: DataFrame, limit: int = 10) -> DataFrame:
    """Group ineligible companies by missing KPI count and return the first `limit` of each group by name."""
    companies = _group_by_missing_count(
        company_summary, range(MISSING_KPI_THRESHOLD, len(KPIS) + 1), limit
    )
    columns = (
        "fully_missing_kpis_count",
        "position",
        "company_name",
        "total_filings",
        "group_size",
        "not_shown",
    )
    return companies.select(*columns)


def find_complete_companies(company_summary: DataFrame, limit: int = 30) -> DataFrame:
    """Return the first `limit` companies by name that report every KPI at least once, with the total count."""
    companies = _group_by_missing_count(company_summary, [0], limit)
    return companies.selectExpr(
        "position",
        "company_name",
        "total_filings",
        "group_size AS company_count",
        "not_shown",
    )


def search(
    company_summary: DataFrame, searches: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the match count and first `limit` matching company names for each (search_id, search_text).

    Matching is by literal, case-insensitive substring. A name can match only if it contains the search
    text's first three characters, so names are indexed by their distinct n-grams of up to three characters
    and equi-joined on that prefix. Identical search terms are deduplicated. N-grams such as INC are hot
    keys, so the join is salted when there are too many search terms to broadcast.
    """
    queries = searches.select(
        "search_id", *aliased_columns(needle=f"upper({strip('search_text')})")
    )
    search_terms = queries.select(
        "needle", *aliased_columns(gram=f"left(needle, {_NGRAM_LENGTH})")
    ).distinct()
    ngram_sizes = range(1, _NGRAM_LENGTH + 1)
    ngram_exprs = ", ".join(
        f"regexp_extract_all(haystack, '(?s)(?=(.{{{size}}}))', 1)"
        for size in ngram_sizes
    )
    names = company_summary.select(
        "company_name",
        "total_filings",
        *aliased_columns(haystack="upper(company_name)"),
    )
    ngram_index = names.select(
        "*",
        *aliased_columns(
            gram=f"explode(array_distinct(concat(array(''), {ngram_exprs})))"
        ),
    )
    joined = join_lookup(
        ngram_index, build_sized_lookup(materialise(search_terms)), ["gram"]
    ).filter("contains(haystack, needle)")
    matches = materialise(joined.select("needle", "company_name", "total_filings"))
    return _build_search_results(queries, matches, limit)


def search_pattern(
    company_summary: DataFrame, pattern: str, limit: int = 15
) -> DataFrame:
    """Like `search`, but match a single case-insensitive regular expression anywhere in the name."""
    queries = create_local_df(
        company_summary.sparkSession, [(1, pattern)], "search_id bigint, needle string"
    )
    matches = company_summary.filter(
        col("company_name").rlike(f"(?iu){pattern}")
    ).withColumn("needle", lit(pattern))
    return _build_search_results(queries, matches, limit)


def _build_search_results(
    queries: DataFrame, matches: DataFrame, limit: int
) -> DataFrame:
    match_counts = matches.groupBy("needle").agg(*aliased_columns(matches="count(*)"))
    top_matches = top_n_per_group(matches, ["needle"], "company_name", limit).join(
        match_counts, "needle"
    )
    return queries.join(top_matches, "needle", "left").select(
        "search_id",
        *aliased_columns(
            position="coalesce(position, 0)",
            outcome=first_matching_name(
                {"many": "matches > 1", "one": "matches = 1"}, otherwise="none"
            ),
            match_count="coalesce(matches, 0)",
        ),
        "company_name",
        "total_filings",
    )
