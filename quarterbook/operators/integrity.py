"""Completeness and referential integrity checks for each quarter's tables.

The tables are unioned and counted per filing id to avoid a join. Partial aggregation reduces
even the largest filing to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterbook.catalog import FACTS, FILINGS, PRESENTATION, TAXONOMY
from quarterbook.functions.sql import (
    first_matching_name,
    aliased_columns,
    matching_names,
    quoted,
    explode_records,
)
from quarterbook.operators.cleaning import Tables
from quarterbook.operators.facts import IS_VALID_QUARTER
from quarterbook.operators.joins import join_lookup, build_sized_lookup, union_all
from quarterbook.sources.workspace import ScratchFolder

LINKED_TABLES = (FILINGS, FACTS, PRESENTATION)
_IS_ORPHAN = "(filing_id IS NULL OR sub_rows = 0)"


def _count_rows_by_key(tables: Tables, key: Sequence[str]) -> DataFrame:
    """Count rows per key, with one `<table>_rows` column for each table."""
    unioned = union_all(
        df.select(*key, *aliased_columns(source=str(index)))
        for index, df in enumerate(tables.values())
    )
    count_exprs = {
        f"{spec.name}_rows": f"count_if(source = {index})"
        for index, spec in enumerate(tables)
    }
    return unioned.groupBy(*key).agg(*aliased_columns(count_exprs))


def build_quarter_inventory(tables: Tables) -> DataFrame:
    """Return each quarter's row counts and consolidation status: 'ready', 'incomplete' or 'ignored'."""
    status_conditions = {
        "ignored": f"NOT {IS_VALID_QUARTER}",
        "incomplete": "sub_rows = 0 OR num_rows = 0",
    }
    status_expr = first_matching_name(status_conditions, otherwise="ready")
    counts = _count_rows_by_key(tables, ["quarter"])
    return counts.select(
        "quarter", *aliased_columns(status=status_expr), *counts.columns[1:]
    )


def find_orphan_filing_ids(cleaned_tables: Tables) -> DataFrame:
    """Find filing ids that are referenced by facts or presentation rows but missing from that quarter's filings."""
    counts = _count_rows_by_key(
        {spec: cleaned_tables[spec] for spec in LINKED_TABLES}, ["quarter", "filing_id"]
    )
    unpivot_expr = explode_records(
        {"table_name": quoted(name), "orphan_rows": f"{name}_rows"}
        for name in ("num", "pre")
    )
    orphans = (
        counts.filter(_IS_ORPHAN)
        .select("quarter", "filing_id", unpivot_expr)
        .filter("orphan_rows > 0")
    )
    return orphans.select("table_name", "quarter", "filing_id", "orphan_rows")


def check_integrity(cleaned_tables: Tables) -> DataFrame:
    """Check each quarter: 'SKIPPED' if a linked table is missing, 'FAIL' on duplicate filing ids or orphans, else 'PASS'."""
    # The taxonomy is not checked, but is included so that a quarter with no other tables still gets a status.
    tables = {
        **cleaned_tables,
        TAXONOMY: cleaned_tables[TAXONOMY].select(
            "quarter", *aliased_columns(filing_id="string(NULL)")
        ),
    }
    count_columns = [f"{spec.name}_rows" for spec in LINKED_TABLES]
    violation_exprs = {
        "duplicate_filing_ids": "sum(greatest(sub_rows - 1, 0))",
        "num_orphans": f"sum(IF({_IS_ORPHAN}, num_rows, 0))",
        "pre_orphans": f"sum(IF({_IS_ORPHAN}, pre_rows, 0))",
    }
    per_filing = _count_rows_by_key(tables, ["quarter", "filing_id"])
    per_quarter = per_filing.groupBy("quarter").agg(
        *aliased_columns(violation_exprs),
        *aliased_columns({name: f"sum({name})" for name in count_columns}),
    )
    skip_condition = f"least({', '.join(count_columns)}) = 0"
    return per_quarter.select(
        "quarter",
        *aliased_columns(
            status=first_matching_name(
                {
                    "SKIPPED": skip_condition,
                    "FAIL": f"{' + '.join(violation_exprs)} > 0",
                },
                otherwise="PASS",
            ),
            missing_tables=matching_names(
                {spec.name: f"{spec.name}_rows = 0" for spec in LINKED_TABLES}
            ),
        ),
        *count_columns,
        *aliased_columns(
            {name: f"IF({skip_condition}, NULL, {name})" for name in violation_exprs}
        ),
    )


def compute_fact_quality(
    facts: DataFrame, filing_keys: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Count each quarter's facts and those missing a date, value or filing. The counts are additive across batches.

    `filing_keys` holds every distinct (quarter, filing_id), and is not shuffled if the batch references few filings.
    """
    count_exprs = {
        "row_count": "count(*)",
        "invalid_dates": "count_if(report_date IS NULL)",
        "invalid_values": "count_if(reported_value IS NULL)",
    }
    join_key = ["quarter", "filing_id"]
    per_filing = build_sized_lookup(
        scratch.keep(facts.groupBy(join_key).agg(*aliased_columns(count_exprs)))
    )
    matched_counts = (
        join_lookup(filing_keys, per_filing, join_key)
        .groupBy("quarter")
        .agg(*aliased_columns(filed="sum(row_count)"))
    )
    totals = per_filing.rows.groupBy("quarter").agg(
        *aliased_columns({name: f"sum({name})" for name in count_exprs})
    )
    orphan_columns = aliased_columns(orphan_rows="row_count - coalesce(filed, 0)")
    return totals.join(matched_counts, "quarter", "left").select(
        "quarter", *count_exprs, *orphan_columns
    )
