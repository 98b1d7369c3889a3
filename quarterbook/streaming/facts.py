"""Streaming jobs over facts. Filings, labels, the tag dictionary and rules are static inputs read at startup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.catalog import FACTS, FILING_METADATA_COLUMNS, FILINGS, KPI_TABLE_KEY
from quarterbook.functions.sql import aliased_columns
from quarterbook.operators import facts, integrity
from quarterbook.operators.cleaning import clean_table
from quarterbook.operators.consolidation import (
    Consolidation,
    derive_kpis,
    deduplicate_company_periods,
    pivot_kpis,
)
from quarterbook.operators.joins import build_sized_lookup
from quarterbook.plans.kpis.stages import build_consolidation
from quarterbook.sources.data_folder import DataFolder
from quarterbook.sources.files import Location
from quarterbook.sources.literals import create_empty_df
from quarterbook.sources.published import (
    PERIOD_YEAR,
    KeyedTable,
    ReportTable,
    get_kpi_table,
)
from quarterbook.sources.workspace import (
    ScratchFolder,
    materialise,
    resolve_output_folder,
)
from quarterbook.streaming.drain import run_to_completion

DELIVERED_FACTS_SCHEMA = (
    "adsh string, tag string, version string, ddate string, qtrs int, uom string, "
    "segments string, coreg string, value string, footnote string, quarter string"
)

_QUALITY_COUNTS = ("row_count", "invalid_dates", "invalid_values", "orphan_rows")

_KPI_STAMP = "fact stream, batch"

_CHOSEN_FACT_TYPES = {
    **dict.fromkeys((*facts.FILING_KEY, "kpi", "source"), "string"),
    **{name: FILINGS.types[name] for name in FILING_METADATA_COLUMNS},
    **{name: FACTS.types[name] for name in facts.FACT_COLUMNS},
    "priority": "int",
    "span_score": "int",
}


def add_fact_quality(
    totals: ReportTable, batch: DataFrame, batch_id: int, filing_keys_df: DataFrame
) -> None:
    """Add a batch's counts to the stored totals. The batch ID is stored with them, so a replay is a no-op."""
    batch_marker = f"batch {batch_id}"
    if totals.made_from(batch_marker):
        return
    with ScratchFolder(totals.spark) as scratch:
        counts_df = integrity.compute_fact_quality(batch, filing_keys_df, scratch)
        if totals.exists():
            sum_columns = aliased_columns(
                {name: f"sum({name})" for name in _QUALITY_COUNTS}
            )
            counts_df = (
                counts_df.unionByName(totals.read())
                .groupBy("quarter")
                .agg(*sum_columns)
            )
        totals.replace(counts_df, batch_marker)


def stream_fact_quality(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running per-quarter counts of all facts and of those missing a date, a value or a matching filing."""
    source = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    totals = ReportTable(folder / "fact_quality")
    filing_keys_df = materialise(
        source.cleaned(FILINGS).select(*facts.FILING_KEY).dropna().distinct()
    )
    cleaned_df = clean_table(
        source.stream("raw_num", DELIVERED_FACTS_SCHEMA, files_per_batch), FACTS
    )
    stream_df = cleaned_df.select(*facts.FILING_KEY, "report_date", "reported_value")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch, batch_id: add_fact_quality(
            totals, batch, batch_id, filing_keys_df
        )
    )
    run_to_completion(writer, folder, "fact_quality")
    if totals.exists():
        return totals.read()
    return create_empty_df(
        spark,
        ", ".join(["quarter string", *(f"{name} bigint" for name in _QUALITY_COUNTS)]),
    )


def upsert_kpis(folder: Location, consolidation: Consolidation, stamp: str) -> None:
    """Upsert the consolidation of one batch of facts into the KPI table.

    The `chosen_facts` table holds the top-ranked fact so far for each filing and KPI. Ranking those
    against the batch is equivalent to ranking all facts seen, so only the company periods affected by
    the batch are recomputed and written, using at most 17 rows per filing.
    """
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _CHOSEN_FACT_TYPES.items()
    )
    state_table = KeyedTable(
        folder / "chosen_facts", schema, (*facts.FILING_KEY, "kpi"), PERIOD_YEAR
    )
    with ScratchFolder(folder.spark) as scratch:
        best_df = scratch.keep(
            facts.select_best_fact_per_kpi(consolidation.candidates(scratch))
        )
        changed_df = best_df
        if state_table.exists():
            affected_periods = build_sized_lookup(
                scratch.keep(best_df.select(*KPI_TABLE_KEY).distinct())
            )
            existing_df = scratch.keep(
                state_table.read(
                    state_table.partitions_of(best_df), affected_periods
                ).select(best_df.columns)
            )
            best_df = scratch.keep(
                facts.select_best_fact_per_kpi(best_df.union(existing_df))
            )
            changed_df = best_df.subtract(existing_df)
        # Write the KPI table last, because its `stamp` marks the batch as committed.
        state_table.append(changed_df)
        get_kpi_table(folder).append(
            deduplicate_company_periods(derive_kpis(pivot_kpis(best_df))), stamp
        )


def stream_kpi_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the KPI table to match a consolidation of all facts so far, and return it.

    The stream's state covers only the facts it has processed, so it rejects a KPI table written by another job.
    """
    source = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    table = get_kpi_table(folder)
    if table.exists() and not (table.edition().stamp or "").startswith(_KPI_STAMP):
        raise ValueError(
            f"The KPI table in {folder.path} is not this stream's own; give it another output folder"
        )
    consolidation = build_consolidation(source).prepared()
    # Column pruning does not cross foreachBatch, so blank out footnotes here to avoid reading them.
    stream_df = source.stream(
        "raw_num", DELIVERED_FACTS_SCHEMA, files_per_batch
    ).withColumn("footnote", lit(""))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.made_from(batch_marker := f"{_KPI_STAMP} {batch_id}"):
            upsert_kpis(
                folder,
                consolidation.with_facts(clean_table(batch, FACTS)),
                batch_marker,
            )

    run_to_completion(stream_df.writeStream.foreachBatch(upsert_batch), folder, "kpis")
    return table.read()
