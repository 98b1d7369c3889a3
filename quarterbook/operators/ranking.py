"""Exact ranks and order statistics that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc, broadcast, desc, spark_partition_id

from quarterbook.functions.arithmetic import finite_or_default
from quarterbook.functions.sql import aliased_columns, quoted, record, explode_records
from quarterbook.operators.joins import join_null_safe
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import materialise

# The rank error of `percentile_approx` is at most the row count divided by this value.
SKETCH_ACCURACY = 2_000
_BAND_MARGIN = 2 / SKETCH_ACCURACY

# Maximum number of rows to sort in a single task.
ROWS_PER_TASK = 1_000_000


def _over_clause(
    partition_columns: Sequence[str], order_by: str, frame: str = ""
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_columns)}" if partition_columns else ""
    )
    return f"OVER ({partition_clause} ORDER BY {order_by} {frame})"


def top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return each group's top rows, numbered from 1 in `position`. `order_by` is SQL, such as "score DESC, name".

    Spark also applies the limit map-side, so a skewed group shuffles at most `limit` rows per map task.
    """
    return df.selectExpr(
        "*", f"row_number() {_over_clause(group_columns, order_by)} AS position"
    ).filter(f"position <= {limit:d}")


def first_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_columns, order_by, 1).drop("position")


def number_rows(
    df: DataFrame,
    group_columns: Sequence[str],
    order_columns: Sequence[str],
    descending: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Number the rows of each group from 1 in `position`, scaling to groups of any size.

    Rows are evenly range-partitioned by group and `order_columns`, which must be unique within a
    group, and numbered within each partition. Only a partition's first group can start in an
    earlier partition, so the offset table has at most one row per partition. With `weight`,
    `position` is the cumulative weight up to and including the row.
    """
    sort_keys = [
        desc(name) if name in descending else asc(name) for name in order_columns
    ]
    order_sql = ", ".join(
        f"{name} DESC" if name in descending else name for name in order_columns
    )
    # Range boundaries are sampled, so materialise the result to give both uses the same partition IDs.
    partitioned_df = materialise(
        df.repartitionByRange(*group_columns, *sort_keys).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_columns = [*group_columns, "_slice"]
    offsets_df = (
        partitioned_df.groupBy(partition_columns)
        .agg(*aliased_columns(size=f"sum({weight})"))
        .selectExpr(
            *partition_columns,
            f"sum(size) {_over_clause(group_columns, '_slice')} - size AS _offset",
        )
        .filter("_offset > 0")
    )
    local_position_expr = f"sum({weight}) {_over_clause(partition_columns, order_sql, 'ROWS UNBOUNDED PRECEDING')}"
    joined_df = join_null_safe(
        partitioned_df, broadcast(offsets_df), partition_columns, "left"
    )
    return joined_df.select(
        *df.columns,
        *aliased_columns(position=f"coalesce(_offset, 0) + {local_position_expr}"),
    )


def describe(
    df: DataFrame, columns: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return `value_count`, `min_value`, `max_value`, sample `std_dev` and exact `median` per column of finite doubles.

    The first pass also uses approximate percentiles to find a narrow band containing the median. The
    second pass shuffles only the values within that band.
    """
    aggregate_templates = {
        "value_count": "count({})",
        "min_value": "min({})",
        "max_value": "max({})",
        "std_dev": "stddev_samp({})",
        "band": f"percentile_approx({{}}, array({0.5 - _BAND_MARGIN}, {0.5 + _BAND_MARGIN}), {SKETCH_ACCURACY})",
    }
    summaries = (
        df.agg(
            *aliased_columns(
                {
                    name: record(aggregate_templates).replace("{}", name)
                    for name in columns
                }
            )
        )
        .first()
        .asDict()
    )
    summary_df = create_local_df(
        df.sparkSession,
        [(name, *summary[:-1]) for name, summary in summaries.items()],
        "column_name string, value_count bigint, min_value double, max_value double, std_dev double",
    )
    return summary_df.join(
        _compute_exact_medians(df, summaries, rows_per_task), "column_name", "left"
    )


def _compute_exact_medians(
    df: DataFrame, summaries: Mapping[str, Row], rows_per_task: int
) -> DataFrame:
    def build_band_exprs(name: str, summary: Row) -> dict[str, str]:
        lower_bound, upper_bound = (
            f"double('{bound!r}')" for bound in summary.band or (0, 0)
        )
        value_expr = f"CASE WHEN {name} < {lower_bound} THEN double('-inf') WHEN {name} > {upper_bound} THEN double('inf') ELSE {name} END"
        return {
            "column_name": quoted(name),
            "total": f"{summary.value_count}L",
            "value": value_expr,
        }

    values_df = df.select(
        explode_records(starmap(build_band_exprs, summaries.items()))
    ).filter("value IS NOT NULL")
    counts_df = values_df.groupBy("column_name", "total", "value").agg(
        *aliased_columns(copies="count(*)")
    )
    if (
        max(summary.value_count for summary in summaries.values()) * 4 * _BAND_MARGIN
        <= rows_per_task
    ):
        ranked_df = counts_df.selectExpr(
            "*", f"sum(copies) {_over_clause(['column_name'], 'value')} AS position"
        )
    else:
        ranked_df = number_rows(counts_df, ["column_name"], ["value"], weight="copies")
    middle_values_df = ranked_df.filter(
        "2 * position >= total AND 2 * (position - copies) <= total"
    )
    median_expr = finite_or_default(
        "min(value) / 2 + max(value) / 2",
        otherwise="raise_error('The band missed the median')",
    )
    return middle_values_df.groupBy("column_name").agg(
        *aliased_columns(median=median_expr)
    )
