"""Data profiling to guide how tables are read and stored: null tokens, cardinality and type downcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.catalog import TableSpec
from quarterbook.functions.arithmetic import clamp
from quarterbook.functions.sql import (
    first_matching_name,
    aliased_columns,
    quoted,
    quoted_list,
    record,
    explode_records,
)
from quarterbook.operators.cleaning import NULL_TOKENS, Tables, standardise_column_name
from quarterbook.operators.joins import union_all
from quarterbook.sources.literals import create_local_df

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8% and takes at most 16 KB.
_SKETCH_BITS = 14
_SKETCH_MERGE_TASKS = 256

_LARGEST_FLOAT = "3.4028234663852886E38"
FLOAT_TOLERANCE = 0.0005


def build_overview(raw_tables: Tables) -> DataFrame:
    """Report the row count, standardised column names, types and schema validation result per table and quarter."""

    def describe_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        column_types = {
            standardise_column_name(name, spec): sql_type
            for name, sql_type in df.dtypes
            if name != "quarter"
        }
        missing_columns = sorted(set(spec.required) - set(column_types))
        array_columns = {
            "column_names": column_types,
            "column_types": column_types.values(),
            "missing_columns": missing_columns,
            "unexpected_columns": sorted(set(column_types) - set(spec.required)),
        }
        return (
            df.groupBy("quarter")
            .count()
            .select(
                *aliased_columns(
                    table_name=quoted(spec.name),
                    quarter="quarter",
                    row_count="count",
                    column_count=str(len(column_types)),
                ),
                *aliased_columns(
                    {
                        name: f"CAST(array({quoted_list(values)}) AS ARRAY<STRING>)"
                        for name, values in array_columns.items()
                    }
                ),
                *aliased_columns(passed=str(not missing_columns)),
            )
        )

    return union_all(describe_table(spec, df) for spec, df in raw_tables.items())


def count_null_tokens(raw_tables: Tables) -> DataFrame:
    """Count the values in each raw string column that would be lost if `NULL_TOKENS` were parsed as null."""
    tokens = quoted_list(sorted(NULL_TOKENS))

    def audit_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        string_columns = [
            name
            for name, sql_type in df.dtypes
            if sql_type == "string" and name != "quarter"
        ]
        # Encode each null token as its own bit flag and any other string as 0. Nulls stay null.
        bitmask_exprs, agg_exprs = {}, {}
        for name in string_columns:
            token_bit = (
                f"shiftleft(1, int(array_position(array({tokens}), `{name}`)) - 1)"
            )
            bitmask_exprs[name] = (
                f"CASE WHEN `{name}` IN ({tokens}) THEN {token_bit} WHEN `{name}` IS NOT NULL THEN 0 END"
            )
            agg_exprs[name] = record(
                {
                    "nulls": f"count_if(`{name}` IS NULL)",
                    "hits": f"count_if(`{name}` > 0)",
                    "seen": f"bit_or(`{name}`)",
                }
            )
        unpivot_expr = explode_records(
            {
                "column_name": quoted(name),
                "nulls_before": f"`{name}`.nulls",
                "token_rows": f"`{name}`.hits",
                "nulls_after": f"`{name}`.nulls + `{name}`.hits",
                "seen": f"`{name}`.seen",
            }
            for name in string_columns
        )
        return (
            df.select(*aliased_columns(bitmask_exprs))
            .agg(*aliased_columns(agg_exprs))
            .select(*aliased_columns(table_name=quoted(spec.name)), unpivot_expr)
        )

    matched_tokens = aliased_columns(
        tokens=f"filter(array({tokens}), (token, bit) -> getbit(seen, bit) = 1)"
    )
    return (
        union_all(audit_table(spec, df) for spec, df in raw_tables.items())
        .select("*", *matched_tokens)
        .drop("seen")
    )


def estimate_cardinality(cleaned_tables: Tables) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for every column in one scan."""

    def build_sketches(spec: TableSpec, df: DataFrame) -> DataFrame:
        # Hash first so that one sketch type handles every column type and empty strings count as values.
        hash_exprs = {
            name: f"nvl2({name}, xxhash64({name}), NULL)" for name in spec.columns
        }
        shards = df.select(
            "*", *aliased_columns(shard=f"spark_partition_id() % {_SKETCH_MERGE_TASKS}")
        ).groupBy("shard")
        shard_stats = shards.agg(
            *aliased_columns(row_count="count(*)"),
            *aliased_columns(
                {f"{name}_values": f"count({name})" for name in spec.columns}
            ),
            *aliased_columns(
                {
                    f"{name}_sketch": f"hll_sketch_agg({hash_expr}, {_SKETCH_BITS})"
                    for name, hash_expr in hash_exprs.items()
                }
            ),
        )
        unpivot_expr = explode_records(
            {
                "column_name": quoted(name),
                "value_count": f"{name}_values",
                "sketch": f"{name}_sketch",
            }
            for name in spec.columns
        )
        return shard_stats.select(
            *aliased_columns(table_name=quoted(spec.name)), "row_count", unpivot_expr
        )

    # Seed every column with zero counts so that empty tables still appear in the result.
    seed_stats = create_local_df(
        next(iter(cleaned_tables.values())).sparkSession,
        [
            (spec.name, name, 0, 0, None)
            for spec in cleaned_tables
            for name in spec.columns
        ],
        "table_name string, column_name string, row_count bigint, value_count bigint, sketch binary",
    )
    agg_exprs = aliased_columns(
        row_count="sum(row_count)",
        null_count="sum(row_count - value_count)",
        approx_distinct="hll_sketch_estimate(hll_union_agg(sketch, true))",
    )
    partial_stats = union_all(
        [seed_stats, *(build_sketches(spec, df) for spec, df in cleaned_tables.items())]
    )
    return partial_stats.groupBy("table_name", "column_name").agg(*agg_exprs)


def _smallest_integer_type(min_expr: str, max_expr: str) -> str:
    bit_widths = {"tinyint": 8, "smallint": 16, "int": 32}
    range_checks = {
        name: f"{min_expr} >= -{2 ** (bits - 1)} AND {max_expr} < {2 ** (bits - 1)}"
        for name, bits in bit_widths.items()
    }
    return f"IF({min_expr} IS NULL, NULL, {first_matching_name(range_checks, otherwise='bigint')})"


def _float_error_expr(value: str) -> str:
    return f"abs({value} - double(float({clamp(value, '-' + _LARGEST_FLOAT, _LARGEST_FLOAT)})))"


def profile_integer_ranges(cleaned_tables: Tables) -> DataFrame:
    """Report each integer column's range and the smallest type that holds it, per table and quarter."""

    def compute_ranges(spec: TableSpec, df: DataFrame) -> DataFrame:
        integer_columns = [
            name
            for name, sql_type in spec.types.items()
            if sql_type in ("int", "bigint")
        ]
        agg_exprs = {
            f"{name}_{agg_fn}": f"bigint({agg_fn}({name}))"
            for name in integer_columns
            for agg_fn in ("min", "max")
        }
        unpivot_expr = explode_records(
            {
                "column_name": quoted(name),
                "min_value": f"{name}_min",
                "max_value": f"{name}_max",
            }
            for name in integer_columns
        )
        quarterly = df.groupBy("quarter").agg(*aliased_columns(agg_exprs))
        return quarterly.select(
            *aliased_columns(table_name=quoted(spec.name)), "quarter", unpivot_expr
        )

    all_ranges = union_all(
        compute_ranges(spec, df) for spec, df in cleaned_tables.items()
    )
    return all_ranges.select(
        "*",
        *aliased_columns(storage_type=_smallest_integer_type("min_value", "max_value")),
    )


def measure_float_precision_loss(
    df: DataFrame, column: str, tolerance: float = FLOAT_TOLERANCE
) -> DataFrame:
    """Measure the precision lost by casting a double column to float, per quarter."""
    lossy_count = f"count_if(error > {float(tolerance)}D)"
    agg_exprs = aliased_columns(
        value_count="count(error)",
        lossy_count=lossy_count,
        max_error="max(error)",
        storage_type=f"IF({lossy_count} = 0, 'float', 'double')",
    )
    return (
        df.select("quarter", *aliased_columns(error=_float_error_expr(column)))
        .groupBy("quarter")
        .agg(*agg_exprs)
    )


def downcast_numeric_types(
    df: DataFrame, tolerance: float = FLOAT_TOLERANCE
) -> DataFrame:
    """Downcast integer columns to the smallest type that fits, and doubles to float if the error is within `tolerance`.

    A single aggregation determines all target types.
    """
    type_exprs = {}
    for name, sql_type in df.dtypes:
        if sql_type in ("smallint", "int", "bigint"):
            type_exprs[name] = _smallest_integer_type(f"min({name})", f"max({name})")
        elif sql_type == "double":
            type_exprs[name] = (
                f"IF(max({_float_error_expr(name)}) <= {float(tolerance)}D, 'float', NULL)"
            )
    target_types = (
        df.agg(*aliased_columns(type_exprs)).first().asDict() if type_exprs else {}
    )
    return df.withColumns(
        {
            name: df[name].cast(sql_type)
            for name, sql_type in target_types.items()
            if sql_type
        }
    )
