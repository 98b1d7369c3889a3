"""Data quality checks per table and quarter. Checks report problems and never remove rows.

The checks take raw tables and clean only the columns they need. Each check projects every table to a narrow
common schema and aggregates the union, so four tables need the same number of shuffles as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from quarterbook.catalog import FACTS, TableSpec
from quarterbook.functions.arithmetic import percent_of_total
from quarterbook.functions.parsing import strip
from quarterbook.functions.sql import (
    bit_mask,
    case_by_key,
    map_expr,
    aliased_columns,
    quoted,
    quoted_list,
    record,
    explode_records,
)
from quarterbook.operators.cleaning import (
    Tables,
    clean_table,
    build_cleaning_exprs,
    cast_expr,
    standardise_columns,
)
from quarterbook.operators.facts import IS_COMPANY_LEVEL
from quarterbook.operators.joins import prefilter_by_keys, union_all
from quarterbook.sources.workspace import materialise

_TABLE_QUARTER_KEY = ("table_name", "quarter")
_STAGES = ("before", "after")
_DUPLICATE_CHECKS = ("duplicate_rows", "duplicate_keys")

# Templates filled from `_row_fingerprint_exprs`. The full-row fingerprint combines the key and non-key hashes.
_KEY_FINGERPRINT = {"key_a": "{key_a}", "key_b": "{key_b}"}
_FULL_ROW_FINGERPRINT = {
    "rest_a": "xxhash64({key_a}, {rest_a})",
    "rest_b": "xxhash64({key_b}, {rest_b})",
}

_CANONICAL_LENGTHS = {"date": len("yyyyMMdd"), "timestamp": len("yyyy-MM-dd HH:mm:ss")}

# No redundant sign or leading zero, and at most 15 significant digits, so distinct amounts parse to distinct doubles.
_CANONICAL_AMOUNT_PATTERN = r"^(?:-?[1-9][0-9]{0,12}|0)(?:\.[0-9]{1,2}0{0,8})?\z"


def _null_mask_expr(columns: Sequence[str]) -> str:
    return bit_mask(f"{name} IS NULL" for name in columns)


def _fingerprint_exprs(name: str, columns: Sequence[str]) -> dict[str, str]:
    """Build two hash expressions that form a null-safe 128-bit fingerprint of the columns.

    Comparing fingerprints keeps long strings out of the shuffle. For a trillion rows, the probability
    of any collision is about 1e-15. The null mask is included because Spark's hash skips nulls.
    """
    inputs = [_null_mask_expr(columns), *columns]
    return {
        f"{name}_a": f"xxhash64({', '.join(inputs)})",
        f"{name}_b": f"xxhash64(1, {', '.join(inputs[::-1])})",
    }


def _standardise_tables(raw_tables: Tables) -> Tables:
    return {spec: standardise_columns(df, spec) for spec, df in raw_tables.items()}


def _null_after_cleaning_conditions(
    standardised_df: DataFrame, spec: TableSpec
) -> dict[str, str]:
    """Map each column to a condition that its cleaned value is null. Strings are tested without trimming."""
    cleaning_exprs = build_cleaning_exprs(standardised_df, spec)
    return {
        name: f"{name if target_type == 'string' else cleaning_exprs[name]} IS NULL"
        for name, target_type in spec.types.items()
    }


def _unparseable_conditions(
    standardised_df: DataFrame, spec: TableSpec
) -> dict[tuple[str, str], str]:
    """Map each checked (kind, column) to a condition that its raw value is null or not a valid date or number."""
    conditions = _null_after_cleaning_conditions(standardised_df, spec)
    for name in spec.checked_numbers:
        if spec.types[name] == "string":
            conditions[name] = (
                f"{cast_expr(name, standardised_df.schema[name].dataType, 'double')} IS NULL"
            )
    columns_by_kind = {"date": spec.checked_dates, "number": spec.checked_numbers}
    return {
        (kind, name): conditions[name]
        for kind, names in columns_by_kind.items()
        for name in names
    }


def _row_fingerprint_exprs(spec: TableSpec, prefix: str = "") -> dict[str, str]:
    """Build fingerprint expressions for a row's business key (`key`) and non-key columns (`rest`)."""
    key_columns = [prefix + name for name in spec.business_key]
    non_key_columns = [
        prefix + name for name in spec.columns if name not in spec.business_key
    ]
    return {
        **_fingerprint_exprs("key", key_columns),
        **_fingerprint_exprs("rest", non_key_columns),
    }


def _count_duplicates(fingerprints_df: DataFrame, *sum_columns: str) -> DataFrame:
    """Count total rows, duplicate rows and rows sharing a key, per `source` index and quarter.

    Expects the columns from `_row_fingerprint_exprs`. Grouping by full row first spreads a hot key across tasks.
    """
    key_columns = ("source", "quarter", "key_a", "key_b")
    sum_exprs = {name: f"sum({name})" for name in sum_columns}
    row_counts_df = fingerprints_df.groupBy(*key_columns, "rest_a", "rest_b").agg(
        *aliased_columns(sum_exprs, copies="count(*)")
    )
    key_counts_df = row_counts_df.groupBy(*key_columns).agg(
        *aliased_columns(sum_exprs, key_rows="sum(copies)", distinct_rows="count(*)")
    )
    aggregates = aliased_columns(
        sum_exprs,
        row_count="sum(key_rows)",
        duplicate_rows="sum(key_rows - distinct_rows)",
        duplicate_keys="sum(IF(key_rows > 1, key_rows, 0))",
    )
    return key_counts_df.groupBy("source", "quarter").agg(*aggregates)


def profile_missing_values(raw_tables: Tables) -> DataFrame:
    """Return each cleaned column's null count, null percentage and rank within its table and quarter.

    Each row's null flags are packed into a bit mask. There are few distinct masks, so the shuffle is small.
    """

    def select_null_masks(spec: TableSpec, standardised_df: DataFrame) -> DataFrame:
        mask = bit_mask(_null_after_cleaning_conditions(standardised_df, spec).values())
        return standardised_df.select(
            "quarter", *aliased_columns(table_name=quoted(spec.name), mask=mask)
        )

    column_names_expr = case_by_key(
        "table_name",
        {spec.name: f"array({quoted_list(spec.columns)})" for spec in raw_tables},
    )
    metric_columns = aliased_columns(
        missing_percent=percent_of_total("missing_count", "row_count"),
        position="row_number() OVER (PARTITION BY table_name, quarter ORDER BY missing_count DESC, column_name)",
    )
    return (
        union_all(starmap(select_null_masks, _standardise_tables(raw_tables).items()))
        .groupBy(*_TABLE_QUARTER_KEY, "mask")
        .count()
        .selectExpr("*", f"posexplode({column_names_expr}) AS (bit, column_name)")
        .groupBy(*_TABLE_QUARTER_KEY, "column_name")
        .agg(
            *aliased_columns(
                row_count="sum(count)", missing_count="sum(count * getbit(mask, bit))"
            )
        )
        .select(*_TABLE_QUARTER_KEY, "column_name", "missing_count", *metric_columns)
    )


def summarise_quality(raw_tables: Tables) -> DataFrame:
    """Count rows, columns, null cells, duplicate rows and rows sharing a business key, per cleaned table and quarter."""

    def select_fingerprints(source_index: int, spec: TableSpec) -> DataFrame:
        columns = aliased_columns(
            _row_fingerprint_exprs(spec),
            source=str(source_index),
            null_cells=f"bit_count({_null_mask_expr(spec.columns)})",
        )
        return clean_table(raw_tables[spec], spec).select("quarter", *columns)

    table_name, column_count = aliased_columns(
        table_name=f"array({quoted_list(spec.name for spec in raw_tables)})[source]",
        column_count=f"array({', '.join(str(len(spec.columns)) for spec in raw_tables)})[source]",
    )
    counts_df = _count_duplicates(
        union_all(starmap(select_fingerprints, enumerate(raw_tables))), "null_cells"
    )
    return counts_df.select(
        table_name,
        "quarter",
        "row_count",
        column_count,
        "null_cells",
        *_DUPLICATE_CHECKS,
    )


def find_duplicate_fact_keys(facts_df: DataFrame) -> DataFrame:
    """Return business keys shared by multiple cleaned facts. More than one company-level value indicates a conflict.

    Most keys are unique, so counting key hashes first excludes most facts from the exact aggregation.
    That aggregation then removes any false positives from the hash prefilter.
    """
    key_columns = ("quarter", *FACTS.business_key)
    hashed_df = facts_df.select(
        "*", *aliased_columns(key_hash=f"xxhash64({', '.join(key_columns)})")
    )
    duplicate_hashes_df = materialise(
        hashed_df.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    non_key_hashes = _fingerprint_exprs(
        "rest", [name for name in FACTS.columns if name not in key_columns]
    )
    comparison_columns = aliased_columns(
        non_key_hashes, own_value=f"IF({IS_COMPANY_LEVEL}, reported_value, NULL)"
    )
    candidates_df = prefilter_by_keys(
        hashed_df, duplicate_hashes_df, ["key_hash"]
    ).select(*key_columns, *comparison_columns)
    row_counts_df = candidates_df.groupBy(
        *key_columns, *non_key_hashes, "own_value"
    ).agg(*aliased_columns(repeats="count(*)"))
    aggregates = aliased_columns(
        copies="sum(repeats)",
        distinct_rows="count(*)",
        whole_company_values="count(DISTINCT own_value)",
    )
    return row_counts_df.groupBy(*key_columns).agg(*aggregates).filter("copies > 1")


def count_invalid_values(raw_tables: Tables) -> DataFrame:
    """Count null and invalid (null or unparseable) values in each checked date or number column."""

    def check_table(spec: TableSpec, standardised_df: DataFrame) -> DataFrame:
        result_exprs = {
            name: record(
                {
                    "column_name": quoted(name),
                    "kind": quoted(kind),
                    "null_count": f"count_if({name} IS NULL)",
                    "invalid_count": f"count_if({condition})",
                }
            )
            for (kind, name), condition in _unparseable_conditions(
                standardised_df, spec
            ).items()
        }
        counts_df = standardised_df.groupBy("quarter").agg(
            *aliased_columns(result_exprs)
        )
        unpivot_expr = f"inline(array({', '.join(result_exprs)}))"
        return counts_df.selectExpr(
            f"{quoted(spec.name)} AS table_name", "quarter", unpivot_expr
        )

    checked_specs = [
        spec for spec in raw_tables if spec.checked_dates or spec.checked_numbers
    ]
    report_df = union_all(
        check_table(spec, standardise_columns(raw_tables[spec], spec))
        for spec in checked_specs
    )
    return report_df.select("*", *aliased_columns(passed="invalid_count = 0"))


def profile_categorical_columns(
    raw_tables: Tables, threshold: float = 0.5
) -> DataFrame:
    """Count distinct and missing values in the cleaned categorical columns.

    A column has low cardinality when its ratio of distinct values, including null, to rows is at most `threshold`.
    """

    def count_categories(spec: TableSpec, standardised_df: DataFrame) -> DataFrame:
        # There are few distinct category combinations, so aggregate before trimming and unpivoting.
        combinations_df = standardised_df.groupBy("quarter", *spec.categories).count()
        unpivot_expr = explode_records(
            {"column_name": quoted(name), "category": strip(f"string({name})")}
            for name in spec.categories
        )
        return combinations_df.select(
            *aliased_columns(table_name=quoted(spec.name)),
            "quarter",
            "count",
            unpivot_expr,
        )

    aggregates = aliased_columns(
        row_count="sum(copies)",
        unique_values="count(category)",
        missing_values="sum(IF(category IS NULL, copies, 0))",
        low_cardinality=f"count(*) <= {float(threshold)}D * sum(copies)",
    )
    values_df = union_all(
        starmap(count_categories, _standardise_tables(raw_tables).items())
    )
    counts_df = values_df.groupBy(*_TABLE_QUARTER_KEY, "column_name", "category").agg(
        *aliased_columns(copies="sum(count)")
    )
    return counts_df.groupBy(*_TABLE_QUARTER_KEY, "column_name").agg(*aggregates)


def validate(raw_tables: Tables) -> DataFrame:
    """Run all checks 'before' and 'after' cleaning in three scans, returning one row per stage, check and column.

    `passed` is null for the informational checks 'missing' and 'distinct'.
    Raises `SchemaError` if a table lacks a required column.
    """
    standardised_tables = _standardise_tables(raw_tables)
    passed = aliased_columns(
        passed="IF(check_name IN ('missing', 'distinct'), NULL, value = 0)"
    )
    return (
        _run_column_checks(standardised_tables)
        .unionByName(_run_duplicate_checks(standardised_tables))
        .select("*", *passed)
    )


def _raw_format_code_expr(
    standardised_df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> str:
    """Build SQL for a small format code that, together with the cleaned values, identifies the raw values exactly.

    The code is the number of decimal places in the raw amount. It is null if any string is padded
    or any date or number is not in canonical format.
    """
    canonical_conditions, scale_expr = [], "0"
    for name in columns:
        cleaned_name = f"clean_{name}"
        target_type = spec.types[name]
        if standardised_df.schema[name].dataType.simpleString() == target_type:
            condition = f"{name} = {cleaned_name}"
        elif standardised_df.schema[name].dataType != StringType() or target_type in (
            "int",
            "bigint",
        ):
            condition = f"string({name}) = string({cleaned_name})"
        elif target_type in _CANONICAL_LENGTHS:
            condition = f"{cleaned_name} IS NOT NULL AND octet_length({name}) = {_CANONICAL_LENGTHS[target_type]}"
        elif scale_expr == "0" and name not in spec.business_key:
            condition = f"{name} RLIKE r'{_CANONICAL_AMOUNT_PATTERN}'"
            scale_expr = (
                f"coalesce(octet_length({name}) - nullif(instr({name}, '.'), 0), 0)"
            )
        else:
            condition = "false"
        canonical_conditions.append(f"({name} IS NULL OR {condition})")
    return f"IF({' AND '.join(canonical_conditions)}, {scale_expr}, NULL)"


def _with_cleaned_columns(
    standardised_df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Add the cleaned value of each given column as `clean_<name>`."""
    cleaning_exprs = build_cleaning_exprs(standardised_df, spec)
    return standardised_df.select(
        "*",
        *aliased_columns({f"clean_{name}": cleaning_exprs[name] for name in columns}),
    )


def _count_occurrences(tables: Tables, whole_rows: bool) -> DataFrame:
    """Count each business key or full row `before` and `after` cleaning, with a bit mask of format codes in `spellings`.

    Most rows have a non-null `_raw_format_code_expr`, so one fingerprint covers both stages. Only the rest emit a second.
    """
    hash_templates = _FULL_ROW_FINGERPRINT if whole_rows else _KEY_FINGERPRINT

    def build_hash_exprs(spec: TableSpec, prefix: str = "") -> dict[str, str]:
        return {
            name: template.format(**_row_fingerprint_exprs(spec, prefix))
            for name, template in hash_templates.items()
        }

    def select_fingerprints(source_index: int, spec: TableSpec) -> DataFrame:
        format_code_expr = _raw_format_code_expr(
            tables[spec], spec, spec.columns if whole_rows else spec.business_key
        )
        cleaned_struct = record(
            {
                **build_hash_exprs(spec, prefix="clean_"),
                "spelling": format_code_expr,
                "after": "1",
            }
        )
        raw_hash_exprs = {
            name: f"~{hash_expr}" for name, hash_expr in build_hash_exprs(spec).items()
        }
        raw_struct = record({**raw_hash_exprs, "spelling": "0", "after": "0"})
        stages_expr = f"inline(IF(print.spelling IS NULL, array(print, {raw_struct}), array(print)))"
        return (
            tables[spec]
            .select("*", *aliased_columns(print=cleaned_struct))
            .selectExpr(f"{source_index} AS source", "quarter", stages_expr)
        )

    aggregates = aliased_columns(
        before="count(spelling)",
        after="sum(after)",
        spellings="bit_or(shiftleft(1, spelling))",
    )
    return (
        union_all(starmap(select_fingerprints, enumerate(tables)))
        .groupBy("source", "quarter", *hash_templates)
        .agg(*aggregates)
    )


def _run_duplicate_checks(standardised_tables: Tables) -> DataFrame:
    """Run the duplicate checks for both stages. Each check shuffles only the fingerprint it compares.

    Keys are counted first. A duplicate row must have a duplicate key, so most other rows are filtered out in the scan.
    """
    keyed_tables = {
        spec: _with_cleaned_columns(
            df.select("quarter", *spec.columns), spec, spec.business_key
        )
        for spec, df in standardised_tables.items()
    }
    # Unique keys aggregate into one row of zeros, so a quarter without duplicates still appears in the report.
    key_aggregates = aliased_columns(
        {
            f"{stage}_duplicate_keys": f"sum(IF({stage} > 1, {stage}, 0))"
            for stage in _STAGES
        }
    )
    duplicate_key_hash = aliased_columns(key_hash="IF(after > 1, key_a, NULL)")
    key_counts_df = (
        _count_occurrences(keyed_tables, whole_rows=False)
        .groupBy("source", "quarter", *duplicate_key_hash)
        .agg(*key_aggregates)
    )
    # Filter on both sums so that this branch and the report need the same columns and reuse the shuffles above.
    duplicate_keys_df = key_counts_df.filter(
        "before_duplicate_keys > 0 OR after_duplicate_keys > 0"
    )

    def select_duplicate_candidates(spec: TableSpec) -> DataFrame:
        hashed_df = keyed_tables[spec].select(
            "*",
            *aliased_columns(
                key_hash=_row_fingerprint_exprs(spec, prefix="clean_")["key_a"]
            ),
        )
        non_key_columns = [
            name for name in spec.columns if name not in spec.business_key
        ]
        return _with_cleaned_columns(
            prefilter_by_keys(hashed_df, duplicate_keys_df, ["key_hash"]),
            spec,
            non_key_columns,
        )

    duplicate_count_columns = aliased_columns(
        before_duplicate_rows="before - bit_count(spellings)",
        after_duplicate_rows="greatest(after - 1, 0)",
    )
    row_counts_df = _count_occurrences(
        {spec: select_duplicate_candidates(spec) for spec in keyed_tables},
        whole_rows=True,
    )
    counts_df = row_counts_df.select(
        "source", "quarter", *duplicate_count_columns
    ).unionByName(key_counts_df, allowMissingColumns=True)
    checks = list(product(_STAGES, _DUPLICATE_CHECKS))
    total_exprs = {
        f"{stage}_{check}": f"coalesce(sum({stage}_{check}), 0)"
        for stage, check in checks
    }
    unpivot_expr = explode_records(
        {
            "stage": quoted(stage),
            "check_name": quoted(check),
            "value": f"{stage}_{check}",
        }
        for stage, check in checks
    )
    label_columns = aliased_columns(
        table_name=f"array({quoted_list(spec.name for spec in standardised_tables)})[source]",
        column_name="'*'",
    )
    return (
        counts_df.groupBy("source", "quarter")
        .agg(*aliased_columns(total_exprs))
        .select("quarter", *label_columns, unpivot_expr)
    )


def _value_check_conditions(
    standardised_df: DataFrame, spec: TableSpec
) -> dict[str, str]:
    """Return the value-level conditions to count, keyed by the check ID `<stage>/<check>/<column>`."""
    conditions = {f"before/missing/{name}": f"{name} IS NULL" for name in spec.columns}
    conditions |= {
        f"after/missing/{name}": condition
        for name, condition in _null_after_cleaning_conditions(
            standardised_df, spec
        ).items()
    }
    for (kind, name), condition in _unparseable_conditions(
        standardised_df, spec
    ).items():
        conditions |= {f"{stage}/invalid_{kind}/{name}": condition for stage in _STAGES}
    return conditions


def _run_column_checks(standardised_tables: Tables) -> DataFrame:
    """Count missing, invalid and distinct values before and after cleaning.

    Each row's check results are packed into a bit mask, which is aggregated like another categorical column.
    """
    value_dfs, bit_index_exprs = [], {}
    for spec, df in standardised_tables.items():
        checks = _value_check_conditions(df, spec)
        conditions = list(dict.fromkeys(checks.values()))
        bit_index_exprs[spec.name] = map_expr(
            {
                check_id: str(conditions.index(condition))
                for check_id, condition in checks.items()
            }
        )
        records = [
            {"column_name": quoted(name), "category": f"string({name})", "mask": "0L"}
            for name in spec.categories
        ]
        records.append({"column_name": "''", "category": "''", "mask": "outcomes"})
        combinations_df = df.groupBy(
            "quarter", *spec.categories, *aliased_columns(outcomes=bit_mask(conditions))
        ).count()
        value_dfs.append(
            combinations_df.select(
                *aliased_columns(table_name=quoted(spec.name)),
                "quarter",
                "count",
                explode_records(records),
            )
        )

    aggregates = aliased_columns(
        copies="sum(count)",
        before="count(DISTINCT category)",
        after=f"count(DISTINCT {strip('category')})",
    )
    mask_counts_expr = f"transform_values({case_by_key('table_name', bit_index_exprs)}, (line, bit) -> copies * getbit(mask, bit))"
    distinct_counts_expr = "map('before/distinct/' || column_name, before, 'after/distinct/' || column_name, after)"
    check_id_columns = aliased_columns(
        stage="split_part(line, '/', 1)",
        check_name="split_part(line, '/', 2)",
        column_name="split_part(line, '/', 3)",
    )
    return (
        union_all(value_dfs)
        .groupBy(*_TABLE_QUARTER_KEY, "column_name", "mask")
        .agg(*aggregates)
        .selectExpr(
            *_TABLE_QUARTER_KEY,
            f"explode(IF(column_name = '', {mask_counts_expr}, {distinct_counts_expr})) AS (line, hits)",
        )
        .groupBy(*_TABLE_QUARTER_KEY, *check_id_columns)
        .agg(*aliased_columns(value="sum(hits)"))
    )
