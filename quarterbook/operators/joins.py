"""Join and union helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from quarterbook.functions.sql import aliased_columns

BROADCAST_BYTES = 128 * 1024 * 1024

# Per-row and per-field overhead in a hash table, excluding string data.
_ROW_BYTES = 48
_FIELD_BYTES = 16

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 10_000

# Maximum number of keys to salt. Any other key holds under 1 / _MAX_HOT_KEYS of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000

# Hot key detection samples one in this many rows.
_SAMPLE_INTERVAL = 100

# Size of the key filter in 64-bit words, which bounds its broadcast size. Must be a power of two.
_FILTER_WORDS = 1 << 20


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the key columns from the left side."""
    right_aliases = {name: f"_other_{name}" for name in key}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())


class Lookup(NamedTuple):
    """A lookup table with one row per join key, and whether it is known to be small enough to broadcast."""

    rows: DataFrame
    is_small: bool


def fits_broadcast(materialised_df: DataFrame) -> bool:
    """Check whether a materialised flat table fits the broadcast limit in memory, where it can far exceed its file size."""
    string_size_exprs = [
        f"coalesce(octet_length({name}), 0L)"
        for name, sql_type in materialised_df.dtypes
        if sql_type == "string"
    ]
    row_size_expr = " + ".join(
        [
            str(_ROW_BYTES + _FIELD_BYTES * len(materialised_df.columns)),
            *string_size_exprs,
        ]
    )
    (estimated_bytes,) = materialised_df.selectExpr(
        f"coalesce(sum({row_size_expr}), 0)"
    ).first()
    return estimated_bytes <= BROADCAST_BYTES


def build_sized_lookup(materialised_df: DataFrame) -> Lookup:
    """Measure a materialised table that grows with the data and wrap it in a `Lookup`, never small if broadcasts are disabled."""
    broadcast_disabled = materialised_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return Lookup(
        materialised_df, not broadcast_disabled and fits_broadcast(materialised_df)
    )


def estimate_hot_key_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Estimate each hot key's `count` from a sample. Materialise the result for `join_lookup`, where it affects only the plan."""
    sampled = rows.select(*key).sample(1 / _SAMPLE_INTERVAL, seed=0)
    return (
        sampled.groupBy(*key)
        .agg(*aliased_columns(count=f"count(*) * {_SAMPLE_INTERVAL}"))
        .filter(f"count > {ROWS_PER_SALT}")
    )


def prefilter_by_keys(
    rows: DataFrame, allowed_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in `allowed_keys`, which can be any size, without shuffling `rows`.

    Uses a fixed-size, single-hash Bloom filter. False positives increase as it fills, but there are no false negatives.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    # Unlike modulo, a bit mask is never null, so Catalyst does not add a null filter that recomputes the key.
    word_index = aliased_columns(
        _word=f"shiftright({hash_expr}, 6) & {_FILTER_WORDS - 1}"
    )
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bloom_filter = broadcast(
        allowed_keys.groupBy(*word_index).agg(
            *aliased_columns(_bits=f"bit_or({bit_mask})")
        )
    )
    return (
        rows.select("*", *word_index)
        .join(bloom_filter, "_word")
        .filter(f"_bits & {bit_mask} != 0")
        .select(rows.columns)
    )


def join_lookup(
    rows: DataFrame,
    lookup: Lookup,
    key: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    streamed: bool = False,
) -> DataFrame:
    """Perform a many-to-one inner or left join against a lookup table, handling key skew.

    A small lookup is broadcast. Otherwise hot keys are detected from each key's `count`, which the
    caller may supply or estimate in `counts`. Rows with a hot key are then salted by partition id,
    and the matching lookup row is replicated for every salt. The join is null-safe, which also keeps
    Catalyst from adding null filters that would recompute the key columns.

    `streamed` hints a shuffle hash join with the lookup as the build side, so `rows` is not sorted. The
    build side cannot spill, so use this only when the lookup is much smaller than `rows`.
    """
    if lookup.is_small:
        return join_null_safe(rows, broadcast(lookup.rows), key, how)
    counts = rows.groupBy(*key).count() if counts is None else counts
    hot_keys = (
        counts.filter(f"count > {ROWS_PER_SALT}")
        .orderBy(desc("count"), *key)
        .limit(_MAX_HOT_KEYS)
    )
    max_salts = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = broadcast(
        hot_keys.select(
            *key,
            *aliased_columns(
                _salts=f"least(ceil(count / {ROWS_PER_SALT}), {max_salts})"
            ),
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return join_null_safe(df, salt_counts, key, "left").select(
            *df.columns, *aliased_columns(_salt=salt_expr)
        )

    salted_rows = add_salt(rows, "spark_partition_id() % coalesce(_salts, 1)")
    salted_lookup = add_salt(
        lookup.rows, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    salted_lookup = salted_lookup.hint("shuffle_hash") if streamed else salted_lookup
    return join_null_safe(salted_rows, salted_lookup, [*key, "_salt"], how).drop(
        "_salt"
    )
