"""Corpus table access and document helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quarterbook.operators.joins import (
    join_lookup,
    build_sized_lookup,
    prefilter_by_keys,
)
from quarterbook.sources.files import Location
from quarterbook.sources.workspace import materialise

# Composite key that identifies a document. The hash distinguishes texts with null or duplicate IDs.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Approximate amount of text a task processes at a time, keeping its arrays small enough for the CPU cache.
TEXT_BATCH_BYTES = 128 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def is_held_out() -> Column:
    """Return a predicate for the 25% of doc_ids held out for evaluation. Null IDs are never held out."""
    return expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")


def get_training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return (doc_id, label) for a binary label column, excluding null and held-out rows."""
    return (
        labels_df.where(~is_held_out())
        .select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
    )


def deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    """Return one row per labelled doc_id, resolving conflicting labels to 1."""
    return (
        labels_df.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def document_key_columns() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_bytes()).alias("text_hash"),
    ]


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def get_texts_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return (doc_id, text) for the given IDs. For large ID sets, a bitset prefilter reduces the shuffle."""
    lookup = build_sized_lookup(
        materialise(ids_df.select("doc_id").dropna().distinct())
    )
    texts_df = docs.select("doc_id", "text")
    if not lookup.is_small:
        texts_df = prefilter_by_keys(
            texts_df,
            lookup.rows.select(col("doc_id").cast(texts_df.schema[0].dataType)),
            ["doc_id"],
        )
    return join_lookup(texts_df, lookup, ["doc_id"])


def exclude_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose `DOCUMENT_KEY` is in `keys_df`. Texts are shuffled only if the key set is large."""
    lookup = build_sized_lookup(
        materialise(keys_df.select(*DOCUMENT_KEY, lit(True).alias("listed")).distinct())
    )
    joined_df = join_lookup(
        docs.select(row_struct(), *document_key_columns()), lookup, DOCUMENT_KEY, "left"
    )
    return joined_df.where("listed IS NULL").select("row.*")


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield an Arrow array's texts in order, in batches of about `TEXT_BATCH_BYTES`. Texts are never split."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text.as_py())
        batch_bytes += len(batch[-1]) + 1
        if batch_bytes >= TEXT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def apply_text_udf(func: Callable[[list[str]], Sequence], sql_type: str) -> Column:
    """Apply `func`, which maps a list of texts to one value each, to the `text` column as an Arrow UDF.

    Nulls are passed as empty strings, and invalid UTF-8 bytes are decoded as replacement characters.
    """
    spark_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        batches = (
            [text.decode(errors="replace") for text in batch]
            for batch in iter_text_batches(texts)
        )
        return pa.array(
            [value for batch in batches for value in func(batch)], arrow_type
        )

    return arrow_udf(apply, spark_type)(text_bytes())
