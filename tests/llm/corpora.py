"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.sources.literals import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with columns the operators create, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "row",
    "text_hash",
    "fingerprint",
    "count",
    "block",
    "spans",
    "kept",
    "_salt",
    "a.b",
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random pseudo-words with skewed frequencies: a few are common and most are rare."""
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioé"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Sequence, partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from texts (IDs start at 0) or (doc_id, text[, lang[, source]]) tuples."""
    records = []
    for i, row in enumerate(rows):
        row = row if isinstance(row, tuple) else (i, row)
        records.append(
            (
                *row,
                *("en", "web")[len(row) - 2 :],
                None if row[1] is None else len(row[1]),
            )
        )
    return create_local_df(spark, records, SCHEMA).repartition(partitions)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    rng = Random(7)
    duplicate_text = generate_text(rng, 60)
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \n\t ", "en", None),
        (None, generate_text(rng, 60), None, None),
        (None, generate_text(rng, 60), "fr", "books"),
        (4, duplicate_text, "en", "web"),
        (4, duplicate_text, "en", "web"),
        (5, generate_text(rng, 60), "en", "web"),
        (5, generate_text(rng, 60), "de", "books"),
        (6, generate_text(rng, 150_000), "en", "web"),
        (7, "x" * 20_000, "en", "web"),
        (8, "\x00 naïve 漢字 😀 İ ß \u00a0", "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, edge_case_rows()))


def labels(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, label int")


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
