"""Licence detection by canonical digest, using only built-in Spark functions.

Text is normalised to remove legally insignificant differences, following the SPDX matching guidelines.
The SHA-256 of the normalised text is then looked up among the digests of known licences. The entire text
must match, so a licence with one word changed is not mistaken for the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
    when,
    xxhash64,
)

from quarterbook.functions.sql import aliased_columns
from quarterbook.llm.known_licences import LICENCE_DIGESTS, build_licence_variants
from quarterbook.operators.joins import join_lookup, build_sized_lookup
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import materialise

# Maps variant spellings to their canonical form. Stems also cover derived words.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright line and an optional "all rights reserved" line below it. Requiring a symbol, year or
# placeholder avoids matching licence text that happens to start a line with the word "copyright".
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    rf"(?md)^{_LINE_PREFIX_PATTERN}(?:copyright[ \t:]*+(?:\(c\)|©|\d{{4}}|[<\[{{])|©|\(c\)[ \t]*+(?:\d{{4}}|copyright)).*+"
    rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved{_LINE_PREFIX_PATTERN}$)?"
)


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in (licence, text) catalogue of common short licences, headers and one-sentence notices."""
    return create_local_df(
        spark, build_licence_variants(), "licence string, text string"
    )


def normalise_licence_text(text: Column) -> Column:
    """Lowercase, standardise spelling, and strip copyright lines, punctuation and whitespace other than newlines."""
    normalised = regexp_replace(
        lower(coalesce(text.cast("string"), lit(""))), _COPYRIGHT_LINE_PATTERN, ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    return regexp_replace(normalised, r"[^\p{L}\p{N}\n]+", "")


def _compute_digest(normalised_text: Column) -> Column:
    return sha2(replace(normalised_text, lit("\n"), lit("")), 256)


def compute_licence_digests(catalogue: DataFrame) -> DataFrame:
    """Compute (digest, licence) for a (licence, text) catalogue. Licences sharing a digest are joined with ' OR '."""
    digests = catalogue.select(
        "licence", _compute_digest(normalise_licence_text(col("text"))).alias("digest")
    ).dropna()
    licences_by_digest = digests.groupBy("digest").agg(
        *aliased_columns(licence="array_join(sort_array(collect_set(licence)), ' OR ')")
    )
    return licences_by_digest.filter(col("digest") != _compute_digest(lit("")))


def load_builtin_digests(spark: SparkSession) -> DataFrame:
    """Return (digest, licence) for the built-in catalogue, plus precomputed digests of long licences such as the GPL."""
    long_licences = create_local_df(
        spark, list(LICENCE_DIGESTS.items()), "licence string, digest string"
    )
    return compute_licence_digests(load_builtin_licences(spark)).unionByName(
        long_licences
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return doc_id, the canonical digest, `licence` (if the full text matches one) and `notices` for each row.

    `notices` is the sorted list of licences that match the full text, a whole paragraph or a whole line.
    This detects one-line notices in the header or footer of longer documents.

    Null and empty texts never match. IDs may be null or duplicated, and duplicate rows are preserved.
    Other columns are ignored, and empty input returns no rows. As long as the catalogue is small enough to
    broadcast, only one small row per document is shuffled.
    """
    known_digests = (
        load_builtin_digests(docs.sparkSession)
        if catalogue is None
        else compute_licence_digests(catalogue)
    )
    licence_lookup = build_sized_lookup(materialise(known_digests))
    normalised = docs.select(
        "doc_id", normalise_licence_text(col("text")).alias("lines")
    )
    paragraphs = when(col("lines").contains("\n\n"), split("lines", "\n\n")).otherwise(
        array()
    )
    parts = concat(array("lines"), paragraphs, split("lines", "\n"))
    # The layout hash is part of the grouping key because two texts with the same ID may differ only in line breaks.
    segments = normalised.select(
        "doc_id", xxhash64("lines").alias("layout"), parts.alias("parts")
    )
    segments = segments.select(
        "doc_id", "layout", posexplode_outer("parts").alias("position", "part")
    )
    digests = segments.select(
        "doc_id",
        "layout",
        expr("position = 0 AS whole"),
        _compute_digest(col("part")).alias("digest"),
    )
    joined = join_lookup(digests, licence_lookup, ["digest"], "left").filter(
        "whole OR licence IS NOT NULL"
    )
    aggregations = aliased_columns(
        digest="any_value(IF(whole, digest, NULL), true)",
        licence="any_value(IF(whole, licence, NULL), true)",
        notices="sort_array(collect_set(licence))",
        copies="count_if(whole)",
    )
    doc_summaries = joined.groupBy("doc_id", "layout").agg(*aggregations)
    return doc_summaries.selectExpr("*", "explode(sequence(1, copies)) AS copy").drop(
        "layout", "copies", "copy"
    )
