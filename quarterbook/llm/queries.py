"""Queries that run each operator with its default settings on the full tables in a data directory.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url). Labels of held-out
documents are excluded from training, so their scores can be used to evaluate a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.functions.sql import aliased_columns
from quarterbook.llm import (
    decontamination,
    licences,
    mixing,
    near_duplicates,
    pii,
    quality_classifier,
    quality_rules,
    repeats,
    toxicity,
    url_filter,
)
from quarterbook.llm.corpus import (
    is_held_out,
    read_table,
    get_texts_by_id,
    get_training_labels,
)
from quarterbook.llm.pii_patterns import PATTERN_ENTITY_TYPES

URL_RULES = (
    url_filter.UrlRule("block", "net"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the global (predicted) and per-language (rejected) thresholds."""
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    scored = toxicity.assess_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select(
        *_prediction_columns(toxicity.TOXICITY_THRESHOLD),
        "lang",
        "threshold",
        "rejected",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the quality threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    scored = quality_classifier.score_quality(
        docs, quality_classifier.train_quality_model(docs, labels)
    )
    return scored.select(*_prediction_columns(quality_classifier.QUALITY_THRESHOLD))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using documents labelled high quality as the trusted text."""
    docs = read_table(spark, data_dir, "documents")
    positive_labels = get_training_labels(
        read_table(spark, data_dir, "labels"), "quality"
    ).filter("label = 1")
    evaluated = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_log_ratios(docs, get_texts_by_id(docs, positive_labels))
    )
    return evaluated.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized mixture, with one row for each time a document is sampled."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    ).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a SHA-256 digest of the pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    tagged = pii.find_pii(docs, pii.train_pii_tagger(docs))
    tagged = tagged.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.by_pattern) AS base"
    )

    def format_spans_sql(column_name: str) -> str:
        return f"array_join(transform({column_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = {
        f"n_{entity_type}": f"CAST(size(filter(base, span -> span.kind = '{entity_type}')) AS long)"
        for entity_type in PATTERN_ENTITY_TYPES
    }
    return tagged.select(
        "doc_id",
        *aliased_columns(
            count_exprs,
            base_sha256=f"sha2({format_spans_sql('base')}, 256)",
            spans=format_spans_sql("spans"),
        ),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the minimum doc_id in its cluster."""
    clusters = near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a SHA-256 digest of the remaining text."""
    summary_columns = aliased_columns(
        n_removed="n_bytes - length(kept)",
        n_spans="CAST(size(removed) AS long)",
        kept_sha256="sha2(kept, 256)",
    )
    return repeats.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "n_bytes", *summary_columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    summary_columns = aliased_columns(
        n_items="CAST(size(passages) AS long)",
        item_ids="array_join(passages.item_id, ',')",
        similarity="coalesce(array_max(passages.similarity), 0D)",
    )
    return decontamination.flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", *summary_columns
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to language models trained on the URLs that match a rule."""
    classified = url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "threshold"
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that match each document, either in full or in a paragraph or line."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
