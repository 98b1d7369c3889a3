"""Toxicity filtering with a convolutional text classifier and per-language thresholds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from quarterbook.llm.corpus import (
    document_key_columns,
    deduplicate_labels,
    apply_text_udf,
    row_struct,
)
from quarterbook.llm.learning import SampleLimits, tune_thresholds, sample_documents
from quarterbook.llm.word_cnn import WordCnn
from quarterbook.operators.joins import (
    join_lookup,
    build_sized_lookup,
    prefilter_by_keys,
)
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import materialise

DEFAULT_SAMPLE_LIMITS = SampleLimits(max_documents=10_000, max_bytes=40_000_000)
TOXICITY_THRESHOLD = 0.3

# Hold out one in N labelled documents from training so that thresholds can be calibrated on unseen data.
_CALIBRATION_MODULUS = 10


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> tuple[WordCnn, DataFrame]:
    """Train on a bounded sample of the documents in `labels` (doc_id, label) and return (model, held-out labels)."""
    training_labels = labels.filter(f"pmod(hash(doc_id), {_CALIBRATION_MODULUS}) != 0")
    sample = sample_documents(docs, training_labels, limits)
    training_ids = create_local_df(
        docs.sparkSession, [(doc_id,) for doc_id in sample.doc_ids], "doc_id long"
    )
    return WordCnn().fit(sample.texts, sample.labels), labels.join(
        broadcast(training_ids), "doc_id", "left_anti"
    )


def score_toxicity(docs: DataFrame, model: WordCnn) -> DataFrame:
    """Add or replace the `score` column with the probability that the full text is toxic."""
    return docs.withColumn("score", apply_text_udf(model.probabilities, "double"))


def calibrate_language_thresholds(
    scores: DataFrame, labels: DataFrame, default: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the (lang, threshold) pairs that minimise classification errors on all labelled scores.

    Null is treated as a separate language. Deviating from the default incurs a penalty of one error
    per unit of log-odds.
    """
    labelled_scores = scores.select("doc_id", "lang", "score").join(
        deduplicate_labels(labels), "doc_id"
    )
    log_odds = labelled_scores.selectExpr(
        "lang AS segment", "ln(score / (1 - score)) AS score", "label"
    )
    thresholds = tune_thresholds(
        log_odds, default=math.log(default / (1 - default)), step=0.05, pull=1.0
    )
    return thresholds.selectExpr(
        "segment AS lang", "round(1 / (1 + exp(-threshold)), 14) AS threshold"
    )


def assess_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    default_threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Train, score and calibrate, returning doc_id, text_hash, lang, score, threshold and rejected per input row.

    The score depends only on the text; `lang` selects the threshold, and languages without labels use
    the default. Null text is scored as empty. Duplicate rows and rows with a null id are scored
    normally. Null labels are ignored, and nothing is rejected if there are no toxic examples. Other
    columns are ignored, and empty input returns no rows. Text is never shuffled.
    """
    model, holdout_labels = train_toxicity_model(docs, labels, limits)
    scores = materialise(
        score_toxicity(docs, model).select(
            *document_key_columns(), col("lang").cast("string"), "score"
        )
    )
    return _apply_thresholds(
        scores,
        calibrate_language_thresholds(scores, holdout_labels, default_threshold),
        default_threshold,
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    default_threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Filter out the rows that `assess_toxicity` rejects, preserving all input columns.

    Labelled documents are scored first to calibrate the thresholds. All rows are then scored and
    filtered during the scan, so text is never shuffled regardless of how many rows are rejected.
    """
    model, holdout_labels = train_toxicity_model(docs, labels, limits)
    doc_id = col("doc_id").cast("long")
    lang = col("lang").cast("string")
    calibration_docs = prefilter_by_keys(
        docs.select(doc_id, lang, "text"), holdout_labels.select(doc_id), ["doc_id"]
    )
    thresholds = calibrate_language_thresholds(
        score_toxicity(calibration_docs, model), holdout_labels, default_threshold
    )
    scored_docs = score_toxicity(docs.select(row_struct(), lang, "text"), model).drop(
        "text"
    )
    return (
        _apply_thresholds(scored_docs, thresholds, default_threshold)
        .filter("NOT rejected")
        .select("row.*")
    )


def _apply_thresholds(
    scored_docs: DataFrame, thresholds: DataFrame, default_threshold: float
) -> DataFrame:
    threshold = coalesce("threshold", lit(default_threshold))
    return join_lookup(
        scored_docs, build_sized_lookup(materialise(thresholds)), ["lang"], "left"
    ).select(
        *scored_docs.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )
