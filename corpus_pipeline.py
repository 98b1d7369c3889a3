"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. All stages but the last preserve the input columns, including any extra
ones. See each stage's operator for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm import decontamination, mixing, near_duplicates, pii, toxicity
from quarterbook.llm.corpus import read_table, get_training_labels
from quarterbook.sources.workspace import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text is scored as empty."""
    return toxicity.drop_toxic(
        docs, get_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each SimHash group. Exact duplicates share a group, as do all texts with no words."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and text without PII is unchanged."""
    return pii.redact_pii(docs, pii.train_pii_tagger(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by target source weight and assign mixture positions. Texts with no words are dropped."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
