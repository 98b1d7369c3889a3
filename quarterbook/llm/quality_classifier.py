"""Document quality scoring with a byte-level convolutional neural network (CNN)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.llm.byte_cnn import ByteCnn
from quarterbook.llm.corpus import apply_text_udf
from quarterbook.llm.learning import SampleLimits, sample_documents

DEFAULT_SAMPLE_LIMITS = SampleLimits(max_documents=8_000, max_bytes=30_000_000)
QUALITY_THRESHOLD = 0.7


def train_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> ByteCnn:
    """Train a model on a bounded sample of the documents in `labels` (doc_id, label; 1 means high quality).

    Null labels and labels with no matching document are ignored. If no labels remain, every text scores 0.5.
    """
    sample = sample_documents(docs, labels, limits)
    return ByteCnn().fit(sample.texts, sample.labels)


def score_quality(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add or replace the `score` column, the probability that the text is high quality.

    The score depends only on the full, untruncated text: ids may be null or duplicated, and identical texts
    get identical scores. A null text is treated as empty. No shuffle is required.
    """
    return docs.withColumn("score", apply_text_udf(model.probabilities, "double"))
