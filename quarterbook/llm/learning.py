"""Shared model training utilities: bounded sampling, an optimiser and threshold calibration."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    length,
    lit,
    struct,
    xxhash64,
)

from quarterbook.functions.sql import aliased_columns
from quarterbook.llm.corpus import deduplicate_labels, text_bytes
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import ScratchFolder


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample, which bound the text held in memory on a single machine.

    Texts larger than `max_bytes // 16` are excluded from training but are still scored.
    """

    max_documents: int
    max_bytes: int


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated training texts, in a deterministic order that depends only on their IDs and contents."""

    doc_ids: list[int]
    texts: list[str]
    labels: np.ndarray


def sample_documents(
    docs: DataFrame, labels: DataFrame | None, limits: SampleLimits
) -> TrainingSample:
    """Sample the documents with the lowest ID hashes, up to `limits`.

    If `labels` is given, only labelled documents are sampled. IDs are selected before any text is read, so
    only sampled text is shuffled. Rows with a null ID are skipped, and duplicate IDs resolve to `min(text)`.
    """
    spark = docs.sparkSession
    ids = docs.select("doc_id").dropna().distinct()
    ids = (
        ids.withColumn("label", lit(0))
        if labels is None
        else ids.join(deduplicate_labels(labels), "doc_id")
    )
    candidates = (
        ids.orderBy(xxhash64("doc_id"), "doc_id").limit(limits.max_documents).collect()
    )
    ranks = create_local_df(
        spark,
        [(row.doc_id, rank) for rank, row in enumerate(candidates)],
        "doc_id long, place int",
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(ranks), "doc_id"
    )
    texts = (
        texts.filter(length("text") <= limits.max_bytes // 16)
        .groupBy("place")
        .agg(F.min("text").alias("text"))
    )
    with ScratchFolder(spark) as scratch:
        materialised_texts = scratch.keep(texts)
        sizes = sorted(materialised_texts.select("place", length("text")).collect())
        num_within_limit = int(
            np.searchsorted(
                np.cumsum([size for _, size in sizes]), limits.max_bytes, "right"
            )
        )
        cutoff_rank = (
            sizes[num_within_limit].place
            if num_within_limit < len(sizes)
            else len(candidates)
        )
        text_rows = materialised_texts.filter(
            col("place") < cutoff_rank
        ).toLocalIterator()
        texts_by_rank = dict(
            sorted((row.place, row.text.decode(errors="replace")) for row in text_rows)
        )
    rows = [candidates[rank] for rank in texts_by_rank]
    return TrainingSample(
        [row.doc_id for row in rows],
        list(texts_by_rank.values()),
        np.array([row.label for row in rows], np.float32),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def iter_minibatch_indices(
    num_examples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield `steps` minibatches of example indices, reshuffling the examples each epoch."""
    pending = np.empty(0, np.int64)
    for _ in range(steps if num_examples else 0):
        while len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(num_examples)])
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        yield batch


class Adam:
    """The Adam optimiser with linear learning rate decay to zero. Parameters are updated in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        learning_rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)


def tune_thresholds(
    scored: DataFrame, default: float, step: float, pull: float
) -> DataFrame:
    """Tune a `threshold` per segment from (segment, score, label) rows, where score >= threshold predicts 1.

    Candidates lie on a grid with spacing `step` around `default`. The threshold minimises the error count
    plus an L1 penalty of `pull` per unit of distance from the default, which keeps small segments near
    the default. All rows are used. They are first aggregated into a histogram, so scores must be bounded.
    """
    score_bin = floor((col("score") - default) / step).alias("cell")
    label_counts = aliased_columns(
        ones="count_if(label = 1)", zeros="count_if(label = 0)"
    )
    histogram = scored.groupBy("segment", score_bin).agg(*label_counts)
    # The error count changes only at the edges of non-empty bins, so the optimum is an edge or the default.
    edges_sql = "inline(array(struct(cell, ones, zeros), struct(cell + 1 AS cell, 0L AS ones, 0L AS zeros),"
    edges_sql += " struct(0L AS cell, 0L AS ones, 0L AS zeros)))"
    candidates = (
        histogram.selectExpr("segment", edges_sql)
        .groupBy("segment", "cell")
        .agg(expr("sum(ones - zeros) AS change"))
    )
    lower_bins_window = (
        Window.partitionBy("segment")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cost = coalesce(
        F.sum("change").over(lower_bins_window), lit(0)
    ) + pull * step * F.abs("cell")
    best_bin = F.min(struct("cost", F.abs("cell"), "cell"))["cell"]
    return (
        candidates.withColumn("cost", cost)
        .groupBy("segment")
        .agg((default + step * best_bin).alias("threshold"))
    )
