"""Tests for the holdout split, bounded sampling and threshold tuning."""

from __future__ import annotations

import zlib
from random import Random

import pytest

from quarterbook.llm.corpus import get_texts_by_id, get_training_labels
from quarterbook.llm.learning import SampleLimits, tune_thresholds, sample_documents
from quarterbook.sources.literals import create_local_df
from tests.compare import LARGE_DATA_CONF, assert_same_rows, rows, settings
from tests.llm.corpora import create_documents_df, labels


def test_training_labels_exclude_held_out_and_null_rows(spark):
    labels_df = create_local_df(
        spark,
        [(n, 1) for n in range(40)] + [(None, 1), (41, None)],
        "doc_id long, toxic int",
    )
    expected = [(n, 1) for n in range(40) if zlib.crc32(str(n).encode()) % 4 != 2]
    assert sorted(rows(get_training_labels(labels_df, "toxic"))) == expected


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_selects_texts_by_id(spark, plan):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b"), (2, None), (None, "c")])
    with settings(spark, plan):
        texts_df = get_texts_by_id(
            docs_df, create_local_df(spark, [(2,), (2,), (None,), (9,)], "doc_id int")
        )
        assert_same_rows(texts_df, [(2, "b"), (2, None)])


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    texts = [f"{doc_id:010}" for doc_id in range(100)] + ["x" * 500]
    labels_df = labels(
        spark, [(doc_id, doc_id % 2) for doc_id in range(20, 120)] + [(21, 0)]
    )
    byte_limited = sample_documents(
        create_documents_df(spark, texts), labels_df, SampleLimits(100, 305)
    )
    assert len(byte_limited.texts) == 30 and byte_limited.texts == [
        texts[doc_id] for doc_id in byte_limited.doc_ids
    ]
    assert (
        byte_limited.labels.tolist() == [doc_id % 2 for doc_id in byte_limited.doc_ids]
        and min(byte_limited.doc_ids) >= 20
    )
    row_limited = sample_documents(
        create_documents_df(spark, texts[:100], partitions=7),
        labels_df,
        SampleLimits(12, 10_000),
    )
    assert row_limited.doc_ids == byte_limited.doc_ids[:12]


def test_thresholds_match_exhaustive_grid_search(spark):
    rng = Random(1)
    segment_means = {"low": -2, "high": 3, None: 0}
    scored_rows = [
        (s, rng.gauss(mean + 2 * y - 1, 0.7), y)
        for s, mean in segment_means.items()
        for y in [0, 1] * 80
    ]
    scored_rows.append(("one row", 1.7, 0))
    scores_df = create_local_df(
        spark, scored_rows, "segment string, score double, label int"
    )
    actual = dict(rows(tune_thresholds(scores_df, default=0, step=0.25, pull=1)))

    def compute_cost(segment, threshold):
        errors = sum(
            (score >= threshold) != label
            for name, score, label in scored_rows
            if name == segment
        )
        return errors + abs(threshold), abs(threshold), threshold

    expected = {
        segment: min(compute_cost(segment, i / 4) for i in range(-40, 40))[2]
        for segment in [*segment_means, "one row"]
    }
    assert (
        actual == pytest.approx(expected)
        and actual["low"] < -1
        and actual["high"] > 2
        and actual["one row"] == 0
    )
