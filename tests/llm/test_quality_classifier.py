"""Tests for the byte-level CNN quality classifier: gradients, chunking, held-out accuracy and edge cases."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from quarterbook.llm.byte_cnn import ByteCnn
from quarterbook.llm.quality_classifier import score_quality, train_quality_model
from tests.llm.corpora import (
    create_documents_df,
    labels,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_text,
)


def generate_labelled_texts(num_texts, seed):
    """Generate texts and quality labels. Every third text contains synthetic noise and is labelled 0."""
    rng, texts = Random(seed), []
    for i in range(num_texts):
        noise = (
            generate_text(rng, 40).replace(" ", rng.choice(["### ", " | ", "!! "]))
            if i % 3 == 0
            else ""
        )
        texts.append(
            f"{generate_text(rng, rng.randrange(80))} {noise} {generate_text(rng, rng.randrange(80))}"
        )
    return texts, np.array([i % 3 != 0 for i in range(num_texts)], np.float32)


@pytest.fixture(scope="module")
def model():
    return ByteCnn().fit(*generate_labelled_texts(300, seed=0))


def test_held_out_accuracy(model):
    texts, y_true = generate_labelled_texts(300, seed=1)
    assert np.mean((np.array(model.probabilities(texts)) >= 0.7) == y_true) >= 0.99


def test_noise_at_end_of_long_text_lowers_score(model):
    long_text = generate_text(Random(2), 20_000)
    clean_score, noisy_score = model.probabilities(
        [long_text, long_text + " ba### ko### di###" * 20]
    )
    assert clean_score > 0.7 > noisy_score


@pytest.mark.parametrize("size", [0, 1, 128, 129, 240, 241, 1000])
def test_chunks_overlap_and_cover_every_byte(size):
    text = "".join(Random(size).choices("abcdefghijklmnopqrstuvwxyz", k=size))
    chunks = [
        bytes(chunk[chunk < 256].tolist()).decode() for chunk in ByteCnn().chunks(text)
    ]
    assert chunks and all(
        any(text[start : start + 16] in chunk for chunk in chunks)
        for start in range(size)
    )


def test_gradients_match_finite_differences():
    texts, y_true = generate_labelled_texts(4, seed=3)
    model = ByteCnn().fit(texts, y_true, steps=3)
    for name, value in vars(model).items():
        if isinstance(value, np.ndarray):
            setattr(model, name, value.astype(np.float64))

    def compute_perturbed_loss(parameter, delta):
        parameter += delta
        scores = np.array(model.probabilities(texts))
        parameter -= delta
        return -np.mean(np.log(np.where(y_true, scores, 1 - scores)))

    for parameter, gradient in zip(
        model.parameters(), model.gradients(list(map(model.chunks, texts)), y_true)
    ):
        delta = 1e-7 * np.random.default_rng(0).normal(size=parameter.shape)
        central_difference = (
            compute_perturbed_loss(parameter, delta)
            - compute_perturbed_loss(parameter, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-15
        )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = score_quality(create_edge_case_documents_df(spark), model).collect()
    assert len(scored_rows) == len(edge_case_rows()) and all(
        row["label"] == "extra" for row in scored_rows
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        model.probabilities([row.text or "" for row in scored_rows]), 1e-4
    )


def test_handles_missing_labels_and_empty_input(spark):
    model = train_quality_model(
        create_edge_case_documents_df(spark),
        labels(spark, [(None, 1), (4, None), (99, 0)]),
    )
    assert model.probabilities(["", "ba ko"]) == [0.5, 0.5]
    empty_df = create_documents_df(spark, [])
    assert (
        score_quality(
            empty_df, train_quality_model(empty_df, labels(spark, []))
        ).count()
        == 0
    )
