"""Test the word CNN's held-out accuracy, per-language toxicity thresholds and edge-case handling."""

from __future__ import annotations

import pickle
from random import Random

import numpy as np
import pytest

from quarterbook.llm.toxicity import (
    assess_toxicity,
    drop_toxic,
    calibrate_language_thresholds,
)
from quarterbook.llm.word_cnn import WordCnn
from quarterbook.operators import joins
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import materialise
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    rows,
    settings,
    count_shuffled_rows,
)
from tests.llm.corpora import (
    create_documents_df,
    labels,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic placeholders for offensive words.
TOXIC_WORDS = ["grux", "vompish", "zwelk", "quarf"]


def generate_labelled_texts(count, seed):
    rng, texts, targets = Random(seed), [], []
    for i in range(count):
        words = generate_text(rng, rng.randint(20, 150)).split()
        for _ in range(3 * (i % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        texts.append(" ".join(words))
        targets.append(int(i % 5 == 0))
    return texts, np.array(targets, np.float32)


@pytest.fixture(scope="module")
def model():
    return WordCnn().fit(*generate_labelled_texts(400, seed=0))


def test_held_out_accuracy(model):
    texts, targets = generate_labelled_texts(300, seed=1)
    assert np.mean((np.array(model.probabilities(texts)) >= 0.3) == targets) >= 0.99


def test_detects_toxic_words_at_end_of_long_text(model):
    long_text = " ".join([generate_text(Random(2), 100)] * 300)
    clean_score, toxic_score = model.probabilities(
        [long_text, f"{long_text} Grux ba ZWELK, ko quarf!"]
    )
    assert clean_score < 0.3 < toxic_score


def test_batch_scores_match_individual_scores(model):
    texts = ["grux", "", "ba ko", "zwelk quarf"]
    assert model.probabilities(texts) == [
        model.probabilities([text])[0] for text in texts
    ]


def test_pickled_model_is_compact_and_preserves_scores(model):
    texts = generate_labelled_texts(20, seed=6)[0]
    pickled = pickle.dumps(model)
    assert len(pickled) < model.embeddings.nbytes / 10
    assert pickle.loads(pickled).probabilities(texts) == model.probabilities(texts)


def test_wider_filters_learn_word_order():
    rng = Random(3)
    targets = np.arange(500, dtype=np.float32) % 2
    texts = [
        f"{generate_text(rng, 3)} {'you rotten' if label else 'rotten you'} {generate_text(rng, 3)}"
        for label in targets
    ]
    scores = (
        WordCnn().fit(texts[:400], targets[:400], steps=600).probabilities(texts[400:])
    )
    assert np.mean((np.array(scores) >= 0.5) == targets[400:]) >= 0.9


def test_calibrates_threshold_per_language(spark):
    cases = [
        ("de", 0.6, 0),
        ("de", 0.9, 1),
        ("fr", 0.02, 0),
        ("fr", 0.1, 1),
        (None, 0.1, 0),
        (None, 0.9, 1),
    ] * 10
    scores = [(doc_id, lang, score) for doc_id, (lang, score, _) in enumerate(cases)]
    scores = create_local_df(spark, scores, "doc_id long, lang string, score double")
    thresholds = dict(
        rows(
            calibrate_language_thresholds(
                scores,
                labels(spark, [(doc_id, case[2]) for doc_id, case in enumerate(cases)]),
            )
        )
    )
    assert (
        0.6 < thresholds["de"] <= 0.9
        and 0.02 < thresholds["fr"] <= 0.1
        and thresholds[None] == 0.3
    )


def test_drops_toxic_rows_and_preserves_edge_case_rows(spark):
    texts, targets = generate_labelled_texts(300, seed=4)
    clean_rows = [row for row in edge_case_rows() if row[0] != 6] + [
        (100 + n, text) for n, text in enumerate(texts) if n % 5
    ]
    toxic_rows = [(100 + n, text) for n, text in enumerate(texts) if n % 5 == 0]
    toxic_rows += [
        (None, "ba grux ko zwelk quarf", None, None),
        (5, "vompish grux di quarf"),
    ]
    labels_df = labels(
        spark,
        [(100 + n, int(label)) for n, label in enumerate(targets)]
        + [(None, 1), (1, None), (100, 1)],
    )
    with settings(spark, LARGE_DATA_CONF):
        filtered_df = drop_toxic(
            with_conflicting_columns(
                create_documents_df(spark, clean_rows + toxic_rows)
            ),
            labels_df,
        )
        assert_same_rows(
            filtered_df,
            with_conflicting_columns(create_documents_df(spark, clean_rows)),
        )


def test_drop_toxic_matches_assessment_without_shuffle_above_broadcast_limit(
    spark, monkeypatch
):
    texts, targets = generate_labelled_texts(300, seed=7)
    docs_df = materialise(
        create_documents_df(
            spark,
            [
                (doc_id, text, ("en", "de", None)[doc_id % 3])
                for doc_id, text in enumerate(texts)
            ],
        )
    )
    labels_df = labels(
        spark, [(doc_id, int(label)) for doc_id, label in enumerate(targets)]
    )
    # This limit is large enough to broadcast the thresholds, but not the keys of the rejected rows.
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    filtered_df = drop_toxic(docs_df, labels_df)
    assert count_shuffled_rows(filtered_df) == 0 and filtered_df.count() < 250
    assert_same_rows(
        filtered_df.select("doc_id"),
        assess_toxicity(docs_df, labels_df).filter("NOT rejected").select("doc_id"),
    )


def test_rejects_no_rows_without_toxic_examples(spark):
    actual = assess_toxicity(
        create_edge_case_documents_df(spark), labels(spark, [(4, 0)])
    ).collect()
    assert len(actual) == len(edge_case_rows()) and all(
        0 < row.score < 0.3 and not row.rejected for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assess_toxicity(create_documents_df(spark, []), labels(spark, [])).count() == 0
    )
