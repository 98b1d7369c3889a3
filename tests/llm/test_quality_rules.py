"""Test quality counts against a Python reference and the log-likelihood ratio against exact n-gram counts."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from quarterbook.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_log_ratios,
)
from tests.compare import index_by
from tests.llm.corpora import (
    create_documents_df,
    create_edge_case_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_counts_match_reference(spark):
    rng = Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "😀",
        "#",
        "|",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\u00a0",
        "a b a ",
    ]
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for n in range(300)
    ]
    actual = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows)),
        np.zeros(8, np.float32),
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        counts = reference_quality_counts(row.text or "")
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert (
            row.base_failed
            == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
            != row.kept
        )


def test_base_rule_boundary_values(spark):
    unique_words = [f"w{i}" for i in range(60)]
    word_lists = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:16],
    ]
    rows_by_id = index_by(
        apply_quality_rules(
            create_documents_df(spark, list(map(" ".join, word_lists))),
            np.zeros(8, np.float32),
        ),
        "doc_id",
    )
    assert [rows_by_id[doc_id].base_failed for doc_id in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_log_ratio_matches_exact_counts_and_rejects_low_quality_text(spark):
    rng = Random(1)
    clean_texts = [" ".join(rng.choices("abcdefghijklmnop", k=80)) for _ in range(60)]
    # Synthetic low-quality text: pipe-delimited words that resemble table rows.
    texts = clean_texts + [
        " | ".join(f"w{i}" for i in rng.sample(range(40), 40)) for _ in range(6)
    ]
    docs_df = create_documents_df(spark, texts)
    rows_by_id = index_by(
        apply_quality_rules(
            docs_df,
            fit_log_ratios(
                docs_df, create_documents_df(spark, clean_texts[:20]), 1 << 22
            ),
        ),
        "doc_id",
    )

    def extract_ngrams(text):
        return [*text.split(), *zip(text.split(), text.split()[1:])]

    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, clean_texts[:20])
    )
    scale = raw_counts.total() / target_counts.total()
    for doc_id, text in enumerate(texts):
        expected = np.mean(
            [
                math.log((target_counts[ngram] * scale + 20) / (raw_counts[ngram] + 20))
                for ngram in extract_ngrams(text)
            ]
        )
        assert rows_by_id[doc_id].log_ratio == pytest.approx(expected, abs=1e-5)
        assert not rows_by_id[doc_id].base_failed and rows_by_id[doc_id].kept == (
            text in clean_texts
        )


def test_handles_empty_trusted_corpus_and_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert not fit_log_ratios(create_edge_case_documents_df(spark), empty_df).any()
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df)).count() == 0
    )
