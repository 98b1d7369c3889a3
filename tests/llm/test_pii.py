"""Tests for PII patterns, belief propagation, the trained tagger and redaction.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

import copy
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from quarterbook.llm.pii import find_pii, redact_pii, train_pii_tagger
from quarterbook.llm.pii_examples import generate_examples
from quarterbook.llm.pii_patterns import ENTITY_TYPES, find_pattern_spans
from quarterbook.llm.skip_chain import LATER, BeliefPropagation
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    create_documents_df,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TEXT_WITH_NAMES = "ba ko Dr. Okonkwo di sa. Melbu rine to. Ta lo Okonkwo's mi na, OKONKWO se ra Melbu ni."


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (entity_type, *m.span())
        for entity_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: (span[1], ENTITY_TYPES.index(span[0])))


@pytest.fixture(scope="module")
def background():
    rng = Random(0)
    return [
        ". ".join(
            generate_text(rng, rng.randint(2, 12)).capitalize() for _ in range(12)
        )
        for _ in range(200)
    ]


@pytest.fixture(scope="module")
def tagger(spark, background):
    return train_pii_tagger(create_documents_df(spark, background))


def extract_tagged_entities(tagger, text):
    return [
        (entity_type, text[start:end])
        for entity_type, start, end, _ in tagger.spans([text])[0]
    ]


def test_patterns_match_reference_implementation():
    rng, seen_types = Random(0), set()
    fragments = [
        *"a@.-_ +(01",
        "255.",
        "256",
        "007.",
        "4242",
        "a@b.c",
        "é",
        "٣",
        "+12345",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert sorted(find_pattern_spans(text)) == sorted(
            reference_pii_spans(text)
        ), text
        seen_types.update(span.kind for span in find_pattern_spans(text))
    assert seen_types == set(REFERENCE_PII_RULES)


def test_patterns_run_in_linear_time():
    assert find_pattern_spans("a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1") == []


@pytest.mark.parametrize(("skips", "error"), [([], 1e-6), ([(0, 4)], 0.03)])
def test_belief_propagation_matches_exact_marginals(skips, error):
    rng = np.random.default_rng(0)
    unary, chain, skip = (
        rng.normal(size=(5, 2)),
        rng.normal(size=(2, 2)),
        rng.normal(size=(2, 2)),
    )
    beliefs = BeliefPropagation(unary.copy(), np.zeros(5, int), chain, skip)
    for earlier, later in skips:
        beliefs.connect(LATER, earlier, later)
    beliefs.propagate(np.arange(5), sweeps=100, tolerance=1e-9)

    exact_marginals = np.zeros((5, 3))
    unary, chain, skip = (
        np.pad(unary, ((0, 0), (1, 0))),
        np.pad(chain, (1, 0)),
        np.pad(skip, (1, 0)),
    )
    for labels in product(range(3), repeat=5):
        score = unary[range(5), labels].sum() + chain[labels[:-1], labels[1:]].sum()
        exact_marginals[range(5), labels] += np.exp(
            score + sum(skip[labels[a], labels[b]] for a, b in skips)
        )
    assert (
        np.abs(
            beliefs.scores - np.log(exact_marginals[:, 1:] / exact_marginals[:, :1])
        ).max()
        < error
    )


def test_skip_edges_propagate_name_label_to_mentions_without_context_cues(tagger):
    assert extract_tagged_entities(tagger, TEXT_WITH_NAMES) == [
        ("name", "Okonkwo"),
        ("name", "Okonkwo"),
        ("name", "OKONKWO"),
    ]
    linear_chain_tagger = copy.copy(tagger)
    linear_chain_tagger.skip = np.zeros_like(tagger.skip)
    assert extract_tagged_entities(linear_chain_tagger, TEXT_WITH_NAMES) == [
        ("name", "Okonkwo")
    ]


def test_labels_propagate_long_range_but_not_across_documents(tagger):
    long_text = (
        TEXT_WITH_NAMES + f" {generate_text(Random(1), 200)} Okonkwo" * 80 + " ba."
    )
    assert len(extract_tagged_entities(tagger, long_text)) == 83
    assert tagger.spans([TEXT_WITH_NAMES, "ta lo Okonkwo mi", "ba Dr.", "Melbu ko"])[
        1:
    ] == [[], [], []]


def test_crf_detects_entities_missed_by_patterns(tagger):
    adjacent_pii_text = "ba ko +1 (202) 555-0143 4242424242424242 di sa"
    assert reference_pii_spans(adjacent_pii_text) == []
    assert extract_tagged_entities(tagger, adjacent_pii_text) == [
        ("phone", "+1 (202) 555-0143"),
        ("card", "4242424242424242"),
    ]
    assert (
        extract_tagged_entities(
            tagger, "ba 4242424242424241 ko 999.1.2.3 di 2020-01-02 sa 1.2.3 mi"
        )
        == []
    )


def test_held_out_precision_and_recall(tagger, background):
    texts, expected = zip(*generate_examples(background, 500, seed=9))
    expected = {(i, *span) for i, spans in enumerate(expected) for span in spans}
    predicted = {
        (i, *span[:3]) for i, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    assert len(predicted & expected) >= 0.88 * max(len(expected), len(predicted))
    assert not any(tagger.spans(background))


def test_redaction_changes_only_texts_with_pii(spark, tagger):
    pii_rows = [
        (9, "😀 ba kim@mail.example, ko 10.0.0.1 di +424242424242 sa"),
        (None, "kim@mail.example"),
    ]
    redacted_rows = [(9, "😀 ba [EMAIL], ko [IP] di [PHONE] sa"), (None, "[EMAIL]")]
    result_df = redact_pii(
        with_conflicting_columns(
            create_documents_df(spark, edge_case_rows() + pii_rows)
        ),
        tagger,
    )
    assert_same_rows(
        result_df,
        with_conflicting_columns(
            create_documents_df(spark, edge_case_rows() + redacted_rows)
        ),
    )
    assert get_executed_plan(result_df).count("apply(") == 1


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    assert [
        row.spans
        for row in find_pii(create_edge_case_documents_df(spark), tagger).collect()
    ] == [[]] * len(edge_case_rows())
    empty_df = create_documents_df(spark, [])
    assert find_pii(empty_df, train_pii_tagger(empty_df, passages=100)).count() == 0
