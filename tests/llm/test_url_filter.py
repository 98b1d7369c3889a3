"""Test URL rules, Markov model scores against a Python reference, and held-out verdicts. All URLs are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from quarterbook.llm.queries import URL_RULES
from quarterbook.llm.url_filter import (
    UrlRule,
    apply_url_rules,
    count_transitions,
    filter_urls,
    score_urls,
)
from quarterbook.sources.literals import create_local_df
from tests.compare import LARGE_DATA_CONF, assert_same_rows, index_by, rows, settings
from tests.llm.corpora import generate_text, with_conflicting_columns


def create_pages_df(spark, urls):
    return create_local_df(spark, list(enumerate(urls)), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/#top",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("https://example.net?u=http://example.com/de/", "example.net", "", None, None),
        ("https://example.com/de", "example.com", "/de", None, None),
        ("https://example.com:80/de/", "example.com:80", "/de/", None, None),
        (
            "https://É.example.org/fr/a\nb",
            "É.example.org",
            "/fr/a\nb",
            "org/fr/",
            "allow",
        ),
        ("example.net/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    assert_same_rows(
        apply_url_rules(
            create_pages_df(spark, [case[0] for case in cases]), URL_RULES
        ).drop("page_id"),
        cases,
    )


def reference_log_probability(examples, url, order):
    def extract_transitions(text):
        padded = "\x02" * order + text + "\x03"
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    transition_counts = defaultdict(Counter)
    log_likelihood = 0
    for context, symbol in (
        transition
        for example in examples
        for transition in extract_transitions(example)
    ):
        for length in range(order + 1):
            transition_counts[context[order - length :]][symbol] += 1
    for context, symbol in extract_transitions(url):
        probability = 1 / 256
        for counts in (
            transition_counts[context[order - length :]] for length in range(order + 1)
        ):
            if counts.total() >= 3:
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / len(extract_transitions(url))


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_scores_match_reference(spark, plan):
    rng = Random(0)
    urls_by_label = [
        ["".join(rng.choices(alphabet, k=12)) for _ in range(40)]
        for alphabet in ("ab/😀", "abc.")
    ]
    urls = ["", "a", "ab😀\nzz", *urls_by_label[0][:3], *urls_by_label[1][:3]]
    examples_df = create_local_df(
        spark,
        [
            (url, label)
            for label, class_urls in enumerate(urls_by_label)
            for url in class_urls
        ],
        "url string, label int",
    )
    with settings(spark, plan):
        actual = dict(
            rows(
                score_urls(
                    create_pages_df(spark, urls), count_transitions(examples_df, 3), 3
                )
            )
        )
    expected = {
        url: reference_log_probability(urls_by_label[1], url, 3)
        - reference_log_probability(urls_by_label[0], url, 3)
        for url in urls
    }
    assert actual == pytest.approx(expected, abs=1e-8)


def test_models_classify_unseen_hosts_and_rules_take_precedence(spark):
    rng = Random(1)

    def generate_url(label):
        topic = rng.choice(
            ["casino-win", "cheap-pills", "free-bets"]
            if label
            else ["library", "news", "school"]
        )
        return f"https://{generate_text(rng, 1)}{topic}.example/{rng.randrange(9999)}"

    allowlisted_url = "https://casino-win.example/help/1"
    examples = [(generate_url(i % 2), i % 2) for i in range(300)] + [
        (None, 1),
        (allowlisted_url, 1),
    ]
    examples = create_local_df(spark, examples, "url string, label int")
    urls = [generate_url(i % 2) for i in range(100)] + [allowlisted_url]
    rows_by_id = index_by(
        filter_urls(
            create_pages_df(spark, urls),
            [UrlRule("allow", "example", "/help/")],
            examples,
        ),
        "page_id",
    )
    assert [rows_by_id[page_id].verdict for page_id in range(101)] == [
        "allow",
        "block",
    ] * 50 + ["allow"]
    assert rows_by_id[100].score > rows_by_id[100].threshold


def test_edge_case_rows_with_single_class_training_data(spark):
    long_url = "https://example.org/" + "x" * 100_000
    edge_cases = [
        (1, None),
        (None, ""),
        (2, long_url),
        (2, long_url),
        (3, "http://example.net/1"),
        (3, "http://example.net/2"),
    ]
    actual_df = filter_urls(
        with_conflicting_columns(
            create_local_df(spark, edge_cases, "page_id long, url string")
        ),
        URL_RULES,
    )
    expected = [(*row, 0.0, "block" if row[0] == 3 else "allow") for row in edge_cases]
    assert_same_rows(actual_df.select("page_id", "url", "score", "verdict"), expected)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert filter_urls(create_pages_df(spark, []), []).count() == 0
