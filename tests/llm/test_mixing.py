"""Tests that source weights satisfy the mixture config and that sampling follows those weights."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate, groupby
from random import Random

import pytest

from quarterbook.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from quarterbook.sources.literals import create_local_df
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    index_by,
    get_executed_plan,
    settings,
)
from tests.llm.corpora import (
    assert_native_plan,
    create_documents_df,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_text,
)

TOKENS_BY_SOURCE = {"web": 90_000, "books": 9_000, None: 1_000, "blank": 0}


def weights(spark, target, token_counts=TOKENS_BY_SOURCE):
    return index_by(
        compute_source_weights(
            create_local_df(
                spark, list(token_counts.items()), "source string, tokens long"
            ),
            target,
        ),
        "source",
    )


def test_temperature_scaled_weights_meet_entropy_target(spark):
    source_weights = weights(spark, MixtureConfig(entropy=0.7, max_epochs=100))
    assert set(source_weights) == {"web", "books", None}
    assert -sum(
        row.weight * math.log(row.weight) for row in source_weights.values()
    ) / math.log(3) == pytest.approx(0.7, 1e-5)
    assert source_weights["web"].weight / source_weights[
        "books"
    ].weight == pytest.approx(10 ** source_weights["web"].exponent)
    assert sum(row.budget for row in source_weights.values()) == pytest.approx(
        100_000, abs=2
    )


def test_max_epochs_overrides_entropy_target(spark):
    source_weights = weights(
        spark, MixtureConfig(entropy=1, max_epochs=4, budget_tokens=50_000)
    )
    assert source_weights[None].budget == 4_000 and source_weights[
        None
    ].weight == pytest.approx(0.08, 1e-5)


def test_source_weight_boundary_cases(spark):
    assert weights(spark, MixtureConfig(entropy=0.1))["web"].exponent == 1
    assert weights(spark, MixtureConfig(entropy=1, max_epochs=100))[
        "web"
    ].weight == pytest.approx(1 / 3, 1e-3)
    assert weights(spark, MixtureConfig(), {"only": 7})["only"].budget == 7
    with pytest.raises(ValueError, match="cannot be drawn"):
        weights(spark, MixtureConfig(max_epochs=2, budget_tokens=200_001))


@pytest.fixture(scope="module")
def skewed():
    rng = Random(0)
    sources = ["hot"] * 900 + ["books"] * 100 + [None] * 40
    return [
        (doc_id, generate_text(rng, rng.randint(1, 30)), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def test_each_source_fills_its_budget_with_permuted_blocks(spark, skewed):
    mixture_df = mix_sources(
        create_documents_df(spark, skewed), MixtureConfig(entropy=0.9)
    )
    assert_native_plan(mixture_df)
    streams = defaultdict(list)
    for row in sorted(mixture_df.collect(), key=lambda row: row.token_offset):
        streams[row.source].append(row)
    assert len(streams["hot"]) < 900 and len(streams[None]) == 4 * 40
    for source, stream in streams.items():
        assert [row.token_offset for row in stream] == [
            0,
            *accumulate(len(row.text.split()) for row in stream[:-1]),
        ]
        assert (
            stream[-1].token_offset
            < stream[-1].source_budget
            <= stream[-1].token_offset + stream[-1].n_tokens
        )
        counts_by_id = Counter(row.doc_id for row in stream)
        sample_counts = [
            counts_by_id[doc_id]
            for doc_id, _, _, doc_source in skewed
            if doc_source == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1
        block_order = [
            key for key, _ in groupby((row.epoch, row.block) for row in stream)
        ]
        assert len(block_order) == len(set(block_order))
    assert max(Counter(row.block for row in streams["hot"]).values()) < 60
    assert (
        len(
            {
                tuple(row.block for row in streams[None] if row.epoch == epoch)
                for epoch in range(4)
            }
        )
        > 1
    )


def test_mixture_depends_on_seed_not_row_order_or_partitioning(spark, skewed):
    baseline = mix_sources(create_documents_df(spark, skewed)).collect()
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            mix_sources(create_documents_df(spark, skewed[::-1], partitions=7)),
            baseline,
        )
    assert set(
        mix_sources(create_documents_df(spark, skewed), seed=1).collect()
    ) != set(baseline)


def test_unused_text_column_is_pruned_before_shuffle(spark, skewed):
    plan = get_executed_plan(
        mix_sources(create_documents_df(spark, skewed)).drop("text")
    )
    (shuffle_input,) = re.findall(
        r"Exchange hashpartitioning\(source#\d+, block.*\n(.*place.*)", plan
    )
    assert "column_0" in shuffle_input and "column_1" not in shuffle_input


def test_proportional_mixture_samples_non_blank_edge_case_rows_once(spark):
    mixture_df = mix_sources(
        create_edge_case_documents_df(spark), MixtureConfig(entropy=0)
    )
    assert_same_rows(
        mixture_df.select("doc_id", "text", "lang", "source"), edge_case_rows()[3:]
    )
    assert mixture_df.columns.count("block") == 1 and {
        row["a.b"] + row["row"] for row in mixture_df.collect()
    } == {"extraextra"}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_mixture_is_empty_when_input_has_no_tokens(spark, texts):
    assert mix_sources(create_documents_df(spark, texts)).count() == 0
