"""Tests for labels, the train/test split, and the distress model's accuracy, persistence and explanations."""

from __future__ import annotations

import json
import shutil
from collections import defaultdict
from itertools import pairwise
from statistics import mean

import pytest
from quarterbook.plans.risk import features
from quarterbook.sources.data_folder import DataFolder
from quarterbook.streaming.companies import stream_risk_scores
from tests.builders import write_input_tables, make_kpi_row
from tests.compare import index_by, run_duckdb_query


@pytest.fixture(scope="module")
def saved(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("model"))


def assert_valid_scores(rows):
    for row in rows:
        probabilities = [row.p_low, row.p_medium, row.p_high]
        assert all(0 <= p <= 1 for p in probabilities) and sum(
            probabilities
        ) == pytest.approx(1)
        assert row.predicted_label == probabilities.index(max(probabilities))


def test_labels_and_features_for_edge_cases(spark, tmp_path):
    low_risk_kpis = {"revenue": 4.0, "total_assets": 1.0}
    cases = {
        "nothing": {},
        "strong": low_risk_kpis,
        "middling": {"revenue": 2.0, "total_assets": 1.0},
        "no equity": {**low_risk_kpis, "equity": 0.0},
        "burning": {**low_risk_kpis, "net_income": -1.0, "operating_cash_flow": -1.0},
        "loss only": {**low_risk_kpis, "net_income": -1.0},
        "overflow": {"total_assets": 1e300, "equity": 1e-300},
    }
    history = [
        make_kpi_row("A", None, None, filing_id=name, **row)
        for name, row in cases.items()
    ]
    folder = write_input_tables(tmp_path, kpi_history=history)
    labels = index_by(features.distress_labels(spark, folder), "filing_id")
    assert [labels[name].risk_label for name in cases] == [2, 0, 1, 2, 2, 0, 2]
    ratios = index_by(features.distress_features(spark, folder), "filing_id")
    assert (
        ratios["nothing"][1:] == (0, 0, 0, 0, 1, 0, 0, 0)
        and ratios["overflow"].equity_multiplier == 0
    )


def test_approx_medians_are_within_rank_tolerance(spark, sample):
    values_by_feature = defaultdict(list)
    for name, value in run_duckdb_query(sample, "market_feature_values").fetchall():
        values_by_feature[name].append(value)
    stats = index_by(features.approx_feature_medians(spark, sample), "feature")
    for name, values in values_by_feature.items():
        assert stats[name][1:4] == (len(values), min(values), max(values))
        median = stats[name].approx_median
        assert (
            max(sum(v < median for v in values), sum(v > median for v in values))
            <= 0.501 * len(values) + 1
        )


@pytest.fixture
def varied_filings(spark, tmp_path):
    """Return synthetic filings with IDs uncorrelated with their ratios, plus a large group with all-null amounts."""
    amounts = (
        {"revenue": n * 37 % 97 / 20, "equity": n * 5 % 13 / 10 - 0.2}
        for n in range(3000)
    )
    history = [
        make_kpi_row("A", None, None, total_assets=1.0, **row) for row in amounts
    ]
    history += [make_kpi_row("A", None, None) for _ in range(500)]
    return DataFolder(spark, write_input_tables(tmp_path, kpi_history=history)).kpis()


def mean_absolute_change(values) -> float:
    return mean(abs(current - previous) for previous, current in pairwise(values))
