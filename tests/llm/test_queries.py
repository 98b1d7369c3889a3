"""Test the queries on the sample data against Python reference implementations or held-out labels."""

from __future__ import annotations

import hashlib
import zlib

import pandas as pd
import pytest

from quarterbook.llm import queries
from quarterbook.llm.__main__ import main
from quarterbook.llm.quality_rules import COUNT_COLUMNS
from tests.compare import assert_same_rows, index_by
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_pii import REFERENCE_PII_RULES, reference_pii_spans
from tests.llm.test_quality_rules import reference_quality_counts
from tests.llm.test_repeats import reference_repeat_removal


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return (
        pd.read_parquet(f"{sample}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
        .text.to_dict()
    )


def with_labels(result_df, sample):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{sample}/labels.parquet"), how="left"
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.3), (queries.quality_scores, "quality", 0.7)],
)
def test_classifiers_on_held_out_documents(
    spark, sample, texts, query, label, threshold
):
    scores_pdf = with_labels(query(spark, sample), sample)
    assert (
        sorted(scores_pdf.doc_id) == list(texts)
        and scores_pdf.score.between(0, 1).all()
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= threshold)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].dropna(subset=label)
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= 0.9


def test_quality_verdicts(spark, sample, texts):
    verdicts_df = queries.quality_verdicts(spark, sample)
    assert_same_rows(
        verdicts_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in texts.items()],
    )
    labelled_pdf = with_labels(verdicts_df.where("NOT base_failed"), sample).dropna()
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() >= 0.98


def test_source_mixture_matches_corpus_token_budget(spark, sample, texts):
    mixture_pdf = queries.source_mixture(spark, sample).toPandas()
    assert mixture_pdf.n_tokens.sum() == pytest.approx(
        sum(reference_quality_counts(text)[0] for text in texts.values()), rel=0.05
    )
    assert mixture_pdf.groupby("source").source_weight.first().sum() == pytest.approx(1)


def test_personal_data(spark, sample, texts):
    rows_by_id = index_by(queries.personal_data(spark, sample), "doc_id")
    docs_with_extra_spans = 0
    for doc_id, text in texts.items():
        row, spans = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{pii_type}"] for pii_type in REFERENCE_PII_RULES] == [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_PII_RULES
        ]
        assert set(spans) <= set(row.spans.split(","))
        docs_with_extra_spans += row.spans != ",".join(spans)
    assert docs_with_extra_spans <= 0.005 * len(texts)


def test_near_duplicate_components(spark, sample, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group)
        for doc_id, fingerprint, group in reference_duplicate_groups(texts.items())
    ]
    assert_same_rows(queries.near_duplicate_components(spark, sample), expected)


def test_repeated_passages(spark, sample, texts):
    reference_rows = reference_repeat_removal(list(texts.items()), 100)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, kept_bytes in reference_rows
    ]
    assert_same_rows(queries.repeated_passages(spark, sample), expected)


def test_benchmark_contamination(spark, sample, texts):
    benchmark_items = pd.read_parquet(f"{sample}/benchmark.parquet").text.tolist()
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    rows_by_id = index_by(queries.benchmark_contamination(spark, sample), "doc_id")
    flagged_ids = {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
    assert (
        rows_by_id.keys() == texts.keys()
        and exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(texts)
    )


def test_url_verdicts(spark, sample):
    actual = queries.url_verdicts(spark, sample).collect()
    verdicts_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert len(actual) == len(pd.read_parquet(f"{sample}/pages.parquet"))
    assert all(
        row.verdict
        == verdicts_by_rule.get(
            row.rule, ["allow", "block"][row.score >= row.threshold]
        )
        for row in actual
    )


def test_licence_matches_via_cli(spark, sample, texts, tmp_path):
    main(["licence_matches", sample, "--save", str(tmp_path / "found")])
    rows_by_id = index_by(spark.read.parquet(str(tmp_path / "found")), "doc_id")
    mit_doc_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "Released under the MIT License." in text.split("\n")
    }
    assert (
        rows_by_id.keys() == texts.keys()
        and mit_doc_ids
        and all("MIT" in rows_by_id[doc_id].notices for doc_id in mit_doc_ids)
    )
    assert all(
        "licen" in texts[doc_id].lower() or "rights" in texts[doc_id].lower()
        for doc_id, row in rows_by_id.items()
        if row.notices
    )
