"""End-to-end tests for the corpus pipeline, covering each stage's effect and edge-case rows."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from quarterbook.sources.literals import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import generate_labelled_texts


def write_input_tables(spark, data_dir, docs, labels, benchmark_items):
    with_conflicting_columns(create_documents_df(spark, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(0)
    texts, y_true = generate_labelled_texts(300, seed=5)
    benchmark_item = generate_text(rng, 30)
    original_text = generate_text(rng, 80)
    injected_docs = [
        (900, original_text),
        (901, original_text.replace(" ", "\n")),
        (902, f"ba {benchmark_item} ko"),
    ]
    # The email address is synthetic.
    injected_docs.append((903, "ba kim@mail.example ko"))
    docs = (
        [row for row in edge_case_rows() if row[0] != 6]
        + [(100 + i, text) for i, text in enumerate(texts)]
        + injected_docs
    )
    labels = [(100 + i, int(label)) for i, label in enumerate(y_true)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        [(*row[:2], "en", None) for row in docs],
        labels,
        [(0, benchmark_item)],
    )

    output_rows = corpus_pipeline.run_pipeline(spark, data_dir).collect()
    expected_ids = [
        None,
        None,
        4,
        5,
        5,
        7,
        8,
        *(doc_id for doc_id, toxic in labels if not toxic),
        900,
        903,
    ]
    assert (
        sorted((row.doc_id for row in output_rows), key=lambda doc_id: doc_id or 0)
        == expected_ids
    )
    assert [(row.text, row.n_chars) for row in output_rows if row.doc_id == 903] == [
        ("ba [EMAIL] ko", 13)
    ]
    assert {(row["score"], row["a.b"], row.epoch) for row in output_rows} == {
        ("extra", "extra", 0)
    }


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, mixture_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
        and mixture_df.isEmpty()
    )
