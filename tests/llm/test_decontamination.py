"""Tests for benchmark contamination detection, with similarities checked against a brute-force window search."""

from __future__ import annotations

from random import Random

import pytest

from quarterbook.llm.decontamination import (
    BenchmarkItem,
    MatchConfig,
    ShinglePrefilter,
    drop_contaminated,
    find_benchmark_passages,
    flag_contamination,
    weighted_jaccard_similarity,
)
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import materialise
from tests.compare import (
    LARGE_DATA_CONF,
    assert_same_rows,
    index_by,
    recorded_plans,
    rows,
    settings,
    count_shuffled_rows,
)
from tests.llm.corpora import (
    create_documents_df,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def create_benchmark_df(spark, texts):
    return create_local_df(spark, list(enumerate(texts)), "item_id long, text string")


def best_jaccard(item, text):
    def build_shingles(words):
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    item_shingles = build_shingles(item.split())
    words = text.split()
    window_size = len(item.split())
    windows = (
        build_shingles(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    )
    return max(
        len(item_shingles & window) / len(item_shingles | window) for window in windows
    )


@pytest.mark.parametrize(
    "rule", [MatchConfig(), MatchConfig(part_words=250)], ids=["whole", "in parts"]
)
def test_finds_items_of_any_length_at_correct_offsets(spark, rule):
    rng = Random(0)
    items = [generate_text(rng, size) for size in (5, 6, 12, 13, 37, 64, 130, 400)]
    prefixes = [
        "",
        *(f"{generate_text(rng, size)}\n“" for size in (1, 50, 8185, 30_000, 3, 0, 7)),
    ]
    texts = [
        prefix + item.upper().replace(" ", ", ", 2) + "”" * bool(prefix)
        for prefix, item in zip(prefixes, items)
    ]
    clean_texts = [
        generate_text(rng, 300),
        items[4][:60],
        items[4][60:],
        " ".join(reversed(items[5].split())),
    ]
    matches_df = find_benchmark_passages(
        create_documents_df(spark, texts + clean_texts),
        create_benchmark_df(spark, items),
        rule,
    ).drop("text_hash")
    assert_same_rows(
        matches_df,
        [
            (n, n, len(prefixes[n]), len(prefixes[n]) + len(items[n]) + 2, 1.0)
            for n in range(8)
        ],
    )


def test_fuzzy_matches_agree_with_brute_force_search(spark):
    rng, texts = Random(1), []
    items = [generate_text(rng, rng.randint(30, 120)) for _ in range(120)]
    for item in items:
        words = item.split()
        for position in rng.sample(range(len(words)), rng.randint(1, 2)):
            words[position] = "edited"
        texts.append(
            f"{generate_text(rng, 20)} {' '.join(words)} {generate_text(rng, 20)}"
        )
    matches = index_by(
        find_benchmark_passages(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        ),
        "doc_id",
    )
    similarities = dict(enumerate(map(best_jaccard, items, texts)))
    expected_ids = {
        doc_id for doc_id, similarity in similarities.items() if similarity >= 0.8
    }
    assert (
        40 < len(expected_ids) < 100
        and set(matches) <= expected_ids
        and len(matches) >= 0.97 * len(expected_ids)
    )
    assert all(
        row.similarity == pytest.approx(similarities[doc_id])
        for doc_id, row in matches.items()
    )


def test_downweights_instructions_shared_by_many_items(spark):
    rng = Random(2)
    instructions = generate_text(rng, 120)
    items = [f"{instructions} {generate_text(rng, 8)}" for _ in range(30)]
    texts = [f"{instructions} {generate_text(rng, 8)}", items[3]]
    assert best_jaccard(items[0], texts[0]) > 0.8
    matches_df = find_benchmark_passages(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    assert rows(matches_df.select("doc_id", "item_id")) == [(1, 3)]


@pytest.mark.parametrize("min_similarity", [0.3, 0.8, 1.0])
def test_prefilter_keeps_similar_passages_and_rejects_low_overlap(min_similarity):
    rng, similar_count = Random(3), 0
    for _ in range(300):
        words = generate_text(rng, rng.randint(5, 90)).split()
        item = BenchmarkItem(
            0,
            words,
            {
                " ".join(words[start : start + 5]): 0.1
                for start in range(rng.choice([0, 20]))
            },
        )
        passage = list(words)
        for position in rng.sample(range(len(words)), rng.randint(0, 4)):
            passage[position : position + rng.randint(0, 1)] = ["edited"] * rng.randint(
                0, 2
            )
        prefilter = ShinglePrefilter(
            [[item]], MatchConfig(min_similarity=min_similarity), 100_000
        )
        if weighted_jaccard_similarity(item, passage, 5) >= min_similarity:
            similar_count += 1
            assert prefilter.passes(["", " ".join(passage), "ba"])[1]
    assert similar_count > 50
    items = [
        BenchmarkItem(item_id, generate_text(rng, 30).split(), {})
        for item_id in range(100)
    ]
    low_overlap_texts = [
        f"{generate_text(rng, 200)} {' '.join(item.words[:8])} {generate_text(rng, 200)}"
        for item in items
    ]
    prefilter = ShinglePrefilter(
        [items[:50], items[50:]], MatchConfig(min_similarity=min_similarity), 48_000
    )
    assert not any(prefilter.passes([*low_overlap_texts, ""])) and prefilter.passes(
        [""]
    ) == [False]


def test_multipart_benchmark_scans_corpus_once(spark, tmp_path):
    rng = Random(4)
    items = [generate_text(rng, 40) for _ in range(3)]
    with_conflicting_columns(
        create_documents_df(spark, [*items, None, generate_text(rng, 90)])
    ).write.parquet(str(tmp_path / "corpus"))
    docs_df = spark.read.parquet(str(tmp_path / "corpus"))
    config = MatchConfig(part_words=40)
    with recorded_plans(spark) as plans:
        matches_df = find_benchmark_passages(
            docs_df, create_benchmark_df(spark, items), config
        )
    assert_same_rows(matches_df.select("doc_id", "item_id"), [(0, 0), (1, 1), (2, 2)])
    assert sum(str(tmp_path / "corpus") in plan for plan in plans) == 1
    assert_same_rows(
        drop_contaminated(docs_df, create_benchmark_df(spark, items), config),
        docs_df.filter("doc_id > 2"),
    )


def test_drop_contaminated_avoids_shuffle_with_auto_broadcast_disabled(spark):
    item = generate_text(Random(5), 20)
    clean_text = generate_text(Random(6), 20)
    docs_df = materialise(create_documents_df(spark, [item, clean_text] * 50))
    with settings(spark, LARGE_DATA_CONF):
        clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [item]))
        assert (
            count_shuffled_rows(clean_df) == 0
            and [row.text for row in clean_df.collect()] == [clean_text] * 50
        )


def test_handles_edge_case_documents_and_items(spark):
    edge_cases = edge_case_rows()
    items = [
        (0, edge_cases[3][1]),
        (1, edge_cases[5][1]),
        (1, edge_cases[5][1]),
        (None, edge_cases[8][1]),
        (2, None),
        (3, ""),
        (4, "naïve"),
    ]
    items = with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )
    flags_df = flag_contamination(
        create_edge_case_documents_df(spark), items
    ).selectExpr("doc_id", "contaminated", "passages.item_id")
    expected_matches = {3: [0], 5: [1], 6: [1], 8: [None]}
    assert_same_rows(
        flags_df,
        [
            (row[0], i in expected_matches, expected_matches.get(i, []))
            for i, row in enumerate(edge_cases)
        ],
    )
    with settings(spark, LARGE_DATA_CONF):
        clean_df = create_documents_df(
            spark,
            [row for i, row in enumerate(edge_cases) if i not in expected_matches],
        )
        assert_same_rows(
            drop_contaminated(create_edge_case_documents_df(spark), items),
            with_conflicting_columns(clean_df),
        )


def test_handles_empty_input(spark):
    assert drop_contaminated(
        create_edge_case_documents_df(spark), create_benchmark_df(spark, [])
    ).count() == len(edge_case_rows())
    assert (
        flag_contamination(
            create_documents_df(spark, []),
            create_benchmark_df(spark, ["ba ko di sa mi"]),
        ).count()
        == 0
    )
