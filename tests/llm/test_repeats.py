"""Test the interval scan, repeated substring removal and repeat groups against brute-force references."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from quarterbook.llm.repeats import (
    RepeatSearchConfig,
    remove_repeated_substrings,
    find_repeat_groups,
)
from quarterbook.llm.suffix_array import (
    split_into_segments,
    build_enhanced_suffix_array,
    find_maximal_repeats,
)
from tests.compare import LARGE_DATA_CONF, assert_same_rows, settings
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


def reference_repeat_removal(docs, window_size):
    """Return (doc_id, n_bytes, removed spans, kept bytes) for each row, in input order."""
    seen_windows, results = set(), {}
    for doc_id, text in dict.fromkeys((row[0], row[1] or "") for row in docs):
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen_windows:
                removed_mask[start : start + window_size] = True
            seen_windows.add(data[start : start + window_size])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        removed_spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        results[doc_id, text] = (
            doc_id,
            len(data),
            removed_spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return [results[row[0], row[1] or ""] for row in docs]


def reference_maximal_repeats(texts, min_length):
    """Return each maximal repeat's length and (text index, start) occurrences. Text boundaries act as unique sentinels."""
    occurrences_by_substring = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:end]].add((text_index, start))
    return {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len({texts[n][start - 1 : start] or (n, start) for n, start in occurrences})
        > 1
        and len(
            {
                texts[n][start + len(substring) :][:1] or (n, start)
                for n, start in occurrences
            }
        )
        > 1
    }


def test_each_window_has_one_anchor_and_identical_windows_share_it():
    rng = Random(0)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 9, 10, 11, 70_000, 3, 500)
    ]
    anchors, covered_positions = {}, []
    for text_index, start, length, anchor in zip(
        *(column.tolist() for column in split_into_segments(texts, 10, 4))
    ):
        for offset in range(start, start + length - 9):
            assert (
                anchors.setdefault(texts[text_index][offset : offset + 10], anchor)
                == anchor
            )
            covered_positions.append((text_index, offset))
    assert covered_positions == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 9)
    ]


@pytest.mark.parametrize("seed", range(40))
def test_scan_finds_all_maximal_repeats_and_occurrences(seed):
    rng = Random(seed)
    texts = sorted(
        {
            bytes(rng.choices(b"\x00a\xff"[: 2 + seed % 2], k=rng.randint(3, 14)))
            for _ in range(8)
        }
    )
    repeats = find_maximal_repeats(
        build_enhanced_suffix_array(
            texts, np.zeros(len(texts), int), np.zeros(len(texts), bool), 3
        ),
        3,
    )
    groups = defaultdict(set)
    for repeat_id, length, segment, offset in zip(
        *(column.tolist() for column in repeats)
    ):
        groups[repeat_id, length].add((segment, offset))
    assert {
        (length, frozenset(occurrences)) for (_, length), occurrences in groups.items()
    } == reference_maximal_repeats(texts, 3)


@pytest.mark.parametrize(
    ("search", "plan"),
    [
        (RepeatSearchConfig(12), {}),
        (RepeatSearchConfig(12, bucket_segments=2), LARGE_DATA_CONF),
        (RepeatSearchConfig(30, 0.5, 3), {}),
    ],
    ids=["one cut", "crowded buckets", "long anchors"],
)
def test_removal_matches_brute_force(spark, search, plan):
    rng = Random(search.bucket_segments)
    passages = [
        "".join(rng.choices("abé\x00", k=size)) for size in (8, 11, 12, 20, 30, 45, 90)
    ] + ["ab" * 25]
    texts = [
        "".join(
            rng.choice(passages) + "".join(rng.choices("abc", k=rng.randrange(25)))
            for _ in range(n % 6)
        )
        for n in range(150)
    ]
    docs = list(enumerate(texts + texts[5:6] * 60))
    with settings(
        spark, {**plan, "spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        assert_same_rows(
            remove_repeated_substrings(create_documents_df(spark, docs), search),
            reference_repeat_removal(docs, search.min_bytes),
        )


def test_edge_case_rows_and_min_length_boundary(spark):
    edge_cases = edge_case_rows()
    passage = "".join(Random(1).choices("abcdefgh", k=100))
    docs = edge_cases[3:5] + edge_cases[:3] + edge_cases[5:]
    docs += [
        (9, edge_cases[3][1]),
        (10, passage),
        (11, f"<{passage}>"),
        (12, f"({passage[1:]})"),
    ]
    expected = reference_repeat_removal(docs, 100)
    assert [kept_bytes for *_, kept_bytes in expected[-4:]] == [
        b"",
        passage.encode(),
        b"<>",
        f"({passage[1:]})".encode(),
    ]
    assert_same_rows(
        remove_repeated_substrings(
            with_conflicting_columns(create_documents_df(spark, docs))
        ),
        expected,
    )


def test_groups_are_maximal_repeats_with_all_occurrences(spark):
    rng = Random(2)
    first, second, *filler = (
        "".join(rng.choices("abcdefghij", k=size)) for size in (150, 60, 40, 40, 40)
    )
    texts = [
        f"{filler[0]}1{first}2{second}",
        f"{first}3{filler[1]}",
        f"4{second}5{filler[2]}6{first}7",
        "short",
    ]
    groups = defaultdict(list)
    for row in find_repeat_groups(
        create_documents_df(spark, texts), RepeatSearchConfig(20)
    ).collect():
        groups[row.group_id, row.length, row.occurrences].append(row)
    actual = {
        (length, frozenset((row.doc_id, row.start) for row in group))
        for (_, length, _), group in groups.items()
    }
    assert actual == reference_maximal_repeats(texts, 20) and len(actual) == 2
    for (*_, occurrence_count), group in groups.items():
        assert occurrence_count == len(group) and [
            row.doc_id for row in group if row.is_first
        ] == [0]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_substrings(create_documents_df(spark, [])).count()
        == find_repeat_groups(create_documents_df(spark, [])).count()
        == 0
    )
