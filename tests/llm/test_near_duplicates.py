"""Tests for SimHash fingerprints and near-duplicate clusters against a brute-force pairwise reference."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
import xxhash

from quarterbook.llm.near_duplicates import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from quarterbook.sources.literals import create_local_df
from tests.compare import LARGE_DATA_CONF, assert_same_rows, rows, settings
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    bit_counts = [np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def reference_components(fingerprints, radius):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(a, b) <= radius
        ],
    )


def reference_duplicate_groups(docs):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in docs]
    components = reference_components(
        {fingerprint for _, fingerprint in fingerprints}, 2
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in components[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_yield_same_components_as_brute_force(spark, radius):
    rng = Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    for _ in range(110):
        flipped_bits = rng.sample(
            [0, 1, 7, 20, 31, 32, 40, 47, 50, 55, 62, 63], rng.randint(1, 4)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    edges = rows(
        build_fingerprint_edges(
            create_local_df(
                spark, [(value,) for value in fingerprints], "fingerprint long"
            ),
            radius,
        )
    )
    assert len(edges) == len(set(edges)) and all(
        src < dst and hamming_distance(src, dst) <= radius for src, dst in edges
    )
    assert find_connected_components(fingerprints, edges) == reference_components(
        set(fingerprints), radius
    )


@pytest.mark.parametrize("plan", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_clusters_match_brute_force_reference(spark, plan):
    rng = Random(0)
    texts = [generate_text(rng, 600) for _ in range(5)] + [
        "One",
        "one",
        "ONE two",
        "Été",
        "été",
    ]
    for _ in range(60):
        texts.append(rng.choice(texts[:5] + texts[10:]) + " " + generate_text(rng, 1))
    docs = edge_case_rows() + [
        (500 - i, text) for i, text in enumerate(texts + texts[:1] * 40)
    ]
    with settings(spark, plan):
        clusters_df = cluster_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, docs))
        )
        assert_same_rows(
            clusters_df.select("doc_id", "fingerprint", "component_id"),
            expected := reference_duplicate_groups(docs),
        )
    assert len({component_id for *_, component_id in expected}) + 15 < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    edge_cases = edge_case_rows()
    duplicates = [
        (None, edge_cases[7][1]),
        (20, edge_cases[7][1].upper().replace("É", "é")),
        (4, edge_cases[5][1], "fr", "web"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, edge_cases + duplicates))
    )
    assert_same_rows(
        deduplicated_df,
        with_conflicting_columns(
            create_documents_df(
                spark, [edge_cases[0], *edge_cases[3:6], *edge_cases[7:]]
            )
        ),
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        cluster_near_duplicates(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )
