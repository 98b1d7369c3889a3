"""Test tokenization, window fingerprints and the Hamming index against their reference definitions."""

from __future__ import annotations

import numpy as np
import pytest

from quarterbook.llm.hamming import HammingIndex, WindowHasher
from quarterbook.llm.tokens import Tokens


def tokenize_texts(texts, include_symbols):
    tokens = Tokens(texts, include_symbols)
    return [
        tokens.words(start, end) for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]


def test_tokenizes_words_symbols_and_ideographs():
    texts = ["“Élan” x2\u00a0it's", "", "漢字😀!!", " "]
    assert tokenize_texts(texts, False) == [
        ["élan", "x2", "it", "s"],
        [],
        ["漢", "字"],
        [],
    ]
    assert tokenize_texts(texts, True) == [
        ["“", "élan", "”", "x2", "it", "'", "s"],
        [],
        ["漢", "字", "😀", "!", "!"],
        [],
    ]


def test_token_hash_ignores_case_and_context():
    hashes = Tokens(["ab ba AB", "abc ab"], symbols=False).hashes.tolist()
    assert hashes[0] == hashes[2] == hashes[4] and len(set(hashes)) == 3


def test_long_text_tokens_are_unaffected_by_chunking():
    words = [f"w{i % 977}" for i in range(50_000)] + ["x" * 200_000, "w1"]
    tokens = Tokens([" ".join(words), "w1"], symbols=True, stem_lengths=[2])
    assert tokens.words(0, len(tokens)) == [
        *words,
        "w1",
    ] and tokens.bounds.tolist() == [0, 50_002, 50_003]
    assert (
        len(set(tokens.hashes.tolist())) == 978
        and len(set(tokens.stems[0].tolist())) == 11
    )
    assert len(Tokens([], symbols=True)) == 0


@pytest.mark.parametrize("size", [1, 7, 255])
def test_window_fingerprints_match_bitwise_majority(size):
    features = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    features[300:700] = 2**64 - 1
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    majorities = [
        bits[start : start + size].sum(axis=0) * 2 > size
        for start in range(len(features) - size + 1)
    ]
    expected = [
        sum(1 << bit for bit in np.flatnonzero(majority).tolist())
        for majority in majorities
    ]
    assert WindowHasher(features).fingerprints(size).tolist() == expected
    assert len(WindowHasher(features[: size - 1]).fingerprints(size)) == 0


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 60, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.permutation(64)[: i % 14].tolist())
        for i in range(1200)
    ]
    queries = np.tile(fingerprints, 20) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(HammingIndex(fingerprints, radius).search(queries)) == set(
        map(tuple, expected.tolist())
    )
