"""Benchmark decontamination: detect documents that contain an exact or near-duplicate benchmark item.

A window of roughly each item's size slides over every document, one word at a time, and its SimHash is
looked up in an index of item fingerprints. Each hit aligns an item with a passage of the same word count,
which is verified by weighted Jaccard similarity over shingles. Case, punctuation and spacing are ignored.

Fingerprints are built from word bigrams, which are far less sensitive to edits than the longer shingles.
Window sizes are rounded down to a small fixed set, so the cost does not grow with the number of distinct
item lengths. Each item is indexed by its first, middle and last window of that size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, inline_outer, md5

from quarterbook.functions.sql import aliased_columns
from quarterbook.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    apply_text_udf,
    exclude_documents,
)
from quarterbook.llm.hamming import MAX_WINDOW_SIZE, HammingIndex, WindowHasher
from quarterbook.llm.tokens import Tokens, hash_ngrams
from quarterbook.operators.joins import (
    join_null_safe,
    join_lookup,
    build_sized_lookup,
    union_all,
)
from quarterbook.sources.literals import create_empty_df
from quarterbook.sources.workspace import ScratchFolder, materialise

# Measured in bigrams. Sizes are odd to avoid SimHash bit ties, and each is about two thirds of the next.
_WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63, 95, 127, 191, MAX_WINDOW_SIZE)
_WINDOW_BATCH_SIZE = 8192
_SCREEN_BYTES_PER_WORD = 16
_MOST_SCREEN_BYTES = 64 * 1024 * 1024
_MATCH_FIELDS = "item_id: long, start: long, end: long, similarity: double"


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and the size of the benchmark batches sent to the executors.

    Every window within Hamming distance `radius` of an item's is verified, so exact copies are always found.
    The benchmark is searched in batches of about `part_words` words. With multiple batches the corpus is still
    read once, and each batch searches the documents that pass the `ShinglePrefilter`. Lowering the radius by
    four cuts the index size and search cost about tenfold, which allows proportionally larger batches.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    part_words: int = 100_000


class BenchmarkItem(NamedTuple):
    """A tokenised benchmark item. Only shingle weights below the default of 1 are stored."""

    item_id: int | None
    words: list[str]
    weights: dict[str, float]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the most similar passage for each document and matching item of `benchmark` (item_id, text).

    The columns are doc_id, text_hash, item_id, start and end (in code points), and similarity. Ties go to
    the earliest passage. Null items, items shorter than one shingle, and null or empty documents never
    match. Documents are not shuffled.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        return _search_passages(
            docs,
            _build_weighted_items(benchmark, rule.shingle_words, scratch),
            rule,
            scratch,
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, contaminated and `passages` (sorted `find_benchmark_passages` results) for each row.

    IDs may be null or duplicated, and duplicate rows are preserved. Other columns are ignored. An empty
    benchmark flags nothing, and empty input returns no rows.
    """
    aggregations = aliased_columns(
        passages="sort_array(collect_set(struct(item_id, start, end, similarity)))"
    )
    matches = (
        find_benchmark_passages(docs, benchmark, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(*aggregations)
    )
    joined = join_null_safe(
        docs.select(*document_key_columns()), matches, DOCUMENT_KEY, "left"
    )
    return joined.select(
        "doc_id",
        *aliased_columns(
            contaminated="passages IS NOT NULL", passages="coalesce(passages, array())"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, keeping all columns.

    If the benchmark fits in one batch, this is a scan filter with no shuffle, however many rows are dropped.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        items = _build_weighted_items(benchmark, rule.shingle_words, scratch)
        if _count_words(items) > rule.part_words:
            return exclude_documents(docs, _search_passages(docs, items, rule, scratch))
        for batch in _iter_item_batches(items, rule.part_words):
            docs = docs.filter(F.size(_matches_column(batch, rule)) == 0)
        return docs


def _search_passages(
    docs: DataFrame, items: DataFrame, rule: MatchConfig, scratch: ScratchFolder
) -> DataFrame:
    word_count = _count_words(items)
    if word_count > rule.part_words and rule.min_similarity > 0:
        size_bytes = min(word_count * _SCREEN_BYTES_PER_WORD, _MOST_SCREEN_BYTES)
        prefilter = ShinglePrefilter(
            _iter_item_batches(items, rule.part_words), rule, size_bytes
        )
        docs = scratch.keep(
            docs.select("doc_id", "text").filter(
                apply_text_udf(prefilter.passes, "boolean")
            )
        )
    match_dfs = [
        create_empty_df(
            docs.sparkSession,
            f"doc_id long, text_hash long, {_MATCH_FIELDS.replace(':', '')}",
        )
    ]
    for batch in _iter_item_batches(items, rule.part_words):
        passages = docs.select(
            *document_key_columns(), inline_outer(_matches_column(batch, rule))
        )
        match_dfs.append(materialise(passages.filter("similarity IS NOT NULL")))
    return union_all(match_dfs)


def _matches_column(items: Sequence[BenchmarkItem], rule: MatchConfig) -> Column:
    return apply_text_udf(
        BenchmarkIndex(items, rule).matches, f"array<struct<{_MATCH_FIELDS}>>"
    )


class ShinglePrefilter:
    """A bitset prefilter over all benchmark shingles, with no false negatives and few false positives.

    A passage with similarity s shares at least a fraction s of its item's weight, and weights are at most 1.
    So its number of bitset hits is at least that shared weight, and at least a fraction s of its shingles.
    If k is the minimum hit count for the lowest-weight item, some k hits lie within k * (2 / s - 1)
    positions. A more saturated bitset only adds false positives.
    """

    def __init__(
        self,
        parts: Iterable[Sequence[BenchmarkItem]],
        rule: MatchConfig,
        size_bytes: int,
    ):
        self._bits = np.zeros(size_bytes, np.uint8)
        self._shingle_words = rule.shingle_words
        min_weights = []
        for items in parts:
            np.bitwise_or.at(self._bits, *self._cells(_tokenise_items(items)))
            min_weights.append(
                min(
                    _sum_shingle_weights(
                        item, Counter(_iter_shingles(item.words, rule.shingle_words))
                    )
                    for item in items
                )
            )
        self._hits = max(1, int(rule.min_similarity * min(min_weights)))
        self._reach = self._hits * (2 / rule.min_similarity - 1)

    def passes(self, texts: Sequence[str]) -> list[bool]:
        """Return one flag per text, False only if the text cannot contain any item."""
        tokens = Tokens(texts, symbols=False)
        byte_offsets, masks = self._cells(tokens)
        hits = np.flatnonzero(self._bits[byte_offsets] & masks)
        span_ends = hits[self._hits - 1 :]
        dense_span_ends = span_ends[span_ends - hits[: len(span_ends)] < self._reach]
        return (
            np.bincount(tokens.owners()[dense_span_ends], minlength=len(texts)) > 0
        ).tolist()

    def _cells(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and bit mask of each shingle."""
        bit_indices = (
            hash_ngrams(tokens.hashes, self._shingle_words)
            % np.uint64(8 * len(self._bits))
        ).astype(np.int64)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)


class BenchmarkIndex:
    """Window fingerprints for a batch of benchmark items, with one Hamming index per window size."""

    def __init__(self, items: Sequence[BenchmarkItem], rule: MatchConfig):
        self._items, self._rule = items, rule
        fingerprints = defaultdict(list)
        self._origins = defaultdict(list)
        tokens = _tokenise_items(items)
        for item_idx, hashes in enumerate(tokens.by_text(tokens.hashes)):
            size = max(size for size in _WINDOW_SIZES if size < len(hashes))
            windows = WindowHasher(hash_ngrams(hashes, 2)).fingerprints(size)
            for offset in sorted({0, len(windows) // 2, len(windows) - 1}):
                fingerprints[size].append(windows[offset])
                self._origins[size].append((item_idx, offset))
        self._indexes = {
            size: HammingIndex(np.array(values), rule.radius)
            for size, values in fingerprints.items()
        }

    def matches(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return each text's best passage per matching item, as (item_id, start, end, similarity)."""
        tokens = Tokens(texts, symbols=False)
        best_matches = [{} for _ in texts]
        for text_idx, item_idx, item_start in sorted(set(self._candidates(tokens))):
            item = self._items[item_idx]
            start = max(item_start, tokens.bounds[text_idx])
            end = min(item_start + len(item.words), tokens.bounds[text_idx + 1])
            similarity = weighted_jaccard_similarity(
                item, tokens.words(start, end), self._rule.shingle_words
            )
            if (
                similarity >= self._rule.min_similarity
                and similarity > best_matches[text_idx].get(item_idx, [-1])[-1]
            ):
                span = (
                    tokens.starts[start] - tokens.origins[text_idx],
                    tokens.ends[end - 1] - tokens.origins[text_idx],
                )
                best_matches[text_idx][item_idx] = (
                    item.item_id,
                    *map(int, span),
                    similarity,
                )
        return [list(text_matches.values()) for text_matches in best_matches]

    def _candidates(self, tokens: Tokens) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, aligned start token) for every window within the radius of an item's."""
        bigrams = hash_ngrams(tokens.hashes, 2)
        text_indices = tokens.owners()
        for batch_start in range(0, len(bigrams), _WINDOW_BATCH_SIZE):
            hasher = WindowHasher(
                bigrams[
                    batch_start : batch_start
                    + _WINDOW_BATCH_SIZE
                    + max(self._indexes)
                    - 1
                ]
            )
            for size, index in self._indexes.items():
                for window_idx, entry_idx in index.search(
                    hasher.fingerprints(size)[:_WINDOW_BATCH_SIZE]
                ):
                    start, (item_idx, offset) = (
                        batch_start + window_idx,
                        self._origins[size][entry_idx],
                    )
                    if text_indices[start] == text_indices[start + size]:
                        yield int(text_indices[start]), item_idx, start - offset


def weighted_jaccard_similarity(
    item: BenchmarkItem, words: Sequence[str], shingle_words: int
) -> float:
    """Return the weighted intersection over union of the item's and the passage's shingles."""
    item_shingles = Counter(_iter_shingles(item.words, shingle_words))
    passage_shingles = Counter(_iter_shingles(words, shingle_words))
    return _sum_shingle_weights(
        item, item_shingles & passage_shingles
    ) / _sum_shingle_weights(item, item_shingles | passage_shingles)


def _sum_shingle_weights(item: BenchmarkItem, shingles: Counter) -> float:
    return sum(
        count * item.weights.get(shingle, 1.0) for shingle, count in shingles.items()
    )


def _tokenise_items(items: Sequence[BenchmarkItem]) -> Tokens:
    return Tokens([" ".join(item.words) for item in items], symbols=False)


def _iter_shingles(words: Sequence[str], length: int) -> Iterator[str]:
    return map(" ".join, zip(*(words[offset:] for offset in range(length))))


def _split_words(texts: Sequence[str]) -> list[list[str]]:
    tokens = Tokens(texts, symbols=False)
    return [
        tokens.words(start, end) for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]


def _build_weighted_items(
    benchmark: DataFrame, shingle_words: int, scratch: ScratchFolder
) -> DataFrame:
    """Build `BenchmarkItem` rows. A shingle in n distinct items gets weight 1 / n to downweight shared instructions."""
    items = benchmark.select(
        col("item_id").cast("long"),
        apply_text_udf(_split_words, "array<string>").alias("words"),
    )
    items = scratch.keep(items).filter(F.size("words") >= max(shingle_words, 2))
    items = items.withColumn("wording", md5(array_join("words", " ")))
    starts_sql = f"sequence(1, size(words) - {shingle_words - 1})"
    shingles_sql = f"array_distinct(transform({starts_sql}, start -> array_join(slice(words, start, {shingle_words}), ' ')))"
    item_shingles = items.selectExpr(
        "wording", f"explode({shingles_sql}) AS shingle"
    ).distinct()
    shared_shingles = build_sized_lookup(
        scratch.keep(item_shingles.groupBy("shingle").count().filter("count > 1"))
    )
    weights = join_lookup(
        item_shingles, shared_shingles, ["shingle"], counts=shared_shingles.rows
    ).groupBy("wording")
    weights = weights.agg(
        *aliased_columns(
            weights="map_from_entries(collect_list(struct(shingle, 1 / count)))"
        )
    )
    return items.join(weights, "wording", "left").select(*BenchmarkItem._fields)


def _count_words(items: DataFrame) -> int:
    return items.agg(F.sum(F.size("words"))).first()[0] or 0


def _iter_item_batches(
    items: DataFrame, max_batch_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield items in batches bounded by word count, fetching one partition at a time."""
    batch, word_count = [], 0
    for row in items.toLocalIterator():
        if batch and word_count + len(row.words) > max_batch_words:
            yield batch
            batch, word_count = [], 0
        batch.append(BenchmarkItem(row.item_id, row.words, row.weights or {}))
        word_count += len(row.words)
    if batch:
        yield batch
