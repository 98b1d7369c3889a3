"""Quality filtering: count-based heuristics for short and repetitive texts, and a likelihood ratio for the rest.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted text and one on the
raw corpus, as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Here it is normalised by text length and compared with a threshold, so selection is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quarterbook.llm.corpus import iter_text_batches, apply_text_udf, text_bytes
from quarterbook.llm.tokens import Tokens, hash_ngrams

NUM_HASH_BUCKETS = 1 << 18
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# In nats per n-gram. Negative because, in a clean corpus, text similar to the trusted text scores about zero.
MIN_LOG_RATIO = -0.1

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_log_ratios(
    corpus: DataFrame,
    trusted_docs: DataFrame,
    buckets: int = NUM_HASH_BUCKETS,
    smoothing: float = 20.0,
) -> np.ndarray:
    """Return log(P(bucket | trusted) / P(bucket | corpus)) for each hash bucket, computed over all texts.

    Counts are pre-aggregated per task, so frequent words do not create hot keys. Each bucket gets a
    pseudocount of `smoothing` in the corpus and a proportional one in the trusted texts, which shrinks the
    ratio of rare n-grams towards 1. If either input has no words there is no evidence, and all log ratios are 0.
    """
    text_column = text_bytes().alias("text")
    combined = corpus.select(text_column, lit(0).alias("side")).union(
        trusted_docs.select(text_column, lit(1))
    )
    partial_counts = combined.mapInArrow(
        partial(_count_ngram_buckets, buckets), "bucket long, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = np.zeros((2, buckets))
    raw_counts[totals["bucket"].to_numpy()] = totals["raw"].to_numpy()
    target_counts[totals["bucket"].to_numpy()] = totals["target"].to_numpy()
    if not raw_counts.any() or not target_counts.any():
        return np.zeros(buckets, np.float32)
    return np.log(
        (target_counts * raw_counts.sum() / target_counts.sum() + smoothing)
        / (raw_counts + smoothing)
    ).astype(np.float32)


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add or replace the following quality metric and flag columns. Words are split on ASCII whitespace.

    - n_words, word_chars: number of words and their total length in code points
    - n_symbols: number of characters that are in `SYMBOLS`
    - n_dup_lines: number of non-blank lines that duplicate an earlier line
    - n_repeat_words: number of words covered by a trigram that occurs more than once in the text
    - log_ratio: mean of `log_ratios` over the text's n-grams, or 0 if it has none
    - base_failed: fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` of them repeated
    - kept: not base_failed, and log_ratio is at least `min_log_ratio`

    A null text is treated as empty and fails. Each row is evaluated on its full text alone, without a shuffle.
    """
    count_fields = ", ".join(f"{name}: long" for name in COUNT_COLUMNS)
    metrics = apply_text_udf(
        partial(_compute_quality_metrics, log_ratios),
        f"struct<{count_fields}, log_ratio: double>",
    )
    word_count = metrics["n_words"]
    base_failed = (word_count < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["log_ratio"] >= min_log_ratio),
    }
    return docs.withColumns(
        {**{name: metrics[name] for name in (*COUNT_COLUMNS, "log_ratio")}, **flags}
    )


def _hash_ngrams_to_buckets(
    texts: Sequence[str], buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram of word and symbol tokens."""
    tokens = Tokens(texts, symbols=True)
    text_indices = tokens.owners()
    within_text = text_indices[1:] == text_indices[:-1]
    hashes = np.concatenate([tokens.hashes, hash_ngrams(tokens.hashes, 2)[within_text]])
    return (hashes % np.uint64(buckets)).astype(np.int64), np.concatenate(
        [text_indices, text_indices[1:][within_text]]
    )


def _count_ngram_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, buckets), np.int64)
    for batch in batches:
        for side, side_counts in enumerate(counts):
            for text_batch in iter_text_batches(
                batch["text"].filter(pc.equal(batch["side"], side))
            ):
                np.add.at(
                    side_counts,
                    _hash_ngrams_to_buckets(
                        [text.decode(errors="replace") for text in text_batch], buckets
                    )[0],
                    1,
                )
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "raw": counts[0, nonempty_buckets],
            "target": counts[1, nonempty_buckets],
        }
    )


def _compute_quality_metrics(
    log_ratios: np.ndarray, texts: Sequence[str]
) -> list[tuple]:
    bucket_ids, text_indices = _hash_ngrams_to_buckets(texts, len(log_ratios))
    mean_log_ratios = np.bincount(
        text_indices, log_ratios[bucket_ids], len(texts)
    ) / np.maximum(np.bincount(text_indices, None, len(texts)), 1)

    token_lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    lengths = pc.utf8_length(token_lists.flatten()).to_numpy()
    words = token_lists.flatten().filter(lengths > 0)
    text_indices = token_lists.value_parent_indices().to_numpy()[lengths > 0]
    counts = [
        np.bincount(text_indices, None, len(texts)),
        np.bincount(text_indices, lengths[lengths > 0], len(texts)),
        [sum(map(text.count, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        np.bincount(
            text_indices[_repeated_trigram_mask(words, text_indices)], None, len(texts)
        ),
    ]
    return list(zip(*np.array(counts, np.int64).tolist(), mean_log_ratios.tolist()))


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_trigram_mask(words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in trigrams that repeat within their text. Trigram ids are exact, not hashed."""
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    bigram_ids = pd.factorize(
        (text_indices[starts] * len(word_ids) + word_ids[starts]) * len(word_ids)
        + word_ids[starts + 1]
    )[0]
    trigram_ids = pd.factorize(bigram_ids * len(word_ids) + word_ids[starts + 2])[0]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts] = mask[repeated_starts + 1] = mask[repeated_starts + 2] = True
    return mask
