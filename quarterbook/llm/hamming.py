"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quarterbook.llm.tokens import concat_ranges

# Per-bit counters are one byte wide, which limits the window size.
MAX_WINDOW_SIZE = 255

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20


class WindowHasher:
    """Compute the SimHash of every sliding window over 64-bit features, at a cost independent of window size."""

    def __init__(self, features: np.ndarray):
        # Eight one-byte counters are packed into each uint64. They overflow into each other, but the carries
        # cancel when two prefix sums are subtracted, as long as the true counts fit in a byte.
        self._sums = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=self._sums[1:],
        )

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the bitwise majority of each window of `window_size` features."""
        counts = (self._sums[window_size:] - self._sums[:-window_size]).view(np.uint8)
        return np.packbits(counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing, based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space" (2012).

    Each fingerprint is split into four blocks. Two fingerprints within Hamming distance `radius` are within
    `radius // 4` in at least one block. Each block is therefore indexed under all values within that
    distance, and four direct lookups find every fingerprint within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        buckets = (self._cells(fingerprints)[:, None] ^ flip_masks).ravel()
        self._counts = np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES).astype(
            np.int32
        )
        self._filled = self._counts > 0
        self._firsts = (np.cumsum(self._counts) - self._counts).astype(np.int32)
        self._entries = (
            np.argsort(buckets, kind="stable") // (_BLOCKS * len(flip_masks))
        ).astype(np.int32)
        self._probes_at_once = max(
            1, _CANDIDATE_BATCH_SIZE // max(1, int(self._counts.max()))
        )

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query index, fingerprint index) for every pair within the radius, once per matching block."""
        buckets = self._cells(queries)
        hits = np.flatnonzero(self._filled.take(buckets))
        for batch_start in range(0, len(hits), self._probes_at_once):
            probes = hits[batch_start : batch_start + self._probes_at_once]
            probed_buckets = buckets.take(probes)
            counts = self._counts.take(probed_buckets)
            query_indices = np.repeat(probes // _BLOCKS, counts)
            entries = self._entries.take(
                concat_ranges(self._firsts.take(probed_buckets), counts)
            )
            within_radius = (
                np.bitwise_count(
                    queries.take(query_indices) ^ self._fingerprints.take(entries)
                )
                <= self._radius
            )
            yield from zip(
                query_indices[within_radius].tolist(), entries[within_radius].tolist()
            )

    @staticmethod
    def _cells(fingerprints: np.ndarray) -> np.ndarray:
        """Return the bucket index of each fingerprint block, in a single table covering all four blocks."""
        return fingerprints.view(np.uint16) + np.tile(
            np.arange(_BLOCKS) * _BLOCK_VALUES, len(fingerprints)
        )
