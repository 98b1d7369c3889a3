"""Per-task routines for `repeats`: splitting texts into segments and scanning their suffix arrays.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the shorter fixed-length
substring with the lowest hash, so identical windows have the same anchor regardless of position
(Schleimer et al., "Winnowing", 2003). A segment is the text covered by consecutive windows sharing an anchor.

The scan is the bottom-up LCP-interval tree traversal from Abouelhoda, Kurtz and Ohlebusch,
"Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quarterbook.llm.tokens import SpanHasher, concat_ranges

# Sentinel for a suffix with no preceding byte, or an interval whose suffixes have different preceding bytes.
LEFT_DIVERSE = -1

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, start offset, length and anchor hash."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


class EnhancedSuffixArray(NamedTuple):
    """Sorted suffixes with their longest common prefix (LCP) array, `shared`, and their preceding bytes."""

    segments: np.ndarray
    offsets: np.ndarray
    shared: np.ndarray
    left_bytes: np.ndarray


class RepeatOccurrences(NamedTuple):
    """One entry per maximal repeat and containing segment. Each repeat's earliest entry comes first."""

    repeats: np.ndarray
    lengths: np.ndarray
    segments: np.ndarray
    offsets: np.ndarray


def split_into_segments(
    texts: Sequence[bytes], window: int, anchor_bytes: int
) -> Segments:
    """Split texts into segments such that every window belongs to exactly one segment."""
    text_lengths = np.array([len(text) for text in texts])
    text_ends = np.cumsum(text_lengths)
    text_starts = text_ends - text_lengths
    has_full_window = text_lengths >= window
    change_positions, anchors = _find_anchor_changes(
        np.frombuffer(b"".join(texts), np.uint8), window, anchor_bytes
    )
    boundaries = np.sort(
        np.concatenate(
            [
                change_positions,
                text_starts[has_full_window],
                text_ends[has_full_window] - window + 1,
            ]
        )
    )
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    text_indices = np.searchsorted(text_ends, starts, "right")
    is_valid = (window_counts > 0) & (starts + window <= text_ends[text_indices])
    starts = starts[is_valid]
    text_indices = text_indices[is_valid]
    anchors = anchors[np.searchsorted(change_positions, starts, "right") - 1].view(
        np.int64
    )
    return Segments(
        text_indices,
        starts - text_starts[text_indices],
        window_counts[is_valid] + window - 1,
        anchors,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchor hashes of windows whose anchor position differs from the previous window's."""
    change_positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    previous_position = -1
    candidates_per_window = window - anchor_bytes + 1
    for chunk_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + window - 1]
        hashes = SpanHasher(chunk)(
            slice(0, len(chunk) - anchor_bytes + 1), slice(anchor_bytes, None)
        )
        # Pack the position into the low bits so the minimum also gives the argmin, with the leftmost breaking ties.
        rolling_min = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < candidates_per_window:
            step = min(width, candidates_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchor_positions = (rolling_min & _POSITION_MASK).view(np.int64)
        change_indices = np.flatnonzero(
            np.diff(anchor_positions, prepend=previous_position - chunk_start) != 0
        )
        change_positions.append(change_indices + chunk_start)
        anchors.append(hashes[anchor_positions[change_indices]])
        previous_position = chunk_start + anchor_positions[-1]
    return np.concatenate(change_positions), np.concatenate(anchors)


def build_enhanced_suffix_array(
    segments: Sequence[bytes],
    bucket_ids: np.ndarray,
    has_duplicates: np.ndarray,
    window: int,
) -> EnhancedSuffixArray:
    """Build a suffix array of the distinct segments' suffixes of at least `window` bytes, sorted within each bucket.

    A segment flagged in `has_duplicates` represents two or more copies, so its full-length suffix is added twice.
    A bucket's only segment shares no window with any other segment, so its shorter suffixes are omitted.
    """
    segment_lengths = np.array([len(segment) for segment in segments])
    width = int(segment_lengths.max())
    data = np.frombuffer(b"".join([*segments, bytes(width)]), np.uint8)
    suffix_counts = np.where(
        np.bincount(bucket_ids)[bucket_ids] > 1, segment_lengths - window + 1, 1
    )
    segment_ids, offsets = np.repeat(
        np.arange(len(segment_lengths)), suffix_counts
    ), concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
    # Order shorter suffixes first so the stable sort distinguishes padding from zero bytes in the text.
    order = np.argsort(
        bucket_ids[segment_ids] * (width + 1) + segment_lengths[segment_ids] - offsets,
        kind="stable",
    )
    segment_ids, offsets = segment_ids[order], offsets[order]
    positions, lengths = (np.cumsum(segment_lengths) - segment_lengths)[
        segment_ids
    ] + offsets, segment_lengths[segment_ids] - offsets

    keys = np.empty((len(positions), 4 + width), np.uint8)
    keys[:, :4] = bucket_ids[segment_ids].astype(">u4").view(np.uint8).reshape(-1, 4)
    keys[:, 4:] = (
        sliding_window_view(data, width)[positions]
        * np.tri(width + 1, width, -1, np.uint8)[lengths]
    )
    order = np.argsort(keys.view(f"S{4 + width}").ravel(), kind="stable")
    keys, segment_ids, offsets, positions, lengths = (
        column[order] for column in (keys, segment_ids, offsets, positions, lengths)
    )

    mismatches = np.ones((len(keys) - 1, 4 + width + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[:, :-1])
    lcp = np.append(
        0,
        np.clip(
            mismatches.argmax(axis=1) - 4, 0, np.minimum(lengths[1:], lengths[:-1])
        ),
    )
    left_bytes = np.where(
        offsets > 0, data[positions - 1].astype(np.int16), LEFT_DIVERSE
    )
    suffix_indices = np.repeat(
        np.arange(len(keys)), 1 + (has_duplicates[segment_ids] & (offsets == 0))
    )
    lcp = np.where(
        np.diff(suffix_indices, prepend=-1) == 0,
        lengths[suffix_indices],
        lcp[suffix_indices],
    )
    return EnhancedSuffixArray(
        segment_ids[suffix_indices],
        offsets[suffix_indices],
        lcp,
        left_bytes[suffix_indices],
    )


def iter_maximal_intervals(
    lcp: Sequence[int], left_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, start, end) for each LCP interval whose suffixes do not all have the same preceding byte.

    An interval's common prefix cannot be extended to the right. If it cannot be extended to the left
    either, it is a maximal repeat, and the suffixes in [start, end) are all of its occurrences.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for end, (next_lcp, left_byte) in enumerate(zip([*lcp[1:], 0], left_bytes), 1):
        start = end - 1
        while stack[-1][0] > next_lcp:
            length, start, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else LEFT_DIVERSE
            if left_byte == LEFT_DIVERSE:
                yield length, start, end
        if stack[-1][0] < next_lcp:
            stack.append([next_lcp, start, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = LEFT_DIVERSE


def find_maximal_repeats(
    suffix_array: EnhancedSuffixArray, window: int
) -> RepeatOccurrences:
    """Find every maximal repeat of at least `window` bytes and all the segments that contain it."""
    lcp = np.where(suffix_array.shared >= window, suffix_array.shared, 0)
    # Prune subtrees whose suffixes all have the same preceding byte, as they contain no maximal repeat.
    subtree_ids = np.cumsum(lcp == 0)
    left_bytes = suffix_array.left_bytes
    is_left_diverse = (lcp > 0) & (
        (left_bytes != np.roll(left_bytes, 1)) | (left_bytes == LEFT_DIVERSE)
    )
    candidate_indices = np.flatnonzero(
        np.bincount(subtree_ids, is_left_diverse)[subtree_ids]
    )
    intervals = list(
        iter_maximal_intervals(
            lcp[candidate_indices].tolist(), left_bytes[candidate_indices].tolist()
        )
    )
    lengths, starts, ends = np.array(intervals, np.int64).reshape(-1, 3).T

    suffix_indices = candidate_indices[concat_ranges(starts, ends - starts)]
    repeat_ids = np.repeat(np.arange(len(lengths)), ends - starts)
    occurrences = np.stack(
        [
            suffix_array.offsets[suffix_indices],
            suffix_array.segments[suffix_indices],
            repeat_ids,
        ]
    )
    occurrences = occurrences[:, np.lexsort(occurrences)]
    offsets, segment_ids, repeat_ids = occurrences[
        :, np.diff(occurrences, prepend=-1).any(axis=0)
    ]
    return RepeatOccurrences(repeat_ids, lengths[repeat_ids], segment_ids, offsets)
