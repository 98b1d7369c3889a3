"""Vectorised tokenisation and token hashing for batches of texts."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

# Character classes. The first three form words; each ideograph or symbol is a separate token.
LOWER, UPPER, DIGIT, IDEOGRAPH, SYMBOL, SPACE = range(6)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)

# Long texts are tokenised in chunks of about this many characters to limit memory used by intermediate arrays.
_CHUNK_LENGTH = 1 << 16
_WHITE_SPACE_PATTERN = re.compile(r"\s")


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return DIGIT if category[0] == "N" else SYMBOL


# Both tables cover the Basic Multilingual Plane. Higher code points map to the last entry, a caseless symbol.
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(0x10000)], np.uint8
)
_LOWERCASE_OFFSETS = np.array(
    [ord(chr(code).lower()[0]) - code for code in range(0x10000)], np.int32
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of `n` hashes into one n-gram hash."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count]
    for offset in range(1, n):
        combined = combined * np.uint64(_HASH_BASE) + hashes[offset : offset + count]
    return mix64(combined)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into a single array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class SpanHasher:
    """Computes the polynomial hash of any span of an integer sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(symbols) + 1, _HASH_BASE_INVERSE, np.uint64)
        )
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            (symbols.astype(np.uint64) + np.uint64(1)) * powers, out=self._prefixes[1:]
        )

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts])
            * self._inverse_powers[starts]
        )


class Tokens:
    """The ordered tokens of a batch of texts: words, ideographs and, optionally, individual symbols.

    `starts` and `ends` are code point offsets into the joined texts, where text i begins at `origins[i]`
    and spans tokens `bounds[i]` to `bounds[i + 1]`. `hashes` holds full-token hashes, and `stems` holds
    prefix hashes for each length in `stem_lengths`. Both are case-insensitive.
    """

    def __init__(
        self, texts: Sequence[str], symbols: bool, stem_lengths: Sequence[int] = ()
    ):
        self.joined = "\n".join(["", *texts, ""])
        columns = map(
            np.concatenate, zip(*_tokenise_chunks(self.joined, symbols, stem_lengths))
        )
        (
            self.starts,
            self.ends,
            self.first_codes,
            self.first_kinds,
            self.last_kinds,
            self.hashes,
            *self.stems,
        ) = columns
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)

    def __len__(self) -> int:
        return len(self.starts)

    def words(self, start_token: int, end_token: int) -> list[str]:
        """Return the tokens in [start_token, end_token) as lowercase strings."""
        if start_token >= end_token:
            return []
        offset = self.starts[start_token]
        text = (
            _lowercase_code_points(
                _to_code_points(self.joined[offset : self.ends[end_token - 1]])
            )
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        starts = (self.starts[start_token:end_token] - offset).tolist()
        ends = (self.ends[start_token:end_token] - offset).tolist()
        return [text[start:stop] for start, stop in zip(starts, ends)]

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-token values into one array per text."""
        return [values[start:end] for start, end in zip(self.bounds, self.bounds[1:])]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _lowercase_code_points(code_points: np.ndarray) -> np.ndarray:
    return code_points + _LOWERCASE_OFFSETS.take(code_points, mode="clip")


def _tokenise_chunks(
    text: str, symbols: bool, stem_lengths: Sequence[int]
) -> Iterator[list[np.ndarray]]:
    """Yield the `Tokens` columns for each chunk. Like the full text, each chunk begins and ends with whitespace."""
    chunk_start = 0
    while True:
        chunk_end = _WHITE_SPACE_PATTERN.search(
            text, min(chunk_start + _CHUNK_LENGTH, len(text) - 1)
        ).start()
        code_points = _to_code_points(text[chunk_start : chunk_end + 1])
        char_classes = _CHARACTER_CLASSES.take(code_points, mode="clip")
        in_word = char_classes <= DIGIT
        in_token = char_classes <= (SYMBOL if symbols else IDEOGRAPH)
        is_boundary = ~(in_word[1:] & in_word[:-1])
        starts, ends = (
            np.flatnonzero(in_token[1:] & is_boundary) + 1,
            np.flatnonzero(in_token[:-1] & is_boundary) + 1,
        )
        hasher = SpanHasher(_lowercase_code_points(code_points))
        stems = [
            hasher(starts, np.minimum(ends, starts + length)) for length in stem_lengths
        ]
        shape_columns = (
            code_points[starts].astype(np.int32),
            char_classes[starts],
            char_classes[ends - 1],
        )
        yield [
            chunk_start + starts,
            chunk_start + ends,
            *shape_columns,
            hasher(starts, ends),
            *stems,
        ]
        if chunk_end == len(text) - 1:
            return
        chunk_start = chunk_end
