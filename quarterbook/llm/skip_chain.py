"""A skip-chain conditional random field (CRF) for tagging PII.

Following Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities" (2004), each
token is connected to its neighbours and to the previous and next mention of a similar token in the text.
All skip edges share one potential. They introduce cycles, so marginals are approximated with loopy belief
propagation, which propagates labels from unambiguous mentions to those without local evidence.

Label 0 means non-PII. Its unary and pairwise scores are fixed at 0, so a token that is confidently
non-PII sends uniform messages. Messages therefore only need to be computed where beliefs change.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd

from quarterbook.llm.learning import Adam, iter_minibatch_indices
from quarterbook.llm.pii_patterns import (
    ENTITY_TYPES,
    Example,
    Span,
    is_card,
    is_octet,
    is_plausible_entity,
    find_pattern_spans,
)
from quarterbook.llm.tokens import DIGIT, SYMBOL, UPPER, Tokens, mix64

# The four edge directions of a token. Flipping the lowest bit gives the reverse direction.
LEFT, RIGHT, EARLIER, LATER = range(4)

# Maps each token attribute to the relative offsets at which it is used as a feature.
_FEATURE_TEMPLATES = {
    "word": (0,),
    "shape": (-2, -1, 0, 1, 2),
    "shapes": (-5, -3, -1, 0, 1, 3, 5),
    "after_word": (-1, 0, 3),
    "after_words": (-2, -1, 0),
    "pattern": (0,),
}
_CONTEXT_RADIUS = 5
_NAME_TYPE_INDEX = ENTITY_TYPES.index("name")

# Tokens are similar if they share a case-insensitive prefix of this length.
_STEM_LENGTH = 6
_MIN_FEATURE_COUNT = 4
_TOLERANCE = 0.05
_EXTRA_SWEEPS = 30


def _tokenise(texts: Sequence[str]) -> Tokens:
    return Tokens(texts, symbols=True, stem_lengths=[_STEM_LENGTH])


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Convert entity label scores to probabilities over all labels, prepending a zero score for label 0."""
    scores = np.concatenate([np.zeros((len(scores), 1)), scores], axis=1)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _compute_potential(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.pad(scores.astype(np.float64), ((1, 0), (1, 0))))


class BeliefPropagation:
    """Sum-product message passing over a batch of tokenised texts, in log-odds relative to label 0."""

    def __init__(
        self,
        unary: np.ndarray,
        text_indices: np.ndarray,
        chain: np.ndarray,
        skip: np.ndarray,
    ):
        self.scores = unary
        self._potentials = [
            _compute_potential(scores) for scores in (chain.T, chain, skip.T, skip)
        ]
        self._inbox = np.zeros((4, *unary.shape), unary.dtype)
        self._neighbours = np.full((4, len(unary)), -1)
        sources = np.flatnonzero(text_indices[1:] == text_indices[:-1])
        self.connect(RIGHT, sources, sources + 1)

    def connect(self, edge: int, tokens: np.ndarray, neighbours: np.ndarray) -> None:
        self._neighbours[edge, tokens], self._neighbours[edge ^ 1, neighbours] = (
            neighbours,
            tokens,
        )

    def propagate(
        self, active: np.ndarray, sweeps: int, tolerance: float = _TOLERANCE
    ) -> None:
        """Propagate messages from the active tokens until convergence, for at most `sweeps` iterations."""
        for _ in range(sweeps):
            if not len(active):
                return
            changed = [active[:0]]
            for edge, potential in enumerate(self._potentials):
                senders = active[self._neighbours[edge, active] >= 0]
                if len(senders):
                    targets = self._neighbours[edge, senders]
                    message = self._without(edge, senders) @ potential
                    delta = (
                        np.log(message[:, 1:] / message[:, :1])
                        - self._inbox[edge ^ 1, targets]
                    )
                    self._inbox[edge ^ 1, targets] += delta
                    self.scores[targets] += delta
                    changed.append(targets[np.abs(delta).max(axis=1) > tolerance])
            active = pd.unique(np.concatenate(changed))

    def pair_gradient(self, edge: int, one_hot_labels: np.ndarray) -> np.ndarray:
        """Return expected minus observed label pair counts, summed over all edges of the given direction."""
        tokens = np.flatnonzero(self._neighbours[edge] >= 0)
        neighbours = self._neighbours[edge, tokens]
        potential = self._potentials[edge]
        source_beliefs = self._without(edge, tokens)
        target_beliefs = self._without(edge ^ 1, neighbours)
        expected = potential * (
            (
                source_beliefs
                / ((source_beliefs @ potential) * target_beliefs).sum(
                    axis=1, keepdims=True
                )
            ).T
            @ target_beliefs
        )
        return expected[1:, 1:] - one_hot_labels[tokens].T @ one_hot_labels[neighbours]

    def _without(self, edge: int, tokens: np.ndarray) -> np.ndarray:
        """Return the tokens' beliefs excluding the incoming message on `edge` (the cavity distribution)."""
        return _softmax(self.scores[tokens] - self._inbox[edge, tokens])


class SkipChainCrf:
    """Skip-chain CRF PII tagger. Until `fit` is called, it returns only the pattern matches."""

    def __init__(self):
        self._vocabularies = {
            name: pd.Index(np.empty(0, np.uint64)) for name in _FEATURE_TEMPLATES
        }
        self._weights = self._new_weights()
        self._bias = np.full(len(ENTITY_TYPES), -6, np.float32)
        self.chain, self.skip = (
            4 * np.eye(len(ENTITY_TYPES), dtype=np.float32) for _ in range(2)
        )

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's (entity_type, start, end, is_pattern_match), sorted by start, then `ENTITY_TYPES` order.

        Pattern matches are used as CRF features and are always included. A plausible CRF prediction is
        added unless it lies within a pattern match or overlaps one of the same entity type.
        """
        tokens = _tokenise(texts)
        pattern_spans = [find_pattern_spans(text) for text in texts]
        spans_by_text = [[(*span, True) for span in spans] for spans in pattern_spans]
        pattern_labels = _spans_to_labels(tokens, pattern_spans)
        scores = self._infer(
            tokens,
            self._number(tokens, _extract_token_attributes(tokens, pattern_labels)),
        ).scores
        for text_index, label, first, last in _decode_label_runs(tokens, scores):
            entity_type = ENTITY_TYPES[label - 1]
            overlapping_labels = pattern_labels[first : last + 1]
            start, end = (
                int(position - tokens.origins[text_index])
                for position in (tokens.starts[first], tokens.ends[last])
            )
            if (
                not overlapping_labels.all()
                and label not in overlapping_labels
                and is_plausible_entity(entity_type, texts[text_index][start:end])
            ):
                spans_by_text[text_index].append((entity_type, start, end, False))
        return [
            sorted(spans, key=lambda span: (span[1], ENTITY_TYPES.index(span[0])))
            for spans in spans_by_text
        ]

    def fit(
        self, examples: Sequence[Example], epochs: int = 3, batch_size: int = 50
    ) -> SkipChainCrf:
        """Fit to annotated texts by maximum likelihood, using the beliefs as approximate marginals.

        Pattern features are masked for half the texts so that the model also learns the surface forms.
        """
        batches = []
        for batch_start in range(0, len(examples), batch_size):
            texts, spans = zip(*examples[batch_start : batch_start + batch_size])
            tokens = _tokenise(texts)
            pattern_spans = [
                find_pattern_spans(text) if text_index % 2 else []
                for text_index, text in enumerate(texts)
            ]
            batches.append(
                (
                    tokens,
                    _extract_token_attributes(
                        tokens, _spans_to_labels(tokens, pattern_spans)
                    ),
                    _spans_to_labels(tokens, spans),
                )
            )
        for name in _FEATURE_TEMPLATES if batches else ():
            values, counts = np.unique(
                np.concatenate([attributes[name] for _, attributes, _ in batches]),
                return_counts=True,
            )
            self._vocabularies[name] = pd.Index(values[counts >= _MIN_FEATURE_COUNT])
        self._weights = self._new_weights()
        steps = epochs * len(batches)
        optimiser = Adam(
            [*self._weights.values(), self._bias, self.chain, self.skip], 0.1, steps
        )
        for (batch_index,) in iter_minibatch_indices(
            len(batches), 1, steps, np.random.default_rng(0)
        ):
            optimiser.step(self._gradients(*batches[batch_index]))
            # Names look like other capitalised words, so constrain their shape weights to be non-positive.
            for (attribute, _), weights in self._weights.items():
                if attribute in ("shape", "shapes"):
                    weights[:, _NAME_TYPE_INDEX] = np.minimum(
                        weights[:, _NAME_TYPE_INDEX], 0
                    )
        return self

    def _new_weights(self) -> dict[tuple[str, int], np.ndarray]:
        """Create a zero weight matrix per (attribute, offset). Row 0 is reserved for out-of-vocabulary values."""
        return {
            (name, offset): np.zeros(
                (len(self._vocabularies[name]) + 1, len(ENTITY_TYPES)), np.float32
            )
            for name, offsets in _FEATURE_TEMPLATES.items()
            for offset in offsets
        }

    def _number(
        self, tokens: Tokens, attributes: dict[str, np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the tokens' row indices into each weight matrix, in order."""
        context_window = _ContextWindow(tokens)
        for name, offsets in _FEATURE_TEMPLATES.items():
            yield from context_window(
                self._vocabularies[name].get_indexer(attributes[name]) + 1, offsets
            )

    def _infer(
        self, tokens: Tokens, feature_indices: Iterable[np.ndarray]
    ) -> BeliefPropagation:
        """Run belief propagation on the linear chain, add skip edges for candidate tokens, then propagate again."""
        unary = np.tile(self._bias, (len(tokens), 1))
        text_indices = tokens.owners()
        for indices, weights in zip(feature_indices, self._weights.values()):
            unary += weights.take(indices, axis=0)
        beliefs = BeliefPropagation(unary, text_indices, self.chain, self.skip)
        # A run of tokens can only outscore label 0 if one of them does so given the maximum transition score.
        beliefs.propagate(
            _find_tokens_above_threshold(unary, -max(self.chain.max(), 0)),
            _EXTRA_SWEEPS,
        )

        candidates = _find_tokens_above_threshold(beliefs.scores, -1)
        first_classes = tokens.first_kinds
        lengths = tokens.ends - tokens.starts
        is_linkable = ((first_classes == UPPER) & (lengths > 1)) | (
            (first_classes == DIGIT) & (lengths > 3)
        )
        if is_linkable[candidates].any():
            keys = tokens.stems[0] + text_indices.astype(np.uint64)
            mentions = np.flatnonzero(is_linkable)
            mentions = mentions[
                np.isin(keys[mentions], keys[candidates[is_linkable[candidates]]])
            ]
            mentions = mentions[np.argsort(keys[mentions], kind="stable")]
            has_same_key = keys[mentions[1:]] == keys[mentions[:-1]]
            beliefs.connect(
                LATER, mentions[:-1][has_same_key], mentions[1:][has_same_key]
            )
            beliefs.propagate(
                mentions,
                _EXTRA_SWEEPS + int(np.unique_counts(keys[mentions]).counts.max()),
            )
        return beliefs

    def _gradients(
        self, tokens: Tokens, attributes: dict[str, np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        feature_indices = list(self._number(tokens, attributes))
        one_hot_labels = np.eye(len(ENTITY_TYPES) + 1)[labels, 1:]
        beliefs = self._infer(tokens, feature_indices)
        errors = (_softmax(beliefs.scores)[:, 1:] - one_hot_labels).astype(np.float32)
        error_indices = _find_tokens_above_threshold(np.abs(errors), 1e-4)
        gradients = [1e-4 * weights for weights in self._weights.values()]
        for indices, gradient in zip(feature_indices, gradients):
            np.add.at(gradient, indices[error_indices], errors[error_indices])
        skip_gradient = beliefs.pair_gradient(LATER, one_hot_labels)
        return [
            *gradients,
            errors.sum(axis=0),
            beliefs.pair_gradient(RIGHT, one_hot_labels),
            skip_gradient + skip_gradient.T,
        ]


class _ContextWindow:
    """Looks up per-token values at relative offsets, zero-padded at text boundaries."""

    def __init__(self, tokens: Tokens):
        self._places = np.arange(len(tokens)) + _CONTEXT_RADIUS * tokens.owners()
        self._size = len(tokens) + _CONTEXT_RADIUS * (len(tokens.bounds) + 1)

    def __call__(
        self, values: np.ndarray, offsets: Sequence[int]
    ) -> Iterator[np.ndarray]:
        padded = np.zeros(self._size, values.dtype)
        padded[_CONTEXT_RADIUS:][self._places] = values
        return (
            padded[_CONTEXT_RADIUS + offset :].take(self._places) if offset else values
            for offset in offsets
        )


def _find_tokens_above_threshold(scores: np.ndarray, threshold: float) -> np.ndarray:
    """Return the indices of tokens with any score above the threshold."""
    return pd.unique(np.flatnonzero(scores > threshold) // scores.shape[1])


def _spans_to_labels(
    tokens: Tokens, spans_by_text: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Convert spans to per-token labels, using the last span that overlaps each token."""
    labels = np.zeros(len(tokens), np.int64)
    for text_start, spans in zip(tokens.origins, spans_by_text):
        for entity_type, start, end in spans:
            start_token = tokens.ends.searchsorted(text_start + start, "right")
            end_token = tokens.starts.searchsorted(text_start + end)
            labels[start_token:end_token] = ENTITY_TYPES.index(entity_type) + 1
    return labels


def _extract_token_attributes(
    tokens: Tokens, pattern_labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each attribute for every token. Word shapes encode a token's form rather than its letters."""
    first_classes = tokens.first_kinds
    last_classes = tokens.last_kinds
    lengths = tokens.ends - tokens.starts
    shape_detail = np.where(first_classes == SYMBOL, tokens.first_codes, lengths > 1)
    for token_index in np.flatnonzero(first_classes == DIGIT).tolist():
        digits = tokens.joined[tokens.starts[token_index] : tokens.ends[token_index]]
        shape_detail[token_index] = 2 * min(len(digits), 20) + (
            is_octet(digits) if len(digits) < 12 else is_card(digits)
        )
    no_space_before = np.append(False, tokens.starts[1:] == tokens.ends[:-1])[
        : len(tokens)
    ]
    shapes = mix64(
        (
            ((shape_detail * 8 + first_classes) * 8 + last_classes) * 2
            + no_space_before
            + 1
        ).astype(np.uint64)
    )
    context_window = _ContextWindow(tokens)
    (previous_shape, next_shape), (second_previous_word, previous_word) = (
        context_window(shapes, (-1, 1)),
        context_window(tokens.hashes, (-2, -1)),
    )
    return {
        "word": tokens.hashes + (first_classes == UPPER),
        "shape": shapes,
        "shapes": shapes + 3 * previous_shape + 9 * next_shape,
        "after_word": shapes + previous_word,
        "after_words": shapes + previous_word + 3 * second_previous_word,
        "pattern": pattern_labels.astype(np.uint64),
    }


def _decode_label_runs(tokens: Tokens, scores: np.ndarray) -> list[list[int]]:
    """Return (text index, label, first token, last token) for each run of the same non-zero predicted label."""
    tagged = _find_tokens_above_threshold(scores, 0)
    labels = scores[tagged].argmax(axis=1) + 1
    text_indices = tokens.bounds.searchsorted(tagged, "right") - 1
    is_boundary = (
        (np.diff(tagged) > 1) | (np.diff(labels) != 0) | (np.diff(text_indices) != 0)
    )
    is_run_start = np.append(True, is_boundary)[: len(tagged)]
    is_run_end = np.append(is_boundary, True)[: len(tagged)]
    return np.stack(
        [
            text_indices[is_run_start],
            labels[is_run_start],
            tagged[is_run_start],
            tagged[is_run_end],
        ],
        axis=1,
    ).tolist()
