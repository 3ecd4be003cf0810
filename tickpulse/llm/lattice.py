"""Segmentation lattices for computing the marginal probability of words over a subword vocabulary.

Uses the unigram model from Kudo, "Subword regularization" (2018): a segmentation's probability is the product of its
piece probabilities, and a word's probability is the sum over its segmentations.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tickpulse.llm.arrays import (
    byte_lengths,
    concat_bytes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)

_WORD_START = "▁"


def load_piece_weights(model_file: str) -> dict[bytes, float]:
    """Load a SentencePiece model's pieces with weights derived from their scores. A leading space marks a word start.

    Unigram model scores are log probabilities. BPE model scores are negative ranks, which are converted to weights
    using Zipf's law. Pieces with whitespace anywhere but at the start cannot occur in a word and are excluded.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    scores = np.array(model.get_score(piece_ids))
    scores_are_ranks = np.all(scores == np.round(scores))
    weights = (
        1 / (np.minimum(-scores, len(model)) + 10)
        if scores_are_ranks
        else np.exp(scores)
    )
    encoded_pieces = (
        piece.replace(_WORD_START, " ").encode()
        for piece in model.id_to_piece(piece_ids)
    )
    return {
        piece: weight
        for piece, weight in zip(encoded_pieces, weights, strict=True)
        if b" " not in piece[1:]
    }


class Vocabulary:
    """Subword pieces stored in a trie over UTF-8 bytes. Every byte is added as a fallback, so any word can be segmented."""

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        all_weights = Counter(
            dict.fromkeys(
                (bytes([code]) for code in range(256)),
                min(weights.values(), default=1.0),
            )
        )
        all_weights.update(weights)
        self.pieces = pa.array(list(all_weights))
        self.prior = np.array(list(all_weights.values())) / all_weights.total()
        children, terminal_nodes = {}, []
        for piece in all_weights:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._children = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = range(len(all_weights))

    def matches(self, text: np.ndarray) -> np.ndarray:
        """Return the start, end and piece id of every piece occurrence in a byte array of space-prefixed words."""
        padded_text = np.append(text, np.uint8(ord(" ")))
        starts = np.arange(len(text), dtype=np.int32)
        nodes = np.zeros(len(text), np.int64)
        occurrences = [np.empty((3, 0), np.int32)]
        length = 0
        while len(starts):
            nodes = (
                self._children.get_indexer(nodes << 8 | padded_text[starts + length])
                + 1
            )
            active_indices = np.flatnonzero(nodes)
            starts = starts[active_indices]
            nodes = nodes[active_indices]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            match_indices = np.flatnonzero(piece_ids >= 0)
            occurrences.append(
                np.stack(
                    [
                        starts[match_indices],
                        starts[match_indices] + length,
                        piece_ids[match_indices],
                    ]
                )
            )
        return np.concatenate(occurrences, axis=1)


class Lattice:
    """Segmentation lattices for a batch of words, with a state per byte boundary and an arc per piece occurrence."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        prefixed_words = pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        lengths = byte_lengths(prefixed_words)
        starts, ends, self._pieces = vocabulary.matches(
            np.frombuffer(concat_bytes(prefixed_words), np.uint8)
        )
        self._words = owners(lengths)[starts]
        self._sources, self._targets = starts + self._words, ends + self._words
        self._depths = concat_ranges(0, lengths + 1)
        self._firsts = lengths_to_offsets(lengths + 1)[:-1]
        self._lasts = self._firsts + lengths

    def log_likelihoods(self, piece_scores: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each word, given the log probability of each piece."""
        return self._forward(piece_scores[self._pieces])[self._lasts]

    def expected_counts(
        self, piece_scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece using the forward-backward algorithm, weighted by ``word_counts``."""
        weights = piece_scores[self._pieces]
        forward = self._forward(weights)
        backward = _compute_log_path_sums(
            self._lasts,
            self._targets,
            self._sources,
            weights,
            self._depths.max() - self._depths,
        )
        posteriors = np.exp(
            forward[self._sources]
            + weights
            + backward[self._targets]
            - forward[self._lasts][self._words]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(piece_scores)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return _compute_log_path_sums(
            self._firsts, self._sources, self._targets, weights, self._depths
        )


def _compute_log_path_sums(
    start_states: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    depths: np.ndarray,
) -> np.ndarray:
    """Return the log of the total weight of all paths from a start state to each state, vectorized per depth."""
    order = np.argsort(depths[targets] * len(depths) + targets)
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    first_arcs = np.flatnonzero(run_start_mask(targets))
    states = targets[first_arcs]
    state_offsets = [
        *np.flatnonzero(run_start_mask(depths[states])).tolist(),
        len(states),
    ]
    arc_offsets = np.append(first_arcs, len(targets))[state_offsets].tolist()

    log_sums = np.full(len(depths), -np.inf)
    log_sums[start_states] = 0
    for start, end, arc_start, arc_end in zip(
        state_offsets, state_offsets[1:], arc_offsets, arc_offsets[1:], strict=False
    ):
        path_scores = log_sums[sources[arc_start:arc_end]] + weights[arc_start:arc_end]
        log_sums[states[start:end]] = np.logaddexp.reduceat(
            path_scores, first_arcs[start:end] - arc_start
        )
    return log_sums
