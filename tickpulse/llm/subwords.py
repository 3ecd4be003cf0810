"""A fastText-style text classifier on averaged embeddings of hashed words, word bigrams and character n-grams.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2016), with subword features
from Bojanowski et al., "Enriching word vectors with subword information" (2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickpulse.llm.arrays import (
    TokenizedTexts,
    code_points,
    hash_ngrams,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix64,
    count_values,
)

BUCKET_BITS = 17
NGRAM_SIZES = (2, 3, 4)

# All bigrams of a repeated word share one bucket, so the learned repetition signal generalizes to any word.
_REPEATED_WORD_BUCKET = 0
_TEXT_START = 1


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes.astype(np.uint64)) >> 64 - BUCKET_BITS).astype(np.int32)


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashed features for a batch of texts. Case and punctuation are preserved because they are strong quality signals.

    Each distinct word maps to its own bucket, with weight 1, and to its character n-gram buckets, whose weights
    have unit L2 norm. ``spellers`` holds the distinct-word index of each entry in ``buckets`` and ``weights``.
    ``pairs`` holds the bucket of the bigram that each token forms with the previous token.
    """

    words: TokenizedTexts
    spellers: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordFeatures:
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        characters, lengths = code_points(
            pc.binary_join_element_wise(" ", words.distinct, " ", "")
        )
        ngram_counts = [np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES]
        starts = lengths_to_offsets(lengths)[:-1]
        ngram_buckets = [
            _hashes_to_buckets(
                hash_ngrams(characters, size)[concat_ranges(starts, count)]
            )
            for size, count in zip(NGRAM_SIZES, ngram_counts, strict=True)
        ]
        word_indices = np.concatenate(
            [np.arange(len(hashes)), *map(owners, ngram_counts)]
        )
        weights = (sum(ngram_counts) ** -0.5).astype(np.float32)[word_indices]
        weights[: len(hashes)] = 1

        token_hashes = hashes[words.codes]
        prev_hashes = np.roll(token_hashes, 1)
        prev_hashes[words.offsets[:-1][words.counts > 0]] = _TEXT_START
        bigram_buckets = np.where(
            prev_hashes == token_hashes,
            _REPEATED_WORD_BUCKET,
            _hashes_to_buckets(mix64(prev_hashes) + token_hashes),
        )
        return cls(
            words,
            word_indices,
            np.concatenate([_hashes_to_buckets(hashes), *ngram_buckets]),
            weights,
            bigram_buckets,
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return each text's weighted sum of ``bucket_values`` divided by its word count, or 0 if it has no words."""
        word_sums = np.bincount(
            self.spellers, bucket_values[self.buckets] * self.weights
        )
        return self.words.totals(
            word_sums[self.words.codes] + bucket_values[self.pairs]
        ) / np.maximum(self.words.counts, 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse feature vector: its distinct buckets and their weights as applied in ``means``."""
        order = np.argsort(self.spellers, kind="stable")
        feature_counts = np.bincount(self.spellers)
        feature_offsets = lengths_to_offsets(feature_counts)
        for start, end in zip(
            self.words.offsets[:-1], self.words.offsets[1:], strict=True
        ):
            word_ids, term_freqs = count_values(self.words.codes[start:end])
            indices = order[
                concat_ranges(feature_offsets[word_ids], feature_counts[word_ids])
            ]
            weights = np.concatenate(
                [
                    self.weights[indices]
                    * np.repeat(term_freqs, feature_counts[word_ids]),
                    np.ones(end - start),
                ]
            )
            buckets, inverse = np.unique(
                np.append(self.buckets[indices], self.pairs[start:end]),
                return_inverse=True,
            )
            yield buckets, (np.bincount(inverse, weights) / max(end - start, 1)).astype(
                np.float32
            )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass
class SubwordModel:
    """An embedding per hash bucket and a softmax layer over each text's mean embedding."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, embedding_dim: int, num_classes: int, seed: int) -> SubwordModel:
        output, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(embedding_dim, num_classes))
        )
        vectors = np.zeros((1 << BUCKET_BITS, embedding_dim), np.float32)
        return cls(
            vectors, output.astype(np.float32), np.zeros(num_classes, np.float32)
        )

    def parameters(self) -> np.ndarray:
        return np.concatenate([self.vectors.ravel(), self.output.ravel(), self.bias])

    def with_parameters(self, parameters: np.ndarray) -> SubwordModel:
        vectors, output, bias = np.split(
            parameters, [self.vectors.size, self.vectors.size + self.output.size]
        )
        return SubwordModel(
            vectors.reshape(self.vectors.shape), output.reshape(self.output.shape), bias
        )

    def descend(
        self,
        examples: Iterable[tuple[np.ndarray, np.ndarray, int]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one SGD step on the log loss for each ``(buckets, weights, label)`` example.

        Embedding updates are divided by the squared L2 norm of the weights, so long and short texts have the same
        effective learning rate.
        """
        for (buckets, weights, label), learning_rate in zip(
            examples, learning_rates, strict=True
        ):
            vectors = self.vectors.take(buckets, axis=0)
            mean = weights @ vectors
            error = -learning_rate * softmax(mean @ self.output + self.bias)
            error[label] += learning_rate
            if len(buckets):
                self.vectors[buckets] = vectors + np.outer(
                    weights / (weights @ weights), self.output @ error
                )
            self.output += np.outer(mean, error) / (100 + mean @ mean)
            self.bias += error / 10

    def projected(self) -> tuple[np.ndarray, np.ndarray]:
        """Return precomputed per-bucket logits and the bias, the only parameters ``predict_probabilities`` needs."""
        return np.ascontiguousarray((self.vectors @ self.output).T), self.bias


def predict_probabilities(
    texts: pa.Array, bucket_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return class probabilities with shape ``(num_classes, num_texts)``."""
    features = SubwordFeatures.of(texts)
    return softmax(
        np.stack([features.means(class_logits) for class_logits in bucket_logits])
        + bias[:, None]
    )
