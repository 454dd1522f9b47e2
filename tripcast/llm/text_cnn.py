"""A convolutional text classifier in NumPy (based on Kim, 2014).

Each word is hashed into two of 2**32 buckets: one for the full word and one for its prefix, which
inflected forms share. Buckets that meet the minimum document frequency get an embedding; all others
map to the zero vector. Filters of several widths are convolved over the whole text, followed by
global max pooling and a logistic output layer.

Max pooling propagates the gradient to only one window per filter, so rare but predictive words
would be learned very slowly. The first dimension of each embedding is therefore computed from
counts instead of learned: it is the bucket's smoothed log odds of label 1.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripcast.llm.words import (
    NO_PUNCTUATION,
    Words,
    iter_text_blocks,
    counts_to_offsets,
    concat_ranges,
)

STEM_BYTES = 5
BUCKETS_PER_WORD = 2


@dataclass(frozen=True)
class CnnSettings:
    """CNN hyperparameters. ``max_buckets`` times ``dimensions`` bounds the model size."""

    dimensions: int = 4
    widths: tuple[int, ...] = (1, 3, 5)
    filters_per_width: int = 8
    max_buckets: int = 1 << 18
    min_texts_per_bucket: int = 2
    smoothing: float = 8.0
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return both hash buckets per word and word counts per text, ignoring case and punctuation."""
    words = Words.split(pc.utf8_lower(texts), NO_PUNCTUATION)
    stems = replace(words, ends=np.minimum(words.ends, words.starts + STEM_BYTES))
    return (
        np.column_stack([words.hashes() >> 32, stems.hashes()]).astype(np.uint32),
        words.counts,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class TextCnn:
    """Binary text classifier. Row 0 of ``embeddings`` stays zero for padding and unknown buckets."""

    def __init__(self, buckets: np.ndarray, settings: CnnSettings):
        rng = np.random.default_rng(settings.seed)

        def random_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.buckets = pd.Index(buckets)
        self.embeddings = random_normal(0.01, len(buckets) + 1, settings.dimensions)
        self.embeddings[0] = 0
        self.filters = [
            random_normal(
                0.1,
                width,
                settings.filters_per_width,
                BUCKETS_PER_WORD * settings.dimensions,
            )
            for width in settings.widths
        ]
        for kernel in self.filters:
            log_odds_weights = kernel[:, :, :: settings.dimensions]
            np.abs(log_odds_weights, out=log_odds_weights)
        self.weights = np.zeros(
            (len(self.filters), settings.filters_per_width), np.float32
        )
        self.offsets = np.zeros_like(self.weights)
        self.intercept = np.zeros(1, np.float32)

    def to_bytes(self) -> bytes:
        """Serialise only the model's arrays, so the training task can return them to the driver."""
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> TextCnn:
        model = cls.__new__(cls)
        vars(model).update(pickle.loads(data))
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        buckets, word_counts = _word_buckets(texts)
        return _sigmoid(
            self.logits(self.rows_of(buckets), word_counts).astype(np.float64)
        )

    def logits(self, indices: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return one logit per text, given the concatenated embedding indices of their words."""
        indices, bounds = self._padded(indices, word_counts)
        feature_maps = self._convolve(self.embeddings.take(indices, axis=0))
        return self._weigh(self._features(feature_maps, bounds))

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        return self.buckets.get_indexer(buckets.ravel()).reshape(buckets.shape) + 1

    def _padded(
        self, values: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad each text's per-word values so that no window spans two texts."""
        pad_width = max(len(kernel) for kernel in self.filters)
        bounds = counts_to_offsets(word_counts + 2 * pad_width)
        padded = np.zeros((bounds[-1] + pad_width, BUCKETS_PER_WORD), values.dtype)
        padded[concat_ranges(bounds[:-1] + pad_width, word_counts)] = values
        return padded, bounds

    def _convolve(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return a feature map of shape (filters, windows) for each filter width."""
        vectors = vectors.reshape(len(vectors), -1)
        feature_maps = []
        for kernel in self.filters:
            num_windows = len(vectors) - len(kernel) + 1
            fmap = kernel[0] @ vectors[:num_windows].T
            for shift in range(1, len(kernel)):
                fmap += kernel[shift] @ vectors[shift : shift + num_windows].T
            feature_maps.append(fmap)
        return feature_maps

    def _features(
        self, feature_maps: list[np.ndarray], bounds: np.ndarray
    ) -> np.ndarray:
        """Apply max pooling, bias and ReLU. The result has shape (widths, filters, texts)."""
        pooled = np.stack(
            [np.maximum.reduceat(fmap, bounds[:-1], axis=1) for fmap in feature_maps]
        )
        return np.maximum(pooled + self.offsets[:, :, None], 0)

    def _weigh(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("wf,wft->t", self.weights, features) + self.intercept

    def dense_parameters(self) -> list[np.ndarray]:
        return [self.intercept, self.weights, self.offsets, *self.filters]

    def gradients(
        self, texts: list[np.ndarray], log_odds: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute mean log loss gradients for texts given as embedding indices and log odds.

        Returns the ``dense_parameters`` gradients, the affected embedding indices and their gradients.
        """
        word_counts = np.array([len(text) for text in texts])
        indices, bounds = self._padded(np.concatenate(texts), word_counts)
        vectors = self.embeddings.take(indices, axis=0)
        vectors[:, :, 0] = self._padded(np.concatenate(log_odds), word_counts)[0]
        vectors = vectors.reshape(len(vectors), -1)
        feature_maps = self._convolve(vectors)
        features = self._features(feature_maps, bounds)
        logit_grads = (_sigmoid(self._weigh(features)) - labels) / len(labels)
        pooled_grads = self.weights[:, :, None] * logit_grads * (features > 0)

        dense_grads = [
            logit_grads.sum(keepdims=True),
            features @ logit_grads,
            pooled_grads.sum(axis=2),
        ]
        sparse_indices, sparse_grads = [], []
        for kernel, fmap, grad in zip(self.filters, feature_maps, pooled_grads):
            spans = zip(bounds, bounds[1:])
            max_positions = np.stack(
                [lo + fmap[:, lo:hi].argmax(axis=1) for lo, hi in spans], axis=1
            )
            positions = max_positions + np.arange(len(kernel))[:, None, None]
            dense_grads.append(np.einsum("ft,sftd->sfd", grad, vectors[positions]))
            sparse_indices.append(indices[positions].ravel())
            sparse_grads.append(
                np.einsum("ft,sfd->sftd", grad, kernel).reshape(
                    len(sparse_indices[-1]), -1
                )
            )
        return dense_grads, np.concatenate(sparse_indices), np.concatenate(sparse_grads)


class _Adam:
    """Adam optimiser (Kingma and Ba) with the default decay rates. Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self.parameters = parameters
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]
        self.steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, mean, mean_sq, grad in zip(
            self.parameters, self.means, self.squares, gradients
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad * grad - mean_sq)
            param -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-8)


def _select_frequent_buckets(
    texts: list[np.ndarray], settings: CnnSettings
) -> np.ndarray:
    distinct_per_text = np.concatenate([pd.unique(text.ravel()) for text in texts])
    buckets, doc_freqs = np.unique(distinct_per_text, return_counts=True)
    top_indices = np.argsort(-doc_freqs, kind="stable")[: settings.max_buckets]
    return buckets[top_indices[doc_freqs[top_indices] >= settings.min_texts_per_bucket]]


def _log_odds(
    texts: list[np.ndarray], labels: np.ndarray, num_embeddings: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each embedding row's smoothed log odds ratio for label 1 from document frequencies.

    Also returns leave-one-out log odds for each label. Training uses these to avoid target leakage:
    otherwise a training text's own rare words would reveal its label.
    """
    doc_freqs = np.zeros((2, num_embeddings))
    for text, label in zip(texts, labels):
        doc_freqs[label, text] += 1
    prior = smoothing * np.array([[1 - labels.mean()], [labels.mean()]])
    doc_freqs[:, 0] = 0
    log_freqs = np.log1p(doc_freqs / prior)
    loo_log_freqs = np.log1p(np.maximum(doc_freqs - 1, 0) / prior)
    loo_log_odds = np.array(
        [log_freqs[1] - loo_log_freqs[0], loo_log_freqs[1] - log_freqs[0]], np.float32
    )
    return log_freqs[1] - log_freqs[0], loo_log_odds


def train(
    texts: pa.Array, labels: np.ndarray, settings: CnnSettings = CnnSettings()
) -> TextCnn:
    """Train the classifier on class-balanced mini-batches.

    If either class is missing, returns a constant model: every text scores about 1 if all labels
    are 1, and about 0 otherwise.
    """
    labels = labels.astype(np.int8)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        constant_model = TextCnn(np.zeros(0, np.uint32), settings)
        constant_model.intercept[:] = 10 if labels.any() else -10
        return constant_model

    encoded = []
    for buckets, word_counts in map(_word_buckets, iter_text_blocks(texts)):
        encoded += np.split(buckets, np.cumsum(word_counts)[:-1])
    model = TextCnn(_select_frequent_buckets(encoded, settings), settings)
    for text in encoded:
        text[:] = model.rows_of(text)

    log_odds, loo_log_odds = _log_odds(
        encoded, labels, len(model.embeddings), settings.smoothing
    )
    rng = np.random.default_rng(settings.seed)
    optimiser = _Adam(model.dense_parameters())
    for decay in np.linspace(1, 0.1, settings.steps):
        batch = np.concatenate(
            [rng.choice(idx, settings.batch_size // 2) for idx in class_indices]
        )
        dense_grads, sparse_indices, sparse_grads = model.gradients(
            [encoded[i] for i in batch],
            [loo_log_odds[labels[i]][encoded[i]] for i in batch],
            labels[batch],
        )
        optimiser.step(dense_grads, decay * settings.learning_rate)
        np.subtract.at(
            model.embeddings, sparse_indices, settings.embedding_rate * sparse_grads
        )
        model.embeddings[0] = 0
    model.embeddings[:, 0] = log_odds
    return model
