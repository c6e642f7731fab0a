"""A convolutional network over hashed word embeddings, with max pooling (Kim, 2014).

A word's vector is the sum of the embeddings of the word and of a few stems (prefixes shared by
inflected forms). All are hashed to 32 bits. Only buckets seen in training are stored; the rest are
zero. A small hash table would cause too many collisions: under max pooling, a single benign word
that collides with a toxic one makes the whole text a false positive.
"""

import math
from array import array
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd

from carrel.llm.batches import chunk_text
from carrel.llm.training import Sample
from carrel.llm.words import WordBatch, mix64

_STEM_LENGTHS = (4, 6, 8)
_BATCH_SIZE = 16
_MIN_TRAINING_SAMPLES = 10_000


@dataclass(frozen=True)
class CnnSettings:
    """Hyperparameters for the network architecture and training."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    learning_rate: float = 0.3
    word_dropout: float = 0.25
    seed: int = 0


class TextCnn:
    """Scores texts from 0 to 1 using each filter's maximum activation over the whole text."""

    def __init__(self, buckets: np.ndarray, priors: np.ndarray, settings: CnnSettings):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._buckets = pd.Index(buckets)
        self._span = int(widths.max())
        # Row 0 is reserved for padding and out-of-vocabulary words, and stays zero.
        shape = len(buckets) + 1, settings.dimensions
        self._embeddings = 0.02 * rng.standard_normal(shape, np.float32)
        self._embeddings[0], self._embeddings[1:, 0] = 0, priors
        # All filters are stored at the maximum width; narrower ones are zero-padded.
        self._taps = (np.arange(self._span)[:, None] < widths)[:, :, None]
        filters = rng.normal(0, 0.3, (self._span, len(widths), settings.dimensions))
        filters[:, :, 0] = 0
        filters[0, :: settings.filters_per_width, 0] = 1
        self._filters = (filters * self._taps).astype(np.float32)
        self._filter_biases = np.zeros(len(widths), np.float32)
        self._weights = np.where(filters[0, :, 0], 1, rng.normal(0, 0.3, len(widths)))
        self._bias = 0.0

    @classmethod
    def fit(cls, sample: Sample, settings: CnnSettings = CnnSettings()) -> "TextCnn":
        """Train with stochastic gradient descent. If the sample is empty, every score is 0.5."""
        model = cls(*_compute_bucket_priors(sample), settings)
        encoded_texts = [model._rows(_text_to_buckets(text)) for text in sample.texts]
        rng = np.random.default_rng(settings.seed)
        steps = sample.draws(settings.epochs, _MIN_TRAINING_SAMPLES) // _BATCH_SIZE
        for step in range(steps):
            batch = rng.integers(len(encoded_texts), size=_BATCH_SIZE)
            indices = np.concatenate([encoded_texts[i] for i in batch])
            # Word dropout lets the model learn a text's weaker signals as well as its strongest.
            indices[rng.random(len(indices)) < settings.word_dropout] = 0
            counts = np.array([len(encoded_texts[i]) for i in batch])
            lr = settings.learning_rate * (1 - step / steps)
            model._learn(indices, counts, sample.labels[batch], lr)
        return model

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        return self._output(
            self._pooled(texts) if len(texts) > 1 else self._pooled_in_parts(texts[0])
        )

    def _pooled(self, texts: list[bytes]) -> np.ndarray:
        words = WordBatch(texts)
        indices, starts = self._padded(self._rows(_buckets(words)), words.counts)
        return self._pool(self._convolve(self._embed(indices)), starts)

    def _pooled_in_parts(self, text: bytes) -> np.ndarray:
        """Compute max-pooled activations for one text of any length, using overlapping chunks."""
        overlap = padding = np.zeros((self._span, 1 + len(_STEM_LENGTHS)), np.int32)
        encoded_chunks = (
            self._rows(_buckets(WordBatch([chunk]))) for chunk in chunk_text(text)
        )
        pooled = 0
        for indices in chain(encoded_chunks, [padding]):
            sequence = np.concatenate([overlap, indices])
            pooled = np.maximum(
                pooled, self._pool(self._convolve(self._embed(sequence)), [0])
            )
            overlap = sequence[-self._span :]
        return pooled

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        indices = self._buckets.get_indexer(buckets.ravel()).astype(np.int32)
        return indices.reshape(buckets.shape) + 1

    def _padded(
        self, indices: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad the embedding indices so that no filter spans two texts.

        Return the padded indices and the offset of each text's leading padding.
        """
        pad_offsets = self._span * np.arange(1, len(counts) + 1)
        padded = np.zeros(
            (len(indices) + pad_offsets[-1] + self._span - 1, indices.shape[1]),
            np.int32,
        )
        padded[np.arange(len(indices)) + np.repeat(pad_offsets, counts)] = indices
        return padded, np.cumsum(counts) - counts + pad_offsets - self._span

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return sum(self._embeddings.take(column, axis=0) for column in indices.T)

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's response at each position."""
        num_positions = len(vectors) - self._span + 1
        feature_maps = self._filters[0] @ vectors[:num_positions].T
        for tap in range(1, self._span):
            feature_maps += self._filters[tap] @ vectors[tap : tap + num_positions].T
        return feature_maps

    def _pool(self, feature_maps: np.ndarray, starts: np.ndarray) -> np.ndarray:
        maxima = np.maximum.reduceat(feature_maps, starts, axis=1).T
        return np.maximum(maxima + self._filter_biases, 0)

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -((pooled * self._weights).sum(axis=1) + self._bias))
        )

    def _learn(
        self, indices: np.ndarray, counts: np.ndarray, labels: np.ndarray, lr: float
    ) -> None:
        """Take one SGD step on the log loss. Only windows selected by max pooling get a gradient."""
        indices, starts = self._padded(indices, counts)
        vectors = self._embed(indices)
        feature_maps = self._convolve(vectors)
        pooled = self._pool(feature_maps, starts)
        max_positions = [
            segment.argmax(axis=1)
            for segment in np.split(feature_maps, starts[1:], axis=1)
        ]
        windows = (starts[:, None] + max_positions)[:, :, None] + np.arange(self._span)

        errors = lr * (self._output(pooled) - labels) / len(labels)
        conv_grads = errors[:, None] * self._weights * (pooled > 0)
        embedding_grads = np.einsum("bf,tfd->bftd", conv_grads, self._filters).astype(
            np.float32
        )
        self._bias -= errors.sum()
        self._weights -= errors @ pooled
        self._filter_biases -= conv_grads.sum(axis=0)
        self._filters -= (
            np.einsum("bf,bftd->tfd", conv_grads, vectors[windows]) * self._taps
        )
        np.subtract.at(
            self._embeddings, indices[windows], embedding_grads[:, :, :, None]
        )
        self._embeddings[0] = 0


def _buckets(words: WordBatch) -> np.ndarray:
    """Return hash buckets for each word and its stems, which are distinct even for short words."""
    stems = (words.hashes(length) + length for length in _STEM_LENGTHS)
    return np.column_stack([words.hashes(), *stems]).astype(np.uint32)


def _text_to_buckets(text: bytes) -> np.ndarray:
    return np.concatenate([_buckets(WordBatch([chunk])) for chunk in chunk_text(text)])


def _compute_bucket_priors(sample: Sample) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in multiple texts and their association with label 1, from 0 to 1.

    Max pooling passes a gradient to one window in thousands, so with random initialization the
    network would overfit to rare words before finding the predictive ones. The priors initialize
    it toward words whose likelihood ratio exceeds chance for a vocabulary of this size.
    """
    labels = sample.labels
    if len(set(labels)) < 2:
        return np.empty(0, np.uint32), np.empty(0)
    all_buckets, ends, signatures = array("I"), [], []
    for text_buckets in map(_text_to_buckets, sample.texts):
        all_buckets.frombytes(pd.unique(text_buckets.ravel()).tobytes())
        ends.append(len(all_buckets))
        signatures.append(_min_hash(text_buckets[:, 0].astype(np.uint64)))
    buckets = _find_duplicate_values(np.sort(all_buckets))

    # Near-duplicates usually share a MinHash, so weight each such group as a single text.
    _, groups, group_sizes = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    weights = 1 / group_sizes[groups]
    counts = np.zeros((2, len(buckets)))
    for text_buckets, label, weight in zip(
        np.split(np.asarray(all_buckets), ends), labels, weights
    ):
        indices = buckets.get_indexer(text_buckets)
        counts[label, indices[indices >= 0]] += weight

    expected = np.outer(
        np.bincount(labels, weights) / weights.sum(), counts.sum(axis=0)
    )
    log_ratio = (counts * np.log(np.maximum(counts, 1e-9) / expected)).sum(axis=0)
    confidence = np.minimum(log_ratio / (2 * math.log(len(buckets) + 2)), 1)
    purity = np.maximum(1 - counts[0] / expected[0], 0)
    return buckets.to_numpy(), (confidence * purity) ** 2


def _find_duplicate_values(sorted_values: np.ndarray) -> pd.Index:
    """Return the values that occur more than once in a sorted array."""
    is_duplicate = np.concatenate([[False], sorted_values[1:] == sorted_values[:-1]])
    return pd.Index(sorted_values[1:][is_duplicate[1:] & ~is_duplicate[:-1]])


def _min_hash(word_hashes: np.ndarray) -> np.uint64:
    return mix64(word_hashes << 32 | np.roll(word_hashes, 1)).min(initial=2**64 - 1)
