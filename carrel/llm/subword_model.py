"""A softmax classifier over averaged word and character n-gram vectors (Joulin et al., 2017)."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from carrel.llm.batches import chunk_text
from carrel.llm.training import Sample
from carrel.llm.words import WordBatch, mix64

_NUM_CLASSES = 2
_MIN_TRAINING_SAMPLES = 5000
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters for feature extraction, model size and training."""

    bucket_bits: int = 18
    dimensions: int = 16
    ngram_lengths: tuple[int, ...] = (3, 4)
    epochs: int = 4
    learning_rate: float = 1.0
    seed: int = 0


class SubwordModel:
    """Scores texts from 0 to 1 using the mean of their feature embeddings."""

    def __init__(
        self, embeddings: np.ndarray, output: np.ndarray, settings: SubwordSettings
    ):
        # The output layer is linear, so it can be applied to each embedding before averaging.
        self._logits = np.ascontiguousarray((embeddings @ output).T)
        self._settings = settings

    @classmethod
    def fit(
        cls, sample: Sample, settings: SubwordSettings = SubwordSettings()
    ) -> "SubwordModel":
        """Train with stochastic gradient descent. If the sample is empty, every score is 0.5."""
        rng = np.random.default_rng(settings.seed)
        embeddings = np.zeros(
            (2**settings.bucket_bits, settings.dimensions), np.float32
        )
        output = rng.normal(0, 1, (settings.dimensions, _NUM_CLASSES)).astype(
            np.float32
        )
        bags = [_bag_of_features(text, settings) for text in sample.texts]
        targets = np.eye(_NUM_CLASSES, dtype=np.float32)[sample.labels]
        steps = sample.draws(settings.epochs, _MIN_TRAINING_SAMPLES)
        for step in range(steps):
            index = rng.integers(len(bags))
            buckets, frequencies = bags[index]
            vectors = embeddings.take(buckets, axis=0)
            mean = frequencies @ vectors
            lr = settings.learning_rate * (1 - step / steps)
            error = lr * (_softmax(mean @ output) - targets[index])
            embeddings[buckets] = vectors - np.outer(frequencies, output @ error)
            output -= np.outer(mean, error)
        return cls(embeddings, output, settings)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        if len(texts) > 1:
            sums = self._sums(texts)
        else:
            sums = sum(
                sign * self._sums([chunk])
                for chunk, sign in _iter_signed_chunks(texts[0], self._settings)
            )
        return _softmax(sums[:, :_NUM_CLASSES] / np.maximum(sums[:, _NUM_CLASSES:], 1))[
            :, 1
        ]

    def _sums(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's per-class sums of feature logits, followed by its feature count."""
        sums = np.zeros((len(texts), _NUM_CLASSES + 1))
        for buckets, counts in _extract_features(texts, self._settings):
            starts = (np.cumsum(counts) - counts)[counts > 0]
            for label, logits in enumerate(self._logits):
                sums[counts > 0, label] += np.add.reduceat(logits.take(buckets), starts)
            sums[:, _NUM_CLASSES] += counts
        return sums


def _extract_features(
    texts: list[bytes], settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated hash buckets and per-text feature counts for each feature type."""
    words = WordBatch(texts, fold_case=False)
    unigrams = words.hashes()
    has_previous = np.diff(words.owners, prepend=-1) == 0
    # Averaging hides repetition, so replace consecutive repeats of a word with a sentinel hash.
    unigrams[has_previous & (unigrams == np.roll(unigrams, 1))] = 1
    bigrams = mix64(unigrams + 3 * np.roll(unigrams, 1) * has_previous)
    for hashes in (unigrams, bigrams):
        yield (hashes >> (64 - settings.bucket_bits)).astype(np.uint32), words.counts

    sizes = np.diff(words.text_ends, prepend=0)
    ngrams = np.zeros_like(words.codes)
    in_bounds = np.ones(len(words.codes), bool)
    for length in range(1, max(settings.ngram_lengths) + 1):
        ngrams = (np.roll(ngrams, -1) ^ words.codes) * _NGRAM_MULTIPLIER
        if length in settings.ngram_lengths:
            yield ngrams[in_bounds] >> (32 - settings.bucket_bits), np.maximum(
                sizes - length + 1, 0
            )
        in_bounds[words.text_ends - np.minimum(sizes, length)] = False


def _iter_signed_chunks(
    text: bytes, settings: SubwordSettings
) -> Iterator[tuple[bytes, int]]:
    """Yield bounded ``(chunk, sign)`` pairs whose signed features sum exactly to the full text's.

    Each chunk is prefixed with the last few words before it. That overlap is also yielded with
    sign -1 to avoid double counting its features.
    """
    context_size = max(2, *settings.ngram_lengths)
    buffer = b""
    for chunk in chunk_text(text):
        if buffer:
            starts = WordBatch([buffer], fold_case=False).starts
            overlap = buffer.decode(errors="replace")[
                max(starts[: 1 - context_size], default=1) - 1 :
            ]
            buffer = re.sub(
                r"[\W_]+", lambda match: match[0][-context_size:], overlap
            ).encode()
            yield buffer, -1
        buffer += chunk
        yield buffer, 1


def _bag_of_features(
    text: bytes, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    buckets_by_sign = {1: [], -1: []}
    for chunk, sign in _iter_signed_chunks(text, settings):
        buckets_by_sign[sign] += [
            buckets for buckets, _ in _extract_features([chunk], settings)
        ]
    buckets, counts = np.unique(np.concatenate(buckets_by_sign[1]), return_counts=True)
    for overlap_buckets in buckets_by_sign[-1]:
        np.subtract.at(counts, buckets.searchsorted(overlap_buckets), 1)
    return buckets[counts > 0], (counts[counts > 0] / max(counts.sum(), 1)).astype(
        np.float32
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
