"""Token counts and topic clustering, for mixing a corpus that has no such metadata.

Topics are learned by k-means over hashed TF-IDF features (Weinberger et al., 2009). The texts are
scanned only twice: once to compute document frequencies, and once to project each TF-IDF vector to
a low-dimensional sketch. The k-means iterations read only the sketches. Each sketch's projection
onto its language mean is subtracted, since clusters would otherwise just reflect language and
document length.

Sketches and centroids are quantized so that their sums are exact regardless of aggregation order.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, struct, xxhash64

from carrel.llm.batches import map_text_batches, chunk_text, batch_slices
from carrel.llm.corpus import null_to_empty
from carrel.llm.words import WordBatch
from carrel.storage.scratch import materialize

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_DIMENSIONS = 128
# Sketches are scaled to this L2 norm and rounded to integers; centroids to multiples of the step.
_SKETCH_LENGTH, _CENTRE_STEP = 127, 2**-6
# Hash languages into this many groups to bound the model size for any number of languages.
_LANGUAGE_GROUPS = 256
# Shorter words are mostly stop words. Ideographs are single-character words and are exempt.
_MIN_KEYWORD_LENGTH = 4
# Words in less than this fraction of documents can't indicate a broad topic and are down-weighted.
_RARE_SHARE = 0.03
_STARTS, _ROUNDS_PER_START = 8, 15
_SPARSE_ENTRY_SCHEMA = "place bigint, value bigint"


class Topics(NamedTuple):
    """Per-document ``profiles`` and a column expression that assigns any document a ``topic``."""

    profiles: DataFrame
    topic: Column


def learn_topics(
    documents: DataFrame,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    *,
    topics: int = 8,
    rounds: int = 3,
    start_rows: int = 2048,
) -> Topics:
    """Cluster ``(text, lang)`` rows, giving each a ``(*passthrough_cols, tokens, topic)`` profile.

    ``tokens`` is the word count of the full text. Centroids are initialized from a hash-based
    sample of ``start_rows`` sketches; IDF weights, language means and the ``rounds`` k-means
    iterations use all rows. Null text is treated as empty and a null language as a separate
    language. Identical texts in the same language get the same topic, with ties going to the lowest
    topic ID. Duplicate rows are each counted, and empty input produces no rows.
    """
    sketch = partial(_compute_sketches, _compute_idf_weights(documents))
    lang_group = pmod(F.hash("lang"), lit(_LANGUAGE_GROUPS))
    features = map_text_batches(
        partial(_packed, sketch), "tokens bigint, sketch binary"
    )
    sketches_df = materialize(
        documents.select(
            struct(*passthrough_cols).alias("row"),
            lang_group.alias("group"),
            features.alias("own"),
        )
    ).select("row", "group", "own.*")

    model = _TopicModel(
        np.zeros((1, _DIMENSIONS)), np.zeros((_LANGUAGE_GROUPS, _DIMENSIONS))
    )
    sums, counts = _sums_by_group_and_topic(sketches_df, model)
    model = replace(model, means=_compute_centroids(sums[:, 0], counts[:, 0]))
    hash_ordered_df = sketches_df.select("group", "sketch").orderBy(
        xxhash64("sketch"), "group"
    )
    sample = hash_ordered_df.limit(start_rows).toArrow()
    vectors = model.residues(sample["group"], _unpack_sketches(sample["sketch"]))
    model = replace(model, centres=_init_centroids(np.unique(vectors, axis=0), topics))
    for _ in range(rounds):
        sums, counts = _sums_by_group_and_topic(sketches_df, model)
        model = replace(
            model, centres=_compute_centroids(sums.sum(axis=0), counts.sum(axis=0))
        )

    @arrow_udf("bigint")
    def predict_from_sketch(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for groups, sketches in batches:
            yield pa.array(model.nearest(groups, _unpack_sketches(sketches)))

    @arrow_udf("bigint")
    def predict_from_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for groups, texts in batches:
            for batch_slice in batch_slices(pc.binary_length(texts).to_numpy()):
                yield pa.array(
                    model.nearest(
                        groups[batch_slice], sketch(texts[batch_slice].to_pylist())[1]
                    )
                )

    profiles = sketches_df.select(
        "row.*", "tokens", predict_from_sketch("group", "sketch").alias("topic")
    )
    return Topics(
        profiles, predict_from_text(lang_group, null_to_empty().cast("binary"))
    )


@dataclass(frozen=True)
class _TopicModel:
    centres: np.ndarray
    means: np.ndarray

    def residues(self, groups: pa.Array, sketches: np.ndarray) -> np.ndarray:
        """Return each sketch's residual after subtracting its projection onto its language mean."""
        means = self.means[groups.to_numpy()]
        coeffs = (sketches * means).sum(axis=1) / np.maximum(
            (means**2).sum(axis=1), 1e-9
        )
        return np.rint(sketches - coeffs[:, None] * means)

    def nearest(self, groups: pa.Array, sketches: np.ndarray) -> np.ndarray:
        return _squared_distances(self.residues(groups, sketches), self.centres).argmin(
            axis=1
        )


def _compute_idf_weights(documents: DataFrame) -> np.ndarray:
    """Return each bucket's IDF weight, multiplied by its feature-hashing sign."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra element after the last bucket holds the total document count.
        counts = np.zeros(_BUCKETS + 1, np.int64)
        for (texts,) in (batch.columns for batch in batches):
            counts[-1] += len(texts)
            for batch_slice in batch_slices(pc.binary_length(texts).to_numpy()):
                np.add.at(
                    counts,
                    _extract_keywords(texts[batch_slice].to_pylist()).keys % _BUCKETS,
                    1,
                )
        yield _to_sparse_entries(counts)

    texts = documents.select(null_to_empty().cast("binary").alias("text"))
    counts = _sum_sparse_entries(
        texts.mapInArrow(count_doc_frequencies, _SPARSE_ENTRY_SCHEMA), _BUCKETS + 1
    )
    signs = np.where(np.arange(_BUCKETS) < _BUCKETS // 2, 1, -1)
    doc_freqs = (1 + counts[:-1]) / (1 + counts[-1])
    return (signs * -np.log(doc_freqs) * doc_freqs / (doc_freqs + _RARE_SHARE)).astype(
        np.float32
    )


class _Keywords(NamedTuple):
    """Word counts per text, and distinct ``text_index * _BUCKETS + bucket`` keys with counts."""

    tokens: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def _extract_keywords(run: list[bytes]) -> _Keywords:
    def compute_keys(words: WordBatch) -> np.ndarray:
        keys = words.owners * _BUCKETS + (words.hashes() >> (64 - _BUCKET_BITS)).astype(
            np.int64
        )
        return keys[
            (words.ends - words.starts >= _MIN_KEYWORD_LENGTH) | words.are_ideographs()
        ]

    if len(run) > 1:
        words = WordBatch(run)
        return _Keywords(
            words.counts, *np.unique(compute_keys(words), return_counts=True)
        )
    token_count = 0
    counts = np.zeros(_BUCKETS, np.int64)
    for words in (WordBatch([chunk]) for chunk in chunk_text(run[0])):
        token_count += words.counts
        np.add.at(counts, compute_keys(words), 1)
    return _Keywords(token_count, np.flatnonzero(counts), counts[counts > 0])


def _compute_sketches(
    weights: np.ndarray, run: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count and quantized TF-IDF sketch of each text in the batch."""
    token_counts, keys, counts = _extract_keywords(run)
    indices = keys // _BUCKETS * _DIMENSIONS + keys % _DIMENSIONS
    tfidf = (1 + np.log(counts)) * weights[keys % _BUCKETS]
    sums = np.bincount(indices, tfidf, len(run) * _DIMENSIONS).reshape(-1, _DIMENSIONS)
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return token_counts, np.rint(sums * (_SKETCH_LENGTH / norms)).astype(np.int8)


def _packed(sketch: partial, run: list[bytes]) -> pa.Array:
    token_counts, sketches = sketch(run)
    return pa.StructArray.from_arrays(
        [token_counts, list(map(bytes, sketches))], ["tokens", "sketch"]
    )


def _unpack_sketches(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.int8).reshape(
        -1, _DIMENSIONS
    )


def _sums_by_group_and_topic(
    sketches_df: DataFrame, model: _TopicModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of residuals by language group and nearest centroid."""
    shape = _LANGUAGE_GROUPS, len(model.centres), _DIMENSIONS + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((shape[0] * shape[1], shape[2]), np.int64)
        for groups, packed in (batch.columns for batch in batches):
            sketches = _unpack_sketches(packed)
            keys = groups.to_numpy() * shape[1] + model.nearest(groups, sketches)
            residuals = model.residues(groups, sketches).astype(np.int64)
            for key in np.unique(keys):
                key_residuals = residuals[keys == key]
                sums[key] += np.append(key_residuals.sum(axis=0), len(key_residuals))
        yield _to_sparse_entries(sums.ravel())

    entries = sketches_df.select("group", "sketch").mapInArrow(
        aggregate_partition, _SPARSE_ENTRY_SCHEMA
    )
    sums = _sum_sparse_entries(entries, np.prod(shape)).reshape(shape)
    return sums[:, :, :-1], sums[:, :, -1]


def _to_sparse_entries(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"place": np.flatnonzero(values), "value": values[values != 0]}
    )


def _sum_sparse_entries(entries: DataFrame, size: int) -> np.ndarray:
    """Sum the per-partition outputs of :func:`_to_sparse_entries` into a dense array."""
    indices, values = entries.groupBy("place").sum("value").toArrow().columns
    total = np.zeros(size, np.int64)
    total[indices.to_numpy()] = values.to_numpy()
    return total


def _init_centroids(vectors: np.ndarray, topics: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ restarts on a small sample."""
    best_centroids = np.zeros((topics, _DIMENSIONS))
    best_inertia = np.inf
    rng = np.random.default_rng(0)
    for _ in range(_STARTS if len(vectors) else 0):
        centroids = rng.choice(vectors, size=1)
        while len(centroids) < topics:
            distances = _squared_distances(vectors, centroids).min(axis=1) + 1
            centroids = np.vstack(
                [centroids, rng.choice(vectors, p=distances / distances.sum())]
            )
        for _ in range(_ROUNDS_PER_START):
            assignments = np.eye(topics)[
                _squared_distances(vectors, centroids).argmin(axis=1)
            ]
            centroids = _compute_centroids(
                np.einsum("vc,vd->cd", assignments, vectors), assignments.sum(axis=0)
            )
        if (
            inertia := _squared_distances(vectors, centroids).min(axis=1).sum()
        ) < best_inertia:
            best_centroids, best_inertia = centroids, inertia
    return best_centroids


def _compute_centroids(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.rint(sums / np.maximum(counts, 1)[:, None] / _CENTRE_STEP) * _CENTRE_STEP


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_norms = np.einsum("vd,vd->v", vectors, vectors)[:, None]
    return (
        sq_norms
        - 2 * np.einsum("vd,cd->vc", vectors, centroids)
        + (centroids**2).sum(axis=1)
    )
