"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from carrel.llm.batches import MAX_BATCH_BYTES, map_text_batches
from carrel.llm.corpus import document_key, deduplicate_documents
from carrel.llm.covering import BUCKET_ROWS, find_spanning_edges
from carrel.operators.components import connected_components
from carrel.operators.joins import lookup
from carrel.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SPACE_OR_END = re.compile(rb"\s|\Z")


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words forms one shingle; a null or blank text gives 0.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words), "bigint", text
    )


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept, key)`` for each ``(doc_id, text)`` row.

    Fingerprints within Hamming distance ``max_distance`` are connected, including fingerprint 0.
    ``component_id`` is the smallest ``doc_id`` in the connected component (nulls last), and the
    row with that id is marked ``kept``. Rows with the same id and text get the same result.
    Fingerprints are deduplicated before the search, so large groups of duplicates don't skew it.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(documents.select(document_key(), fingerprint))
    sort_key = struct(col("key.doc_id").isNull().alias("without_id"), "key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = materialize(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, bucket_rows)
    )

    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    by_component = components.join(distinct, "fingerprint").groupBy("component")
    with_canonical = lookup(
        components, by_component.agg(F.min("first").alias("leader")), "component"
    )
    canonical_keys = distinct.join(with_canonical, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first")["key"].alias("leader")
    )
    return lookup(fingerprinted, canonical_keys, "fingerprint").select(
        "key.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("key") == col("leader")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`find_near_duplicates`."""
    groups = find_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return deduplicate_documents(documents, groups)


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(votes, texts):
        for shingles in _iter_shingle_chunks(text, shingle_words):
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(np.packbits(votes > 0, bitorder="little").view("<i8"))


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks, carrying trailing words over to span chunk boundaries."""
    words, word_count, start = [], 0, 0
    while start < len(text):
        stop = _SPACE_OR_END.search(text, start + MAX_BATCH_BYTES).end()
        chunk_words = text[start:stop].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        word_count = word_count + len(chunk_words)
        start = stop
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < word_count < shingle_words:
        yield iter([b" ".join(words)])
