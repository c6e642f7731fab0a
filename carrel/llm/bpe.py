"""Byte-level BPE encoding and decoding as shuffle-free column expressions."""

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

from carrel.llm.batches import MAX_BATCH_BYTES, map_text_batches, batch_slices
from carrel.llm.merge_tree import merge_bytes

# Pre-tokenizer: contractions, words, numbers, symbols and whitespace. Merges never cross pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limit the per-worker cache of encoded pieces to roughly 100 MB.
_MAX_CACHED_PIECES = 650_000
_MAX_CACHED_PIECE_CHARS = 40


class Tokenizer:
    """Byte-level BPE tokenizer whose token ids are also merge ranks. Has no special tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        # Workers reuse a broadcast value across tasks, so it also holds the encoded-piece cache.
        vocabulary = spark.sparkContext.broadcast((dict(ranks), {}))
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self._encode = partial(_encode, vocabulary, pattern)
        self._decode = partial(_decode, tokens)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a vocabulary file with one ``<base64 token> <rank>`` entry per line.

        The file only needs to exist on the driver.
        """
        entries = (
            line.rsplit(" ", 1) for line in Path(path).read_text().splitlines() if line
        )
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as an ``array<int>`` of token ids; empty for null or empty text.

        Encoding is deterministic and accepts text of any length. Merging uses about 30 bytes of
        memory per byte of the longest pre-tokenized piece.
        """
        return map_text_batches(self._encode, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; null if the array is null or has a null or unknown id."""
        decode = self._decode

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from (
                    decode(batch[span])
                    for span in batch_slices(batch.value_lengths().to_numpy())
                )

        return decode_batches(coalesce(ids, F.array(lit(None))))

    def round_trip(self, text: Column | str = "text") -> Column:
        """Run :meth:`encode` and :meth:`decode` in one pass as ``struct<ids, packed, decoded>``.

        ``packed`` holds the ids as little-endian uint32, the format that training code reads.
        """
        encode, decode = self._encode, self._decode

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = encode(texts)
            packed = pa.array(
                [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
            )
            columns = {"ids": ids, "packed": packed, "decoded": decode(ids)}
            return pa.record_batch(columns).to_struct_array()

        return map_text_batches(
            encode_and_decode, "ids array<int>, packed binary, decoded binary", text
        )


def _encode(vocabulary: Broadcast, pattern: str, texts: list[bytes]) -> pa.Array:
    ranks, cache = vocabulary.value
    splitter = regex.compile(pattern)
    get_cached = cache.get

    def encode_piece(piece: str) -> bytes:
        raw = piece.encode(errors="surrogateescape")
        packed = array(
            "i", [ranks[raw]] if raw in ranks else merge_bytes(raw, ranks)
        ).tobytes()
        if len(cache) >= _MAX_CACHED_PIECES:
            # Evict the newer half of the cache, since the earliest pieces tend to be most frequent.
            for _ in range(_MAX_CACHED_PIECES // 2):
                cache.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            cache[piece] = packed
        return packed

    ids, offsets = array("i"), [0]
    for text in (raw.decode(errors="surrogateescape") for raw in texts):
        if len(text) <= MAX_BATCH_BYTES:
            pieces = splitter.findall(text, concurrent=False)
        else:  # Iterate lazily: a list of all pieces would use ten times the memory of the text.
            pieces = (match[0] for match in splitter.finditer(text))
        for piece in pieces:
            ids.frombytes(get_cached(piece) or encode_piece(piece))
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))


def _decode(tokens: pa.Array, texts: pa.ListArray) -> pa.Array:
    ids = texts.flatten()
    offsets = pc.subtract(texts.offsets, texts.offsets[0])
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, ids, None))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
