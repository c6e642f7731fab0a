"""Quartile bucket digests: TLSH-style locality-sensitive text hashes (Oliver et al., 2013).

Byte trigrams from a sliding window are hashed into buckets, and each bucket is encoded as the
quartile of its count. A digest is 68 bytes, hex-encoded::

    checksum | log of the length | lower quartile / upper | median / upper | 256 buckets of 2 bits
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, unhex

from carrel.llm.batches import MAX_BATCH_BYTES, map_text_batches

_WINDOW = 5
_BUCKETS = 256
_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + _BUCKETS // 4
_LENGTH_STEP = 1.25
_RATIO_STEPS = 15
_BIT_PAIRS = np.array([6, 4, 2, 0], np.uint8)

# A trigram is the window's last byte plus two earlier bytes; each combination has its own hash.
_TRIGRAM_MASKS = [
    sum(0xFF << 8 * offset for offset in (*offset_pair, _WINDOW - 1))
    for offset_pair in combinations(range(_WINDOW - 1), 2)
]
_MULTIPLIERS = [
    pow(0x9E3779B97F4A7C15, 1 + n, 2**64) for n in range(len(_TRIGRAM_MASKS))
]

# Per-bucket cost for a quartile difference of 0, 1, 2 or 3.
_BUCKET_COSTS = np.array([0, 1, 2, 6])
# Mean bucket cost that maps to the maximum distance. Unrelated digests average about 1.7.
_FULL_COST = 2
# Saturation thresholds and weights for differences in checksum, length and the two ratios.
_HEADER_RANGES = np.array([1, 8, 4, 4])
_HEADER_WEIGHTS = np.array([0.002, 0.1, 0.02, 0.02])


def quartile_digest(text: Column | str = "text") -> Column:
    """Compute a deterministic digest of the full text, of any length, treating null as empty."""
    return map_text_batches(
        lambda batch: pa.array([_compute_digest(text).hex() for text in batch]),
        "string",
        text,
    )


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the distance between two digests, from 0 (only if identical) to 1 (unrelated).

    Returns null if either value is not a valid digest.
    """

    @arrow_udf("double")
    def compute_distance(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        left_valid, left_header, left_body = _read(left_digests)
        right_valid, right_header, right_body = _read(right_digests)
        # Short texts leave most buckets empty, so ignore those in the lowest quartile of both.
        n_buckets = np.maximum(np.count_nonzero(left_body | right_body, axis=1), 1)
        body_dist = _BUCKET_COSTS[abs(left_body - right_body)].sum(axis=1) / (
            n_buckets * _FULL_COST
        )
        header_diffs = np.minimum(abs(left_header - right_header) / _HEADER_RANGES, 1)
        distance = np.minimum(
            body_dist + (header_diffs * _HEADER_WEIGHTS).sum(axis=1), 1
        )
        return pa.array(distance, mask=~(left_valid & right_valid))

    return compute_distance(unhex(left), unhex(right))


def _compute_digest(text: bytes) -> bytes:
    counts = _count_trigrams(text)
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    ratios = quartiles[:2] * _RATIO_STEPS // max(quartiles[2], 1)
    header = [
        zlib.crc32(text) & 0xFF,
        int(math.log(len(text) + 1, _LENGTH_STEP)),
        *ratios,
    ]
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4)
    return bytes(header) + (codes << _BIT_PAIRS).sum(axis=1).astype(np.uint8).tobytes()


def _count_trigrams(text: bytes) -> np.ndarray:
    """Count trigrams per bucket. One window ends at each byte; leading windows are zero-padded."""
    padded = bytes(_WINDOW - 1) + text + bytes(8 - _WINDOW)
    all_windows = np.ndarray(len(text), "<u8", padded, strides=1)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(text), MAX_BATCH_BYTES):
        windows = all_windows[start : start + MAX_BATCH_BYTES].copy()
        for mask, multiplier in zip(_TRIGRAM_MASKS, _MULTIPLIERS):
            buckets = (windows & mask) * multiplier >> 56
            counts += np.bincount(buckets.view(np.int64), minlength=_BUCKETS)
    return counts


def _read(digests: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode digests into a validity mask, header fields and per-bucket quartile codes."""
    values = [value or b"" for value in digests.to_pylist()]
    valid = np.array([len(value) == _DIGEST_BYTES for value in values], bool)
    raw = (
        np.array(values, f"S{_DIGEST_BYTES}").view(np.uint8).reshape(-1, _DIGEST_BYTES)
    )
    codes = raw[:, _HEADER_BYTES:, None] >> _BIT_PAIRS & 3
    return (
        valid,
        raw[:, :_HEADER_BYTES].astype(int),
        codes.reshape(-1, _BUCKETS).astype(np.int8),
    )
