"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache

import numpy as np


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in ``left`` of a longest common subsequence with ``right``."""
    # Drop items found on only one side: they can't be in the LCS and are usually the majority.
    ids = {item: item_id for item_id, item in enumerate(set(left) & set(right))}
    positions = [position for position, item in enumerate(left) if item in ids]
    left_ids, right_ids = (
        [ids[item] for item in side if item in ids] for side in (left, right)
    )
    return [positions[index] for index in _align(left_ids, right_ids, 0)]


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    prefix = _common_prefix_length(left, right)
    suffix = _common_prefix_length(left[prefix:][::-1], right[prefix:][::-1])
    left = left[prefix : len(left) - suffix]
    right = right[prefix : len(right) - suffix]
    start = offset + prefix
    yield from range(offset, start)
    if len(left) == 1 and left[0] in right:
        yield start
    elif len(left) > 1 and right:
        mid = len(left) // 2
        backward_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.argmax(_lcs_lengths(left[:mid], right) + backward_lengths))
        yield from _align(left[:mid], right[:split], start)
        yield from _align(left[mid:], right[split:], start + mid)
    yield from range(start + len(left), start + len(left) + suffix)


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``.

    Bit-parallel: each row of the dynamic programming table is a single integer, with a 0 bit
    wherever the length increases (Hyyrö, 2004).
    """
    items = np.array(right, np.int32)

    @lru_cache(maxsize=256)
    def get_match_mask(item: int) -> int:
        return int.from_bytes(np.packbits(items == item, bitorder="little"), "little")

    row = ones = (1 << len(right)) - 1
    for item in left:
        matched = row & get_match_mask(item)
        row = ((row + matched) | (row - matched)) & ones
    deltas = np.frombuffer(
        ((row ^ ones) << 1).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.unpackbits(deltas, count=len(right) + 1, bitorder="little").cumsum(
        dtype=int
    )
