"""Vectorized hashing of words and character n-grams over batches of texts."""

import re
from collections.abc import Sequence

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Chinese and Japanese, which are written without spaces, start at this code point.
_FIRST_IDEOGRAPH = 0x2E80
_TO_LAST_BREAK = re.compile(
    rf".*\s|.*(?:[\W_]|[^\0-{chr(_FIRST_IDEOGRAPH - 1)}])|.*", re.DOTALL
)


class WordBatch:
    """A batch of space-padded, concatenated texts with the offsets of their words.

    A word is a run of letters and digits, or a single ideograph.
    """

    def __init__(self, texts: Sequence[bytes], fold_case: bool = True):
        padded = [f" {text.decode(errors='replace')} " for text in texts]
        if fold_case:
            padded = [text.lower() for text in padded]
        characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<U1")
        self.codes = characters.view(np.uint32)
        self.text_ends = np.cumsum([len(text) for text in padded])

        is_alnum = np.strings.isalnum(characters)
        is_joinable = is_alnum & (self.codes < _FIRST_IDEOGRAPH)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_alnum[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_alnum[:-1] & is_boundary) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.text_ends), prepend=0)
        self.owners = np.repeat(np.arange(len(padded)), self.counts)

        self._powers = np.cumprod(np.full(len(characters), _HASH_BASE, np.uint64))
        self._sums = np.cumsum(self._powers * self.codes)

    def are_ideographs(self) -> np.ndarray:
        """Return a boolean mask of the words that are single ideographs."""
        return self.codes[self.starts] >= _FIRST_IDEOGRAPH

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``letters`` characters."""
        ends = (
            self.ends
            if letters is None
            else np.minimum(self.ends, self.starts + letters)
        )
        # Subtracting prefix sums gives the word's polynomial hash times an offset-dependent power.
        shifted_hashes = self._sums[ends - 1] - self._sums[self.starts - 1]
        inverse_power = np.uint64(pow(_HASH_BASE, -len(self.codes), 2**64))
        return mix64(shifted_hashes * self._powers[-self.starts] * inverse_power)


def trim_to_word_boundary(prefix: str) -> str:
    """Trim a text prefix to end at a word boundary, or return it unchanged if it has none."""
    return _TO_LAST_BREAK.match(prefix)[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * _MIX_MULTIPLIER
    return values ^ (values >> 32)
