"""Tokenize text with the ``tokenizers`` library, caching token ids per word.

A byte-level tokenizer never merges across word boundaries, so texts are split there and only the
pieces missing from the worker's cache are encoded. The resulting ids are identical to encoding the
whole text. For any other kind of tokenizer, texts are not split.
"""

import codecs
import json
from array import array
from functools import cached_property
from itertools import count
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Size limit of each worker's cache of encoded pieces and their token ids.
_REMEMBERED_BYTES = 2**26
_ENCODED_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})

# U+3000 is the highest Unicode whitespace code point; U+180E was whitespace in earlier versions.
_WHITE_SPACE = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]
# Latin, Greek and Cyrillic, where all Unicode versions in use agree on what a letter is.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PLAIN_WORD = f"^ ?[{_PLAIN_LETTERS}]+$"
# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_PLACEHOLDER_CHARS = map(chr, count(0x100))
_BYTE_TO_UNICODE = "".join(
    char if char.isprintable() and char != " " else next(_PLACEHOLDER_CHARS)
    for char in map(chr, range(256))
)
# Bit flags for a byte pair, in order: it is safe to split between the bytes; the pair completes a
# letter or a single newline; it is safe to split if the first byte completes one of those.
_PARTS, _FINISHES, _PARTS_IF_FINISHED = 1, 2, 4


class PieceEncoder:
    """A tokenizer built from a JSON definition that adds no special tokens and never truncates.

    As in the library, a special token's string in the input is encoded as that token, unless
    ``specials_as_text`` is set.
    """

    def __init__(self, definition: str, *, specials_as_text: bool = False):
        self._definition = definition
        self._specials_as_text = specials_as_text
        self._rules = _build_split_rules(json.loads(definition))
        self._remembered = pa.record_batch([[], []], _ENCODED_SCHEMA)
        self.largest_id = max(Tokenizer.from_str(definition).get_vocab().values())

    @classmethod
    def from_file(cls, path: str, *, specials_as_text: bool = False) -> "PieceEncoder":
        """Load a ``tokenizer.json``. The file only needs to exist on the driver."""
        return cls(
            Path(path).read_text(encoding="utf-8"), specials_as_text=specials_as_text
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's token ids. Invalid UTF-8 is treated as the replacement character."""
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_split = np.zeros(len(content) + 1, bool)
        if self._rules is not None:
            flags = self._rules[_byte_pairs(content)]
            is_split[2:-1] = flags[1:] & (_PARTS | (flags[:-1] & _FINISHES) << 1)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)

        buffers = [None, pa.py_buffer(splits), pa.py_buffer(content)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        pieces = pieces.dictionary_encode()
        _, id_offsets, ids = (
            self._recalled(pieces.dictionary).take(pieces.indices).buffers()
        )
        ends = (
            np.frombuffer(id_offsets, np.int64)[
                np.searchsorted(splits, text_offsets[1:])
            ]
            // 4
        )
        return np.split(np.frombuffer(ids, np.uint32), ends)[:-1]

    def _recalled(self, distinct: pa.Array) -> pa.Array:
        """Return packed token ids for distinct pieces, encoding and caching any cache misses."""
        cache = self._remembered
        # Scanning the cache against a small hash table is faster than probing a large one per piece.
        matches = pc.index_in(cache["piece"], value_set=distinct)
        indices = np.full(len(distinct), -1)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = distinct.filter(indices < 0)
        indices[indices < 0] = len(cache) + np.arange(len(misses))
        updated = pa.concat_batches(
            [cache, pa.record_batch([misses, self._packed(misses)], _ENCODED_SCHEMA)]
        )
        # Evict the newest entries, since the pieces seen first tend to be the most frequent.
        is_full = updated.nbytes > _REMEMBERED_BYTES
        self._remembered = cache[: len(cache) * 3 // 4] if is_full else updated
        return updated["ids"].take(indices)

    def _packed(self, pieces: pa.Array) -> np.ndarray:
        is_word = pc.match_substring_regex(pieces.view(pa.large_string()), _PLAIN_WORD)
        is_word = np.asarray(is_word) & (self._rules is not None)
        pieces = pieces.to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        # Plain words can skip pre-tokenization, which accounts for most of their encoding cost.
        words = (
            codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
            for word in pieces[is_word]
        )
        texts = (piece.decode(errors="replace") for piece in pieces[~is_word])
        packed = np.empty(len(pieces), object)
        packed[is_word] = [
            array("I", [token.id for token in tokenize(word)]).tobytes()
            for word in words
        ]
        packed[~is_word] = [
            array("I", encode(text, add_special_tokens=False).ids).tobytes()
            for text in texts
        ]
        return packed

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer


def _build_split_rules(definition: dict) -> np.ndarray | None:
    """Build a lookup table of split flags by byte pair, or None if splitting may be unsafe."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or definition["model"].get("dropout")
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            not token["content"].strip(" " + ascii_letters) for token in added_tokens
        )
    ):
        return None
    codes = np.arange(256)
    is_letter = np.isin(codes, list(ascii_letters.encode()))
    ends_word = ~is_letter & (codes < 0x80)
    ends_non_space = ~np.isin(codes, [space.encode()[-1] for space in _WHITE_SPACE])
    starts_non_space = ~np.isin(codes, [space.encode()[0] for space in _WHITE_SPACE])

    rules = np.zeros((256, 256), np.uint8)
    rules[np.ix_(is_letter, ends_word)] |= _PARTS
    rules[ends_non_space, ord(" ")] |= _PARTS
    for letter in set(_PLAIN_LETTERS) - set(ascii_letters):
        rules[*letter.encode()] |= _FINISHES
    rules[0x80:, ends_word] |= _PARTS_IF_FINISHED
    rules[ends_non_space, ord("\n")] |= _FINISHES
    rules[ord("\n"), starts_non_space] |= _PARTS_IF_FINISHED
    for token in added_tokens:
        rules.put(_byte_pairs(token["content"].encode()), 0)
    return rules.ravel()


def _byte_pairs(content: bytes) -> np.ndarray:
    """Encode each pair of adjacent bytes as ``first * 256 + second``."""
    codes = np.frombuffer(content, np.uint8)
    return codes[:-1] * np.uint16(256) + codes[1:]
