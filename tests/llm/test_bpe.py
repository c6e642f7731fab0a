import base64
import hashlib
import os
import random
import struct
import tracemalloc
import unicodedata
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from carrel.llm.bpe import SPLIT_PATTERN, Tokenizer
from carrel.llm.merge_tree import merge_bytes
from carrel.llm.queries import (
    RANKS_FILE,
    default_tokenizer,
    token_round_trip,
    tokenize_documents,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents,
    sample_column,
)
from tests.support import assert_same_rows, rows_of

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def encoding():
    lines = Path(os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return default_tokenizer(spark)


def expected_row(encoding, doc_id, text):
    ids = encoding.encode_ordinary(text or "")
    payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
    return (
        doc_id,
        len(ids),
        *(hashlib.sha256(payload).hexdigest() for payload in payloads),
    )


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = [a + b for a, b in zip(parts, parts[1:])]
        if not (candidates := ranks.keys() & pairs):
            return [ranks[part] for part in parts]
        i = pairs.index(min(candidates, key=ranks.get))
        parts[i : i + 2] = [pairs[i]]


@given(
    st.text("ab", max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_merge_bytes_matches_reference_implementation(piece, tokens):
    ranks = BYTE_RANKS | {token.encode(): 256 + n for n, token in enumerate(tokens)}
    assert merge_bytes(piece.encode(), ranks) == reference_bpe_merge(
        piece.encode(), ranks
    )


def test_merge_peak_memory_is_under_30_bytes_per_input_byte():
    piece = b"abc" * 7000
    ranks = BYTE_RANKS | {b"ab": 256, b"abc": 257}
    tracemalloc.start()
    tokens = merge_bytes(piece, ranks)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(tokens) == [257] * 7000 and peak < 30 * len(piece)


def test_sample_encoding_matches_tiktoken(spark, sample, encoding):
    texts = sample_column(sample, "documents", "text")
    expected = [expected_row(encoding, *row) for row in texts.items()]
    assert_same_rows(token_round_trip(spark, sample), expected)


def test_edge_cases_long_pieces_and_unicode_match_tiktoken(spark, tokenizer, encoding):
    assigned_chars = [
        chr(c) for c in range(0x3100) if unicodedata.category(chr(c)) != "Cn"
    ]
    texts = [
        "a" * 100_001,
        " " * 5000 + "x\n\n\n",
        "".join(random.Random(1).choices("acgt", k=50_000)),
        "I'm sure they'LL say <|endoftext|> 1234567",
        "".join(f"a{c}{c} {c}1  {c}" for c in assigned_chars),
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, text, "en", "a") for n, text in enumerate(texts)
    ]
    result = tokenize_documents(make_edge_case_documents(spark, rows), tokenizer).drop(
        "token_ids"
    )
    assert_same_rows(
        result, [expected_row(encoding, doc_id, text) for doc_id, text, *_ in rows]
    )


def test_invalid_utf8_round_trips(spark, tokenizer):
    invalid_df = spark.sql("SELECT CAST(X'6162FF20C328' AS STRING) AS text")
    assert rows_of(invalid_df.select(tokenizer.decode(tokenizer.encode()))) == [
        (b"ab\xff \xc3(",)
    ]


def test_null_and_unknown_ids_decode_to_null(spark):
    ids = [([104, 105],), ([],), (None,), ([104, None],), ([256],), ([-1],)]
    df = spark.createDataFrame(ids, "ids array<int>")
    decoded = df.select(Tokenizer(spark, BYTE_RANKS).decode("ids"))
    assert [row[0] for row in rows_of(decoded)] == [b"hi", b"", None, None, None, None]


def test_empty_table(spark, tokenizer):
    assert (
        rows_of(tokenize_documents(make_edge_case_documents(spark, []), tokenizer))
        == []
    )


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(spark, {b"a": 0})
