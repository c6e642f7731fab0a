import io
import os
import shutil
import struct
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carrel.llm import piece_encoder
from carrel.llm.piece_encoder import PieceEncoder
from carrel.llm.queries import TOKENIZER_FILE, token_file_round_trip
from carrel.llm.seekable import DamagedTokenFile, TokenFile, TokenFileWriter
from carrel.llm.token_files import (
    find_corrupt_documents,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    sample_column,
)
from tests.support import assert_same_rows, make_df, stopping_at_commit

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0'.,!<|>_09aZéŠ日😀",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{EM SPACE}",
]
FRAGMENTS += ["  ", "'s", "'ll", "the", " the", "\n\n", "<|endoftext|>"]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_file_bytes(documents: dict, id_bytes: int = 2) -> bytes:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes)
    for doc_id, ids in documents.items():
        writer.add(doc_id, np.array(ids, f"u{id_bytes}"))
    writer.finish()
    return stream.getvalue()


@settings(max_examples=2000)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_piece_encoding_matches_full_text_tokenization(encoder, ids_of, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_cache_eviction_does_not_change_token_ids(ids_of):
    texts = [generate_text(n, 10 + n) for n in range(100)]
    encoder = PieceEncoder.from_file(tokenizer_path())
    with patch.object(piece_encoder, "_REMEMBERED_BYTES", 2000):
        assert all(
            encoder.encode([text.encode()])[0].tolist() == ids_of(text)
            for text in texts
        )


def test_low_code_points_match_reference_tokenizer(encoder, ids_of):
    texts = [
        f"{ch} a{ch}b {ch}{ch} {ch}.\n{ch}\n\n{ch}'s" for ch in map(chr, range(0x600))
    ]
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@pytest.mark.parametrize("as_text", [False, True])
def test_special_token_handling_across_tokenizers(name, as_text):
    text = "It's  the END <|endoftext|> of this."
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = as_text
    encoder = PieceEncoder.from_file(tokenizer_path(name), specials_as_text=as_text)
    (ids,) = encoder.encode([text.encode()])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_file_is_valid_zstandard_with_standard_seek_table():
    content = expected_file_bytes({5: [1, 2, 300], None: [], -1: [65535]})
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert reader.read() == struct.pack("<4H", 1, 2, 300, 65535)
    assert struct.unpack("<IBI", content[-9:]) == (4, 0x80, 0x8F92EAB1)
    magic, size, compressed_size, decompressed_size, checksum = struct.unpack_from(
        "<5I", content, -(8 + 4 * 12 + 9)
    )
    first_frame = zstandard.decompress(content[:compressed_size])
    assert (magic, size, decompressed_size) == (
        0x184D2A5E,
        4 * 12 + 9,
        len(first_frame),
    )
    assert checksum == xxhash.xxh64_intdigest(first_frame) % 2**32


def test_no_silent_data_corruption():
    documents = {5: [1, 2, 70_000], None: [], -1: [7] * 50}
    content = expected_file_bytes(documents, id_bytes=4)
    flipped = [
        content[:n] + bytes([byte ^ 1]) + content[n + 1 :]
        for n, byte in enumerate(content)
    ]
    num_rejected = 0
    for payload in [content, *flipped, content[:-1], content[3:], b""]:
        try:
            file = TokenFile(io.BytesIO(payload))
            assert {
                doc_id: ids.tolist() for doc_id, ids in zip(file.doc_ids, file)
            } == documents
        except DamagedTokenFile:
            num_rejected += 1
    assert 0.8 * len(content) < num_rejected <= len(content) + 3


def test_sample_matches_reference_tokenizer(spark, sample, ids_of, output):
    texts = dict(sorted(sample_column(sample, "documents", "text").items()))
    encoded = [np.array([*ids_of(text), 2], "<u4") for text in texts.values()]
    offsets = accumulate(map(len, encoded), initial=0)
    result = token_file_round_trip(spark, sample, output)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4
    assert_same_rows(
        result, zip(texts, offsets, map(len, encoded), map(zlib.crc32, encoded))
    )


def test_edge_case_rows_are_sorted_by_id_across_small_files(
    spark, encoder, ids_of, tmp_path
):
    path = tmp_path / "a folder é"
    files = write_token_files(
        make_edge_case_documents(spark), encoder, path, end_id=70_000, file_tokens=5
    )
    rows = read_token_files(spark, path).orderBy("start").collect()

    expected = [
        (doc_id, [*ids_of(text), 70_000]) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(((row.doc_id, row.ids) for row in rows), key=str) == sorted(
        expected, key=str
    )
    non_null_ids = sorted(doc_id for doc_id, _ in expected if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    content = b"".join(
        (path / row.file).read_bytes() for row in files.orderBy("start").collect()
    )
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    tokens = np.frombuffer(reader.read(), "<u4").tolist()
    assert len(tokens) == sum(row.n_tokens for row in rows)
    assert all(tokens[row.start : row.start + row.n_tokens] == row.ids for row in rows)


def test_only_requested_documents_are_read(spark, as_if_large, encoder, ids_of, output):
    texts = [generate_text(n, 30) for n in range(200)]
    files = write_token_files(make_documents(spark, texts), encoder, output).collect()
    requested_ids = [files[0].doc_ids[1], files[1].doc_ids[-1]]
    # Deliberately corrupt the first frame of two files and empty all other files.
    for index, row in enumerate(files):
        content = Path(output, row.file).read_bytes()
        Path(output, row.file).write_bytes(
            b"\0" * 20 + content[20:] if index < 2 else b""
        )

    requested_df = make_df(
        spark,
        "doc_id bigint",
        [(n,) for n in [*requested_ids, *requested_ids, None, 999]],
    )
    actual = read_token_files(spark, output, only=requested_df).collect()

    assert {row.doc_id: row.ids for row in actual} == {
        n: ids_of(texts[n]) for n in requested_ids
    }
    assert sorted(row.start for row in actual) == [
        sum(len(ids_of(text)) for text in texts[:n]) for n in sorted(requested_ids)
    ]
    with pytest.raises(Exception, match="DamagedTokenFile"):
        read_token_files(spark, output).collect()


def test_corruption_check_reports_only_affected_documents(spark, encoder, output):
    documents = make_documents(spark, [generate_text(n, 30) for n in range(200)])
    flipped, truncated, replaced, intact, *_ = write_token_files(
        documents, encoder, output
    ).collect()
    assert find_corrupt_documents(spark, output).count() == 0
    # Deliberately corrupt three files.
    content = bytearray((output / flipped.file).read_bytes())
    content[20] ^= 1
    (output / flipped.file).write_bytes(content)
    (output / truncated.file).write_bytes((output / truncated.file).read_bytes()[:-1])
    (output / replaced.file).write_bytes((output / intact.file).read_bytes())

    expected_corrupt = [(flipped.doc_ids[0], flipped.file)]
    expected_corrupt += [
        (doc_id, row.file) for row in (truncated, replaced) for doc_id in row.doc_ids
    ]
    corrupt_df = find_corrupt_documents(spark, output)
    assert_same_rows(corrupt_df.drop("fault"), expected_corrupt)
    valid_df = documents.join(corrupt_df, "doc_id", "left_anti")
    assert read_token_files(spark, output, only=valid_df).count() == 200 - len(
        expected_corrupt
    )


def test_reports_all_edge_case_rows_when_token_files_are_missing(
    spark, encoder, tmp_path, output
):
    write_token_files(make_edge_case_documents(spark), encoder, output)
    assert find_corrupt_documents(spark, output).count() == 0
    shutil.copytree(output, tmp_path / "copy", ignore=shutil.ignore_patterns("*.zst"))
    assert_same_rows(
        find_corrupt_documents(spark, tmp_path / "copy").drop("file"),
        [(doc_id, "The file is missing") for doc_id, *_ in EDGE_CASE_DOCUMENTS],
    )


def test_failed_or_retried_write_does_not_duplicate_documents(spark, encoder, output):
    write_token_files(make_documents(spark, ["old", "older"]), encoder, output)
    with stopping_at_commit(1):
        write_token_files(make_documents(spark, ["new"] * 3), encoder, output)
    assert read_token_files(spark, output).count() == 2
    write_token_files(make_documents(spark, ["new"] * 3), encoder, output)
    assert read_token_files(spark, output).count() == 3


def test_duplicate_rows_are_distributed_across_tasks(spark, encoder, output):
    duplicates = spark.range(0, 4000, 1, 8).selectExpr("1 AS doc_id", "'again' AS text")
    files = write_token_files(duplicates, encoder, output).collect()
    assert max(len(row.doc_ids) for row in files) <= 1000


def test_empty_table(spark, encoder, output):
    assert (
        write_token_files(make_edge_case_documents(spark, []), encoder, output).count()
        == 0
    )
    assert read_token_files(spark, output).count() == 0
    assert find_corrupt_documents(spark, output).count() == 0
