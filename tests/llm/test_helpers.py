import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from carrel.llm.batches import MAX_BATCH_BYTES, chunk_text, batch_slices
from carrel.llm.blocks import partition_with_overlap
from carrel.llm.training import draw_sample, get_valid_labels
from carrel.llm.words import WordBatch
from tests.llm.support import LABELS_SCHEMA, LONG_TEXT, make_documents, generate_text
from tests.support import assert_same_rows, make_df, rows_of


@given(st.lists(st.integers(0, 30)))
def test_batches_cover_input_and_only_single_items_exceed_limit(sizes):
    batches = [sizes[batch_slice] for batch_slice in batch_slices(sizes, limit=20)]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= 20 or len(batch) == 1 for batch in batches)


@pytest.mark.parametrize("text", [b"", LONG_TEXT.encode(), b"x" * 300_000], ids=len)
def test_chunks_are_bounded_and_reconstruct_text(text):
    chunks = list(chunk_text(text))
    assert b"".join(chunks) == text
    assert max(map(len, chunks)) <= MAX_BATCH_BYTES


def test_word_hash_is_independent_of_position():
    words = WordBatch([b"Cat, dog.", b"", "…dogs CAT 猫犬".encode()])
    cat, dog, dogs, cat_upper, *ideographs = words.hashes()
    assert list(words.counts) == [2, 0, 4]
    assert cat == cat_upper and len({cat, dog, dogs, *ideographs}) == 5
    assert words.hashes(letters=3)[2] == dog == WordBatch([b"dog"]).hashes()[0]


@pytest.mark.parametrize("keys", [1, 5, 100])
def test_overlapping_blocks_colocate_each_row_with_its_neighbours(spark, keys):
    blocks = partition_with_overlap(spark.range(keys), "id", reach=2)
    rows = rows_of(blocks.withColumn("partition", spark_partition_id()))
    assignments = {(key, block) for key, block, *_ in rows}
    primary_assignments = sorted(
        (key, block) for key, block, is_primary, _ in rows if is_primary
    )
    assert [key for key, _ in primary_assignments] == list(range(keys))
    for key, block in primary_assignments:
        assert all(
            (neighbour, block) in assignments
            for neighbour in range(max(0, key - 2), min(keys, key + 3))
        )
    assert np.bincount([partition for *_, partition in rows]).max() <= keys / 8 + 5


def test_deduplicates_labels_and_drops_invalid_ones(spark):
    rows = [
        (1, 0, 0),
        (1, 0, 1),
        (2, 0, None),
        (None, 0, 1),
        (3, 0, 7),
        (4, 0, 0),
        (4, 0, 0),
    ]
    assert_same_rows(
        get_valid_labels(make_df(spark, LABELS_SCHEMA, rows), "toxic"), [(1, 1), (4, 0)]
    )


def test_sample_is_bounded_balanced_untruncated_and_deterministic(spark):
    texts = [generate_text(n, 20) for n in range(300)] + [LONG_TEXT]
    documents = make_documents(spark, texts)
    labels = make_df(
        spark, "doc_id bigint, label int", [(n, int(n % 10 == 0)) for n in range(301)]
    )
    row_limited = draw_sample(documents, labels, max_rows=40, max_bytes=10**7)
    assert list(np.bincount(row_limited.labels)) == [20, 20]
    byte_limited = draw_sample(documents, labels, max_rows=1000, max_bytes=3000)
    assert 2500 < sum(map(len, byte_limited.texts)) <= 3000
    assert {text.decode() for text in byte_limited.texts} < set(texts)
    assert (
        draw_sample(documents.repartition(5), labels, 1000, 3000).texts
        == byte_limited.texts
    )
