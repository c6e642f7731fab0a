from collections import defaultdict

import duckdb
import pytest

from carrel.jobs import load_equivalent_sql
from carrel.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from carrel.llm.queries import exact_copy_groups
from tests.llm.plain import sha256
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    sample_column,
)
from tests.support import assert_same_rows, rows_of


def test_sample_matches_sql_and_python_references(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(load_equivalent_sql(exact_copy_groups))
        result = exact_copy_groups(spark, sample)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())

    groups = defaultdict(list)
    for doc_id, text in sample_column(sample, "documents", "text").items():
        groups[sha256(text or "")].append(doc_id)
    assert_same_rows(
        result,
        [
            (n, max(ids), len(ids), n == max(ids), digest)
            for digest, ids in groups.items()
            for n in ids
        ],
    )


@pytest.mark.parametrize("prefix_chars", [1, 256])
def test_distinguishes_texts_by_length_prefix_or_last_character(
    spark, as_if_large, prefix_chars
):
    texts = [
        "ab",
        "abc",
        "xbc",
        "Abc",
        "abc",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT + "a",
    ]
    result = find_exact_duplicates(
        make_documents(spark, texts), prefix_chars=prefix_chars
    )
    keep_ids = [0, 4, 2, 3, 4, 7, 6, 7]
    sizes = [1, 2, 1, 1, 2, 2, 1, 2]
    assert_same_rows(
        result, [(n, k, s, n == k) for n, (k, s) in enumerate(zip(keep_ids, sizes))]
    )


def test_handles_skewed_duplicate_group(spark, as_if_large):
    texts = [f"text {n}" if n % 3 else "copy" for n in range(9000)]
    expected = [
        (n, n, 1, True) if n % 3 else (n, 8997, 3000, n == 8997) for n in range(9000)
    ]
    assert_same_rows(find_exact_duplicates(make_documents(spark, texts)), expected)


def test_null_text_equals_empty_and_null_id_sorts_first(spark):
    rows = [(1, None), (2, ""), (None, "x"), (-5, "x"), (None, "y"), (3, "z"), (3, "z")]
    result = find_exact_duplicates(
        make_edge_case_documents(spark, [(*row, None, None) for row in rows])
    )
    assert_same_rows(
        result,
        [(1, 2, 2, False), (2, 2, 2, True), (None, -5, 2, False), (-5, -5, 2, True)]
        + [(None, None, 1, True), (3, 3, 2, True), (3, 3, 2, True)],
    )


def test_deduplicates_by_text_and_preserves_schema(spark, as_if_large):
    documents = make_edge_case_documents(spark)
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert_same_rows(
        deduplicated,
        set(rows_of(make_edge_case_documents(spark, EDGE_CASE_DOCUMENTS[1:]))),
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(make_edge_case_documents(spark, [])).count() == 0
