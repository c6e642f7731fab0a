import pytest
from pyspark.sql.functions import col

from carrel.llm.manifest import (
    build_manifest,
    compare_manifests,
    compute_root_from_proof,
    proof_hash,
    verify_documents,
)
from tests.llm.plain import expected_manifest, sha256
from tests.llm.support import EDGE_CASE_DOCUMENTS, runs_python, with_conflicting_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def table(spark, rows):
    return with_conflicting_columns(make_df(spark, SCHEMA, rows).repartition(3))


def assert_manifest(spark, rows, fanout=2, **options):
    manifest = build_manifest(table(spark, rows), fanout=fanout, **options)
    actual = manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_hash(),
        compute_root_from_proof("leaf"),
    )
    assert_same_rows(
        actual, [(*row, row[3]) for row in expected_manifest(rows, fanout)]
    )


def test_matches_hand_computed_manifest(spark):
    rows = [
        (1, "web", "fr", 1, "é"),
        (2, None, "fr", None, ""),
        (10, "", "fr", 0, None),
    ]
    a = sha256("1:13:web2:fr1:12:é")
    b = sha256("1:2-2:fr-0:")
    c = sha256("2:100:2:fr1:0-")
    root = sha256(sha256(a, b), sha256(c))
    manifest = build_manifest(table(spark, rows))
    assert not runs_python(manifest)
    assert sorted(manifest.collect()) == [
        (1, a, root, root, [("", b), ("", sha256(c))]),
        (2, b, root, root, [(a, ""), ("", sha256(c))]),
        (10, c, root, root, [("", ""), (sha256(a, b), "")]),
    ]


@pytest.mark.parametrize("fanout, block_levels", [(2, 8), (2, 2), (3, 2)])
def test_group_sizes_around_block_boundaries(spark, as_if_large, fanout, block_levels):
    sizes = {None: 3, "": 1, "z": 2, "é": 4, "😀": 5, "\N{REPLACEMENT CHARACTER}": 9}
    sizes |= {f"lang{size}": size for size in (10, 16, 17, 64, 65, 82, 256, 257, 600)}
    rows = [
        (7 * n - 90, "web", lang, n, "text")
        for lang in sizes
        for n in range(sizes[lang])
    ]
    assert_manifest(spark, rows, fanout, block_levels=block_levels)


def test_null_long_and_duplicate_rows(spark):
    assert_manifest(
        spark,
        [(n, source, lang, n, text) for n, text, lang, source in EDGE_CASE_DOCUMENTS],
    )


def test_single_row_root_equals_leaf_hash(spark):
    assert_manifest(spark, [(None, None, None, None, None)])


def test_verifying_stored_manifest_detects_changed_and_missing_rows(
    spark, as_if_large, output
):
    rows = [(n, "web", "en", 4, "text") for n in (1, 2, 3, 4, 4, None)]
    rows += [(5, "web", "en", 3, "one"), (5, "web", "en", 3, "two")]
    build_manifest(table(spark, rows)).write.parquet(str(output))
    current = [
        rows[0],
        (2, "web", "de", 4, "text"),
        rows[3],
        rows[5],
        rows[6],
        (9, *rows[0][1:]),
    ]
    current.append((5, "web", "en", 3, "Two"))

    result = verify_documents(table(spark, current), spark.read.parquet(str(output)))

    assert_same_rows(
        result.select("doc_id", "verified", col("folded_root").isNull()),
        [(n, True, False) for n in (1, 4, 4, None, 5)]
        + [(2, False, False), (3, False, True), (5, False, False)],
    )


def test_tampered_manifest_fails_against_trusted_root(spark):
    rows = [(n, "web", "en", 4, "text") for n in range(3)]
    tampered_rows = [*rows[:2], (2, "web", "en", 4, "else")]
    documents = table(spark, tampered_rows)
    manifest = build_manifest(documents)
    for trusted_rows, expected in ((rows, False), (tampered_rows, True)):
        (root,) = {row[3] for row in expected_manifest(trusted_rows, 2)}
        result = verify_documents(documents, manifest, trusted_root=root)
        assert_same_rows(result.select("verified"), [(expected,)] * 3)


def test_compare_manifests_reports_added_removed_and_changed_rows(spark, as_if_large):
    def make_manifest(*rows):
        common_rows = [(n, "fr", "texte") for n in range(100, 140)]
        all_rows = [
            (n, "web", lang, 4, text) for n, lang, text in [*rows, *common_rows]
        ]
        return build_manifest(table(spark, all_rows))

    unchanged = (1, "en", "same")
    duplicate = (5, None, None)
    before = make_manifest(
        unchanged, (2, "en", "old"), (3, "en", ""), (4, "en", "moved"), *[duplicate] * 3
    )
    after = make_manifest(
        unchanged, (2, "en", "new"), (None, "en", ""), (4, "de", "moved"), duplicate
    )

    assert_same_rows(
        compare_manifests(before, after),
        [(2, "changed", 1, 1), (3, "removed", 1, 0), (4, "changed", 1, 1)]
        + [(5, "removed", 2, 0), (None, "added", 0, 1)],
    )
    assert compare_manifests(after, after).count() == 0


def test_empty_table(spark):
    empty_df = table(spark, [])
    manifest = build_manifest(empty_df)
    assert verify_documents(empty_df, manifest).count() == 0
    assert compare_manifests(manifest, manifest).count() == 0
