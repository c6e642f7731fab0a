import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from carrel.llm.covering import covering_masks, find_spanning_edges
from carrel.llm.queries import near_copy_groups
from carrel.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    sample_column,
)
from tests.support import assert_same_rows, make_df, rows_of


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    bit_counts = [
        np.count_nonzero(np.array(hashes, np.uint64) >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def near_pairs(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def connected_groups(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_difference_within_hamming_radius(radius):
    for fixed_bits in (0, covering_masks(radius)[-1]):
        masks = covering_masks(radius, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        for difference in map(sum, combinations(free_bits, radius)):
            assert any(not mask & difference for mask in masks)


@pytest.mark.parametrize("radius, bucket_rows", [(3, 4096), (3, 24), (1, 8)])
def test_spanning_edges_preserve_connected_components(
    spark, as_if_large, radius, bucket_rows
):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(40)]
    # Generate a dense cluster around one value, and random walks from the others.
    for parent in [0] * 400 + [None] * 400:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        values.append((values[0] if parent == 0 else rng.choice(values)) ^ flip_mask)
    values = sorted({value - 2**63 for value in values})
    df = make_df(spark, "fingerprint bigint", zip(values))
    edges = rows_of(find_spanning_edges(df, radius, bucket_rows))
    assert connected_groups(values, edges) == connected_groups(
        values, near_pairs(values, radius)
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_simhash_matches_reference_on_edge_cases(spark, size):
    texts = [text for _, text, *_ in EDGE_CASE_DOCUMENTS]
    texts += ["a b c d", "x" * 200_000 + " y", "A " * 99_999]
    actual = rows_of(make_documents(spark, texts).select(simhash("text", size)))
    assert [value % 2**64 for value, in actual] == [
        reference_simhash(text, size) for text in texts
    ]


def test_sample_matches_brute_force(spark, sample):
    texts = sample_column(sample, "documents", "text")
    hashes = {n: reference_simhash(text) for n, text in texts.items()}
    components = connected_groups(hashes.values(), near_pairs(set(hashes.values()), 3))
    min_ids = {
        n: min(m for m in hashes if hashes[m] in components[value])
        for n, value in hashes.items()
    }
    expected = [
        (n, f"{value:016x}", min_ids[n], min_ids[n] == n) for n, value in hashes.items()
    ]
    assert_same_rows(near_copy_groups(spark, sample), expected)


def test_skewed_component_with_a_third_of_the_rows(spark, as_if_large):
    texts = [generate_text(n if n % 3 else 0, 12) for n in range(3000)]
    result = find_near_duplicates(make_documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, [(n, n if n % 3 else 0) for n in range(3000)])


def test_deduplication_keeps_one_row_with_min_id_per_component(spark):
    documents = make_edge_case_documents(
        spark, [*EDGE_CASE_DOCUMENTS, (None, "ONE", "en", "a")]
    )
    expected = [row for row in EDGE_CASE_DOCUMENTS if row[0] not in (2, 3, 2**63 - 1)]
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert_same_rows(
        deduplicated, set(rows_of(make_edge_case_documents(spark, expected)))
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_edge_case_documents(spark, [])).count() == 0


def test_simhash_of_long_newline_delimited_text(spark):
    text = generate_text(4, 60_000).replace(" ", "\n")
    [(fingerprint,)] = rows_of(make_documents(spark, [text]).select(simhash()))
    assert fingerprint % 2**64 == reference_simhash(text)
