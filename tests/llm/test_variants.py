import random
from itertools import product

import pytest
from pyspark.sql.functions import array_union, lit

from carrel.llm.variants import (
    generate_candidate_pairs,
    count_words,
    group_variants,
    insertions,
    replacements_and_deletions,
    word_occurrences,
)
from tests.llm.plain import spelling_groups
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows_of

VOCABULARY_SCHEMA = "word string, n bigint"


def one_edit_apart(first: str, second: str) -> bool:
    costs = list(range(len(second) + 1))
    for i, letter in enumerate(first, 1):
        prev, costs = costs, [i]
        for j, other in enumerate(second):
            costs.append(
                min(prev[j] + (letter != other), prev[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1] == 1


def brute_force_groups(counts: dict[str, int], ratio: int = 10) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    return spelling_groups(counts, neighbours, ratio)


@pytest.mark.parametrize("symbols, block_words", [(4, 4096), (1, 4096), (3, 2)])
def test_groups_match_brute_force(spark, as_if_large, symbols, block_words):
    rng = random.Random(1)
    words = {"".join(rng.choices("aab:é😀\n", k=rng.randint(0, 6))) for _ in range(600)}
    counts = {word: 3 ** rng.randint(0, 9) for word in sorted(words)}
    vocabulary = with_conflicting_columns(
        make_df(spark, VOCABULARY_SCHEMA, counts.items())
    )
    result = group_variants(
        vocabulary, ratio=3, symbols=symbols, block_words=block_words
    )
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert_same_rows(result, brute_force_groups(counts, 3))


def test_ties_frequency_ratio_transpositions_and_edge_case_rows(spark):
    rows = [
        ("colour", 2),
        ("color", 20),
        ("colours", 20),
        ("colouré", 3),
        ("colors", 1),
    ]
    rows += [("cloor", 1), ("colors", 1), (None, 5), ("colon", None), ("colom", 0)]
    assert_same_rows(
        group_variants(make_df(spark, VOCABULARY_SCHEMA, rows)),
        [
            ("colour", "color", "color", 2, 3, 20),
            ("colors", "color", "color", 2, 2, 20),
            ("color", None, "color", 20, 2, None),
            ("colours", None, "colours", 20, 3, None),
            ("colouré", None, "colouré", 3, 2, None),
            ("cloor", None, "cloor", 1, 0, None),
        ],
    )


def test_longest_possible_chain_resolves_to_root(spark):
    rows = [("a" * (steps + 1), 10**steps) for steps in range(19)]
    result = group_variants(make_df(spark, VOCABULARY_SCHEMA, rows))
    assert {row.root for row in result.collect()} == {"a" * 19}


def test_very_long_words(spark):
    word = "a" * 3000
    counts = {word: 50, word[1:]: 5, word[:700] + "b" + word[700:]: 4, "b" * 500_000: 2}
    result = group_variants(make_df(spark, VOCABULARY_SCHEMA, counts.items()))
    assert sorted((row.n, row.n_near, len(row.root)) for row in result.collect()) == [
        (2, 0, 500_000),
        (4, 1, 3000),
        (5, 1, 3000),
        (50, 2, 3000),
    ]


def test_neighbourhood_contains_all_single_edits(spark):
    word = lit("0110")
    neighbourhood = array_union(
        insertions(word, "012"), replacements_and_deletions(word, "012")
    )
    candidates = (
        "".join(chars) for size in (3, 4, 5) for chars in product("012", repeat=size)
    )
    expected = {
        "0110",
        *(other for other in candidates if one_edit_apart("0110", other)),
    }
    assert set(spark.range(1).select(neighbourhood).first()[0]) == expected


def test_candidate_count_is_bounded_when_words_share_reduced_form_and_suffix(spark):
    words = [
        "".join(prefix) + "ationalisation" for prefix in product("abcdefgh", repeat=4)
    ]
    vocabulary = make_df(spark, VOCABULARY_SCHEMA, [(word, 1) for word in words])
    num_candidates = generate_candidate_pairs(
        vocabulary, symbols=1, block_words=64
    ).count()
    assert 28 * len(words) < num_candidates <= 4 * 64 * len(words)


def test_word_extraction_splits_on_non_letters_and_lowercases_only_ascii(spark):
    documents = make_documents(
        spark, ["ÉCOLE école, ÉcoLE-straße2x ab ×÷œuf", None, "", "École"]
    )
    words = word_occurrences(documents, 3)
    assert_same_rows(
        words, [(0, "École"), (0, "école"), (0, "École"), (0, "straße"), (3, "École")]
    )
    assert_same_rows(count_words(words, 5, 2), [("École", 3)])


def test_edge_case_documents(spark):
    counts = dict(
        rows_of(count_words(word_occurrences(make_edge_case_documents(spark), 4), 4, 2))
    )
    assert (counts["twice"], counts["text"], "differs" in counts) == (2, 2, False)


def test_empty_table(spark):
    words = count_words(word_occurrences(make_edge_case_documents(spark, []), 7), 7, 2)
    assert group_variants(words).count() == 0
