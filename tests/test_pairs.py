import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, size

from carrel.operators import bitsets, pairs
from carrel.operators.pairs import find_frequent_pairs, top_partners
from tests.support import assert_same_rows, make_df

SCHEMA = "owner bigint, basket int, item bigint"


def generate_random_entries(seed: int) -> list[tuple]:
    """Generate skewed entries: five owners with many items and 100 with a few items each."""
    rng = random.Random(seed)
    heavy = [
        (-n, rng.randrange(3), rng.randrange(60))
        for n in range(1, 6)
        for _ in range(70)
    ]
    light = [
        (rng.randrange(100), rng.randrange(2), rng.randrange(70)) for _ in range(700)
    ]
    return heavy + light


def count_shared_owners(entries: list[tuple], min_owners: int) -> dict[tuple, int]:
    baskets = defaultdict(set)
    for owner, basket, item in entries:
        baskets[owner, basket].add(item)
    owner_pairs = {
        (owner, pair)
        for (owner, _), items in baskets.items()
        for pair in combinations(sorted(items), 2)
    }
    counts = Counter(pair for _, pair in owner_pairs)
    return {pair: count for pair, count in counts.items() if count >= min_owners}


def get_top_two_partners(entries: list[tuple], min_owners: int) -> list[tuple]:
    partners = defaultdict(list)
    for (a, b), count in count_shared_owners(entries, min_owners).items():
        partners[a].append((-count, b))
        partners[b].append((-count, a))
    return [
        (item, partner, -neg_count, rank)
        for item, candidates in partners.items()
        for rank, (neg_count, partner) in enumerate(sorted(candidates)[:2], start=1)
    ]


# These settings classify none, five and nearly all of the owners as bulk owners, respectively.
SETTINGS = [(3, 1000, 8), (3, 15, 8), (2, 2, 256)]


@pytest.mark.parametrize(("min_owners", "bulk_basket", "tile"), SETTINGS)
def test_pairs_match_brute_force(spark, min_owners, bulk_basket, tile):
    entries = generate_random_entries(bulk_basket)
    assert_same_rows(
        find_frequent_pairs(
            make_df(spark, SCHEMA, entries), min_owners, bulk_basket, tile
        ),
        [
            (*pair, count)
            for pair, count in count_shared_owners(entries, min_owners).items()
        ],
    )


@pytest.mark.parametrize(("min_owners", "bulk_basket", "tile"), SETTINGS)
def test_top_partners_match_brute_force(spark, min_owners, bulk_basket, tile):
    entries = [
        (owner, 0, item)
        for owner, _, item in generate_random_entries(bulk_basket)[:-500]
    ]
    eligible = [entry for entry in entries if entry[2] >= 5]
    expected = get_top_two_partners(eligible, min_owners)
    entries_df = make_df(spark, SCHEMA, entries).drop("basket")
    items_df = spark.range(5, 70).toDF("item")
    assert_same_rows(
        top_partners(entries_df, items_df, min_owners, 2, bulk_basket, tile), expected
    )


def create_full_catalog_df(spark, owners: int, items: int):
    """Create one basket per owner containing every item, which can imply billions of pairs."""
    return spark.range(owners * items).select(
        (col("id") % owners).alias("owner"),
        lit(0).alias("basket"),
        floor(col("id") / owners).alias("item"),
    )


def test_two_large_baskets_are_counted_without_enumerating_pairs(spark):
    entries_df = create_full_catalog_df(spark, 2, 100_000).union(
        make_df(spark, SCHEMA, [(9, 0, 4), (9, 0, 77)])
    )
    assert_same_rows(find_frequent_pairs(entries_df, 3), [(4, 77, 3)])


def test_top_partners_scales_linearly_when_every_pair_qualifies(spark):
    entries_df = create_full_catalog_df(spark, 3, 50_000).drop("basket")
    result = top_partners(entries_df, spark.range(50_000).toDF("item"), 3, 1)
    assert_same_rows(result, [(item, 0 if item else 1, 3, 1) for item in range(50_000)])


@pytest.fixture
def listed(monkeypatch):
    """Record the number of candidate pairs enumerated in each run."""
    counts = []
    original_list_pairs = pairs._listed_pairs

    def list_pairs_spy(*args):
        pairs_df = original_list_pairs(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(pairs, "_listed_pairs", list_pairs_spy)
    return counts


def test_bulk_owners_with_different_baskets_enumerate_no_extra_pairs(spark, listed):
    item, grid_size = col("item"), 200
    row = floor(item / grid_size)
    column = item % grid_size
    # The extra rows make the second and third owners pair items 0 and 1, as the first does.
    basket_id = array(row, column, (row + column) % grid_size)[col("owner").cast("int")]
    entries_df = create_full_catalog_df(spark, 3, grid_size**2).withColumn(
        "basket", basket_id
    )
    extra_df = make_df(spark, SCHEMA, [(1, 0, 1), (2, 0, 1)])
    assert_same_rows(find_frequent_pairs(entries_df.union(extra_df), 3), [(0, 1, 3)])
    assert listed == [1]


def test_candidate_count_is_linear_for_identical_bulk_owners(spark, listed):
    num_owners, num_items = 100, 1000
    entries_df = create_full_catalog_df(spark, num_owners, num_items).drop("basket")
    result = top_partners(
        entries_df, spark.range(num_items).toDF("item"), 3, 1, mask_bits=70
    )
    assert_same_rows(
        result, [(item, 0 if item else 1, num_owners, 1) for item in range(num_items)]
    )
    assert listed[0] <= 2 * num_owners * num_items


def test_many_dissimilar_bulk_owners_enumerate_only_frequent_pairs(spark, listed):
    item = col("item")
    owner = col("owner")
    grid_size = 37
    # Baskets are lines in a finite affine plane, so any two items share at most one basket.
    # The extra rows then give items 0 and 1 three shared baskets.
    basket_id = (floor(item / grid_size) + owner * (item % grid_size)) % grid_size
    entries_df = create_full_catalog_df(spark, 14, grid_size**2).withColumn(
        "basket", basket_id
    )
    extra_df = make_df(spark, SCHEMA, [(5, 0, 1), (11, 0, 1)])
    expected = [
        (*pair, n)
        for pair, n in count_shared_owners(
            entries_df.union(extra_df).collect(), 3
        ).items()
    ]
    assert_same_rows(
        find_frequent_pairs(entries_df.union(extra_df), 3, bulk_basket=30), expected
    )
    assert listed == [len(expected)] and len(expected) < 5


def test_similar_bulk_owners_enumerate_each_pair_at_most_once_per_owner(spark, listed):
    rng = random.Random(1)
    entries = [
        (owner, 0, item) for owner in range(12) for item in rng.sample(range(200), 150)
    ]
    expected = [
        (*pair, count) for pair, count in count_shared_owners(entries, 3).items()
    ]
    assert_same_rows(find_frequent_pairs(make_df(spark, SCHEMA, entries), 3), expected)
    entries_df = make_df(spark, SCHEMA, entries).drop("basket")
    items_df = spark.range(200).toDF("item")
    assert_same_rows(
        top_partners(entries_df, items_df, 3, 2, mask_bits=9),
        get_top_two_partners(entries, 3),
    )
    assert max(listed) <= sum(count for *_, count in expected)


def test_dense_random_input_skips_pair_enumeration_and_prunes_tiles(
    spark, listed, monkeypatch
):
    incidence = np.random.default_rng(0).integers(2, size=(2000, 20))
    cooccurrence = incidence @ incidence.T - 99 * np.eye(len(incidence), dtype=int)
    expected = [
        (item, partner, cooccurrence[item, partner], rank)
        for item, top_two in enumerate(np.argsort(-cooccurrence, kind="stable")[:, :2])
        for rank, partner in enumerate(top_two, start=1)
        if cooccurrence[item, partner] >= 3
    ]
    original_compare = bitsets._best_in_tiles
    metrics = Counter()

    def compare_spy(tile_pairs_df, *args):
        num_members = size("members")
        num_others = size("others")
        num_items, num_cells = tile_pairs_df.agg(
            F.sum(num_members), F.sum(num_members * num_others)
        ).first()
        metrics.update(
            items=num_items,
            cells=num_cells,
            emitted=original_compare(tile_pairs_df, *args).count(),
        )
        return original_compare(tile_pairs_df, *args)

    monkeypatch.setattr(bitsets, "_best_in_tiles", compare_spy)
    entries_df = make_df(
        spark, "item bigint, owner bigint", np.argwhere(incidence).tolist()
    )

    assert_same_rows(
        top_partners(entries_df, spark.range(2000).toDF("item"), 3, 2, tile=8), expected
    )
    assert listed == [0] and metrics["emitted"] <= 2 * metrics["items"]
    assert metrics["cells"] < (incidence.sum(axis=0) ** 2).sum() / 3
