import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr, lit

from carrel.operators import overlaps
from carrel.operators.overlaps import overlap_links
from carrel.operators.tiles import TILE_KEYS
from tests.support import rows_of

SCHEMA = "group bigint, node bigint, items array<int>, needed int"


def random_sets(num_items: int, sizes: range, min_overlaps: range) -> list[tuple]:
    """Generate one group of 400 sets and many small groups, including empty and duplicate sets."""
    rng = random.Random(num_items)
    groups = [0] * 400 + [rng.randrange(1, 30) for _ in range(100)]
    sets = [
        (g, rng.sample(range(num_items), rng.choice(sizes)), rng.choice(min_overlaps))
        for g in groups
    ]
    sets += rng.choices(sets, k=60)
    return [(group, node - 50, *rest) for node, (group, *rest) in enumerate(sets)]


def equivalence_classes(edges) -> set[frozenset]:
    class_by_node = {}
    for a, b in edges:
        merged = class_by_node.get(a, frozenset([a])) | class_by_node.get(
            b, frozenset([b])
        )
        class_by_node |= dict.fromkeys(merged, merged)
    return set(class_by_node.values())


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of sets in each tile passed to a comparison task."""
    sizes, original_compare = [], overlaps._compared

    def compare_spy(entries_df):
        sizes.extend(
            row["count"]
            for row in entries_df.groupBy("bucket", *TILE_KEYS).count().collect()
        )
        return original_compare(entries_df)

    monkeypatch.setattr(overlaps, "_compared", compare_spy)
    return sizes


@pytest.mark.parametrize(
    ("items", "sizes", "needs", "tile"),
    [
        pytest.param(120, range(9), range(3, 5), 1000, id="whole groups"),
        pytest.param(120, range(9), range(3, 5), 100, id="tiles"),
        pytest.param(150, range(5), range(2, 4), 4, id="split by item, then tiles"),
    ],
)
def test_connected_components_match_brute_force(
    spark, as_if_large, items, sizes, needs, tile
):
    sets = random_sets(items, sizes, needs)
    expected = equivalence_classes(
        (a[1], b[1])
        for a, b in combinations(sets, 2)
        if a[0] == b[0] and len(set(a[2]) & set(b[2])) >= min(a[3], b[3])
    )
    assert len(expected) > 20
    assert (
        equivalence_classes(
            rows_of(overlap_links(spark.createDataFrame(sets, SCHEMA), tile))
        )
        == expected
    )


def create_single_group_df(spark, num_nodes: int, items_expr: str):
    return spark.range(num_nodes).select(
        lit(0).alias("group"),
        col("id").alias("node"),
        expr(items_expr).alias("items"),
        lit(3).alias("needed"),
    )


@pytest.mark.parametrize(
    ("items", "families"),
    [
        ("sequence(id % 3 * 5, id % 3 * 5 + 4)", 3),
        ("array(-1, -2, -3, id % 499, 500 + id % 503)", 1),
    ],
)
def test_large_overlapping_group_is_linked_without_pairwise_comparison(
    spark, tile_sizes, items, families
):
    assert (
        overlap_links(create_single_group_df(spark, 100_000, items)).count()
        == 100_000 - families
    )
    assert sum(tile_sizes) <= families


def test_tile_size_is_bounded_for_large_group_without_overlaps(spark, tile_sizes):
    items_expr = "array(id % 199, 200 + id % 211, 500 + id % 223)"
    assert (
        overlap_links(
            create_single_group_df(spark, 30_000, items_expr), tile=256
        ).count()
        == 0
    )
    assert max(tile_sizes) <= 256 and sum(tile_sizes) <= 3 * 30_000


def test_empty_input_returns_no_links(spark):
    assert overlap_links(spark.createDataFrame([], SCHEMA)).count() == 0
