"""Test that baskets are cheap to shuffle and that pair counts are exact under any partitioning."""

import numpy as np
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from carrel.operators import baskets
from carrel.operators.pairs import find_frequent_pairs
from tests.plan_metrics import watching_metric
from tests.support import assert_same_rows, make_df
from tests.test_pairs import SCHEMA, generate_random_entries, count_shared_owners


def test_shuffle_and_scratch_bytes_per_entry_are_bounded(spark, as_if_large):
    num_rows = 300_000
    visit_id = floor(col("id") / 2)
    entries = spark.range(num_rows).select(
        (visit_id % 5000).alias("owner"),
        floor(visit_id / 5000).alias("basket"),
        pmod(xxhash64("id"), lit(20_000)).alias("item"),
    )
    frequent_pair_df = make_df(
        spark, SCHEMA, [(owner, 0, item) for owner in range(3) for item in (-1, -2)]
    )
    with watching_metric("shuffleBytesWritten") as (shuffle_metrics, scratch_sizes):
        assert_same_rows(
            find_frequent_pairs(entries.union(frequent_pair_df), 3), [(-2, -1, 3)]
        )
    assert sum(size for _, size in shuffle_metrics) + sum(scratch_sizes) < 20 * num_rows


def test_skewed_owners_and_items_are_distributed_without_double_counting(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "block_count", lambda *_: 3)
    monkeypatch.setattr(baskets, "BLOCK_ROWS", 100)
    # Owner -1 has large baskets, and owners 7 and 8 have none.
    monkeypatch.setattr(baskets, "busy_ids", lambda *_: [np.array([-1, 7, 8])])
    entries = 2 * generate_random_entries(5)
    df = make_df(spark, SCHEMA, entries)
    assert 0 < len(baskets.build_baskets(df, 15).busy_items) < 70
    assert_same_rows(
        find_frequent_pairs(df, 2, bulk_basket=15),
        [(*pair, count) for pair, count in count_shared_owners(entries, 2).items()],
    )


def test_supports_string_owner_and_basket_keys(spark):
    entries = [
        (f"o{owner}", f"b{basket}", item)
        for owner, basket, item in generate_random_entries(6)
    ]
    df = make_df(spark, "owner string, basket string, item int", entries)
    assert_same_rows(
        find_frequent_pairs(df, 1, bulk_basket=15),
        [(*pair, count) for pair, count in count_shared_owners(entries, 1).items()],
    )
