"""Tests that per-task memory in top_partners does not grow with the number of entries."""

import tracemalloc

import numpy as np
import pyarrow.compute as pc
from pyspark.sql.functions import array_repeat, expr, lit

from carrel.operators import baskets
from carrel.operators.pairs import top_partners
from tests.plan_metrics import watching_metric
from tests.support import assert_same_rows, make_df
from tests.test_pairs import (
    SCHEMA,
    generate_random_entries,
    get_top_two_partners,
    create_full_catalog_df,
)


def test_aggregations_do_not_produce_a_row_per_entry_or_owner(spark):
    entries_df = create_full_catalog_df(spark, owners=20_000, items=4).drop("basket")
    with watching_metric("numOutputRows") as (node_metrics, _):
        result = top_partners(entries_df, spark.range(4).toDF("item"), 3, 1)
    assert_same_rows(result, [(item, 0 if item else 1, 20_000, 1) for item in range(4)])
    assert (
        max(row_count for node, row_count in node_metrics if "Aggregate" in node) < 1000
    )


def test_task_does_not_allocate_a_bitmask_per_pair(spark, monkeypatch):
    num_items = 1000
    num_words = 16
    num_blocks = 16
    peak_bytes = []
    original_per_block = baskets.per_block

    def profile_per_block(local_df, received_df, tasks, block_fn, schema):
        tables = [
            df.toArrow().filter(pc.field("block") == 0)
            for df in (local_df, received_df)
        ]
        tracemalloc.start()
        block_fn(*tables)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return original_per_block(local_df, received_df, tasks, block_fn, schema)

    monkeypatch.setattr(baskets, "block_count", lambda *_: num_blocks)
    monkeypatch.setattr(baskets, "per_block", profile_per_block)
    basket_data = baskets.build_baskets(
        create_full_catalog_df(spark, 1, num_items), bulk_basket=num_items
    )
    mask = array_repeat(expr("-1L"), num_words)
    items_df = basket_data.frequencies.withColumns(
        {"before": lit(0), "length": lit(0), "mask": mask}
    )

    candidates_df = baskets.find_candidate_pairs(basket_data, items_df, 3, num_words)

    num_pairs = num_items * (num_items - 1) // 2
    assert_same_rows(
        candidates_df.groupBy("owners").count(), [(1 + 64 * num_words, num_pairs)]
    )
    assert max(peak_bytes) < 8 * num_words * num_pairs / num_blocks


def test_masks_and_spans_are_applied_to_pairs_in_every_block(spark, monkeypatch):
    monkeypatch.setattr(baskets, "block_count", lambda *_: 3)
    monkeypatch.setattr(baskets, "BLOCK_ROWS", 100)
    monkeypatch.setattr(baskets, "busy_ids", lambda *_: [np.array([-1, 7, 8])])
    entries = [(owner, 0, item) for owner, _, item in generate_random_entries(7)]
    expected = get_top_two_partners(
        [entry for entry in entries if 5 <= entry[2] < 65], 3
    )
    entries_df = make_df(spark, SCHEMA, entries).drop("basket")
    items_df = spark.range(5, 65).toDF("item")
    assert_same_rows(
        top_partners(entries_df, items_df, 3, 2, bulk_basket=15, mask_bits=3), expected
    )
