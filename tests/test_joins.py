import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from carrel.operators.joins import SpreadRows, fits_broadcast, lookup
from carrel.operators.ranges import Events, range_join
from carrel.operators.sieve import sift
from carrel.session import temporary_settings
from tests.support import assert_same_rows, final_plan, make_df, rows_of

NUM_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    return spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(facts, dimension, how):
    expected = rows_of(facts.join(dimension, "key", how))
    assert_same_rows(lookup(facts, dimension, "key", how), expected)


@pytest.mark.usefixtures("as_if_large")
def test_hot_and_null_keys_are_spread_across_partitions(facts, dimension):
    joined_df = lookup(facts, dimension, "key").withColumn("task", spark_partition_id())
    partition_sizes = joined_df.groupBy("task").agg(count("*"), F.max("value"))
    assert max(size for _, size, _ in rows_of(partition_sizes)) < NUM_ROWS / 4


def test_dimension_is_broadcast_only_within_threshold(spark, facts, dimension):
    assert "BroadcastHashJoin" in final_plan(lookup(facts, dimension, "key"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert not fits_broadcast(dimension)
        assert "Broadcast" not in final_plan(lookup(facts, dimension, "key"))


@pytest.mark.usefixtures("as_if_large")
def test_cached_rows_are_not_shuffled_again(spark, facts, dimension):
    with SpreadRows(facts, ["key"]).cached() as salted:
        downstream_plan = final_plan(salted.join(dimension)).split("InMemoryTableScan")[
            0
        ]
        assert "Join" in downstream_plan and "Exchange" not in downstream_plan
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_salted_join_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        SpreadRows(facts, ["key"]).join(dimension, "full")


@pytest.mark.parametrize(("slots", "most_passing"), [(2**21, 505), (4, 5000)])
def test_bloom_filter_has_no_false_negatives(spark, slots, most_passing):
    keys_df = spark.range(0, 5000, 10)
    flags = dict(rows_of(sift(spark.range(5000), keys_df, "passes", slots)))
    assert len(flags) == 5000 and all(flags[n] for n in range(0, 5000, 10))
    assert sum(flags.values()) <= most_passing


@pytest.mark.usefixtures("as_if_large")
def test_range_join_with_skewed_keys_matches_brute_force(spark):
    rng = random.Random(2)
    left, right = (
        [
            (n, rng.choice([-1, -2, rng.randrange(30)]), rng.randrange(40))
            for n in range(300)
        ]
        for _ in range(2)
    )
    joined_df = range_join(
        Events(
            make_df(spark, "a bigint, key bigint, start bigint", left), "a", "start"
        ),
        Events(make_df(spark, "b bigint, key bigint, end bigint", right), "b", "end"),
        ["key"],
        width=5,
        busy_rows=20,
    )
    expected = [
        (a, b)
        for a, k, s in left
        for b, key, e in right
        if k == key and 0 <= e - s <= 5
    ]
    assert_same_rows(joined_df.select("a", "b"), expected)
