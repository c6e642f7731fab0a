"""Test that the bucket count scales with the data so bucket size stays bounded."""

from pyspark.sql.functions import col

from carrel.plans.indexing import open_indexes


def test_index_buckets_are_small_enough_to_aggregate_in_memory(spark, output):
    loans = spark.range(24_000_000).select((col("id") % 1000).alias("book_id"))
    metadata = open_indexes(spark, output)["book"]._arrange(loans)
    assert metadata["rows"] / metadata["buckets"] < 1_100_000
