"""Partitioned JDBC table reader."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_in_key_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: Mapping[str, str],
) -> DataFrame:
    """Read a full table with one task and connection per range of the integer column ``key``.

    Spark would otherwise read it in a single task. The first and last ranges are open-ended, so
    the bounds only set the partition stride and never filter out rows.
    """
    bounds_query = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=dict(properties)
    ).first()
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower_bound or 0,
        upperBound=upper_bound or 0,
        numPartitions=num_partitions,
        properties=dict(properties),
    )
