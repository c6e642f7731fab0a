"""Ordered string aggregation without truncation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from carrel.functions.text import ordered_string_agg


def concat_per_group(
    df: DataFrame,
    group_col: str,
    text_col: str,
    order: str,
    separator: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Concatenate each group's non-null strings by ``order`` and sum its ``sums`` columns.

    Values are first sorted and concatenated within range partitions. Only a group's partial results
    are merged in a single task, so memory use is bounded by the size of the output string. Groups
    are range partitioned, so sorting the result needs no further shuffle.
    """
    sum_exprs = [F.sum(column).alias(column) for column in sums]
    partials = (
        df.repartitionByRange(group_col, order)
        .withColumn("_range", spark_partition_id())
        .groupBy(group_col, "_range")
        .agg(
            *sum_exprs, ordered_string_agg(text_col, [order], separator).alias(text_col)
        )
    )
    merged_text = ordered_string_agg(text_col, ["_range"], separator).alias(text_col)
    return (
        partials.repartitionByRange(group_col)
        .groupBy(group_col)
        .agg(*sum_exprs, merged_text)
    )
