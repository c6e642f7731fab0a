"""Exact percentiles for low-cardinality integer columns, such as durations in days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``count``, ``total`` and ``p<n>`` percentile columns, ignoring nulls.

    The n-th percentile is the smallest value with at least n percent of the values at or below
    it. It is computed from a histogram, so only a group's distinct values are sorted.
    """
    histogram = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum("count").over(group_window.orderBy(value_col)),
            "_all": F.sum("count").over(group_window),
        }
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("count"),
        F.sum(col("count") * col(value_col)).alias("total"),
        *(
            F.min(when(col("_up_to") * 100 >= col("_all") * n, col(value_col))).alias(
                f"p{n}"
            )
            for n in percentiles
        ),
    )
