"""Ranking and sequence operations on groups too large for a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from carrel.functions.arithmetic import integer_divide
from carrel.operators.joins import lookup
from carrel.session import shuffle_partitions
from carrel.storage.scratch import materialize

Order = Sequence[Column | str]

_BLOCK_ROWS = 4096


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per partition before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups don't cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def rank_all(
    df: DataFrame,
    order: Order,
    within: Sequence[str] = (),
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Assign each row a 1-based ``rank``, globally or ``within`` calendar periods.

    A window would sort a whole period in one task. Instead, rows are range partitioned, numbered
    within each partition, and offset by the row count of the preceding partitions.
    ``order`` must have no ties, and ``keep`` lists the columns to return.
    """
    numbered = materialize(
        df.orderBy(*within, *order).select(
            *keep,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    stats = numbered.groupBy(*within, "_range").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last_serial")
    )
    last_rank = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_range"))
    join_key = struct(*within, "_range").alias("_place")
    # Safe to broadcast: one row per shuffle partition and period, regardless of data size.
    offsets = broadcast(
        stats.select(join_key, (last_rank - col("_last_serial")).alias("_shift"))
    )
    return (
        numbered.select("*", join_key)
        .join(offsets, "_place")
        .withColumn("rank", col("_serial") + col("_shift"))
        .drop("_place", "_range", "_serial", "_shift")
    )


def lag_pairs(
    df: DataFrame,
    group_col: str,
    order: Order,
    value_col: str,
    max_lag: int = 1,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return ``(earlier, later)`` value pairs for rows of a group at most ``max_lag`` rows apart.

    This scales ``lag`` to groups of any size. Rows are ranked globally and split into equal-sized
    blocks, each of which also includes the preceding ``max_lag`` rows.
    """
    ranked = rank_all(df, [group_col, *order], keep=[group_col, value_col])
    primary_block = integer_divide("rank", block_rows)
    blocks = sequence(primary_block, integer_divide(col("rank") + max_lag, block_rows))
    w = Window.partitionBy("_block").orderBy("rank")
    lagged_values = [
        when(lag(group_col, n).over(w) == col(group_col), lag(value_col, n).over(w))
        for n in range(1, max_lag + 1)
    ]
    return (
        ranked.withColumn("_block", explode(blocks))
        .withColumn("_earlier", array(*lagged_values))
        .filter(col("_block") == primary_block)
        .select(explode("_earlier").alias("earlier"), col(value_col).alias("later"))
        .filter(col("earlier").isNotNull())
    )


def explode_ranks(
    df: DataFrame, count_col: str, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Repeat each row with ``rank`` from 1 to ``count_col``, splitting long ranges across tasks."""
    starts = sequence(lit(1).cast("bigint"), count_col, lit(block_rows))
    blocks = df.filter(col(count_col) > 0).withColumn("_start", explode(starts))
    ranks = sequence("_start", least(col("_start") + (block_rows - 1), count_col))
    return (
        blocks.repartition(shuffle_partitions(df.sparkSession), *blocks.columns)
        .withColumn("rank", explode(ranks))
        .drop("_start", count_col)
    )


class RankedLists(NamedTuple):
    """One ordered list of any length per ``key``, stored as a contiguous range of global ranks."""

    key: str
    # The entries, with a global ``rank`` across all lists.
    ranked: DataFrame
    # For each key, the ``length`` of its list and its starting offset (``before``).
    spans: DataFrame

    def with_places(self) -> DataFrame:
        """Return the entries with their 1-based position within their list as ``place``."""
        with_offsets = lookup(self.ranked, self.spans.drop("length"), self.key, "inner")
        return with_offsets.withColumn("place", col("rank") - col("before")).drop(
            "before"
        )


def build_ranked_lists(df: DataFrame, key: str, order: Order) -> RankedLists:
    """Rank the rows of each non-null key with a distributed sort. ``order`` must have no ties."""
    ranked = rank_all(df, [key, *order])
    offset = (F.min("rank") - 1).alias("before")
    length = count("*").alias("length")
    return RankedLists(
        key, ranked, materialize(ranked.groupBy(key).agg(offset, length))
    )


def join_spans(df: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join each materialized row to the ``length`` rows of ``ranked`` after offset ``before``.

    This is a many-to-many join that avoids skew: both long spans and frequently referenced spans
    are distributed across tasks.
    """
    exploded = explode_ranks(df, "length").withColumn(
        "rank", col("rank") + col("before")
    )
    return lookup(exploded.drop("before"), ranked, "rank", "inner").drop("rank")


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, treating null as lowest.

    Uses an aggregate instead of a window, so each task reduces a key to one row before the shuffle.
    """
    value_cols = [column for column in df.columns if column != key]
    latest = max_by(struct(*value_cols), struct(version_col)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, "_latest.*")
