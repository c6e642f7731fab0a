"""Range join whose cost scales with its input and output size, even for hot keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carrel.operators.joins import lookup
from carrel.operators.ordering import join_spans, rank_all
from carrel.storage.scratch import materialize

# Keys with at most this many rows use a plain equi-join followed by a range filter.
HOT_KEY_ROWS = 256


class Events(NamedTuple):
    """A materialized DataFrame and the names of its unique id and integer position columns."""

    rows: DataFrame
    id: str
    at: str


def range_join(
    left: Events,
    right: Events,
    keys: Sequence[str],
    width: int,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join on ``keys`` where the ``right`` position is 0 to ``width`` after the ``left`` position.

    The join keys must be non-null and must be the only columns the two sides share.
    """
    keys = list(keys)
    key_counts = (
        left.rows.select(keys).union(right.rows.select(keys)).groupBy(keys).count()
    )
    hot_keys = materialize(key_counts.filter(col("count") > busy_rows).select(keys))
    in_range = (col(right.at) - col(left.at)).between(0, width)
    if hot_keys.isEmpty():
        return left.rows.join(right.rows, keys).filter(in_range)

    def filter_sides(how: str) -> list[Events]:
        return [
            side._replace(rows=lookup(side.rows, hot_keys, keys, how))
            for side in (left, right)
        ]

    cold_left, cold_right = filter_sides("left_anti")
    cold_matches = cold_left.rows.join(cold_right.rows, keys).filter(in_range)
    return cold_matches.unionByName(
        _join_by_rank(*filter_sides("left_semi"), keys, width)
    )


def _join_by_rank(
    left: Events, right: Events, keys: list[str], width: int
) -> DataFrame:
    """Range join by globally sorting the range bounds together with the ``right`` rows.

    The number of right rows before a bound is its overall rank minus its rank among the bounds.
    The rows between a range's two bounds are exactly its matches, so no other pairs are generated.
    """

    def select_sort_keys(side: Events, offset: int, tiebreaker: int) -> DataFrame:
        columns = col(side.at) + offset, lit(tiebreaker), side.id
        return side.rows.select(*keys, *columns).toDF(*sort_columns)

    sort_columns = [*keys, "_at", "_tie", left.id]
    bounds = rank_all(
        select_sort_keys(left, 0, tiebreaker=0).union(
            select_sort_keys(left, width, tiebreaker=2)
        ),
        sort_columns,
    )
    combined = bounds.withColumnRenamed("rank", "among_ends").unionByName(
        select_sort_keys(right, 0, tiebreaker=1), allowMissingColumns=True
    )
    rows_before = col("rank") - col("among_ends")
    spans = (
        rank_all(combined, sort_columns)
        .filter(col("among_ends").isNotNull())
        .groupBy(left.id)
        .agg(
            F.min(rows_before).alias("before"),
            (F.max(rows_before) - F.min(rows_before)).alias("length"),
        )
    )
    ranked_right = rank_all(right.rows, [*keys, right.at, right.id]).drop(*keys)
    return join_spans(materialize(left.rows.join(spans, left.id)), ranked_right)
