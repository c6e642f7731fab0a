"""Two-dimensional salting to spread a join key that is skewed on both sides across tasks.

The key's matches are split into a grid of tiles. Each left row is replicated across one grid row
and each right row across one grid column, so every pair matches exactly once. Join on the key and
``TILE_KEYS``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

TILE_KEYS = _ROW, _COLUMN = "_tile_row", "_tile_column"


def replicate_across_tile_row(
    left: DataFrame, row_id: str, height: Column, width: Column
) -> DataFrame:
    """Replicate each left row across the grid row selected by hashing ``row_id``."""
    return left.withColumn(_ROW, _hash_bucket(height, row_id)).withColumn(
        _COLUMN, _explode_buckets(width)
    )


def replicate_across_tile_column(
    right: DataFrame, row_id: str, height: Column, width: Column
) -> DataFrame:
    """Replicate each right row across the grid column selected by hashing ``row_id``."""
    return right.withColumn(_ROW, _explode_buckets(height)).withColumn(
        _COLUMN, _hash_bucket(width, row_id)
    )


def _hash_bucket(num_buckets: Column, row_id: str) -> Column:
    return pmod(F.hash(row_id), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))
