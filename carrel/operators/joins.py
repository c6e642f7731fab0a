"""Skew-aware many-to-one joins, where a single join key may account for a third of the rows."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from carrel.session import shuffle_partitions
from carrel.storage.scratch import Scratch

_SAMPLE_FRACTION = 0.01
# A key is hot when its row count exceeds this fraction of the average rows per task.
_HOT_KEY_TASK_FRACTION = 0.5
# Use several salts per task, because hash partitioning does not distribute them evenly.
_SPLITS_PER_TASK = 8
_MIN_CACHED_BYTES = 2**20


class KeySample:
    """A lazily computed sample of a table's join keys, reusable across joins."""

    def __init__(self, keys: DataFrame):
        self.keys = keys

    @cached_property
    def rows(self) -> DataFrame:
        """The sampled rows."""
        return Scratch().store(_sample_rows(self.keys))


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has at most one row per key.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys
    are salted (see :class:`SpreadRows`).
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), keys, how)
    return SpreadRows(rows, keys, skewed_like).join(dimension, how)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. It is very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= limit


class SpreadRows:
    """Rows prepared for shuffle joins on ``keys``, with hot keys salted to reduce skew.

    Hot keys, including null, are detected from a sample of the rows, or of ``skewed_like`` when
    that is cheaper to scan. Their rows are salted, and only the matching dimension rows are
    replicated per salt. Sampling affects load balancing but never the result.

    The salt is a hash of the whole row, so it is deterministic across task retries.
    Rows should therefore be distinct: include an id column, or aggregate them first.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        skewed_like: DataFrame | KeySample | None = None,
    ):
        if isinstance(skewed_like, KeySample):
            self._like = skewed_like.keys
            sample = skewed_like.rows
        else:
            self._like = rows if skewed_like is None else skewed_like
            sample = _sample_rows(self._like.select(*keys))
        hot_hashes, self._salts = _find_hot_keys(sample, keys)
        self._rows = rows
        self._keys = list(keys)
        self._is_hot = None
        if hot_hashes:
            self._is_hot = xxhash64(*keys).isin(hot_hashes)
            salt = pmod(F.hash(*rows.columns), lit(self._salts))
            self._rows = rows.withColumn("_salt", when(self._is_hot, salt).otherwise(0))
            self._keys.append("_salt")

    def join(self, dimension: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to a dimension that has at most one row per key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would return the repeated rows of the dimension"
            )
        if self._is_hot is not None:
            max_salt = when(self._is_hot, self._salts - 1).otherwise(0)
            dimension = dimension.withColumn(
                "_salt", explode(sequence(lit(0), max_salt))
            )
        return self._rows.join(dimension, self._keys, how).drop("_salt")

    @contextmanager
    def cached(self) -> Iterator["SpreadRows"]:
        """Partition, sort and cache the rows, so joins in the block shuffle only the dimension."""
        uncached = self._rows
        partitioned = uncached.repartition(
            _cache_partition_count(self._like), *self._keys
        )
        self._rows = partitioned.sortWithinPartitions(*self._keys).persist()
        try:
            # Spark only uses a cache's partitioning once the cache is materialized.
            self._rows.count()
            yield self
        finally:
            self._rows.unpersist()
            self._rows = uncached


def _cache_partition_count(rows: DataFrame) -> int:
    """Choose a partition count by data size, since Spark never coalesces cached partitions."""
    spark = rows.sparkSession
    target = max(
        estimated_bytes(rows) // _MIN_CACHED_BYTES,
        spark.sparkContext.defaultParallelism,
    )
    return min(target, shuffle_partitions(spark))


def _sample_rows(rows: DataFrame) -> DataFrame:
    return rows.sample(_SAMPLE_FRACTION, seed=0)


def _find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> tuple[list[int], int]:
    """Return the hot key hashes (at most two per task) and the salt count for the hottest key."""
    num_tasks = shuffle_partitions(sample.sparkSession)
    hashes = sample.select(xxhash64(*keys).alias("hash"))
    counts = hashes.rollup("hash").count().orderBy(desc("count"), "hash")
    top_counts = dict(counts.take(int(num_tasks / _HOT_KEY_TASK_FRACTION) + 1))
    if not top_counts:
        return [], 1
    rows_per_task = top_counts.pop(None) / num_tasks
    hot_hashes = [
        h for h, n in top_counts.items() if n > rows_per_task * _HOT_KEY_TASK_FRACTION
    ]
    return hot_hashes, math.ceil(
        max(top_counts.values()) / rows_per_task * _SPLITS_PER_TASK
    )
