"""Overlapping range partitioning: co-locate wide rows adjacent in sort order in one shuffle."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline_outer

from carrel.operators.ordering import rank_all
from carrel.session import shuffle_partitions

Key = int | bytes


class Blocks(NamedTuple):
    """Equal-sized key ranges: the first key of each, and its inclusive bounds with overlap."""

    firsts: list[Key]
    lowest: list[Key]
    highest: list[Key]

    @classmethod
    def of(cls, df: DataFrame, key: str, reach: int) -> "Blocks":
        """Compute one range per shuffle partition, overlapping by ``reach`` keys on each side.

        Keys must be non-null numbers or bytes. Only boundary keys are collected to the driver.
        """
        ranked_df = rank_all(df.select(key).distinct(), [key])
        num_keys = ranked_df.count()
        block_size = max(1, math.ceil(num_keys / shuffle_partitions(df.sparkSession)))
        offset = (col("rank") - 1) % block_size
        is_boundary = (offset < max(reach, 1)) | (offset >= block_size - max(reach, 1))
        boundary_df = ranked_df.filter(is_boundary | (col("rank") == num_keys))
        key_by_rank = dict(boundary_df.select("rank", key).collect())
        starts = range(1, num_keys + 1, block_size)
        return cls(
            [key_by_rank[start] for start in starts],
            [key_by_rank[max(1, start - reach)] for start in starts],
            [
                key_by_rank[min(num_keys, start + block_size - 1 + reach)]
                for start in starts
            ],
        )

    def place(
        self, df: DataFrame, key: Column | str, end_key: Column | None = None
    ) -> DataFrame:
        """Replicate each row to every ``block`` covering ``key`` or any key up to ``end_key``.

        For a row with its own key, ``at_home`` is true in exactly one block, its primary block.
        """
        start_keys, lower_bounds, upper_bounds = self

        def find_blocks(start: Key, end: Key) -> list[tuple[int, bool]]:
            primary_block = bisect_right(start_keys, start) - 1
            blocks = range(
                bisect_left(upper_bounds, start), bisect_right(lower_bounds, end)
            )
            return [(block, block == primary_block) for block in blocks]

        @arrow_udf("array<struct<block: int, at_home: boolean>>")
        def assign_blocks(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            dtype = pa.list_(pa.struct({"block": pa.int32(), "at_home": pa.bool_()}))
            for starts, ends in batches:
                yield pa.array(
                    list(map(find_blocks, starts.to_pylist(), ends.to_pylist())), dtype
                )

        blocks_df = df.withColumn(
            "_places", assign_blocks(key, key if end_key is None else end_key)
        )
        return blocks_df.select(*df.columns, inline_outer("_places"))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the output of :meth:`place` into one partition per block."""
        return df.repartitionById(max(1, len(self.firsts)), "block")


def partition_with_overlap(df: DataFrame, key: str, reach: int) -> DataFrame:
    """Partition rows into equal-sized ranges of ``key``, with one ``block`` per partition.

    ``at_home`` flags each row's primary block. Each block also receives copies of the rows for the
    ``reach`` keys on either side, so a row's neighbours don't depend on the partition boundaries.
    """
    blocks = Blocks.of(df, key, reach)
    return blocks.deal(blocks.place(df, key))
