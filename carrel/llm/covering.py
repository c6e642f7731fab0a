"""Connect all 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

Each bit position is assigned a nonzero code of ``radius + 1`` bits. Each nonzero vector ``v`` of
that length defines a hash table, keyed by the positions whose code has an odd dot product with
``v``. The codes of up to ``radius`` differing positions span a proper subspace, so some ``v`` is
orthogonal to all of them and the two fingerprints collide in its table. This guarantees no false
negatives within the radius.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, lit, size, sort_array

from carrel.llm.batches import batch_slices
from carrel.operators.joins import lookup
from carrel.storage.scratch import materialize

BUCKET_ROWS = 4096
MAX_RADIUS = 7

_BUCKET_COLUMNS = ["mask", "key"]
_FINGERPRINTS_PER_BATCH = 2**14


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit covering masks that extend ``base_mask``.

    For any ``radius`` bits outside ``base_mask``, at least one mask excludes all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    # Assign unit vectors first so that every mask gains a bit even when few free bits remain.
    codes = cycle(sorted(vectors, key=int.bit_count))
    free_bits = [(bit, next(codes)) for bit in range(64) if not base_mask >> bit & 1]
    masks = (
        sum(1 << bit for bit, code in free_bits if (code & v).bit_count() % 2)
        for v in vectors
    )
    return [base_mask | (mask - (mask >> 63 << 64)) for mask in masks]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return distinct edges ``(a, b)`` with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each bucket
    emits fewer edges than it has members, rather than all pairs. Buckets larger than
    ``bucket_rows`` are split by reapplying covering LSH to the bits outside their mask, until every
    sub-bucket fits in a task.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_rows < 2**radius:
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and bucket_rows at least 2**radius"
        )
    pending = fingerprints.withColumn("mask", lit(0).cast("bigint"))
    masks = [0]
    finalized = []
    while masks:
        bucketed = pending.select(
            "fingerprint", explode(_refine_masks(masks, radius)).alias("mask")
        )
        if finalized:
            bucketed = (
                bucketed.distinct()
            )  # Two oversized buckets can share a sub-bucket.
        bucketed = bucketed.withColumn(
            "key", col("fingerprint").bitwiseAND(col("mask"))
        )
        sizes = bucketed.groupBy(_BUCKET_COLUMNS).count()
        oversized = materialize(sizes.filter(col("count") > bucket_rows).drop("count"))
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        finalized.append(lookup(bucketed, oversized, _BUCKET_COLUMNS, "left_anti"))
        pending = lookup(bucketed, oversized, _BUCKET_COLUMNS, "left_semi")
    return (
        reduce(DataFrame.unionByName, finalized)
        .groupBy(_BUCKET_COLUMNS)
        .agg(collect_set("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select(sort_array("members"))
        .mapInArrow(partial(_link_buckets, radius), "a bigint, b bigint")
        .distinct()
    )


def _refine_masks(masks: Sequence[int], radius: int) -> Column:
    """Map each row's ``mask`` to the refined masks that cover its remaining bits."""
    entries = (
        f"{mask}L, array({', '.join(f'{refined}L' for refined in covering_masks(radius, mask))})"
        for mask in masks
    )
    return expr(f"map({', '.join(entries)})[mask]")


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch[0].value_lengths().to_numpy()
        for chunk in batch_slices(sizes, _FINGERPRINTS_PER_BATCH):
            members = batch[0][chunk].flatten().to_numpy()
            roots = members[
                _find_component_roots(members.view(np.uint64), sizes[chunk], radius)
            ]
            is_child = roots != members
            yield pa.record_batch({"a": roots[is_child], "b": members[is_child]})


def _find_component_roots(
    members: np.ndarray, sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each member's connected component, using union-find.

    ``members`` holds concatenated buckets of the given ``sizes``. Components are found per bucket.
    """
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    parents = np.arange(len(members))
    active = np.arange(len(members))
    for offset in count(1):
        active = active[active + offset < bucket_ends[active]]
        if not active.size:
            return parents
        matches = active[
            np.bitwise_count(members[active] ^ members[active + offset]) <= radius
        ]
        while (matches := matches[parents[matches] != parents[matches + offset]]).size:
            roots = parents[matches], parents[matches + offset]
            np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
