"""Link sufficiently overlapping sets within a group without enumerating all pairs.

Each group starts as one bucket of sets. A bucket is compared in a single task, which emits fewer
links than it has sets on both sides. Oversized buckets are reduced in three exact steps:

1. Sets that link to the same pivot are already connected, so they are not compared to each other.
2. The bucket is split by item if that at least halves its cost. Two sets are then compared in the
   sub-bucket of their first common item, with the required overlap reduced by one.
3. Otherwise it is compared in tiles distributed across tasks. Only this step is quadratic.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carrel.operators.joins import lookup
from carrel.operators.tiles import (
    TILE_KEYS,
    replicate_across_tile_column,
    replicate_across_tile_row,
)
from carrel.session import shuffle_partitions
from carrel.storage.scratch import materialize

# Approximate number of sets on each side of a comparison tile.
SETS_PER_TILE = 2048

_ENTRY_COLUMNS = ["bucket", "node", "items", "needed"]


def overlap_links(sets: DataFrame, tile: int = SETS_PER_TILE) -> DataFrame:
    """Return distinct links ``(a, b)`` with the same connected components as all overlapping pairs.

    Expects one non-null, integer-valued ``(group, node, items, needed)`` row per node. Two nodes in
    a group overlap if their shared ``items`` meet either node's ``needed`` threshold, which is at
    least 1. Items must be distinct and come from a bounded range, such as days.
    """
    bucket = array(col("group").cast("bigint"))
    entries = sets.select(bucket, "node", sort_array("items"), "needed").toDF(
        *_ENTRY_COLUMNS
    )
    entries, duplicate_links = _deduplicate_entries(materialize(entries))
    links, to_compare = [duplicate_links], []
    while True:
        oversized = materialize(_find_oversized_buckets(entries, tile))
        small = lookup(entries, oversized, "bucket", "left_anti")
        to_compare.append(
            small.withColumns({"asks": lit(True), **dict.fromkeys(TILE_KEYS, lit(0))})
        )
        if oversized.isEmpty():
            break
        with_pivots = materialize(_compare_with_pivots(entries, oversized))
        links.append(with_pivots.filter(~col("open")).select("pivot", "node"))
        planned = lookup(
            with_pivots,
            materialize(_plan_buckets(with_pivots, tile)),
            "bucket",
            "inner",
        )
        to_compare.append(_replicate_to_tiles(planned.filter(~col("splits"))))
        entries = materialize(_split_buckets_by_item(planned.filter("splits")))

    links.append(_compared(reduce(DataFrame.unionByName, to_compare)))
    pairs = reduce(DataFrame.union, links).toDF("a", "b").filter("a != b")
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _deduplicate_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical, overlapping entries. Return those kept and links to the duplicates."""
    dedup_keys = ["bucket", "items", "needed"]
    representatives = materialize(
        entries.filter(F.size("items") >= col("needed"))
        .groupBy(dedup_keys)
        .agg(F.min("node").alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = materialize(lookup(entries, representatives, dedup_keys))
    is_dup = coalesce("first", "node") != col("node")
    return joined.filter(~is_dup).select(_ENTRY_COLUMNS), joined.filter(is_dup).select(
        "first", "node"
    )


def _find_oversized_buckets(entries: DataFrame, tile: int) -> DataFrame:
    """Return buckets too large for one task, each with a lowest-threshold set as its ``pivot``."""
    pivot = F.min(struct("needed", xxhash64("node").alias("chance"), "node", "items"))
    sizes = entries.groupBy("bucket").count()
    large = materialize(sizes.filter(col("count") > tile))
    return (
        lookup(entries, large, "bucket", "left_semi")
        .groupBy("bucket")
        .agg(pivot.alias("pivot"))
    )


def _compare_with_pivots(entries: DataFrame, oversized: DataFrame) -> DataFrame:
    """Return entries of oversized buckets, flagged ``open`` if they don't overlap the ``pivot``."""
    is_unmatched = F.size(array_intersect("items", "pivot.items")) < col("pivot.needed")
    return lookup(entries, oversized, "bucket", "inner").select(
        *_ENTRY_COLUMNS, col("pivot.node").alias("pivot"), is_unmatched.alias("open")
    )


def _plan_buckets(entries: DataFrame, tile: int) -> DataFrame:
    """Decide whether to split or tile each bucket with ``open`` sets, and size its tile grid."""
    size = count("*").cast("double")
    # Shuffling a set costs about ``tile`` comparisons. If a set in a sub-bucket has already met its
    # threshold, the pivot resolves that sub-bucket without pairwise comparisons.
    cost = size * (tile + when(F.min("needed") > 1, size).otherwise(0))
    split_costs = (
        entries.select("bucket", "needed", explode("items").alias("item"))
        .groupBy("bucket", "item")
        .agg(cost.alias("work"))
        .groupBy("bucket")
        .agg(F.sum("work").alias("work"))
    )
    stats = entries.groupBy("bucket").agg(
        count_if("open").alias("asking"), size.alias("size")
    )
    should_split = 2 * coalesce("work", lit(0)) <= col("asking") * col("size")
    return (
        stats.filter(col("asking") > 0)
        .join(split_costs, "bucket", "left")
        .select(
            "bucket",
            should_split.alias("splits"),
            ceil(col("asking") / tile).cast("int").alias("rows"),
            ceil(col("size") / tile).cast("int").alias("columns"),
        )
    )


def _split_buckets_by_item(entries: DataFrame) -> DataFrame:
    """Explode each entry into one sub-bucket per item, keeping only the subsequent items."""
    return entries.select(
        *_ENTRY_COLUMNS, posexplode("items").alias("place", "item")
    ).select(
        array_append("bucket", col("item").cast("bigint")).alias("bucket"),
        "node",
        F.slice("items", col("place") + 2, F.size("items")).alias("items"),
        (col("needed") - 1).alias("needed"),
    )


def _replicate_to_tiles(planned: DataFrame) -> DataFrame:
    """Replicate entries so that each ``open`` set shares one tile with every set in its bucket."""
    grid = col("rows"), col("columns")
    probes = replicate_across_tile_row(
        planned.filter("open"), "node", *grid
    ).withColumn("asks", lit(True))
    targets = replicate_across_tile_column(planned, "node", *grid).withColumn(
        "asks", lit(False)
    )
    return probes.unionByName(targets).select(*_ENTRY_COLUMNS, *TILE_KEYS, "asks")


def _compared(entries: DataFrame) -> DataFrame:
    """Compute the links within each tile. This is CPU-bound, so partitions are not coalesced."""
    entry = struct(col("node").cast("bigint").alias("node"), "items", "needed", "asks")
    return (
        entries.repartition(
            shuffle_partitions(entries.sparkSession), "bucket", *TILE_KEYS
        )
        .groupBy("bucket", *TILE_KEYS)
        .agg(collect_list(entry).alias("sets"))
        .filter(F.size("sets") > 1)
        .select("sets")
        .mapInArrow(_link_tiles, "a bigint, b bigint")
    )


def _link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            link
            for sets in batch[0]
            for link in _spanning_links(*sets.values.flatten())
        ]
        if links:
            yield pa.record_batch(
                [pa.array(ids, pa.int64()) for ids in zip(*links)], ["a", "b"]
            )


def _spanning_links(
    nodes: pa.Array, items: pa.ListArray, thresholds: pa.Array, asks: pa.Array
) -> Iterator[tuple[int, int]]:
    """Link each probe set (``asks``) to one set per component it overlaps, and merge them."""
    nodes, thresholds, asks = (
        a.to_numpy(zero_copy_only=False) for a in (nodes, thresholds, asks)
    )
    is_target = asks if asks.all() else ~asks
    unique_items, item_idx = np.unique(items.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((len(nodes), len(unique_items)), np.float32)
    matrix[
        np.repeat(np.arange(len(nodes)), items.value_lengths().to_numpy()), item_idx
    ] = 1
    overlaps = matrix[asks] @ matrix[is_target].T >= np.minimum.outer(
        thresholds[asks], thresholds[is_target]
    )
    overlaps &= np.not_equal.outer(nodes[asks], nodes[is_target])

    components = nodes[is_target]
    has_link = overlaps.any(axis=1)
    for node, neighbor_mask in zip(nodes[asks][has_link], overlaps[has_link]):
        matched = np.unique(components[neighbor_mask])
        if len(matched) > 1:
            components[np.isin(components, matched)] = matched[0]
        yield from ((node, root) for root in matched)
