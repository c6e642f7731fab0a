"""Top-k overlap search over items whose owner sets are stored as bitmasks.

Each pair is searched for among the items of its lightest common owner. There, its overlap is
bounded by either item's ``place``: the number of that item's owners that are at least as heavy.
Each owner's items are sorted by this upper bound and split into tiles. A task compares two tiles
by popcount and keeps each item's top ``k``, so the full set of pairs is never materialized or
shuffled.

Every tile is first compared with its owner's highest-bound tile, which sets a threshold for each
item. Other tile pairs are compared only if their bounds could beat a threshold. Results are exact.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    negative,
    sequence,
    sort_array,
    struct,
)

from carrel.functions.arithmetic import integer_divide
from carrel.operators.joins import lookup
from carrel.operators.ordering import build_ranked_lists, top_per_group
from carrel.session import shuffle_partitions
from carrel.storage.scratch import materialize

_MAX_CELLS_PER_CHUNK = 2**18
_TILE_KEYS = ["owner", "tile"]


def count_common_bits(first: Column, second: Column, num_words: int) -> Column:
    """Count the bits set in both masks of ``num_words`` 64-bit words. A null mask gives 0."""
    counts = (
        bit_count(first[word].bitwiseAND(second[word])) for word in range(num_words)
    )
    return coalesce(reduce(operator.add, counts, lit(0)), lit(0))


def top_k_overlaps(
    owner_items: DataFrame, min_owners: int, k: int, tile: int
) -> DataFrame:
    """Return the top ``k`` ``(item, partner, owners)`` per item, breaking ties by lower partner id.

    Expects one ``(owner, item, place, mask)`` row per set bit of each item's mask. ``place`` is
    the owner's 1-based position among the item's owners, in an order shared by all items.
    """
    entries = owner_items.filter(col("place") >= min_owners).withColumnRenamed(
        "place", "bound"
    )
    ranked_lists = build_ranked_lists(
        materialize(entries), "owner", [desc("bound"), "item"]
    )
    entries = ranked_lists.with_places().withColumn(
        "tile", integer_divide(col("place") - 1, tile)
    )
    tiles = materialize(_collect_tiles(entries))

    def compare_tiles(rows: DataFrame, tile_pairs: DataFrame) -> DataFrame:
        other_tiles = tiles.select(*_TILE_KEYS, "members").toDF(
            "owner", "other_tile", "others"
        )
        paired = lookup(
            tile_pairs, rows.select(*_TILE_KEYS, "members"), _TILE_KEYS, "inner"
        )
        paired = lookup(
            paired,
            other_tiles,
            ["owner", "other_tile"],
            "inner",
            skewed_like=tile_pairs,
        )
        num_partitions = shuffle_partitions(owner_items.sparkSession)
        return _best_in_tiles(
            paired.repartition(num_partitions, *_TILE_KEYS, "other_tile"), min_owners, k
        )

    first_tile = lit(0).cast("bigint").alias("other_tile")
    top_k = materialize(
        _top_k_per_item(compare_tiles(tiles, tiles.select(*_TILE_KEYS, first_tile)), k)
    )
    if tiles.filter(col("tile") > 0).isEmpty():
        return top_k.drop("rank")

    thresholds = top_k.filter(col("rank") == k).select(
        "item", _partner_sort_key("owners", "partner").alias("bar")
    )
    threshold = coalesce("bar", _partner_sort_key(lit(min_owners - 1), "item"))
    candidates = lookup(entries, thresholds, "item").filter(
        col("bound") >= -threshold["misses"]
    )
    candidate_tiles = materialize(
        _collect_tiles(candidates, F.max(threshold).alias("lowest_bar"))
    )
    tile_pairs = materialize(_candidate_tile_pairs(candidate_tiles, tiles))
    return _top_k_per_item(
        top_k.drop("rank").union(compare_tiles(candidate_tiles, tile_pairs)), k
    ).drop("rank")


def _collect_tiles(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each tile's ``members``, sorted by id, along with the bounds used for pruning."""
    members = sort_array(collect_list(struct("item", "mask"))).alias("members")
    bounds = F.max("bound").alias("bound"), F.min("item").alias("lowest_item")
    return entries.groupBy(*_TILE_KEYS).agg(members, *bounds, *extra_aggs)


def _candidate_tile_pairs(rows: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return ``(owner, tile, other_tile)`` where a non-first other tile could beat a threshold."""
    last_tiles = (
        tiles.filter(col("tile") > 0).groupBy("owner").agg(F.max("tile").alias("last"))
    )
    other_tiles = tiles.select(*_TILE_KEYS, "bound", "lowest_item")
    tile_pairs = lookup(
        rows.select(*_TILE_KEYS, "bound", "lowest_bar"), last_tiles, "owner", "inner"
    )
    tile_pairs = lookup(
        tile_pairs.withColumn(
            "other_tile", explode(sequence(lit(1).cast("bigint"), "last"))
        ),
        other_tiles.toDF("owner", "other_tile", "other_bound", "lowest_item"),
        ["owner", "other_tile"],
    )
    best_case_key = _partner_sort_key(least("bound", "other_bound"), "lowest_item")
    return tile_pairs.filter(best_case_key < col("lowest_bar")).select(
        *_TILE_KEYS, "other_tile"
    )


def _partner_sort_key(owners: Column | str, partner: str) -> Column:
    """Build a sort key that orders by overlap descending, then partner id ascending."""
    return struct(
        negative(owners).cast("bigint").alias("misses"), col(partner).alias("id")
    )


def _top_k_per_item(overlaps: DataFrame, k: int) -> DataFrame:
    return top_per_group(overlaps.distinct(), ["item"], [desc("owners"), "partner"], k)


def _best_in_tiles(paired: DataFrame, min_owners: int, k: int) -> DataFrame:
    """Find up to ``k`` top partners in each row's ``others`` for every item in its ``members``."""

    # Nested so that they are pickled by value and executors don't need the package installed.
    def unpack_tile(tile: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        items, masks = tile.values.flatten()
        return items.to_numpy(), masks.flatten().to_numpy().view(np.uint64).reshape(
            len(items), -1
        )

    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, others in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            (items, masks), (partners, partner_masks) = unpack_tile(
                members
            ), unpack_tile(others)
            width, chunk_size = len(partners), max(
                1, _MAX_CELLS_PER_CHUNK // len(partners)
            )
            for rows in (
                slice(start, start + chunk_size)
                for start in range(0, len(items), chunk_size)
            ):
                overlaps = np.zeros((len(items[rows]), width), np.int32)
                for item_word, partner_word in zip(masks[rows].T, partner_masks.T):
                    overlaps += np.bitwise_count(item_word[:, None] & partner_word)
                overlaps[items[rows, None] == partners] = 0
                sort_keys = np.arange(width, dtype=np.int32) - overlaps * width
                top_keys = np.partition(sort_keys, min(k, width) - 1, axis=1)[:, :k]
                owners = -(top_keys // width)
                partner_idx = top_keys % width
                row, _ = matches = np.nonzero(owners >= min_owners)
                columns = [
                    items[rows][row],
                    partners[partner_idx[matches]],
                    owners[matches].astype(int),
                ]
                yield pa.record_batch(columns, ["item", "partner", "owners"])

    schema = "item bigint, partner bigint, owners bigint"
    return paired.select("members", "others").mapInArrow(compute_overlaps, schema)
