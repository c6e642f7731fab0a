"""Exact item co-occurrence counts by owner, without enumerating all pairs for bulk owners.

Generating a basket's item pairs is quadratic, and one shared account may hold a third of all rows.
All pairs are therefore generated only for ordinary owners. Bulk owners' contributions to each
candidate pair are added afterwards by checking the bulk owners of its rarer item.

The remaining pairs are held only by bulk owners. Each needs ``min_owners`` of them, so the
lowest-weight owner only has to pair items that enough higher-weight owners also hold. This is the
prefix filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Both operators prune
further: one by splitting baskets, the other by comparing bitmasks. Any number of bulk owners is
supported, and no count is capped or estimated.

For loans, an owner is a member, an item is a book id, and a basket is a member's loans on one day.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_overlap,
    bit_xor,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from carrel.functions.columns import explode_symmetric_pairs
from carrel.operators.baskets import Baskets, build_baskets, find_candidate_pairs
from carrel.operators.bitsets import top_k_overlaps, count_common_bits
from carrel.operators.joins import lookup
from carrel.operators.ordering import join_spans, build_ranked_lists, top_per_group
from carrel.operators.tiles import (
    TILE_KEYS,
    replicate_across_tile_column,
    replicate_across_tile_row,
)
from carrel.session import shuffle_partitions
from carrel.storage.scratch import materialize

# An owner with a basket larger than this is a bulk owner.
BULK_BASKET_SIZE = 128
# Large baskets are self-joined across tasks, in tiles of about this many items per side.
ITEMS_PER_TILE = 256
# Per-item limit on the bulk owners processed in one task, and on the baskets used for splitting.
_MAX_SPLIT_BASKETS = 1024
# Pair an item with its whole block if its sub-block count exceeds the block size by more than this.
_EXTRA_SPLITS = 8
# The highest-weight bulk owners get one bit each. Any other owner has under 0.1% of all entries.
MASK_BITS = 1024
# Tile size multiplier for mask comparison, relative to pair generation.
_MASKS_PER_TILE_ITEM = 16

# Entries are paired within a block: a whole basket (key 0) or a subset of one (any other key).
_BLOCK_KEYS = ["owner", "basket", "key"]


class _PartitionedEntries(NamedTuple):
    """Entries split between ordinary and bulk owners."""

    baskets: Baskets
    # One row per bulk owner and item, with its baskets and position among the item's bulk owners.
    bulk: DataFrame
    # Items frequent enough to be in a pair. Each of an item's bulk owners is stored either as a
    # bit in its ``mask`` or as a row in its span of ``bulk``.
    items: DataFrame
    mask_words: int = 0

    @property
    def ordinary_rows(self) -> int:
        """The total number of entries and pairs for ordinary owners."""
        return self.baskets.ordinary_rows


def find_frequent_pairs(
    entries: DataFrame,
    min_owners: int,
    bulk_basket: int = BULK_BASKET_SIZE,
    tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return item pairs that co-occur in a basket for at least ``min_owners`` owners.

    Expects non-null ``(owner, basket, item)`` rows, duplicates allowed, and returns
    ``(item_a, item_b, owners)`` with the lower item first. Baskets may be of any size, but the
    number of baskets per owner must be bounded (e.g. one per day). Items are integers.
    """
    parts = _partition_entries(entries, min_owners, bulk_basket)
    return _count_pairs(parts, _refine_blocks(parts.bulk, min_owners), min_owners, tile)


def top_partners(
    entries: DataFrame,
    eligible: DataFrame,
    min_owners: int,
    k: int,
    bulk_basket: int = BULK_BASKET_SIZE,
    tile: int = ITEMS_PER_TILE,
    mask_bits: int = MASK_BITS,
) -> DataFrame:
    """Return each item's top ``k`` partners by shared owners, requiring at least ``min_owners``.

    Expects ``(owner, item)`` rows with a non-null owner, duplicates allowed, and the distinct
    ``eligible`` items. Returns ``(item, partner, owners, rank)``; ties go to the lower partner id.

    No pairs are generated for the ``mask_bits`` highest-weight owners. A partner shared only by
    them must be in the item's top ``k`` by mask overlap, which :func:`top_k_overlaps` computes.

    Items with the same bulk owners share a signature, and ties go to the lowest id. Only the first
    ``k + 1`` items per signature can therefore reach a top ``k`` through bulk owners alone, so only
    they act as probes (``leads``) when generating such pairs.
    """
    parts = _partition_entries(
        entries.withColumn("basket", lit(0)), min_owners, bulk_basket
    )
    parts = _with_masks(parts, eligible, mask_bits)
    owner_items = lookup(
        parts.bulk.select("owner", "item", "place"), parts.items, "item", "inner"
    )
    is_masked = col("place") <= col("masked")

    signature = struct(*(bit_xor(xxhash64(lit(seed), "owner")) for seed in (1, 2)))
    signatures = owner_items.groupBy("item").agg(signature.alias("kind"))
    probes = top_per_group(signatures, ["kind"], ["item"], k + 1).select("item", "rank")
    to_pair = owner_items.filter(~is_masked & (col("place") >= min_owners)).select(
        "owner", "item"
    )
    blocks = lookup(to_pair, probes, "item").withColumns(
        {"basket": lit(0), "key": lit(0), "leads": col("rank").isNotNull()}
    )
    pairs = _count_pairs(parts, blocks.drop("rank"), min_owners, tile).select(
        explode_symmetric_pairs("item_a", "item_b").alias("item", "partner"), "owners"
    )
    mask_pairs = _partners_by_masks(
        parts.items, owner_items.filter(is_masked), min_owners, k, tile
    )
    merged = (
        pairs.union(mask_pairs)
        .groupBy("item", "partner")
        .agg(F.max("owners").alias("owners"))
    )
    return top_per_group(merged, ["item"], [desc("owners"), "partner"], k)


def _partners_by_masks(
    items: DataFrame, owner_items: DataFrame, min_owners: int, k: int, tile: int
) -> DataFrame:
    """Return each item's top partners, counting only the owners in the masks.

    Only the first ``k + 1`` items with the same mask are compared. The rest reuse the partner list
    of the last of those.
    """
    masks = items.filter(col("masked") >= min_owners).select("item", "mask")
    probes = materialize(top_per_group(masks, ["mask"], ["item"], k + 1))
    owner_items = owner_items.select("owner", "item", "place")
    to_compare = lookup(owner_items, probes.drop("rank"), "item", "inner")
    top_overlaps = top_k_overlaps(
        to_compare, min_owners, k, tile * _MASKS_PER_TILE_ITEM
    )
    partner_lists = top_overlaps.groupBy(col("item").alias("model")).agg(
        collect_list(struct("partner", "owners")).alias("partners")
    )
    cutoffs = probes.filter(col("rank") == k + 1).select(
        "mask", col("item").alias("last")
    )
    mapping = lookup(masks, cutoffs, "mask").select(
        "item", least("item", "last").alias("model")
    )
    with_partners = lookup(mapping, materialize(partner_lists), "model", "inner")
    return with_partners.select("item", inline("partners"))


def _partition_entries(
    entries: DataFrame, min_owners: int, bulk_basket: int
) -> _PartitionedEntries:
    baskets = build_baskets(
        entries.select("owner", "basket", "item").dropna(), bulk_basket
    )
    sizes = materialize(
        baskets.bulk.groupBy("owner", "basket").agg(count("*").alias("size"))
    )
    is_large = col("size") > bulk_basket
    weight = F.sum(when(is_large, col("size") * col("size")).otherwise(0))
    weights = sizes.groupBy("owner").agg(weight.alias("weight"))
    weighted = lookup(baskets.bulk, weights, "owner", "inner")
    owner_items = materialize(
        lookup(
            weighted,
            sizes.filter(is_large),
            ["owner", "basket"],
            skewed_like=baskets.bulk,
        )
        .groupBy("owner", "weight", "item")
        .agg(collect_list(struct("basket", "size")).alias("baskets"))
    )
    owner_lists = build_ranked_lists(owner_items, "item", [desc("weight"), "owner"])
    items = (
        baskets.frequencies.filter(col("frequency") >= min_owners)
        .join(owner_lists.spans, "item", "left")
        .fillna(0, ["before", "length"])
        .withColumn("mask", lit(None).cast("array<bigint>"))
    )
    return _PartitionedEntries(
        baskets, materialize(owner_lists.with_places()), materialize(items)
    )


def _with_masks(
    parts: _PartitionedEntries, eligible: DataFrame, mask_bits: int
) -> _PartitionedEntries:
    """Filter to eligible items and move their highest-weight owners from the span to a bitmask.

    ``masked`` counts the owners moved. This is valid only if each owner has a single basket, so
    that holding both items implies co-occurrence.
    """
    order = desc("weight"), "owner"
    top_owners = (
        parts.bulk.select("owner", "weight").distinct().orderBy(*order).limit(mask_bits)
    )
    bits = materialize(
        top_owners.withColumn("bit", row_number().over(Window.orderBy(*order)) - 1)
    )
    words = max(1, math.ceil(bits.count() / 64))
    mask = (
        expr(f"bit_or(if(bit div 64 = {n}, shiftleft(1L, bit), 0L))")
        for n in range(words)
    )
    masks = parts.bulk.join(broadcast(bits), "owner").groupBy("item").agg(array(*mask))
    n_masked = col("masked")
    items = (
        parts.items.drop("mask")
        .join(eligible, "item")
        .join(masks.toDF("item", "mask"), "item", "left")
        .withColumn("masked", count_common_bits(col("mask"), col("mask"), words))
        .withColumns(
            {"before": col("before") + n_masked, "length": col("length") - n_masked}
        )
    )
    return parts._replace(items=materialize(items), mask_words=words)


def _refine_blocks(bulk: DataFrame, min_owners: int) -> DataFrame:
    """Return the bulk entries to pair, splitting large baskets by higher-weight owners' baskets.

    Two items need pairing only if they also share a basket for ``min_owners - 1`` higher-weight
    owners. Each basket is therefore split into its intersections with higher-weight baskets, and
    each sub-block again by baskets of still higher weight. Single-item sub-blocks are dropped
    immediately, and every pair left at the end qualifies. Splitting is skipped where it saves no
    work: if the sub-blocks have more pairs than the block, or for an item in too many sub-blocks.
    """
    blocks = _with_heavier_baskets(bulk, min_owners)
    finished = []
    for remaining_splits in reversed(range(min_owners - 1)):
        unsplit, blocks = _split_blocks_once(blocks, remaining_splits)
        finished.append(unsplit)
    finished.append(blocks.select(*_BLOCK_KEYS, "item", lit(True).alias("leads")))
    return reduce(DataFrame.unionByName, finished)


def _with_heavier_baskets(bulk: DataFrame, min_owners: int) -> DataFrame:
    """Add each entry's block ``size`` and, if within the limit, its item's ``heavier`` baskets."""
    basket_keys = transform(
        "baskets",
        lambda x: struct("place", xxhash64("owner", x["basket"]).alias("key")),
    )
    item_window = Window.partitionBy("item")
    preceding = item_window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    max_splits = F.max(array_max("baskets.size")).over(item_window) + _EXTRA_SPLITS
    preceding_count = coalesce(F.sum(F.size("baskets")).over(preceding), lit(0))
    is_top_owner = col("place") <= _MAX_SPLIT_BASKETS
    return (
        bulk.filter(is_top_owner)
        .withColumn(
            "are_few", preceding_count <= least(max_splits, lit(_MAX_SPLIT_BASKETS))
        )
        .withColumn(
            "earlier", collect_list(when(col("are_few"), basket_keys)).over(preceding)
        )
        .unionByName(bulk.filter(~is_top_owner), allowMissingColumns=True)
        .filter(col("place") >= min_owners)
        .withColumn("heavier", when(col("are_few"), flatten("earlier")))
        .select("owner", "item", "heavier", inline("baskets"), expr("0L").alias("key"))
    )


def _split_blocks_once(
    lots: DataFrame, remaining_splits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of blocks with a probe item (``leads``), and the sub-blocks to refine.

    Splits only by baskets that leave ``remaining_splits`` higher-weight owners for later steps.
    """
    size = col("size")
    split_baskets = F.filter(
        "heavier", lambda basket: basket["place"] > remaining_splits
    )
    within_limit = array_size(split_baskets) <= size + _EXTRA_SPLITS
    lots = materialize(lots.withColumn("choices", when(within_limit, split_baskets)))
    splits = lots.withColumn("by", explode("choices"))
    splits = splits.withColumn("piece", xxhash64("key", "by.key"))
    counts = materialize(
        splits.groupBy(*_BLOCK_KEYS, "size", "piece").count().filter(col("count") > 1)
    )

    pairs_after_split = F.sum(F.pow("count", 2) - col("count"))
    is_dense = coalesce(pairs_after_split > F.max(size * (size - 1)), lit(False))
    to_pair = materialize(
        lots.filter(isnull("choices"))
        .select(*_BLOCK_KEYS)
        .unionByName(counts, allowMissingColumns=True)
        .groupBy(*_BLOCK_KEYS)
        .agg(is_dense.alias("dense"), bool_or(isnull("piece")).alias("has_leader"))
        .filter("dense OR has_leader")
    )
    is_probe = (col("dense") | isnull("choices")).alias("leads")
    sparse_splits = lookup(
        counts.drop("size"), to_pair.filter("dense"), _BLOCK_KEYS, "left_anti"
    )
    sub_blocks = lookup(splits, sparse_splits, [*_BLOCK_KEYS, "piece"], "inner").select(
        "owner",
        "basket",
        col("piece").alias("key"),
        "item",
        col("count").alias("size"),
        F.filter("heavier", lambda basket: basket["place"] < col("by.place")).alias(
            "heavier"
        ),
    )
    return (
        lookup(lots, to_pair, _BLOCK_KEYS, "inner").select(
            *_BLOCK_KEYS, "item", is_probe
        ),
        sub_blocks,
    )


def _count_pairs(
    parts: _PartitionedEntries, bulk_blocks: DataFrame, min_owners: int, tile: int
) -> DataFrame:
    """Return ``(item_a, item_b, owners)`` for candidates with at least ``min_owners`` owners."""
    blocks = materialize(lookup(bulk_blocks, parts.items, "item", "inner"))
    candidates = materialize(
        find_candidate_pairs(parts.baskets, parts.items, min_owners, parts.mask_words)
        .unionByName(_listed_pairs(blocks, tile, parts.mask_words))
        .groupBy("rarer", "commoner", "before", "length")
        .agg(F.max("owners").alias("owners"))
        .filter(col("owners") + col("length") >= min_owners)
    )
    # Attach only the rarer item's baskets to each pair, to avoid replicating the longer list.
    bulk = parts.bulk.select("rank", "owner", "item", "baskets.basket")
    rare_side = join_spans(
        candidates, bulk.drop("item").toDF("rank", "owner", "rarer_baskets")
    )
    common_side = bulk.drop("rank").toDF("owner", "commoner", "commoner_baskets")
    bulk_matches = (
        lookup(rare_side, common_side, ["owner", "commoner"], "inner")
        .filter(arrays_overlap("rarer_baskets", "commoner_baskets"))
        .select("rarer", "commoner", lit(1))
    )
    return (
        candidates.select("rarer", "commoner", "owners")
        .union(bulk_matches)
        .groupBy(
            least("rarer", "commoner").alias("item_a"),
            greatest("rarer", "commoner").alias("item_b"),
        )
        .agg(F.sum("owners").alias("owners"))
        .filter(col("owners") >= min_owners)
    )


def _listed_pairs(lots: DataFrame, tile: int, mask_words: int) -> DataFrame:
    """Generate the pairs that include a probe item (``leads``), once per block.

    Each row has the ``rarer`` and ``commoner`` item, the span of the rarer item's bulk owners, and
    the number of ``owners`` present in both masks.
    """
    a, b = (
        struct(f"{side}.length", f"{side}.frequency", f"{side}.item") for side in "ab"
    )

    def get_rarer_col(column: str) -> Column:
        return when(a < b, col(f"a.{column}")).otherwise(col(f"b.{column}"))

    return (
        _join_in_tiles(lots, tile)
        .filter((a < b) | ~col("b.leads"))
        .select(
            get_rarer_col("item").alias("rarer"),
            when(a < b, col("b.item")).otherwise(col("a.item")).alias("commoner"),
            get_rarer_col("before").alias("before"),
            get_rarer_col("length").alias("length"),
            count_common_bits(col("a.mask"), col("b.mask"), mask_words).alias("owners"),
        )
    )


def _join_in_tiles(lots: DataFrame, tile: int) -> DataFrame:
    """Join each probe entry ``a`` to every entry ``b`` in its block, one tile per join key."""
    large_blocks = materialize(
        lots.groupBy(*_BLOCK_KEYS)
        .agg(
            ceil(count_if("leads") / tile).cast("int").alias("rows"),
            ceil(count("*") / tile).cast("int").alias("columns"),
        )
        .filter(col("columns") > 1)
    )
    with_grid = lookup(lots, large_blocks, _BLOCK_KEYS)
    grid_rows = greatest("rows", lit(1))
    grid_cols = greatest("columns", lit(1))
    left = replicate_across_tile_row(
        with_grid.filter("leads"), "item", grid_rows, grid_cols
    )
    right = replicate_across_tile_column(with_grid, "item", grid_rows, grid_cols)
    join_keys = [*_BLOCK_KEYS, *TILE_KEYS]
    # The join output is far larger than its input, so avoid coalescing partitions by input size.
    num_tasks = shuffle_partitions(lots.sparkSession)
    left = left.repartition(num_tasks, *join_keys)
    right = right.repartition(num_tasks, *join_keys)
    return left.alias("a").join(right.hint("merge").alias("b"), join_keys)
