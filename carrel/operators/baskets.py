"""Item pair counting over many small baskets, where most pairs occur once and are pruned.

Entries are shuffled once, into blocks by owner. After that, entries and pairs exist only as arrays
and packed column batches (parcels), and entries are never joined: each counted pair is routed to
the block of its lower item id, then to that of its higher id only if it can still meet the
threshold. Task memory is bounded by the block size.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    monotonically_increasing_id,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from carrel.operators.joins import lookup
from carrel.operators.parcels import (
    BLOCK_ROWS,
    PARCELS,
    block_count,
    busy_ids,
    each_opened,
    in_parcels,
    link_blocks,
    opened,
    packed,
    per_block,
    runs,
    to_holders,
    xxhash64,
)
from carrel.storage.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_COLUMNS = ["owner", "basket", "item"]
_ITEM_COLUMNS = ["item", "frequency", "load"]
_PAIR_COLUMNS = ["rarer", "commoner", "before", "length", "owners"]
# Each block of entries is stored as two packed batches, tagged with these ``block`` values.
_ORDINARY, _BULK = 0, 1


class Baskets(NamedTuple):
    """Deduplicated basket entries, with owners and baskets encoded as integers."""

    # Packed batches of sorted (owner, basket, item). Each holds all entries of its ordinary owners.
    ordinary: DataFrame
    # The (owner, basket, item) rows of bulk owners.
    bulk: DataFrame
    # Each item's ``frequency`` across all entries.
    frequencies: DataFrame
    # Total number of entries and pairs for ordinary owners.
    ordinary_rows: int
    # Hot items whose pairs would fill half a block, so there are at most about four per block.
    busy_items: np.ndarray


def build_baskets(entries: DataFrame, bulk_basket: int) -> Baskets:
    """Deduplicate non-null ``(owner, basket, item)`` rows and split ordinary from bulk owners.

    A bulk owner has a basket of more than ``bulk_basket`` items, or too many rows for one block.
    """
    entries = _encode_as_integer(_encode_as_integer(entries, "owner"), "basket").select(
        _ENTRY_COLUMNS
    )
    num_blocks = block_count(entries.sparkSession, entries.count())
    (hot_owners,) = busy_ids(entries, "owner")

    def partition_entries(*columns: np.ndarray) -> pa.Table:
        owner, basket, item = _sum_by_key(
            [col.astype(np.int64, casting="safe") for col in columns]
        )
        return _pack_sorted_by_block(
            link_blocks(owner, item, hot_owners, num_blocks), owner, basket, item
        )

    def split_by_owner_type(batches: pa.Table) -> pa.Table:
        owner, basket, item = _sum_by_key(opened(batches))
        starts, sizes = _find_runs(owner, basket)
        is_bulk = np.isin(
            owner, np.union1d(hot_owners, owner[starts[sizes > bulk_basket]])
        )
        return _pack_sorted_by_block(
            np.where(is_bulk, _BULK, _ORDINARY), owner, basket, item, is_bulk
        )

    def compute_partial_counts(*columns: np.ndarray) -> Iterator[pa.Table]:
        owner, basket, item, is_bulk = columns
        _, sizes = _find_runs(owner, basket)
        # An ordinary entry adds 2 to its item's load, plus 1 for each pair it belongs to.
        load = np.where(is_bulk, 0, np.repeat(sizes + 1, sizes))
        item, *sums = _sum_by_key([item], np.ones_like(item), load)
        yield _pack_sorted_by_block(xxhash64(item) % num_blocks, item, *sums)

    def merge_counts(batches: pa.Table) -> pa.Table:
        item, *sums = opened(batches)
        return pa.table(_sum_by_key([item], *sums), _ITEM_COLUMNS)

    def to_entry_table(*columns: np.ndarray) -> Iterator[pa.Table]:
        yield pa.table(dict(zip(_ENTRY_COLUMNS, columns)))

    packed_df = materialize(
        _apply_per_block(
            in_parcels(entries, partition_entries),
            num_blocks,
            split_by_owner_type,
            PARCELS,
        )
    )
    partial_counts = _map_packed_rows(packed_df, compute_partial_counts, PARCELS)
    items = materialize(
        _apply_per_block(
            partial_counts, num_blocks, merge_counts, _bigint_schema(_ITEM_COLUMNS)
        )
    )
    hot_item = when(F.col("load") > BLOCK_ROWS / 2, F.col("item"))
    total_load, hot_items = items.agg(F.sum("load"), collect_list(hot_item)).first()
    return Baskets(
        packed_df.filter(F.col("block") == _ORDINARY),
        _map_packed_rows(
            packed_df.filter(F.col("block") == _BULK),
            to_entry_table,
            _bigint_schema(_ENTRY_COLUMNS),
        ),
        items.drop("load"),
        (total_load or 0) // 2,
        np.array(hot_items, np.int64),
    )


def find_candidate_pairs(
    baskets: Baskets, items: DataFrame, min_owners: int, mask_words: int
) -> DataFrame:
    """Return ``(rarer, commoner, before, length, owners)`` for pairs that may reach ``min_owners``.

    Pairs come from ordinary baskets, and both items must be in the materialized table ``items``.
    That table holds each item's ``frequency`` and its additional owners, as a ``mask`` and a range
    ``(before, length)``. ``owners`` counts the basket owners plus the owners set in both masks;
    the caller still has to check the rarer item's range.
    """
    estimated_rows = baskets.ordinary_rows + items.count() * (1 + mask_words)
    num_blocks = block_count(items.sparkSession, estimated_rows)
    hot_items = baskets.busy_items

    def generate_pairs(*columns: np.ndarray) -> Iterator[pa.Table]:
        owner, basket, item, _ = columns
        for a, b, owners in _count_pairs(owner, basket, item):
            yield _pack_sorted_by_block(
                link_blocks(a, b, hot_items, num_blocks), a, b, owners
            )

    def prune_by_lower_item(item_batches: pa.Table, pair_batches: pa.Table) -> pa.Table:
        if not (len(item_batches) and len(pair_batches)):
            return packed([])
        *pair_keys, owners = opened(pair_batches)
        a, b, owners = _sum_by_key(pair_keys, owners)
        item, *item_attrs = _unpack_sorted_by_item(item_batches)
        length, _, _, *mask = item_attrs
        extra_owners = length + sum(map(_popcount, mask))
        idx = _search_sorted_ids(a, item)
        candidates = np.flatnonzero(
            (item[idx] == a) & (owners + extra_owners[idx] >= min_owners)
        )
        # A mask can be much wider than its pair, so attach masks lazily, one batch at a time.
        groups = (
            (block, candidates[rows])
            for block, rows in _group_indices_by_block(
                link_blocks(b, a, hot_items, num_blocks)[candidates]
            )
        )
        return packed(
            (
                block,
                [
                    a[rows],
                    b[rows],
                    owners[rows],
                    *(attr[idx[rows]] for attr in item_attrs),
                ],
            )
            for block, rows in groups
        )

    def prune_by_higher_item(
        item_batches: pa.Table, pair_batches: pa.Table
    ) -> pa.Table:
        if not (len(item_batches) and len(pair_batches)):
            return pa.table(dict.fromkeys(_PAIR_COLUMNS, np.empty(0, np.int64)))
        item, length, frequency, offset, *mask = _unpack_sorted_by_item(item_batches)
        results = []
        for a, b, owners, length_a, frequency_a, offset_a, *mask_a in each_opened(
            pair_batches
        ):
            idx = _search_sorted_ids(b, item)
            owners = owners + sum(
                _popcount(word_a & word[idx]) for word_a, word in zip(mask_a, mask)
            )
            length_b = length[idx]
            frequency_b = frequency[idx]
            offset_b = offset[idx]
            a_is_rarer = np.where(
                length_a == length_b, frequency_a <= frequency_b, length_a < length_b
            )
            columns = np.where(
                a_is_rarer, [a, b, offset_a, length_a], [b, a, offset_b, length_b]
            )
            is_candidate = (item[idx] == b) & (
                owners + np.minimum(length_a, length_b) >= min_owners
            )
            results.append(
                pa.table([*columns, owners], _PAIR_COLUMNS).filter(is_candidate)
            )
        return pa.concat_tables(results)

    # Use one column per mask word, as Spark takes quadratic time to send null arrays to Python.
    words = (
        coalesce(F.col("mask")[n], lit(0)).alias(f"word_{n}") for n in range(mask_words)
    )
    item_metadata = items.select("item", "length", "frequency", "before", *words)
    partitioned_items = in_parcels(
        item_metadata, partial(to_holders, hot_items, num_blocks)
    ).repartition(num_blocks, "block")
    partial_counts = _map_packed_rows(baskets.ordinary, generate_pairs, PARCELS)
    pair_counts = per_block(
        partitioned_items, partial_counts, num_blocks, prune_by_lower_item, PARCELS
    )
    return per_block(
        partitioned_items,
        pair_counts,
        num_blocks,
        prune_by_higher_item,
        _bigint_schema(_PAIR_COLUMNS),
    )


def _encode_as_integer(entries: DataFrame, name: str) -> DataFrame:
    """Encode column ``name`` with one integer per distinct value."""
    data_type = entries.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return entries
    if isinstance(data_type, DateType):
        return entries.withColumn(name, unix_date(name))
    values = entries.select(name).distinct()
    id_mapping = materialize(values.withColumn("number", monotonically_increasing_id()))
    return (
        lookup(entries, id_mapping, name, "inner")
        .drop(name)
        .withColumnRenamed("number", name)
    )


def _apply_per_block(
    packed_df: DataFrame,
    num_blocks: int,
    step: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        packed_df.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(step, schema)
    )


def _map_packed_rows(
    packed_df: DataFrame, step: Callable[..., Iterator[pa.Table]], schema: str
) -> DataFrame:
    """Unpack one row at a time and apply ``step`` to its columns, without a shuffle."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in each_opened(batch):
                for table in step(*columns):
                    yield from table.to_batches()

    return packed_df.mapInArrow(map_batches, schema)


def _bigint_schema(names: list[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _count_pairs(
    owner: np.ndarray, basket: np.ndarray, item: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Count the distinct owners of each item pair in sorted entries.

    Yields ``(lower, higher, owners)`` in chunks of about one block, never splitting an owner.
    """
    starts, sizes = _find_runs(owner, basket)
    pairs_per_entry = np.repeat(starts + sizes - 1, sizes) - np.arange(len(item))
    pair_offsets = np.cumsum(pairs_per_entry) - pairs_per_entry
    owner_starts = np.repeat(*runs(owner))
    ids, item_codes = np.unique(item, return_inverse=True)
    for start, length in zip(*runs(pair_offsets[owner_starts] // BLOCK_ROWS)):
        a = np.repeat(
            np.arange(start, start + length), pairs_per_entry[start : start + length]
        )
        b = a + 1 + np.arange(len(a)) - (pair_offsets[a] - pair_offsets[start])
        pairs, pair_codes = np.unique(
            item_codes[a] << 32 | item_codes[b], return_inverse=True
        )
        pair_owner_keys = np.sort(pair_codes << 32 | owner_starts[a])
        owners = np.bincount(pair_owner_keys[runs(pair_owner_keys)[0]] >> 32)
        yield [ids[pairs >> 32], ids[pairs & 0xFFFFFFFF], owners]


def _sum_by_key(keys: list[np.ndarray], *values: np.ndarray) -> list[np.ndarray]:
    """Group by ``keys`` and return the sorted distinct keys followed by the sums of ``values``."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    starts, _ = _find_runs(*keys)
    sums = [np.add.reduceat(value[order], starts) for value in values]
    return [key[starts] for key in keys] + sums


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all columns."""
    changes = [np.diff(column, prepend=column[:1]) != 0 for column in columns]
    return runs(np.cumsum(np.any(changes, axis=0)))


def _group_indices_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block id with its row indices, both in ascending order."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    for start, length in zip(*runs(blocks[order])):
        yield blocks[order[start]], order[start : start + length]


def _pack_sorted_by_block(blocks: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Pack sorted rows into batches by block, preserving their order for better compression."""
    return packed(
        (block, [column[rows] for column in columns])
        for block, rows in _group_indices_by_block(blocks)
    )


def _unpack_sorted_by_item(batches: pa.Table) -> list[np.ndarray]:
    """Unpack batches into columns, sorted by the first column."""
    columns = opened(batches)
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def _search_sorted_ids(wanted: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` id in the sorted ``ids``, or a neighbour's if absent."""
    return np.minimum(ids.searchsorted(wanted), len(ids) - 1)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words.view(np.uint64)).astype(np.int64)
