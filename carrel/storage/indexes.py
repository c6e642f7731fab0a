"""Incrementally maintained copies of the loans, each laid out for one access pattern.

A delta is a small version stored beside the base version, with the same layout. It holds inserted
loans with a positive sign and copies of deleted loans with a negative sign, and is merged on read.
Deltas of similar size are compacted together; a full compaction runs only once they reach a quarter
of the base size.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when, year
from pyspark.sql.types import IntegerType, LongType, StructType

from carrel.operators.sieve import sift
from carrel.storage.buckets import BucketSpec
from carrel.storage.folders import Folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable, Version, tiers_to_compact, tier_metadata

# A single task sorts each bucket on write, and holds all its rows when merging deltas.
ROWS_PER_BUCKET = 2**20

_MIN_BUCKETS, _MAX_BUCKETS = 8, 100_000
_SIGN_COLUMN = "_sign"
# Partition hot keys by a copy of the key column, so the data files retain all columns.
_PARTITION_COLUMN = "heavy_key"


class IndexLayout(NamedTuple):
    """A snapshot of an index: the part for regular keys, then any parts for hot (heavy) keys."""

    keys: tuple[str, ...]
    parts: list[DataFrame]
    is_heavy: Column

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a transform that processes keys independently to each part, and union the results.

        A union discards bucketing information, so the transform must run first.
        """
        return reduce(DataFrame.union, map(transform, self.parts))

    def joined(self, dimension: DataFrame, how: str = "left") -> DataFrame:
        """Join the loans to a ``dimension`` with at most one row per key.

        With a :class:`KeyIndex`, only the dimension is shuffled, to match the buckets. Only its
        hot-key rows are broadcast, and there are fewer than two of those per bucket.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would return rows of the dimension once for each part"
            )
        (regular_part, *hot_parts), join_keys = self.parts, list(self.keys)
        hot_dimension = broadcast(dimension.filter(self.is_heavy))
        hot_joins = (part.join(hot_dimension, join_keys, how) for part in hot_parts)
        return reduce(
            DataFrame.union, hot_joins, regular_part.join(dimension, join_keys, how)
        )


class LoanIndex(StoredTable, ABC):
    """Base class for indexes that hold one row per loan, organized by ``keys``."""

    keys: tuple[str, ...]

    def position(self) -> int:
        """Return the change log position last recorded by :meth:`build` or :meth:`amend`."""
        return self.latest().note["position"]

    def build(self, loans: DataFrame, position: int = 0) -> None:
        """Atomically replace the entire index."""
        metadata = {"schema": loans.schema.jsonValue(), "partial": False}
        self._store(loans, position, metadata | self._arrange(loans))

    def amend(self, deletes: DataFrame, inserts: DataFrame, position: int) -> None:
        """Atomically remove ``deletes``, as returned by :meth:`with_ids`, and add ``inserts``."""
        tiers = self.tiers()
        with Scratch():
            signed_df = _with_sign_column(deletes, -1).unionByName(
                _with_sign_column(inserts, 1)
            )
            delta = materialize(_net_changes(signed_df))
            to_compact = tiers_to_compact(tiers, delta.count())
            if to_compact == tiers or self._is_thrown_off(tiers, delta):
                loans = self.read().select(*tiers[0].schema.names)
                self.build(materialize(_apply_delta(loans, delta)), position)
                return
            if to_compact:
                delta = materialize(
                    _net_changes(self._stored(to_compact).unionByName(delta))
                )
            metadata = tiers[0].note | tier_metadata(tiers[0].schema, to_compact)
            self._store(delta, position, metadata | {"rows": delta.count()})

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current loans, or those at version ``as_of``. Supports predicate pushdown."""
        return reduce(DataFrame.union, self.parts(as_of))

    @abstractmethod
    def parts(self, as_of: int | None = None) -> list[DataFrame]:
        """Return the loans as key-disjoint parts that can be aggregated independently."""

    def arrangement(self) -> IndexLayout:
        """Return a snapshot for per-key transforms and joins, unaffected by later versions."""
        version = self.latest()
        return IndexLayout(
            self.keys, self.parts(version.number), self._is_heavy(version.note)
        )

    def per_key(self, *aggregations: Column) -> DataFrame:
        """Aggregate the loans by the index keys."""
        return self.arrangement().each(
            lambda loans: loans.groupBy(*self.keys).agg(*aggregations)
        )

    def with_ids(self, ids: DataFrame) -> DataFrame:
        """Look up current loans by ``loan_id``. Other loans are scanned but not shuffled."""
        candidates = (
            sift(self._stored(self.tiers()), ids, "_wanted")
            .filter("_wanted")
            .drop("_wanted")
        )
        return _net_changes(candidates.join(ids, "loan_id", "left_semi")).drop(
            _SIGN_COLUMN
        )

    def rows_of(self, version: Version) -> DataFrame:
        """Read the raw rows of one version, including the sign column."""
        return self._stored([version])

    def current_folders(self) -> list[str]:
        """Return the plain Parquet folders that hold the loans; raise if the index has deltas."""
        if len(self.tiers()) > 1:
            raise ValueError(
                f"{self.folder.path} has amendments, which other tools can't net out"
            )
        return [folder.path for folder in self._folders(self.latest())]

    @abstractmethod
    def _arrange(self, loans: DataFrame) -> dict:
        """Compute the row count (``rows``) and the layout settings that deltas inherit."""

    @abstractmethod
    def _write(self, df: DataFrame, folder: Folder, metadata: dict) -> None:
        """Write the data files for one version."""

    def _folders(self, version: Version) -> list[Folder]:
        return [version.folder]

    def _is_heavy(self, metadata: dict) -> Column:
        return lit(False)

    def _is_thrown_off(self, tiers: list[Version], delta: DataFrame) -> bool:
        """Return whether applying ``delta`` would skew the layout enough to require a rebuild."""
        return False

    def _stored(self, versions: list[Version]) -> DataFrame:
        """Read the raw, unmerged rows of ``versions``, including the sign column."""
        parts = (
            _scan(folder, version.schema)
            for version in versions
            for folder in self._folders(version)
        )
        return reduce(DataFrame.union, parts)

    def _store(self, df: DataFrame, position: int, metadata: dict) -> None:
        metadata = metadata | {"index": self.keys, "position": position}
        self.stage_files(
            lambda folder: self._write(df, folder, metadata), metadata
        ).commit()


class KeyIndex(LoanIndex):
    """Loans indexed by member or by book.

    Regular keys are stored in buckets visible to Spark's planner, so grouping or joining by the key
    shuffles no loans, and a filter on it reads one bucket. However, a single task reads each
    bucket. A key that would fill more than half a bucket is therefore treated as hot, and gets its
    own partition folder that many tasks can read in parallel.
    """

    def __init__(
        self, folder: Folder, key: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ):
        super().__init__(folder)
        self.key = key
        self.keys = (key,)
        self._rows_per_bucket = rows_per_bucket

    def parts(self, as_of: int | None = None) -> list[DataFrame]:
        """Return the loans for regular keys, followed by any parts for hot keys."""
        base, *deltas = tiers = self.tiers(as_of)
        folders = [version.folder / "ordinary" for version in tiers]
        bucket_spec = BucketSpec(self.key, base.note["buckets"])
        regular_df = bucket_spec.read(
            self.folder, folders, _with_sign_field(base.schema)
        ).fillna(1, [_SIGN_COLUMN])
        # A delete record is in the same bucket as its loan, so merging them needs no shuffle.
        parts = [
            (_net_changes(regular_df) if deltas else regular_df).drop(_SIGN_COLUMN)
        ]
        hot_keys = base.note["heavy_keys"]
        key = col(self.key)
        hot_dfs = [self._heavy_rows(version) for version in tiers if hot_keys]
        if set(hot_keys) - {None}:
            # Joining on the key as well lets Spark push key filters down to the deltas.
            parts.append(
                _resolve_deltas(
                    [df.filter(key.isNotNull()) for df in hot_dfs], self.key
                )
            )
        if None in hot_keys:
            parts.append(_resolve_deltas([df.filter(key.isNull()) for df in hot_dfs]))
        return parts

    def _arrange(self, loans: DataFrame) -> dict:
        row_count = loans.count()
        num_buckets = min(
            max(_MIN_BUCKETS, math.ceil(row_count / self._rows_per_bucket)),
            _MAX_BUCKETS,
        )
        threshold = math.ceil(row_count / num_buckets / 2)
        # The threshold bounds the collected result to fewer than two hot keys per bucket.
        hot_key_counts = (
            loans.groupBy(self.key).count().filter(col("count") > threshold).collect()
        )
        return {
            "rows": row_count,
            "buckets": num_buckets,
            "heavy_above": threshold,
            "heavy_keys": [key for key, _ in hot_key_counts],
            "heavy_files": sum(
                math.ceil(count / threshold) for _, count in hot_key_counts
            ),
        }

    def _write(self, df: DataFrame, folder: Folder, metadata: dict) -> None:
        is_hot = self._is_heavy(metadata)
        BucketSpec(self.key, metadata["buckets"]).write(
            df.filter(~is_hot), folder / "ordinary"
        )
        if metadata["heavy_keys"]:
            sort_columns = [self.key, "start_date", "loan_id"]
            num_files = min(
                metadata["heavy_files"], metadata["rows"] // metadata["heavy_above"] + 1
            )
            hot_df = df.filter(is_hot).repartitionByRange(num_files, *sort_columns)
            hot_df = hot_df.withColumn(_PARTITION_COLUMN, col(self.key))
            writer = hot_df.sortWithinPartitions(
                _PARTITION_COLUMN, *sort_columns
            ).write.partitionBy(_PARTITION_COLUMN)
            writer.parquet((folder / "heavy").path)

    def _folders(self, version: Version) -> list[Folder]:
        names = ["ordinary", "heavy"] if version.note["heavy_keys"] else ["ordinary"]
        return [version.folder / name for name in names]

    def _is_thrown_off(self, tiers: list[Version], delta: DataFrame) -> bool:
        """Return whether the deltas alone would push a regular key over the hot-key threshold."""
        base, *deltas = tiers
        changes = self._stored(deltas).unionByName(delta) if deltas else delta
        growth = (
            changes.filter(~self._is_heavy(base.note))
            .groupBy(self.key)
            .sum(_SIGN_COLUMN)
        )
        return not growth.filter(growth[1] > base.note["heavy_above"]).isEmpty()

    def _heavy_rows(self, version: Version) -> DataFrame:
        """Read hot-key rows, taking the key from the partition column for partition pruning."""
        df = _scan(
            version.folder / "heavy", version.schema.add(_PARTITION_COLUMN, LongType())
        )
        return df.withColumn(self.key, col(_PARTITION_COLUMN)).drop(_PARTITION_COLUMN)

    def _is_heavy(self, metadata: dict) -> Column:
        # Build a single SQL expression, since one JVM call per key would be slow for many keys.
        values = ", ".join(
            f"{key}L" for key in metadata["heavy_keys"] if key is not None
        )
        is_hot = expr(f"{self.key} IN ({values})") if values else lit(False)
        return when(col(self.key).isNull(), None in metadata["heavy_keys"]).otherwise(
            is_hot
        )


class DateIndex(LoanIndex):
    """Loans partitioned by start ``year`` and globally sorted by date.

    This spreads a high-volume day across write tasks and enables data skipping through Parquet
    statistics.
    """

    keys = ("start_date", "end_date")

    def parts(self, as_of: int | None = None) -> list[DataFrame]:
        """Return all loans as a single part, with a ``year`` column for partition pruning."""
        tiers = self.tiers(as_of)
        schema = tiers[0].schema.add("year", IntegerType())
        return [_resolve_deltas([_scan(version.folder, schema) for version in tiers])]

    def started_between(self, first: date, last: date) -> DataFrame:
        """Return the loans that started between ``first`` and ``last``, inclusive."""
        in_years = col("year").between(first.year, last.year)
        return (
            self.read()
            .filter(in_years & col("start_date").between(first, last))
            .drop("year")
        )

    def _arrange(self, loans: DataFrame) -> dict:
        return {"rows": loans.count()}

    def _write(self, df: DataFrame, folder: Folder, metadata: dict) -> None:
        sort_columns = ["year", *self.keys, "loan_id"]
        partitioned_df = df.withColumn("year", year("start_date")).repartitionByRange(
            *sort_columns
        )
        partitioned_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            "year"
        ).parquet(folder.path)


def open_index(folder: Folder, keys: tuple[str, ...]) -> LoanIndex:
    """Open the date index or single-key index at ``folder``, which need not be built yet."""
    return DateIndex(folder) if keys == DateIndex.keys else KeyIndex(folder, *keys)


def _with_sign_field(schema: StructType) -> StructType:
    return StructType([*schema]).add(_SIGN_COLUMN, IntegerType())


def _scan(folder: Folder, schema: StructType) -> DataFrame:
    """Read a folder with the sign column. Base versions store no sign, so it defaults to 1."""
    df = folder.spark.read.schema(_with_sign_field(schema)).parquet(folder.path)
    return df.select(*schema.names, _SIGN_COLUMN).fillna(1, [_SIGN_COLUMN])


def _with_sign_column(loans: DataFrame, sign: int) -> DataFrame:
    return loans.withColumn(_SIGN_COLUMN, lit(sign))


def _net_changes(signed_df: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop those that cancel out."""
    net_df = signed_df.groupBy(*signed_df.drop(_SIGN_COLUMN).columns).agg(
        F.sum(_SIGN_COLUMN).cast("int").alias(_SIGN_COLUMN)
    )
    return net_df.filter(col(_SIGN_COLUMN) != 0)


def _resolve_deltas(signed_dfs: list[DataFrame], *join_keys: str) -> DataFrame:
    """Merge a base version with the deltas that follow it. ``join_keys`` must be non-null."""
    loans = signed_dfs[0].drop(_SIGN_COLUMN)
    deltas = signed_dfs[1:]
    if not deltas:
        return loans
    return _apply_delta(
        loans, _net_changes(reduce(DataFrame.union, deltas)), *join_keys
    )


def _apply_delta(loans: DataFrame, delta: DataFrame, *join_keys: str) -> DataFrame:
    """Apply a net delta to the loans. If it is small enough to broadcast, no loans are shuffled."""
    deletes = delta.filter(col(_SIGN_COLUMN) < 0).select("loan_id", *join_keys)
    unchanged_loans = loans.join(deletes, deletes.columns, "left_anti").select(
        *loans.columns
    )
    return unchanged_loans.unionByName(
        delta.filter(col(_SIGN_COLUMN) > 0).drop(_SIGN_COLUMN)
    )
