"""Idempotent streaming sinks that apply each batch exactly once, even if it is replayed.

A version's number is derived from its batch id, and its data only from that batch and earlier
versions. A replay rewrites the same number with the same rows, and readers deduplicate by number.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from carrel.operators.ordering import latest_per_key
from carrel.storage.folders import Folder
from carrel.storage.sorted_files import ROWS_PER_FILE, read_files_for_keys, write_sorted
from carrel.storage.tables import (
    NewVersion,
    StoredTable,
    Version,
    tiers_to_compact,
    tier_metadata,
)

# Superseded versions are retained for this many batches so that in-flight reads can finish.
_GRACE_BATCHES = 16


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema``, for a sink's contents before the first batch."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols)


def _version_number(batch_id: int) -> int:
    """Map a zero-based batch id to a version number, reserving version 0 for the initial data."""
    return batch_id + 1


class _RollingTable(StoredTable):
    """A table that cleans up outdated versions, but only those written by the current run."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._written: list[NewVersion] = []

    def publish(self, df: DataFrame, number: int) -> DataFrame:
        self.check_not_beyond(number)
        return self.stage(df, number=number).commit()

    def check_not_beyond(self, number: int) -> None:
        if any(version.number > number for version in self.versions()):
            raise RuntimeError(
                f"{self.folder.path} is ahead of the stream's checkpoint; start in a new output"
            )

    def after_commit(self, version: NewVersion) -> None:
        self._written.append(version)

    def discard_before(self, number: int) -> None:
        while self._written and self._written[0].number < number:
            self._written.pop(0).discard()

    def discard_outdated(self, as_of: int) -> None:
        active = {version.number for version in self.tiers(as_of)}
        for version in [
            v for v in self._written if v.number < as_of and v.number not in active
        ]:
            self._written.remove(version)
            version.discard()


class SummaryTable:
    """A small table of per-period aggregates, fully overwritten after each batch."""

    def __init__(
        self, folder: Folder, schema: str, grace_batches: int = _GRACE_BATCHES
    ):
        self._table = _RollingTable(folder)
        self._schema = schema
        self._grace = grace_batches

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the table with ``df`` for this batch and return the written rows."""
        written_df = self._table.publish(df, _version_number(batch_id))
        self._table.discard_before(_version_number(batch_id) - self._grace)
        return written_df

    def merge(
        self, df: DataFrame, batch_id: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Union ``df`` with the pre-batch snapshot, apply ``merge_fn`` and write the result."""
        prior_versions = [
            v for v in self._table.versions() if v.number < _version_number(batch_id)
        ]
        if prior_versions:
            df = df.unionByName(prior_versions[-1].read().select(*df.columns))
        return self.replace(merge_fn(df), batch_id)

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first batch."""
        if not self._table.exists():
            return empty_dataframe(
                self._table.folder.spark, StructType.fromDDL(self._schema)
            )
        return self._table.read()


class IncrementalTable:
    """A large merge-on-read table to which each batch writes only its own rows.

    Every ``compact_every`` batches, these updates are compacted into a new base.
    """

    def __init__(self, folder: Folder, compact_every: int = _GRACE_BATCHES):
        self._base = _RollingTable(folder / "base")
        self._updates = _RollingTable(folder / "updates")
        self._compact_every = compact_every

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless a previous run already initialized it."""
        if not self._base.exists():
            self._base.publish(df, 0)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return the written rows."""
        written_df = self._updates.publish(df, _version_number(batch_id))
        base, *updates = self._current_versions()
        if len(updates) >= self._compact_every:
            self._base.publish(self.read(), _version_number(batch_id))
            self._base.discard_before(base.number)
            self._updates.discard_before(base.number + 1)
        return written_df

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._combined([version.read() for version in self._current_versions()])

    def _combined(self, dfs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, dfs)

    def _current_versions(self) -> list[Version]:
        base = self._base.latest()
        return [base, *(v for v in self._updates.versions() if v.number > base.number)]


class KeyedTable(IncrementalTable):
    """A large table deduplicated by ``key``, keeping the row with the highest ``version``."""

    def __init__(
        self,
        folder: Folder,
        key: str,
        version: str,
        compact_every: int = _GRACE_BATCHES,
    ):
        super().__init__(folder, compact_every)
        self._key, self._version = key, version

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key."""
        self.add(df, batch_id)

    def _combined(self, dfs: list[DataFrame]) -> DataFrame:
        df = super()._combined(dfs)
        return latest_per_key(df, self._key, self._version) if len(dfs) > 1 else df


class TieredTable:
    """A large append-only table stored in tiers of geometrically decreasing size.

    Each batch is written as a new tier, compacted with the most recent tiers unless they are much
    larger. A small batch therefore never rewrites a large history.
    """

    def __init__(self, folder: Folder, grace_batches: int = _GRACE_BATCHES):
        self._table = _RollingTable(folder)
        self._grace = grace_batches

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless a previous run already initialized it."""
        if not self._table.exists():
            self._stage(df, [], 0).commit()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. ``df`` is evaluated more than once, so it should be materialized."""
        number = _version_number(batch_id)
        self._table.check_not_beyond(number)
        merged_tiers = tiers_to_compact(self._tiers_before(batch_id), df.count())
        df = reduce(
            DataFrame.unionByName, (version.read() for version in merged_tiers), df
        )
        self._stage(df, merged_tiers, number).commit()
        if number > self._grace:
            self._table.discard_outdated(as_of=number - self._grace)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._table.read()

    def _stage(
        self, df: DataFrame, merged_tiers: list[Version], number: int
    ) -> NewVersion:
        return self._table.stage_tier(df.hint("rebalance"), merged_tiers, number)

    def _tiers_before(self, batch_id: int) -> list[Version]:
        previous_number = _version_number(batch_id) - 1
        if self._table.latest().number < previous_number:
            path = self._table.folder.path
            raise RuntimeError(
                f"{path} is behind the stream's checkpoint; start in a new output"
            )
        return self._table.tiers(as_of=previous_number)


class RangeSortedTable(TieredTable):
    """A tiered table sorted by an integer ``key``, so that selective lookups skip most files."""

    def __init__(
        self, folder: Folder, key: str, rows_per_file: int = ROWS_PER_FILE, **options
    ):
        super().__init__(folder, **options)
        self._key = key
        self._rows_per_file = rows_per_file

    def near_keys(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the files of the pre-batch snapshot whose range contains a key in ``keys_df``."""
        return read_files_for_keys(
            self._tiers_before(batch_id), keys_df.select(self._key)
        )

    def _stage(
        self, df: DataFrame, merged_tiers: list[Version], number: int
    ) -> NewVersion:
        write_fn = partial(write_sorted, df, self._key, self._rows_per_file)
        return self._table.stage_files(
            write_fn, tier_metadata(df.schema, merged_tiers), number
        )
