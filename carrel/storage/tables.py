"""Versioned Parquet tables that stay readable during an overwrite.

Spark's overwrite mode deletes a table before writing the new one, so a failure in between loses
the data. Here each write goes to a new folder and becomes visible only once an empty commit marker
with the same name exists::

    monthly_report/
        _committed/v0000000001-000-9f2c...      commit marker, created last
        v0000000001-000-9f2c.../                plain Parquet, plus schema metadata
        v0000000002-000-41d7.../                interrupted write: no marker, never read
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from carrel.session import shuffle_partitions
from carrel.storage.folders import Folder, OwnFolder

_COMMIT_MARKERS = "_committed"
_METADATA_FILE = "_version.json"
# Each tier of a table has more than this many times the rows of the next.
_TIER_RATIO = 4

# Optional session config: the number of recent snapshots each table retains (minimum two).
KEEP_VERSIONS = "spark.carrel.keepVersions"
# Versions this application committed with that config set. Retention never deletes any others.
_removable_versions: dict[str, "NewVersion"] = {}


@dataclass(frozen=True)
class Version:
    """One complete write of a table, or of some of its partitions."""

    folder: Folder

    @property
    def number(self) -> int:
        """The version's sequence number in the table's history."""
        return int(self.folder.name[1:].partition("-")[0])

    @property
    def oldest(self) -> int:
        """The number of the oldest version compacted into this one, or its own if there is none."""
        return min([self.number, *self.note.get("absorbs", [])])

    @property
    def is_partial(self) -> bool:
        """Whether data this version doesn't overwrite is read from earlier versions."""
        return self.note["partial"]

    @property
    def only_adds(self) -> bool:
        """Whether the version is append-only, i.e. partial and unpartitioned."""
        return self.note.get("only_adds", False)

    def cleared_periods(self) -> set[str]:
        """Return the partitions this version truncates, even if it has no rows for them."""
        return set(self.note.get("cleared", []))

    def periods(self) -> set[str]:
        """Return the partition folder names, such as ``year=2025``."""
        return {name for name in self.folder.entries() if "=" in name}

    def read(self, subpaths: Sequence[str] = ()) -> DataFrame:
        """Read the whole version, or only the given partitions or files."""
        paths = [(self.folder / name).path for name in subpaths] or [self.folder.path]
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        if self.note.get("text"):
            return reader.text(paths, recursiveFileLookup=True)
        return reader.parquet(*paths).select(*self.schema.names)

    @property
    def schema(self) -> StructType:
        """The table schema as of this version."""
        return StructType.fromJson(self.note["schema"])

    @cached_property
    def note(self) -> dict:
        """The version metadata recorded by the writer."""
        return json.loads(self.folder.read_text(_METADATA_FILE))


@dataclass(frozen=True)
class NewVersion(Version):
    """A version written by the current run."""

    folder: OwnFolder
    table: "StoredTable"

    def commit(self) -> DataFrame:
        """Make the version visible to readers and return its rows."""
        (self.table.folder / _COMMIT_MARKERS).write_text(self.folder.name)
        self.table.after_commit(self)
        return self.table.rows_of(self)

    def discard(self) -> None:
        """Delete the commit marker to hide the version from readers, then delete its files."""
        marker = self.table.folder / _COMMIT_MARKERS / self.folder.name
        OwnFolder(marker.spark, marker.path).remove()
        self.folder.remove()


class StoredTable:
    """A table whose readers see only committed versions. Assumes a single writer at a time.

    ``compression`` overrides the session's Parquet codec when the table is overwritten.
    """

    def __init__(self, folder: Folder, compression: str | None = None):
        self.folder = folder
        self._compression = compression

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first, keeping the latest attempt of each."""
        names = (self.folder / _COMMIT_MARKERS).entries()
        versions = (
            Version(self.folder / name) for name in names if name.startswith("v")
        )
        return list({version.number: version for version in versions}.values())

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No table has been stored at {self.folder.path}")
        return versions[-1]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``."""
        dfs = (
            version.read(partitions)
            for version, partitions in self._in_use(as_of).items()
        )
        return reduce(DataFrame.unionByName, dfs)

    def rows_of(self, version: Version) -> DataFrame:
        """Read the data files of a single version."""
        return version.read()

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Atomically overwrite the whole table and return the written rows."""
        return self.stage(df, partition_by).commit()

    def replace_periods(
        self, df: DataFrame, partition_col: str, also: Iterable[int] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving other files untouched.

        The partitions in ``also`` are overwritten even if that leaves them empty. Intended for
        summary tables that are always partitioned by the same ``partition_col``.
        """
        repartitioned_df = df.repartition(
            shuffle_partitions(df.sparkSession), partition_col
        )
        cleared = [f"{partition_col}={value}" for value in also]
        self.stage(
            repartitioned_df, [partition_col], partial=True, cleared=cleared
        ).commit()

    def stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        number: int | None = None,
        partial: bool = False,
        cleared: Sequence[str] = (),
    ) -> NewVersion:
        """Write the next version, or version ``number``, without committing it.

        A ``partial`` version overwrites its own partitions and those in ``cleared``. If it is
        unpartitioned, it only appends rows.
        """
        metadata = {
            "schema": df.schema.jsonValue(),
            "partial": partial,
            "only_adds": partial and not partition_by,
            "cleared": list(cleared),
        }
        writer = df.write.partitionBy(*partition_by)
        codec = self._compression
        return self.stage_files(
            lambda dest: writer.parquet(dest.path, compression=codec), metadata, number
        )

    def stage_tier(
        self, df: DataFrame, merged_tiers: Sequence[Version], number: int | None = None
    ) -> NewVersion:
        """Stage a version that appends ``df`` and supersedes ``merged_tiers``."""

        def write_tier(folder: Folder) -> dict:
            df.write.parquet(folder.path)
            return {
                "rows": df.sparkSession.read.schema(df.schema)
                .parquet(folder.path)
                .count()
            }

        return self.stage_files(
            write_tier, tier_metadata(df.schema, merged_tiers), number
        )

    def stage_files(
        self,
        write_fn: Callable[[Folder], dict | None],
        metadata: dict,
        number: int | None = None,
    ) -> NewVersion:
        """Stage a version written by ``write_fn``, adding any dict it returns to the metadata."""
        if number is None:
            number = 1 + max((version.number for version in self.versions()), default=0)
        prefix = f"v{number:010d}"
        attempt = sum(
            marker.startswith(prefix)
            for marker in (self.folder / _COMMIT_MARKERS).entries()
        )
        folder = self.folder.new_child(f"{prefix}-{attempt:03d}")
        extra_metadata = write_fn(folder) or {}
        folder.write_text(_METADATA_FILE, json.dumps(metadata | extra_metadata))
        return NewVersion(folder, self)

    def tiers(self, as_of: int | None = None) -> list[Version]:
        """Return the versions in the current snapshot, or the one at ``as_of``, oldest first."""
        return list(reversed(self._in_use(as_of)))

    def after_commit(self, version: NewVersion) -> None:
        """If :data:`KEEP_VERSIONS` is set, delete expired versions written by this application."""
        if keep_versions := self.folder.spark.conf.get(KEEP_VERSIONS, None):
            _removable_versions[version.folder.path] = version
            oldest_retained, *_ = self.versions()[-max(int(keep_versions), 2) :]
            for path in self.outdated_folders(as_of=oldest_retained.number):
                if expired_version := _removable_versions.pop(path, None):
                    expired_version.discard()

    def current_folders(self) -> list[str]:
        """Return the paths of the plain Parquet folders in the current snapshot."""
        return [
            folder.path
            for version, partitions in self._in_use().items()
            for folder in [version.folder / name for name in partitions]
            or [version.folder]
        ]

    def outdated_folders(self, as_of: int | None = None) -> list[str]:
        """Return the version paths new readers no longer open. Deletion is left to the owner."""
        active = [version.number for version in self._in_use(as_of)]
        inactive = [
            v
            for v in self.versions()
            if v.number < max(active) and v.number not in active
        ]
        return [
            v.folder.path for v in inactive if v.number < min(active) or v.only_adds
        ]

    def _in_use(self, as_of: int | None = None) -> dict[Version, list[str]]:
        """Map each version in the snapshot to its active partitions; an empty list means all."""
        max_number = self.latest().number if as_of is None else as_of
        versions = [
            version for version in self.versions() if version.number <= max_number
        ]
        active = {}
        overwritten = set()
        compacted_from = max_number + 1
        for version in reversed(versions):
            if version.number >= compacted_from:
                continue
            compacted_from = version.oldest
            if version.only_adds or not (version.is_partial or overwritten):
                active[version] = []
            elif partitions := version.periods() - overwritten:
                active[version] = sorted(partitions)
            if not version.is_partial:
                break
            if not version.only_adds:
                overwritten |= version.periods() | version.cleared_periods()
        return active or {versions[-1]: []}


def tiers_to_compact(tiers: Sequence[Version], row_count: int) -> list[Version]:
    """Return the most recent tiers to compact together with ``row_count`` new rows.

    This keeps tier sizes decreasing geometrically, so both the tier count and the rewrites per row
    are logarithmic. A large tier is rewritten only once newer rows reach a sizable fraction of it.
    """
    start = len(tiers)
    while start and tiers[start - 1].note["rows"] <= _TIER_RATIO * row_count:
        start -= 1
        row_count += tiers[start].note["rows"]
    return list(tiers[start:])


def tier_metadata(schema: StructType, merged_tiers: Sequence[Version]) -> dict:
    """Build the metadata for an append-only version that supersedes ``merged_tiers``."""
    oldest = [version.oldest for version in merged_tiers]
    return {
        "schema": schema.jsonValue(),
        "partial": True,
        "only_adds": True,
        "absorbs": oldest,
    }
