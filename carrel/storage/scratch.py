"""Intermediate results that survive the loss of an executor."""

from contextvars import ContextVar

from pyspark.sql import DataFrame

from carrel.storage.folders import OwnFolder, shared_folder

_active_scratch: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


class Scratch:
    """Temporary tables in the shared folder, deleted when no longer needed or at application exit.

    If ``keep`` is set, each write retains only that many of the most recent tables, which is useful
    for iterative state. As a context manager, it also tracks the tables that :func:`materialize`
    writes in the block, and deletes all its tables when the block ends. ``compression`` overrides
    the session's Parquet codec.
    """

    def __init__(self, keep: int | None = None, compression: str | None = None):
        self._keep, self._compression = keep, compression
        self._folders: list[OwnFolder] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary table and return a DataFrame that reads it."""
        spark = rows.sparkSession
        folder = shared_folder(spark).new_child("carrel-scratch")
        folder.create_until_exit()
        self._folders.append(folder)
        rows.write.mode("append").parquet(folder.path, compression=self._compression)
        if self._keep is not None:
            self._remove_all_but(self._keep)
        return spark.read.schema(rows.schema).parquet(folder.path)

    def __enter__(self) -> "Scratch":
        self._entered = _active_scratch.set(self)
        return self

    def __exit__(self, *_) -> None:
        _active_scratch.reset(self._entered)
        self._remove_all_but(0)

    def _remove_all_but(self, num_to_keep: int) -> None:
        while len(self._folders) > num_to_keep:
            self._folders.pop(0).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that reads the result.

    This truncates lineage like ``checkpoint()``, but also lets Spark prune columns and plan
    downstream joins from the table's actual size. The table is deleted when the enclosing
    :class:`Scratch` block ends, or at application exit if there is none.
    """
    return (_active_scratch.get() or Scratch()).store(rows)
