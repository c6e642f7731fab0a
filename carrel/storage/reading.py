"""Readers for the tables and indexes that jobs write."""

from pyspark.sql import DataFrame, SparkSession

from carrel.storage.folders import Folder
from carrel.storage.indexes import open_index
from carrel.storage.tables import StoredTable


def open_stored(spark: SparkSession, path: str) -> StoredTable:
    """Open the table or index stored at ``path``."""
    table = StoredTable(Folder(spark, str(path)))
    keys = table.latest().note.get("index")
    return open_index(table.folder, tuple(keys)) if keys else table


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a stored table."""
    return open_stored(spark, path).read()


def stored_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the Parquet folders that hold a stored table's current rows, for external tools."""
    return open_stored(spark, path).current_folders()
