"""Bucketed Parquet storage for shuffle-free aggregations and joins on the bucket key.

Spark reads bucketing metadata only from its catalog. The tables registered here are external, so
any later session can recreate them without modifying the data.
"""

import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from carrel.storage.folders import Folder


class BucketSpec(NamedTuple):
    """Hash bucketing on ``key`` into ``count`` files, each sorted by that key."""

    key: str
    count: int

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write ``df`` to a new folder with at most one file per bucket."""
        name = f"carrel_writing_{uuid.uuid4().hex}"
        writer = df.repartition(self.count, self.key).write.bucketBy(
            self.count, self.key
        )
        writer.sortBy(self.key).saveAsTable(name, "parquet", path=folder.full_path)
        folder.spark.sql(f"DROP TABLE {name}")

    def read(
        self, table: Folder, folders: Sequence[Folder], schema: StructType
    ) -> DataFrame:
        """Read a table's ``folders`` in one scan; each task reads its bucket from every folder."""
        spark = table.spark
        name = f"carrel_buckets_{_digest(table.full_path, *self, schema.toDDL())}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}, _folder string)"
            f" USING parquet PARTITIONED BY (_folder) CLUSTERED BY ({self.key})"
            f" SORTED BY ({self.key}) INTO {self.count} BUCKETS {_location_clause(table)}"
        )
        partitions = {
            _digest(folder.full_path): _location_clause(folder) for folder in folders
        }
        partition_specs = " ".join(
            f"PARTITION (_folder = '{value}') {location}"
            for value, location in partitions.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        return (
            spark.table(name).filter(col("_folder").isin(*partitions)).drop("_folder")
        )


def _digest(*values) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]


def _location_clause(folder: Folder) -> str:
    escaped = folder.full_path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
