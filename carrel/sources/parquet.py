"""Batch and streaming readers for ``<folder>/<table>.parquet``, a file or a folder of files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carrel.sources.schemas import (
    SCHEMAS,
    SchemaError,
    as_ddl,
    validate_types,
    conform_to_schema,
)
from carrel.storage.folders import Folder
from carrel.storage.tables import StoredTable


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, falling back to a stored table of that name."""
    path = _table_path(folder, table)
    stored_table = StoredTable(Folder(spark, str(folder)) / table)
    if not Folder(spark, path).exists() and stored_table.exists():
        return conform_to_schema(table, stored_table.read())
    return conform_to_schema(
        table,
        spark.read.schema(_validated_read_schema(spark, path, table)).parquet(path),
    )


def stream_table(
    spark: SparkSession, folder: str, table: str, batch_bytes: int
) -> DataFrame:
    """Stream an input table's files, reading at most ``batch_bytes`` per micro-batch."""
    path = _table_path(folder, table)
    reader = spark.readStream.schema(_validated_read_schema(spark, path, table))
    # Files may arrive with old modification times, so raise maxFileAge to avoid skipping them.
    reader = reader.option("maxBytesPerTrigger", batch_bytes).option(
        "maxFileAge", "36500d"
    )
    if Folder(spark, path).is_file():
        # Spark can stream a single file only if the path is a glob pattern.
        path = _table_path(folder, f"{{{table}}}")
    return conform_to_schema(table, reader.parquet(path))


def _table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def _validated_read_schema(spark: SparkSession, path: str, table: str) -> str:
    """Return a DDL schema validated against the files, as Spark reads missing columns as null."""
    try:
        file_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise SchemaError(f"Table {table}: nothing is stored at {path}") from error
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return as_ddl(SCHEMAS[table])  # The folder has no files yet.
        raise
    return as_ddl(validate_types(table, file_schema))
