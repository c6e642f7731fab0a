"""Helpers for building small library datasets and comparing results with DuckDB."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from carrel.sources.schemas import SCHEMAS
from carrel.storage.folders import shared_folder
from carrel.storage.scratch import Scratch
from carrel.storage.tables import NewVersion

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}

# Simulate large inputs by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """A DataFrame of the given rows, for a schema such as ``"id bigint, name string"``."""
    types = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(_to_arrow_table(types, rows))


def file_mtimes(root: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure before (or ``after``) the n-th table commit and expect the block to raise."""
    original_commit = NewVersion.commit
    calls = count(1)

    def failing_commit(version: NewVersion) -> DataFrame:
        if next(calls) < number:
            return original_commit(version)
        if after:
            original_commit(version)
        raise RuntimeError("stopped by the test")

    with patch.object(NewVersion, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def add_file(data_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to ``<data_dir>/<table>.parquet`` as a new part file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so a running stream never sees a partial file.
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def write_library(data_dir: Path, files: int = 1, **tables: Sequence[Sequence]) -> str:
    """Write each input table round-robin across ``files`` files. Omitted tables are empty."""
    for table in SCHEMAS:
        for part in range(files):
            add_file(data_dir, table, tables.get(table, [])[part::files])
    return str(data_dir)


def input_rows(data_dir: str, table: str) -> list[tuple]:
    """Read an input table as a list of tuples."""
    return _to_tuples(pq.read_table(f"{data_dir}/{table}.parquet"))


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, with timestamps in UTC."""
    return _to_tuples(df.toArrow())


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and values match DuckDB exactly, including row order if the SQL sorts."""
    with _connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [_SPARK_TYPES[str(dtype)] for dtype in relation.types]
        assert result.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()
    if "\nORDER BY" in sql:
        assert rows_of(result) == expected
    else:
        assert_same_rows(result, expected)


def assert_same_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates."""
    actual_counts = Counter(rows_of(result))
    expected_counts = Counter(map(tuple, expected))
    extra = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not (extra or missing), f"Surplus: {extra!s:.500}; missing: {missing!s:.500}"


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


def counting_reads(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def watching_scratch(spark: SparkSession) -> Iterator[list[int]]:
    """Record how many of the block's scratch tables exist after each write and on exit.

    Other applications may use the shared directory concurrently, so their tables are excluded.
    """
    shared_dir = shared_folder(spark)
    original_store = Scratch.store
    created_tables = set()
    counts = []

    def count_tables() -> int:
        return len(created_tables.intersection(shared_dir.entries()))

    def store_and_count(scratch: Scratch, df: DataFrame) -> DataFrame:
        try:
            stored_df = original_store(scratch, df)
        finally:
            created_tables.update(Path(folder.path).name for folder in scratch._folders)
        counts.append(count_tables())
        assert counts[-1] > 0, "The table just stored is not in the shared folder"
        return stored_df

    with patch.object(Scratch, "store", store_and_count):
        yield counts
    counts.append(count_tables())


def _connect(data_dir: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _to_arrow_table(types: dict[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    return pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
