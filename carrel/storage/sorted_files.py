"""Range-partitioned table versions with per-file min/max key metadata for data skipping."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from carrel.storage.folders import Folder
from carrel.storage.tables import Version

ROWS_PER_FILE = 2**22


def write_sorted(rows: DataFrame, key: str, rows_per_file: int, folder: Folder) -> dict:
    """Write rows range-partitioned by ``key``; return the row count and per-file key ranges.

    The key must be a non-null integer column. Rows with the same key may span many files and tasks.
    """
    sorted_df = rows.repartitionByRange(
        key, F.hash(*rows.columns)
    ).sortWithinPartitions(key)
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)
    written_df = folder.spark.read.schema(rows.schema).parquet(folder.path)
    stats = written_df.groupBy("_metadata.file_name").agg(
        F.min(key), F.max(key), count("*")
    )
    stats = stats.collect()
    return {
        "rows": sum(file[-1] for file in stats),
        "ranges": [file[:-1] for file in stats],
    }


def read_files_for_keys(versions: Sequence[Version], keys: DataFrame) -> DataFrame:
    """Read the files whose key range contains a value from the single-column DataFrame ``keys``.

    All other files are skipped without reading their footers.
    """
    files = [
        (version, *file) for version in versions for file in version.note["ranges"]
    ]
    matching_files = defaultdict(list)
    for index in _ranges_with_keys([file[2:] for file in files], keys) if files else []:
        version, name, *_ = files[index]
        matching_files[version].append(name)
    parts = [version.read(names) for version, names in matching_files.items()]
    return reduce(DataFrame.union, parts or [versions[-1].read().limit(0)])


def _ranges_with_keys(ranges: Sequence[Sequence[int]], keys: DataFrame) -> list[int]:
    """Return the indices of ``(min, max)`` ranges that contain a key, without collecting keys."""
    # Uses 16 bytes per file, far less than Spark's own file listing for a scan.
    bounds = np.array(ranges, np.int64)

    # Nested so it is serialized with the task and executors don't need the package installed.
    def match_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_match = np.zeros(len(bounds), bool)
        for batch in batches:
            sorted_keys = np.sort(batch[0].to_numpy())
            has_match |= sorted_keys.searchsorted(
                bounds[:, 0]
            ) < sorted_keys.searchsorted(bounds[:, 1], side="right")
        yield pa.record_batch({"place": np.flatnonzero(has_match)})

    return [
        index
        for (index,) in keys.mapInArrow(match_ranges, "place bigint")
        .distinct()
        .collect()
    ]
