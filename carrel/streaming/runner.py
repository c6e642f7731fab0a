"""Helpers for running streaming queries and detecting duplicate keys across batches."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from carrel.session import temporary_settings
from carrel.storage.folders import Folder

# Maximum input size per micro-batch when processing a backlog.
BATCH_BYTES = 256 * 2**30

# State store defaults. Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


def for_each_update(
    df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each batch's updated rows and batch id.

    ``batch_fn`` must evaluate the rows exactly once, because evaluating them updates the state.
    """
    return df.writeStream.outputMode("update").foreachBatch(batch_fn)


def run_stream(
    writer: DataStreamWriter, folder: Folder, name: str, interval: str | None
) -> None:
    """Run a query from its checkpoint: on available input, or every ``interval`` until stopped."""
    spark = folder.spark
    writer = writer.option("checkpointLocation", (folder / "checkpoints" / name).path)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK:
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
        }
        with temporary_settings(spark, settings):
            query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def count_arrivals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's running count (``arrivals``) and whether it ``is_new`` in this batch.

    ``dropDuplicates`` would send every duplicate of a key to one task, whereas partial aggregation
    combines them before the shuffle. ``current_timestamp`` is constant within a batch, so a key is
    new exactly when its first-seen and last-seen timestamps are equal.
    """
    return (
        df.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(
            count("*").alias("arrivals"),
            (F.min("_batch") == F.max("_batch")).alias("is_new"),
        )
    )
