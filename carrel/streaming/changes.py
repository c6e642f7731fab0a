"""Streaming jobs over the change log, whose events can be late, out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import LongType, StructField, StructType

from carrel.functions.arithmetic import integer_divide
from carrel.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, utc_hour
from carrel.operators.changes import (
    is_cancellation,
    is_checkout,
    is_return,
    latest_changes,
)
from carrel.operators.ranges import Events, range_join
from carrel.operators.sieve import sift
from carrel.sources.parquet import read_table, stream_table
from carrel.storage.folders import Folder, output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.sorted_files import ROWS_PER_FILE
from carrel.streaming.runner import (
    BATCH_BYTES,
    count_arrivals,
    for_each_update,
    run_stream,
)
from carrel.streaming.sinks import (
    KeyedTable,
    RangeSortedTable,
    SummaryTable,
    TieredTable,
    empty_dataframe,
)

_OPEN_LOAN_COLUMNS = ("loan_id", "book_id", "member_id", "start_date")
_MATCH_COLUMNS = (
    "checkout_id",
    "return_id",
    "loan_id",
    "member_id",
    "book_id",
    "seconds_out",
)


def stream_open_loans(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert the change log stream into ``live_open_loans`` and return the currently open loans.

    The table is seeded with open loans only; each change carries the full row, so closed loans
    aren't needed. A returned or deleted loan is kept as a tombstone with its ``change_id``, so
    that a late-arriving older change can't reopen it.
    """
    changes = stream_table(spark, source, "loan_changes", batch_bytes)
    not_returned = col("end_date").isNull()
    folder = output_folder(spark, output)
    table = _open_loans_table(folder)
    table.start_from(
        read_table(spark, source, "loans")
        .filter(not_returned)
        .select(*_OPEN_LOAN_COLUMNS)
        .withColumns({"change_id": lit(None).cast("bigint"), "is_open": lit(True)})
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_open = (not_returned & ~is_cancellation()).alias("is_open")
        table.upsert(
            latest_changes(batch_df).select(*_OPEN_LOAN_COLUMNS, "change_id", is_open),
            batch_id,
        )

    run_stream(for_each_update(changes, process_batch), folder, "open_loans", interval)
    return current_open_loans(spark, folder.path)


def current_open_loans(spark: SparkSession, output: str) -> DataFrame:
    """Read the open loans :func:`stream_open_loans` wrote to ``output``, even while it runs."""
    loans = _open_loans_table(Folder(spark, str(output))).read()
    return loans.filter("is_open").select(*_OPEN_LOAN_COLUMNS)


def stream_hourly_changes(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count checkouts, returns and cancellations per UTC hour in ``live_hourly_changes``.

    Each change is counted once, on first arrival, in the hour of its event time.
    """
    metrics = {
        "changes": lit(True),
        "checkouts": is_checkout(),
        "returns": is_return(),
        "cancellations": is_cancellation(),
    }
    folder = output_folder(spark, output)
    schema = ", ".join(
        ["hour_start timestamp", *(f"{name} bigint" for name in metrics)]
    )
    table = SummaryTable(folder / "live_hourly_changes", schema)
    changes = stream_table(spark, source, "loan_changes", batch_bytes).select(
        "change_id",
        utc_hour("changed_at").alias("hour_start"),
        *(condition.cast("bigint").alias(name) for name, condition in metrics.items()),
    )

    def sum_by_hour(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.filter("is_new").select("hour_start", *metrics),
            batch_id,
            sum_by_hour,
        )

    arrival_counts = count_arrivals(changes, changes.columns)
    run_stream(
        for_each_update(arrival_counts, process_batch),
        folder,
        "hourly_changes",
        interval,
    )
    return table.read()


def stream_loan_returns(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    within_days: int = 180,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Join returns to their checkouts and write the loan durations to ``live_loan_returns``.

    Checkouts and returns are stored in ``seen_loan_events``, and each batch appends the matches
    its new events complete, so either side can arrive first. A skewed loan with very many changes
    is sorted across the cluster, and only its matching pairs are generated.

    Events are range-partitioned by loan id into files of ``rows_per_file`` rows. A batch reads only
    the files that may contain its loans, so its cost scales with batch size, not history size.
    """
    changes = stream_table(spark, source, "loan_changes", batch_bytes)
    events = changes.filter(is_checkout() | is_return()).select(
        "change_id",
        "loan_id",
        "member_id",
        "book_id",
        unix_micros("changed_at").alias("at"),
        is_checkout().alias("is_checkout"),
    )
    folder = output_folder(spark, output)
    history = RangeSortedTable(folder / "seen_loan_events", "loan_id", rows_per_file)
    matches = _returns_table(folder)
    history.start_from(empty_dataframe(spark, events.schema))
    matches.start_from(
        empty_dataframe(
            spark, StructType([StructField(c, LongType()) for c in _MATCH_COLUMNS])
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch():
            batch_events = materialize(batch_df.distinct())
            loan_ids = batch_events.select("loan_id")
            candidates = sift(
                history.near_keys(loan_ids, batch_id), loan_ids, "touched"
            ).filter("touched")
            prior_events = materialize(candidates.drop("touched"))
            new_events = materialize(
                batch_events.join(prior_events, "change_id", "left_anti")
            )
            history.add(new_events, batch_id)
            matches.add(
                materialize(_new_matches(new_events, prior_events, within_days)),
                batch_id,
            )

    run_stream(for_each_update(events, process_batch), folder, "loan_returns", interval)
    return matches.read()


def current_loan_returns(spark: SparkSession, output: str) -> DataFrame:
    """Read the matches :func:`stream_loan_returns` wrote to ``output``, even while it runs."""
    return _returns_table(Folder(spark, str(output))).read()


def _new_matches(new_df: DataFrame, prior_df: DataFrame, within_days: int) -> DataFrame:
    """Join new checkouts to all returns, and prior checkouts to new returns only."""

    def add_join_key(new_checkouts: bool, events: DataFrame) -> DataFrame:
        return events.withColumn("new_checkouts", lit(new_checkouts))

    join_keys = ["loan_id", "new_checkouts"]
    checkouts = (
        add_join_key(True, new_df)
        .unionByName(add_join_key(False, prior_df))
        .filter("is_checkout")
    )
    checkouts = checkouts.withColumnsRenamed(
        {"change_id": "checkout_id", "at": "out_at"}
    )
    returns = add_join_key(True, new_df.unionByName(prior_df)).unionByName(
        add_join_key(False, new_df)
    )
    returns = returns.filter("NOT is_checkout").select(
        *join_keys, col("change_id").alias("return_id"), col("at").alias("back_at")
    )
    matches = range_join(
        Events(checkouts, "checkout_id", "out_at"),
        Events(returns, "return_id", "back_at"),
        join_keys,
        within_days * MICROS_PER_DAY,
    )
    seconds_out = integer_divide(col("back_at") - col("out_at"), MICROS_PER_SECOND)
    return matches.withColumn("seconds_out", seconds_out).select(*_MATCH_COLUMNS)


def _returns_table(output: Folder) -> TieredTable:
    return TieredTable(output / "live_loan_returns")


def _open_loans_table(output: Folder) -> KeyedTable:
    return KeyedTable(output / "live_open_loans", key="loan_id", version="change_id")
