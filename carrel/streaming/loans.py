"""Streaming reports that are updated incrementally as loans arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, month

from carrel.defaults import IDLE_DAYS, REPORT_DATE, REPORT_YEAR
from carrel.functions.arithmetic import ratio
from carrel.functions.dates import days_before, is_idle, started_in_year
from carrel.operators.ordering import top_per_group
from carrel.operators.presence import PRESENCE_KEYS, monthly_counts, monthly_presence
from carrel.reports.catalog import with_titles
from carrel.reports.monthly import MONTH_KEYS, most_borrowed_first
from carrel.sources.library import Library
from carrel.sources.parquet import read_table, stream_table
from carrel.storage.folders import Folder, output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.streaming.runner import BATCH_BYTES, for_each_update, run_stream
from carrel.streaming.sinks import (
    KeyedTable,
    RangeSortedTable,
    SummaryTable,
    empty_dataframe,
)


def stream_monthly_stats(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain monthly loan, active member and distinct book counts in ``live_monthly_stats``.

    ``counted_months`` holds bitmasks of the months in which each member and book has been counted.
    Each batch adds its loans, and any months not yet counted for an id, to the stored counts.
    """
    folder = output_folder(spark, output)
    table = SummaryTable(
        folder / "live_monthly_stats",
        "year int, month int, loans bigint, active_members bigint, books_borrowed bigint, "
        "loans_per_member double",
    )
    loans = stream_table(spark, source, "loans", batch_bytes)
    state_table = RangeSortedTable(folder / "counted_months", "id")
    state_table.start_from(
        empty_dataframe(spark, monthly_presence(loans).drop("loans").schema)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch():
            batch_masks = materialize(monthly_presence(batch_df))
            prior_masks = state_table.near_keys(batch_masks, batch_id).join(
                batch_masks, PRESENCE_KEYS, "left_semi"
            )
            counted_masks = prior_masks.groupBy(*PRESENCE_KEYS).agg(
                bit_or("months").alias("known")
            )
            new_masks = materialize(
                batch_masks.join(counted_masks, PRESENCE_KEYS, "left")
                .withColumn("months", expr("months & ~coalesce(known, 0L)"))
                .filter(col("months") != 0)
                .drop("known")
            )
            table.merge(monthly_counts(new_masks), batch_id, _sum_monthly_counts)
            state_table.add(new_masks.filter(col("loans") == 0).drop("loans"), batch_id)

    run_stream(
        loans.writeStream.foreachBatch(process_batch), folder, "monthly_stats", interval
    )
    return table.read()


def stream_monthly_top_books(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    year: int = REPORT_YEAR,
    k: int = 3,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each month's ``k`` most borrowed books, with titles, in ``live_top_books_<year>``.

    Counts only increase, so the new top k comes from the previous top k and the books in the batch,
    and no other counts are read. A null or unknown book takes up a rank but has no output row.
    """
    books = read_table(spark, source, "books")
    folder = output_folder(spark, output)
    rank_schema = "month int, rank int, book_id bigint"
    rank_table = SummaryTable(
        folder / f"live_leaders_{year}", f"{rank_schema}, loans bigint"
    )
    report_table = SummaryTable(
        folder / f"live_top_books_{year}", f"{rank_schema}, title string, loans bigint"
    )

    def rank_books(counts: DataFrame) -> DataFrame:
        latest_counts = counts.groupBy("month", "book_id").agg(
            F.max("loans").alias("loans")
        )
        return top_per_group(latest_counts, ["month"], most_borrowed_first(), k)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        top_k = rank_table.merge(batch_df, batch_id, rank_books)
        # Filter on the few ids so predicate pushdown can skip most of the catalog in every batch.
        top_books = books.filter(
            col("book_id").isin([row.book_id for row in top_k.collect()])
        )
        report_df = with_titles(top_k, top_books)
        report_table.replace(
            report_df.select("month", "rank", "book_id", "title", "loans"), batch_id
        )

    counts = (
        stream_table(spark, source, "loans", batch_bytes)
        .filter(started_in_year(year))
        .groupBy(month("start_date").alias("month"), "book_id")
        .agg(count("*").alias("loans"))
    )
    run_stream(
        for_each_update(counts, process_batch), folder, f"top_books_{year}", interval
    )
    return report_table.read()


def stream_inactive_members(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    today: date = REPORT_DATE,
    idle_days: int = IDLE_DAYS,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain loan counts and last loan dates in ``live_member_loans``; return inactive members.

    Inactivity is evaluated at read time, so the stored rows are valid for any ``today``.
    """
    members = read_table(spark, source, "members").select("member_id")
    library = Library.from_frames(
        loans=stream_table(spark, source, "loans", batch_bytes)
    )
    totals = library.totals.by_member
    folder = output_folder(spark, output)
    table = _member_loans_table(folder)
    table.start_from(empty_dataframe(spark, totals.schema))
    run_stream(for_each_update(totals, table.upsert), folder, "member_loans", interval)
    return (
        members.join(current_member_loans(spark, folder.path), "member_id", "left")
        .filter(is_idle("last_loan", today, idle_days))
        .fillna(0, ["loans"])
        .withColumn("days_inactive", days_before(today, "last_loan"))
    )


def current_member_loans(spark: SparkSession, output: str) -> DataFrame:
    """Read each borrower's loan count and last loan date from :func:`stream_inactive_members`."""
    return _member_loans_table(Folder(spark, str(output))).read()


def _member_loans_table(output: Folder) -> KeyedTable:
    """Return the member totals table, versioned by loan count because that only increases."""
    return KeyedTable(output / "live_member_loans", key="member_id", version="loans")


def _sum_monthly_counts(parts: DataFrame) -> DataFrame:
    """Sum partial counts by month. Member and book counts cover only new ids, so are additive."""
    return (
        parts.groupBy(*MONTH_KEYS)
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("active_members").alias("active_members"),
            F.sum("books_borrowed").alias("books_borrowed"),
        )
        .withColumn("loans_per_member", ratio("loans", "active_members"))
    )
