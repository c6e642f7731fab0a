"""Data quality reports for cross-table consistency and reconciliation of report totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, when

from carrel.defaults import REPORT_YEAR
from carrel.functions.dates import started_in_year
from carrel.functions.text import folded, is_blank
from carrel.operators.calendars import month_calendar
from carrel.operators.joins import lookup
from carrel.reports.members import member_names
from carrel.sources.library import Source, open_library
from carrel.storage.scratch import materialize


def monthly_reconciliation(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count each month's loans that have a matching member, book and author.

    Reports that join on names or titles drop unmatched loans; these counts explain the difference.
    """
    library = open_library(spark, source).narrowed_to([year])
    loans = library.loans.filter(started_in_year(year)).select(
        "loan_id", "member_id", "book_id", month("start_date").alias("month")
    )
    members = library.members.select("member_id", lit(True).alias("has_member"))
    authors = library.authors.select("author_id", lit(True).alias("has_author"))
    books = library.books.select("book_id", "author_id", lit(True).alias("has_book"))
    match_counts = (
        lookup(loans, members, "member_id")
        .groupBy("month", "book_id")
        .agg(count("*").alias("loans"), count("has_member").alias("with_member"))
        .join(lookup(books, authors, "author_id"), "book_id", "left")
        .groupBy("month")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("with_member").alias("with_member"),
            F.sum(when(col("has_book"), col("loans"))).alias("with_book"),
            F.sum(when(col("has_author"), col("loans"))).alias("with_author"),
            F.sum(when(col("has_author"), col("with_member"))).alias("complete"),
        )
    )
    months = month_calendar(spark, [year]).select("month")
    return months.join(match_counts, "month", "left").fillna(0).orderBy("month")


def availability_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return books whose availability flag is null or inconsistent with their open loans."""
    library = open_library(spark, source)
    open_loan_counts = (
        library.loans.filter(col("end_date").isNull())
        .groupBy("book_id")
        .agg(count("*").alias("open_loans"))
    )
    return (
        library.books.join(open_loan_counts, "book_id", "left")
        .fillna(0, ["open_loans"])
        .withColumn("expected", (col("open_loans") == 0).cast("int"))
        .filter(~col("available").eqNullSafe(col("expected")))
        .select("book_id", "available", "expected", "open_loans")
    )


def namesake_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return members with duplicate names, ignoring case and accents, and their loan counts.

    These members are indistinguishable in name-based reports, and some are duplicate
    registrations. ``group_id`` is the lowest member id in the group.
    """
    library = open_library(spark, source)
    named_members = member_names(library).filter(~is_blank("member"))
    members = materialize(named_members.withColumn("folded", folded("member")))
    duplicate_groups = (
        members.groupBy("folded")
        .agg(F.min("member_id").alias("group_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return (
        lookup(members, duplicate_groups, "folded", "inner")
        .join(library.totals.by_member, "member_id", "left")
        .fillna(0, ["loans"])
        .select("member_id", "member", "group_id", "group_size", "loans")
    )
