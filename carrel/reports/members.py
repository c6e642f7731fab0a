"""Member borrowing activity and inactivity reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, min_by, struct, when

from carrel.defaults import IDLE_DAYS, REPORT_DATE
from carrel.functions.arithmetic import ratio
from carrel.functions.dates import days_before, is_idle, loan_days
from carrel.operators.joins import lookup
from carrel.sources.library import Library, Source, open_library


def member_names(library: Library) -> DataFrame:
    """Return members as ``(member_id, member)``, renaming ``name`` for use in reports."""
    return library.members.withColumnRenamed("name", "member")


def member_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count all members, including those with no loans."""
    return open_library(spark, source).members.agg(count("*").alias("members"))


def loans_by_member_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loan count per member id, with null ids grouped into one row."""
    return open_library(spark, source).totals.by_member.select("member_id", "loans")


def avg_loans_per_member(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean loan count per borrower, rounded to four decimal places.

    Members with no loans are excluded from the denominator; null member ids count as one borrower.
    """
    avg_loans = ratio(F.sum("loans"), count("*"), places=4)
    return loans_by_member_id(spark, source).agg(avg_loans.alias("avg_loans"))


def frequent_borrowers(
    spark: SparkSession, source: Source, *, at_least: int = 3
) -> DataFrame:
    """Return the borrower ids with ``at_least`` or more loans."""
    return loans_by_member_id(spark, source).filter(col("loans") >= at_least)


def loans_by_member(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's name and loan count, highest first, including members with no loans."""
    library = open_library(spark, source)
    return (
        member_names(library)
        .join(library.totals.by_member, "member_id", "left")
        .fillna(0, ["loans"])
        .orderBy(desc("loans"), "member_id")
        .select("member", "loans")
    )


def top_members(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """Return the top ``k`` members by loan count, excluding unknown ids before ranking."""
    library = open_library(spark, source)
    return (
        member_names(library)
        .join(library.totals.by_member, "member_id")
        .orderBy(desc("loans"), "member_id")
        .limit(k)
        .select("member", "loans")
    )


def inactive_members(
    spark: SparkSession,
    source: Source,
    *,
    today: date = REPORT_DATE,
    idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Return members who started no loan recently, longest inactive first, non-borrowers last."""
    library = open_library(spark, source)
    return (
        member_names(library)
        .join(library.totals.by_member, "member_id", "left")
        .filter(is_idle("last_loan", today, idle_days))
        .withColumn("days_inactive", days_before(today, "last_loan"))
        .select("member", "member_id", "last_loan", "days_inactive")
        .orderBy(desc("days_inactive"), "member_id")
    )


def member_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each member's loans, distinct books, dates, mean duration and favorite author.

    Loans are scanned once and rolled up from (member, book) through (member, author) to member, so
    a hot key such as a shared account stays distributed across tasks until the final aggregation.
    """
    library = open_library(spark, source)
    duration = loan_days()
    per_book = (
        library.loans.filter(col("member_id").isNotNull())
        .groupBy("member_id", "book_id")
        .agg(
            count("*").alias("loans"),
            count_if(col("end_date").isNull()).alias("open_loans"),
            count(duration).alias("finished"),
            F.sum(duration).alias("days"),
            F.min("start_date").alias("first_loan"),
            F.max("start_date").alias("last_loan"),
        )
        .withColumn("books", col("book_id").isNotNull().cast("bigint"))
    )
    agg_exprs = [
        *(
            F.sum(name).alias(name)
            for name in ("loans", "books", "open_loans", "finished", "days")
        ),
        F.min("first_loan").alias("first_loan"),
        F.max("last_loan").alias("last_loan"),
    ]
    author_order = when(
        col("author_id").isNotNull(), struct(-col("loans"), "author_id")
    )
    book_authors = library.books.select("book_id", "author_id")
    per_member = (
        lookup(per_book, book_authors, "book_id", skewed_like=library.loans)
        .groupBy("member_id", "author_id")
        .agg(*agg_exprs)
        .groupBy("member_id")
        .agg(*agg_exprs, min_by("author_id", author_order).alias("favorite_author_id"))
    )
    count_cols = ["loans", "books", "open_loans"]
    return (
        member_names(library)
        .join(per_member, "member_id", "left")
        .fillna(0, count_cols)
        .select(
            "member_id",
            "member",
            *count_cols,
            "first_loan",
            "last_loan",
            ratio("days", "finished").alias("avg_days"),
            "favorite_author_id",
        )
    )
