"""Daily reports on borrowers and open loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from carrel.defaults import REPORT_YEAR
from carrel.functions.dates import started_in_year
from carrel.functions.text import folded
from carrel.operators.calendars import sum_per_day, year_to_date
from carrel.operators.lists import concat_per_group
from carrel.operators.spans import open_loan_deltas
from carrel.sources.library import Source, open_library


def daily_borrowers(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR, month: int = 1
) -> DataFrame:
    """Count known members and their loans per day and borrower name for one month.

    This is :func:`daily_activity` in long format, with one row per name, for days whose name list
    is too long for a single cell.
    """
    library = open_library(spark, source).narrowed_to([year])
    return (
        library.loans.filter(started_in_year(year, [month]))
        .groupBy(col("start_date").alias("day"), "member_id")
        .count()
        .join(library.members, "member_id")
        .groupBy("day", col("name").alias("member"))
        .agg(count("*").alias("members"), F.sum("count").alias("loans"))
    )


def daily_activity(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR, month: int = 1
) -> DataFrame:
    """Count one month's loans to known members per day, with a sorted list of their names.

    Names are deduplicated by exact match, so spelling variants are listed separately.
    """
    borrowers = daily_borrowers(spark, source, year=year, month=month)
    activity = concat_per_group(
        borrowers, "day", "member", order="member", separator=", ", sums=["loans"]
    )
    return activity.withColumnRenamed("member", "member_names").orderBy("day")


def daily_activity_folded(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR, month: int = 1
) -> DataFrame:
    """Return daily activity with names deduplicated and sorted ignoring case and accents.

    If a name has several spellings on one day, the first in code point order is shown.
    """
    deduplicated = (
        daily_borrowers(spark, source, year=year, month=month)
        .withColumn("folded", folded("member"))
        .groupBy("day", "folded")
        .agg(F.sum("loans").alias("loans"), F.min("member").alias("member_names"))
        .withColumn("names", col("folded").isNotNull().cast("bigint"))
    )
    sum_columns = ["loans", "names"]
    activity = concat_per_group(
        deduplicated,
        "day",
        "member_names",
        order="folded",
        separator=", ",
        sums=sum_columns,
    )
    return activity.orderBy("day")


def daily_open_loans(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count loans started, returned and still open at end of day, for every day of a year.

    Undated loans and those that end before they start are excluded.
    """
    events = open_loan_deltas(open_library(spark, source).loans, year)
    return (
        sum_per_day(events, year, ["started", "returned", "change"])
        .select(
            "day", "started", "returned", year_to_date("change").alias("open_loans")
        )
        .orderBy("day")
    )
