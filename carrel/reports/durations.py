"""Loan duration reports."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    lit,
    product,
    year,
)

from carrel.defaults import REPORT_DATE
from carrel.functions.arithmetic import ratio
from carrel.functions.dates import days_before, loan_days, month_label, month_start
from carrel.operators.joins import lookup
from carrel.operators.percentiles import exact_percentiles
from carrel.reports.members import member_names
from carrel.sources.library import Source, open_library


def avg_loan_duration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean duration of completed loans in days, including zero and negative values."""
    avg_days = ratio(F.sum("days"), F.sum("finished"))
    return open_library(spark, source).totals.by_day.agg(avg_days.alias("avg_days"))


def loan_duration_percentiles(
    spark: SparkSession, source: Source, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the mean loan duration per month, with exact percentiles to expose outliers."""
    durations = open_library(spark, source).loans.select(
        month_start(), loan_days().alias("days")
    )
    return exact_percentiles(durations, ["month_start"], "days", percents).select(
        month_label("month_start").alias("year_month"),
        col("count").alias("loans"),
        ratio("total", "count").alias("avg_days"),
        *(col(f"p{n}").alias(f"p{n}_days") for n in percents),
    )


def long_open_loans(
    spark: SparkSession,
    source: Source,
    *,
    today: date = REPORT_DATE,
    more_than_days: int = 180,
) -> DataFrame:
    """Return loans open for longer than ``more_than_days``, for reminders or write-off.

    Member names and titles are left-joined, so loans with an unknown member or book are kept.
    """
    library = open_library(spark, source)
    overdue = library.loans.filter(
        col("end_date").isNull()
        & (col("start_date") < today - timedelta(more_than_days))
    )
    with_member = lookup(overdue, member_names(library), "member_id")
    enriched = lookup(
        with_member,
        library.books.select("book_id", "title"),
        "book_id",
        skewed_like=overdue,
    )
    return enriched.select(
        "loan_id", "member_id", "member", "book_id", "title", "start_date"
    ).withColumn("days_out", days_before(today, "start_date"))


def loan_return_curve(
    spark: SparkSession, source: Source, *, today: date = REPORT_DATE
) -> DataFrame:
    """Estimate the fraction of loans still open after each number of days, per start year.

    Means and percentiles exclude open loans, which are the longest. This Kaplan-Meier estimate
    right-censors them instead: a loan open as of ``today`` is at risk for its elapsed duration.
    Loans that start after ``today`` or end before they start are excluded.
    """
    start = col("start_date")
    end = col("end_date")
    is_returned = coalesce(end <= today, lit(False))
    # Each year has one row per duration, so window partition size is bounded by the date range.
    year_window = Window.partitionBy("year")
    survival_rate = 1 - col("returned") / col("at_risk")
    return (
        open_library(spark, source)
        .loans.filter((start <= today) & (end.isNull() | (end >= start)))
        .withColumns(
            {"year": year(start), "days": datediff(least(end, lit(today)), start)}
        )
        .groupBy("year", "days")
        .agg(count_if(is_returned).alias("returned"), count("*").alias("loans"))
        .withColumn("at_risk", F.sum("loans").over(year_window.orderBy(desc("days"))))
        .select(
            "year",
            "days",
            "at_risk",
            "returned",
            (col("loans") - col("returned")).alias("still_open"),
            product(survival_rate).over(year_window.orderBy("days")).alias("share_out"),
        )
    )
