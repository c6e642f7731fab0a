"""Loan trend reports by weekday and month."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dayofweek, desc, lag, lit, when

from carrel.defaults import REPORT_DATE, REPORT_YEAR
from carrel.functions.arithmetic import percent_change, ratio
from carrel.functions.dates import (
    ALL_MONTHS,
    month_label,
    month_number,
    month_start,
    started_in_months,
    started_in_year,
    year_and_month,
)
from carrel.functions.labels import ENGLISH_MONTHS, FRENCH_WEEKDAYS, lookup_label
from carrel.operators.calendars import month_calendar
from carrel.operators.ordering import top_per_group
from carrel.reports.catalog import with_titles
from carrel.sources.library import Source, open_library


def loans_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans per weekday (Sunday = 1), with French day names. Null dates sort first.

    The denominator of ``avg_per_day`` is the number of dates with loans across all weekdays. Each
    value is that weekday's contribution to the overall daily average, which the column sums to.
    """
    lending_days = F.sum("dates").over(Window.partitionBy())
    return (
        open_library(spark, source)
        .totals.by_day.groupBy(dayofweek("start_date").alias("weekday"))
        .agg(F.sum("loans").alias("loans"), count("start_date").alias("dates"))
        .withColumn("lending_days", lending_days)
        .select(
            "weekday",
            lookup_label("weekday", FRENCH_WEEKDAYS).alias("weekday_name"),
            "loans",
            ratio("loans", "lending_days").alias("avg_per_day"),
        )
        .orderBy("weekday")
    )


def current_year_by_month(
    spark: SparkSession, source: Source, *, today: date = REPORT_DATE
) -> DataFrame:
    """Count loans per month in the calendar year of ``today``, omitting months without loans."""
    return (
        open_library(spark, source)
        .narrowed_to([today.year])
        .totals.by_day.filter(started_in_year(today.year))
        .groupBy(*year_and_month())
        .agg(F.sum("loans").alias("loans"))
        .select(
            "year",
            "month",
            lookup_label("month", ENGLISH_MONTHS).alias("month_name"),
            "loans",
        )
        .orderBy("year", "month")
    )


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans per month over the full history, with the percent change from the previous row.

    Months without loans are omitted, so March may be compared with January. Loans with a null
    start date are grouped into the first row.
    """
    return (
        open_library(spark, source)
        .totals.by_day.groupBy(month_start())
        .agg(F.sum("loans").alias("loans"))
        .withColumn("prev_loans", lag("loans").over(Window.orderBy("month_start")))
        .orderBy("month_start")
        .select(
            month_label("month_start").alias("year_month"),
            "loans",
            "prev_loans",
            percent_change("loans", "prev_loans").alias("pct_change"),
        )
    )


def year_over_year(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare each month's loans with the same month a year earlier to control for seasonality."""

    def sum_loans(target_year: int) -> Column:
        return F.sum(when(F.year("start_date") == target_year, col("loans")))

    monthly_totals = (
        open_library(spark, source)
        .narrowed_to([year - 1, year])
        .totals.by_day.filter(started_in_months(product((year - 1, year), ALL_MONTHS)))
        .groupBy(F.month("start_date").alias("month"))
        .agg(
            sum_loans(year).alias("loans"), sum_loans(year - 1).alias("prev_year_loans")
        )
    )
    return (
        month_calendar(spark, [year])
        .select("month", lookup_label("month", ENGLISH_MONTHS).alias("month_name"))
        .join(monthly_totals, "month", "left")
        .fillna(0)
        .withColumn("pct_change", percent_change("loans", "prev_year_loans"))
        .orderBy("month")
    )


def rising_books(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` catalog books by month-over-month increase in loans."""
    library = open_library(spark, source).narrowed_to([year - 1, year])
    months = [(year - 1, 12), *((year, month) for month in ALL_MONTHS)]
    prev_month_window = (
        Window.partitionBy("book_id").orderBy("month").rangeBetween(-1, -1)
    )
    gains = (
        library.loans.filter(started_in_months(months))
        # December of the previous year is month 0.
        .groupBy("book_id", (month_number() - year * 12).alias("month"))
        .agg(count("*").alias("loans"))
        .join(library.books, "book_id", "left_semi")
        .withColumn(
            "prev_loans", coalesce(F.sum("loans").over(prev_month_window), lit(0))
        )
        .withColumn("gain", col("loans") - col("prev_loans"))
        .filter((col("month") > 0) & (col("gain") > 0))
    )
    top_gainers = top_per_group(gains, ["month"], [desc("gain"), "book_id"], k)
    return (
        with_titles(top_gainers, library.books)
        .select("month", "rank", "book_id", "title", "loans", "prev_loans", "gain")
        .orderBy("month", "rank")
    )
