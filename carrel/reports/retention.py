"""Member retention reports.

Each report first reduces loans to one row per member and day or month, so window partition size is
bounded by the date range even for high-volume shared accounts. When the member index is used,
cohorts and activity spells are computed within its buckets.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    stack,
    when,
)

from carrel.defaults import IDLE_DAYS, REPORT_YEAR
from carrel.functions.arithmetic import percent
from carrel.functions.columns import all_not_null
from carrel.functions.dates import month_label, month_number, month_start
from carrel.operators.calendars import sum_per_day, year_to_date
from carrel.sources.library import Source, open_library


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for borrower cohorts defined by the month of their first loan."""
    cohort = F.min("month_start").over(Window.partitionBy("member_id"))
    # All members are active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_members").over(Window.partitionBy("cohort"))

    def assign_cohorts(loans: DataFrame) -> DataFrame:
        active_months = (
            _dated_loans(loans).select("member_id", month_start()).distinct()
        )
        return active_months.withColumn("cohort", cohort)

    return (
        open_library(spark, source)
        .for_each("member_id", assign_cohorts)
        .groupBy("cohort", "month_start")
        .agg(count("*").alias("active_members"))
        .withColumn("cohort_size", cohort_size)
        .select(
            month_label("cohort").alias("cohort"),
            (month_number("month_start") - month_number("cohort")).alias(
                "months_since"
            ),
            "cohort_size",
            "active_members",
            percent("active_members", "cohort_size").alias("pct_retained"),
        )
    )


def member_activity_spells(
    spark: SparkSession, source: Source, *, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Sessionize each borrower's loans into activity spells to show churn and reactivation.

    A new spell begins when a loan starts more than ``idle_days`` after the previous one.
    """
    member_window = Window.partitionBy("member_id").orderBy("start_date")
    gap_days = datediff("start_date", lag("start_date").over(member_window))

    def sessionize(loans: DataFrame) -> DataFrame:
        return (
            _dated_loans(loans)
            .groupBy("member_id", "start_date")
            .count()
            .withColumn("gap", gap_days)
            .withColumn("lapse", when(col("gap") > idle_days, col("gap")))
            .withColumn("spell", (count("lapse").over(member_window) + 1).cast("int"))
            .groupBy("member_id", "spell")
            .agg(
                F.min("start_date").alias("first_loan"),
                F.max("start_date").alias("last_loan"),
                F.sum("count").alias("loans"),
                F.max("lapse").alias("idle_days_before"),
            )
        )

    return open_library(spark, source).for_each("member_id", sessionize)


def rolling_active_members(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_YEAR,
    idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Return exact active and inactive member counts for every day of a year.

    A member is active from each loan date until the next one or until ``idle_days`` have passed.
    These intervals never overlap, so a running sum of starts and ends replaces 365 distinct counts.
    """
    year_start = date(year, 1, 1)
    lookback_start = year_start - timedelta(idle_days)
    library = open_library(spark, source).narrowed_to(
        range(lookback_start.year, year + 1)
    )
    in_date_range = col("start_date").between(lookback_start, date(year, 12, 31))
    next_start = lead("start_date").over(
        Window.partitionBy("member_id").orderBy("start_date")
    )
    events = (
        _dated_loans(library.loans)
        .filter(in_date_range)
        .distinct()
        .withColumn("until", least(next_start, date_add("start_date", idle_days + 1)))
        .join(library.members.select("member_id"), "member_id")
        .select(
            stack(lit(2), "start_date", lit(1), "until", lit(-1)).alias("on", "change")
        )
        .withColumn("day", greatest("on", lit(year_start)))
    )
    total_members = library.members.agg(count("*")).scalar()
    return (
        sum_per_day(events, year, ["change"])
        .select("day", year_to_date("change").alias("active_members"))
        .withColumn("inactive_members", total_members - col("active_members"))
        .orderBy("day")
    )


def _dated_loans(loans: DataFrame) -> DataFrame:
    """Select ``member_id`` and ``start_date`` from loans where both are non-null."""
    required_cols = ("member_id", "start_date")
    return loans.filter(all_not_null(*required_cols)).select(*required_cols)
