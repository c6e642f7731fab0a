"""Loan demand forecasts: per book to guide purchasing, and per day to plan staffing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    month,
    sequence,
    tanh,
)

from carrel.defaults import REPORT_DATE
from carrel.functions.dates import ALL_MONTHS, days_before, first_of_month, month_start
from carrel.models.evaluation import Evaluation, mean_error, publish
from carrel.models.linear import fit_linear, fit_robust
from carrel.operators.calendars import day_calendar
from carrel.sources.library import Library, Source, open_library
from carrel.storage.scratch import materialize

# Lookback windows, in quarters, for a book's demand features. All-time demand is also included.
_RECENT_QUARTERS = (1, 2, 4, 8, 16)

# Residual in log loans at which an outlier day, such as a holiday or a fair, gets half weight.
_ROBUST_LOSS_SCALE = 0.3
# The trend feature saturates over this many years, so a mistyped year has no leverage on the fit.
_TREND_YEARS = 10


def book_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    today: date = REPORT_DATE,
    cutoff: date | None = None,
) -> DataFrame:
    """Forecast each book's loan count for the three months starting at the cutoff.

    The model is trained to predict the last quarter before the cutoff from the book's recent and
    all-time demand before that quarter, then applied one quarter later. It is fitted on a log
    scale and evaluated against a naive baseline that repeats the last quarter.
    """
    cutoff = cutoff or first_of_month(today, -3)
    demand_df = materialize(_quarterly_demand(open_library(spark, source), cutoff))

    def build_features(col_name: str) -> list[Column]:
        lookbacks = (*_RECENT_QUARTERS, max(_RECENT_QUARTERS))
        return [
            log1p(col(col_name)[i] / quarters) for i, quarters in enumerate(lookbacks)
        ]

    model = fit_linear(demand_df, build_features("before_prev"), log1p("prev_loans"))
    predicted_loans = expm1(
        greatest(model.predict(build_features("before_cutoff")), lit(0.0))
    )
    forecast_df = demand_df.select(
        "book_id",
        "prev_loans",
        "actual_loans",
        F.round(predicted_loans, 4).alias("forecast"),
    )

    def evaluate(stored_df: DataFrame) -> Evaluation:
        return mean_error(
            "mean squared logarithmic error",
            stored_df,
            lambda prediction: (log1p(prediction) - log1p("actual_loans")) ** 2,
            model=col("forecast"),
            baseline=col("prev_loans"),
        )

    return publish("book_demand_forecast", forecast_df, evaluate, output)


def daily_loan_forecast(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    today: date = REPORT_DATE,
    cutoff: date | None = None,
) -> DataFrame:
    """Forecast daily loan counts from the cutoff to the end of its month.

    The model multiplies day-of-week seasonality, month-of-year seasonality and a smooth trend, and
    is fitted on all loans before the cutoff. No day is dropped, but older days, days in months with
    few lending days, and outliers are down-weighted. It is evaluated against a baseline that
    predicts the past year's daily mean.
    """
    cutoff = cutoff or first_of_month(today, -1)
    last_day = first_of_month(cutoff, 1) - timedelta(1)
    daily_df = materialize(
        open_library(spark, source)
        .totals.by_day.select(col("start_date").alias("day"), "loans")
        .filter(col("day") <= last_day)
    )
    history_df = daily_df.filter(col("day") < cutoff)
    train_df = materialize(_fill_missing_days(history_df).filter(col("day") < cutoff))

    years_ago = days_before(cutoff, "day") / 365
    features = [
        *((dayofweek("day") == n).cast("double") for n in range(1, 8)),
        *((month("day") == n).cast("double") for n in ALL_MONTHS),
        tanh(years_ago / _TREND_YEARS) * _TREND_YEARS,
    ]
    weight = (col("lending_days") / (2 + years_ago)) ** 2
    model = fit_robust(train_df, features, log1p("loans"), weight, _ROBUST_LOSS_SCALE)
    predicted_loans = expm1(greatest(model.predict(features), lit(0.0)))
    forecast_df = (
        day_calendar(spark, cutoff, last_day)
        .join(daily_df.withColumnRenamed("loans", "actual_loans"), "day", "left")
        .fillna(0)
        .withColumn("forecast", F.round(predicted_loans, 2))
    )

    def evaluate(stored_df: DataFrame) -> Evaluation:
        past_year_loans = (
            history_df.filter(days_before(cutoff, "day") <= 365)
            .agg(F.sum("loans"))
            .first()[0]
        )
        return mean_error(
            "mean absolute error in loans",
            stored_df,
            lambda prediction: F.abs(prediction - col("actual_loans")),
            model=col("forecast"),
            baseline=lit((past_year_loans or 0) / 365),
        )

    return publish("daily_loan_forecast", forecast_df, evaluate, output).orderBy("day")


def _quarterly_demand(library: Library, cutoff: date) -> DataFrame:
    """Count loans per book in the quarters before and after the cutoff, with lookbacks for each."""

    def started_before(quarter: int) -> Column:
        return col("start_date") < add_months(lit(cutoff), 3 * quarter)

    def started_between(from_quarter: int, to_quarter: int) -> Column:
        return ~started_before(from_quarter) & started_before(to_quarter)

    def count_lookback_loans(quarter: int) -> Column:
        recent_counts = (
            count_if(started_between(quarter - n, quarter)) for n in _RECENT_QUARTERS
        )
        return array(*recent_counts, count_if(started_before(quarter)))

    demand_df = (
        library.loans.filter(started_before(1))
        .groupBy("book_id")
        .agg(
            count_if(started_between(-1, 0)).alias("prev_loans"),
            count_if(started_between(0, 1)).alias("actual_loans"),
            count_lookback_loans(-1).alias("before_prev"),
            count_lookback_loans(0).alias("before_cutoff"),
        )
    )
    zero_counts = lit([0] * (len(_RECENT_QUARTERS) + 1))
    return (
        library.books.select("book_id")
        .join(demand_df, "book_id", "left")
        .fillna(0)
        .withColumns(
            {
                name: coalesce(name, zero_counts)
                for name in ("before_prev", "before_cutoff")
            }
        )
    )


def _fill_missing_days(days: DataFrame) -> DataFrame:
    """Zero-fill missing days in each month that has loans, and add the month's ``lending_days``."""
    monthly_df = days.groupBy(month_start("day")).agg(count("*").alias("lending_days"))
    all_days = explode(sequence("month_start", F.last_day("month_start")))
    return monthly_df.withColumn("day", all_days).join(days, "day", "left").fillna(0)
