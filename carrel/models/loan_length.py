"""Loan duration forecast based on the information available at checkout."""

import math
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, greatest, least, lit, log1p

from carrel.defaults import REPORT_DATE
from carrel.functions.dates import first_of_month, loan_days
from carrel.models.evaluation import Evaluation, mean_error, publish
from carrel.operators.joins import lookup
from carrel.operators.percentiles import exact_percentiles
from carrel.sources.library import Source, open_library
from carrel.storage.scratch import materialize

_BACK_TEST_MONTHS = 4
# Smoothing prior: each member and book starts with this many pseudo-loans of median duration.
_PRIOR_LOANS = 2


def loan_duration_forecast(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    today: date = REPORT_DATE,
    cutoff: date | None = None,
    shortest_percentile: int = 3,
    longest_percentile: int = 99,
) -> DataFrame:
    """Predict the duration of each loan that starts on or after the cutoff.

    Multiplies the median duration by a book factor and a member factor, both estimated from loans
    returned before the cutoff. Unseen and null ids get a factor of 1. The evaluation baseline
    always predicts the median.

    Training durations are winsorized at the two percentiles rather than dropped, so that same-day
    returns and mistyped years don't dominate the fit.
    """
    cutoff = cutoff or first_of_month(today, -_BACK_TEST_MONTHS)
    library = open_library(spark, source)
    loans = library.loans.withColumn("days", loan_days())
    join_effects = partial(lookup, skewed_like=library.loan_sample)
    columns = ["loan_id", "book_id", "member_id", "days"]
    train_df = loans.filter((col("end_date") < cutoff) & (col("days") >= 0)).select(
        *columns
    )
    percentile_levels = shortest_percentile, 50, longest_percentile
    percentiles = exact_percentiles(train_df, [], "days", percentile_levels)
    min_days, median, max_days = percentiles.drop("count", "total").fillna(0).first()

    log_median = math.log1p(median)
    residual = log1p(least(greatest("days", lit(min_days)), lit(max_days))) - log_median
    book_effects = _estimate_effects(train_df, "book_id", residual, "book_effect")
    joined_df = join_effects(train_df, book_effects, "book_id").fillna(
        0, ["book_effect"]
    )
    member_effects = _estimate_effects(
        joined_df, "member_id", residual - col("book_effect"), "member_effect"
    )

    test_df = loans.filter(col("start_date") >= cutoff).select(*columns)
    prediction = expm1(col("book_effect") + col("member_effect") + log_median)
    forecast = (
        join_effects(
            join_effects(test_df, book_effects, "book_id"), member_effects, "member_id"
        )
        .fillna(0, ["book_effect", "member_effect"])
        .select(
            "loan_id",
            col("days").alias("actual_days"),
            F.round(greatest(prediction, lit(0.0)), 2).alias("predicted_days"),
        )
    )

    def evaluate(predictions: DataFrame) -> Evaluation:
        return mean_error(
            "mean absolute error in days",
            predictions.filter(col("actual_days") >= 0),
            lambda predicted: F.abs(predicted - col("actual_days")),
            model=col("predicted_days"),
            baseline=lit(median),
        )

    return publish("loan_duration_forecast", forecast, evaluate, output)


def _estimate_effects(
    loans: DataFrame, key: str, residual: Column, name: str
) -> DataFrame:
    """Compute the mean ``residual`` per key, shrunk toward 0 for keys with few loans."""
    effect = F.sum(residual) / (count("*") + _PRIOR_LOANS)
    return materialize(loans.groupBy(key).agg(effect.alias(name)))
