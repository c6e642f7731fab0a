"""Churn model that predicts which members will stop borrowing."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, log1p, when

from carrel.defaults import IDLE_DAYS, REPORT_DATE
from carrel.functions.dates import days_before
from carrel.models.evaluation import publish, rightly_ordered_pairs
from carrel.models.linear import fit_logistic
from carrel.session import task_count_for_rows
from carrel.sources.library import Library, Source, open_library
from carrel.storage.scratch import materialize

_FEATURE_COLUMNS = (
    "days_idle",
    "days_known",
    "visits_in_period",
    "visits_in_two_periods",
    "visits",
)


def member_lapse_risk(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    today: date = REPORT_DATE,
    cutoff: date | None = None,
    idle_days: int = IDLE_DAYS,
    training_periods: int = 2,
) -> DataFrame:
    """Predict the probability that each member active at the cutoff won't borrow in ``idle_days``.

    Trains on recency and frequency features at earlier snapshot dates, whose labels were fully
    observed before the cutoff. The metric is pairwise concordance (AUC): how often a lapsed
    member has a higher risk than a retained one.

    ``training_periods`` limits the training set size: it is the number of snapshot dates, spaced
    one full period apart. Features at each snapshot use the member's entire prior history.
    """
    if training_periods < 1:
        raise ValueError("training_periods must be at least 1")
    cutoff = cutoff or today - timedelta(idle_days)
    library = open_library(spark, source)
    members = materialize(
        _build_member_features(library, cutoff, idle_days, training_periods)
    )
    features = [log1p(name) for name in _FEATURE_COLUMNS] + [
        col("days_idle") / idle_days
    ]
    model = fit_logistic(
        members.filter(col("periods_back") > 0), features, col("lapsed")
    )
    risk_scores = members.filter(col("periods_back") == 0).select(
        "member_id",
        "last_loan",
        "lapsed",
        F.round(model.probability(features), 5).alias("risk"),
    )
    evaluate = partial(rightly_ordered_pairs, score="risk", outcome="lapsed")
    return publish("member_lapse_risk", risk_scores, evaluate, output)


def _build_member_features(
    library: Library, cutoff: date, idle_days: int, periods: int
) -> DataFrame:
    """Build features and labels for the members active at the cutoff and each earlier snapshot."""
    days_ago = days_before(cutoff, "start_date") - col("periods_back") * (idle_days + 1)
    before_snapshot = col("ago") > 0
    num_partitions = task_count_for_rows(
        library.loans.sparkSession, library.loans.count()
    )
    return (
        library.loans.select("member_id", "start_date")
        .dropna()
        .distinct()
        # Without this, every task would hold partial aggregates for most members. Skew is
        # bounded because each member has at most one row per day.
        .repartition(num_partitions, "member_id")
        .withColumn("periods_back", explode(lit(list(range(periods + 1)))))
        .withColumn("ago", days_ago)
        .groupBy("member_id", "periods_back")
        .agg(
            F.max(when(before_snapshot, col("start_date"))).alias("last_loan"),
            F.min(when(before_snapshot, col("ago"))).alias("days_idle"),
            F.max("ago").alias("days_known"),
            count_if(col("ago").between(1, idle_days)).alias("visits_in_period"),
            count_if(col("ago").between(1, 2 * idle_days)).alias(
                "visits_in_two_periods"
            ),
            count_if(before_snapshot).alias("visits"),
            (count_if(col("ago").between(-idle_days, 0)) == 0).alias("lapsed"),
        )
        .filter(col("visits_in_period") > 0)
        .join(library.members.select("member_id"), "member_id")
    )
