"""Loan aggregates shared by multiple reports."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.dates import loan_days


class LoanTotals(NamedTuple):
    """Loan aggregates per member and per day; null keys form their own group.

    Aggregating before joining avoids skew: partial aggregation reduces a hot key to one row per
    task before the shuffle. Spark prunes the aggregates that a report doesn't use.
    """

    by_member: DataFrame
    by_day: DataFrame


def loan_totals(loans_per: Callable[..., DataFrame]) -> LoanTotals:
    """Build the aggregates lazily, using ``loans_per(key, *aggregations)`` to group the loans."""
    count = F.count("*").alias("loans")
    days = loan_days()
    return LoanTotals(
        by_member=loans_per("member_id", count, F.max("start_date").alias("last_loan")),
        by_day=loans_per(
            "start_date",
            count,
            F.count(days).alias("finished"),
            F.sum(days).alias("days"),
        ),
    )
