"""Count open loans per day without joining loans to a calendar."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, stack


def open_loan_deltas(
    loans: DataFrame, year: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a ``(day, started, returned, change)`` row for each checkout and return in ``year``.

    The running sum of ``change`` is the number of open loans at the end of each day. A loan carried
    over from an earlier year gets a checkout on January 1 that does not count as started. Loans
    that have no start date or end before they start are excluded.
    """
    year_start = lit(date(year, 1, 1))
    year_end = lit(date(year, 12, 31))
    start = col("start_date")
    end = col("end_date")
    open_during_year = (start <= year_end) & (
        end.isNull() | ((end >= year_start) & (end >= start))
    )
    checkout_event = [
        greatest(start, year_start),
        (start >= year_start).cast("int"),
        lit(0),
        lit(1),
    ]
    return_event = [end, lit(0), lit(1), lit(-1)]
    events = stack(lit(2), *checkout_event, *return_event).alias(
        "day", "started", "returned", "change"
    )
    return (
        loans.filter(open_during_year)
        .select(*keep, events)
        .filter(col("day") <= year_end)
    )
