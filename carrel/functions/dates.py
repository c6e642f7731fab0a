"""Date expressions. A loan is attributed to the day, month and year of its ``start_date``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    datediff,
    lit,
    make_date,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

from carrel.functions.arithmetic import integer_divide
from carrel.functions.columns import any_true, as_column

ALL_MONTHS = tuple(range(1, 13))

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Above this many disjoint date ranges, evaluating each costs more than file skipping saves.
_MAX_PUSHDOWN_RANGES = 32


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of a date's month, shifted by ``month_offset`` (may be negative)."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month_index + 1, 1)


def loan_days() -> Column:
    """Return loan duration in calendar days (may be zero or negative); null if a date is null."""
    return datediff("end_date", "start_date")


def days_before(today: date, date_col: Column | str) -> Column:
    """Return the number of days from ``date_col`` to ``today``; negative for future dates."""
    return datediff(lit(today), date_col)


def is_idle(last_loan: Column | str, today: date, idle_days: int) -> Column:
    """Check whether the last loan date is null or more than ``idle_days`` before ``today``."""
    return as_column(last_loan).isNull() | (days_before(today, last_loan) > idle_days)


def year_and_month(date_col: Column | str = "start_date") -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [F.year(date_col).alias("year"), F.month(date_col).alias("month")]


def month_start(date_col: Column | str = "start_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(date_col, "month").alias("month_start")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str = "start_date") -> Column:
    """Return the month ordinal counted from year 0, so that subtraction works across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def started_in_year(year: int, months: Iterable[int] = ALL_MONTHS) -> Column:
    """Check whether a loan starts in ``year``, optionally restricted to ``months``."""
    return started_in_months((year, month) for month in months)


def started_in_months(months: Iterable[tuple[int, int]]) -> Column:
    """Check whether a loan starts in one of the ``(year, month)`` pairs.

    Uses date ranges, which allow predicate pushdown and file skipping; ``year(d) = y`` doesn't.
    """
    ordinals = set()
    for year, month in months:
        if month not in ALL_MONTHS:
            raise ValueError(f"A month is a number from 1 to 12, not {month}")
        ordinals.add(year * 12 + month)
    starts = sorted(ordinal for ordinal in ordinals if ordinal - 1 not in ordinals)
    ends = sorted(ordinal for ordinal in ordinals if ordinal + 1 not in ordinals)
    if len(starts) > _MAX_PUSHDOWN_RANGES:
        return _started_between(starts[0], ends[-1]) & month_number().isin(
            sorted(ordinals)
        )
    return any_true(map(_started_between, starts, ends))


def _started_between(first_month: int, last_month: int) -> Column:
    def to_month_start(ordinal: int) -> Column:
        year, month_index = divmod(ordinal - 1, 12)
        return make_date(lit(year), lit(month_index + 1), lit(1))

    start = col("start_date")
    return (start >= to_month_start(first_month)) & (
        start < to_month_start(last_month + 1)
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_micros(_truncate_micros(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    epoch_days = integer_divide(
        _truncate_micros(timestamp, MICROS_PER_DAY), MICROS_PER_DAY
    )
    return date_from_unix_date(epoch_days.cast("int"))


def _truncate_micros(timestamp: Column | str, unit: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(unit))
