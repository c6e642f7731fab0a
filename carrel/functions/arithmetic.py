"""Exact ratios computed with integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

from carrel.functions.columns import as_column


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))


def ratio(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Return ``total / count`` rounded to ``places`` decimals, or null if ``count`` is 0.

    Ties round away from zero. Rounding uses integer arithmetic because in floating point 23 / 40
    is slightly below 0.575 and would round to 0.57.
    """
    total = as_column(total).cast("bigint")
    count = as_column(count).cast("bigint")
    scale = 10**places
    offset = when(total < 0, -count).otherwise(count)
    return (
        integer_divide(total * (2 * scale) + offset, when(count > 0, count * 2)) / scale
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`ratio`."""
    return ratio(as_column(part).cast("bigint") * 100, total)


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(as_column(current) - as_column(previous), previous)
