"""Calendar tables (date spines) for filling in days and months with no activity."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from carrel.functions.dates import ALL_MONTHS


def month_calendar(
    spark: SparkSession, years: Iterable[int], months: Iterable[int] = ALL_MONTHS
) -> DataFrame:
    """Return one ``(year, month)`` row for each combination of the given years and months."""
    return (
        spark.range(1, numPartitions=1)
        .select(explode(lit(sorted(set(years))).cast("array<int>")).alias("year"))
        .withColumn("month", explode(lit(sorted(set(months))).cast("array<int>")))
    )


def day_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one ``day`` row for each date from ``start_date`` to ``end_date``, inclusive."""
    days = sequence(lit(start_date), lit(end_date))
    return spark.range(1, numPartitions=1).select(explode(days).alias("day"))


def sum_per_day(events: DataFrame, year: int, measures: Sequence[str]) -> DataFrame:
    """Sum each measure for every ``day`` of the year, filling days without events with 0."""
    calendar = day_calendar(events.sparkSession, date(year, 1, 1), date(year, 12, 31))
    sums = events.groupBy("day").agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    return calendar.join(sums, "day", "left").fillna(0, list(measures))


def year_to_date(measure: Column | str) -> Column:
    """Return the year-to-date running total of a measure over the output of :func:`sum_per_day`."""
    return F.sum(measure).over(Window.partitionBy(F.year("day")).orderBy("day"))
