"""Approximate reports that use bounded-size sketches to avoid shuffling every id."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from carrel.functions.columns import all_not_null
from carrel.functions.dates import loan_days, month_label, month_start
from carrel.session import shuffle_partitions
from carrel.sources.library import Source, open_library
from carrel.storage.folders import output_folder
from carrel.storage.tables import StoredTable

# HyperLogLog sketches of 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# A frequent-items sketch with n counters has a count error of at most 3.5 / n of all rows. This
# many counters per potential heavy hitter keeps the error under a quarter of the share threshold.
_COUNTERS_PER_HEAVY_BOOK = 16
# Minimum counters per bucket. Each bucket gets twice its proportional share to allow for skew.
_MIN_COUNTERS = 128


def approx_active_members(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct members and books per month, per year and overall.

    Writes one sketch row per month to ``monthly_sketches`` in ``output``. :func:`period_estimates`
    merges the stored sketches into longer periods without rescanning loans.
    """
    sketches = (
        open_library(spark, source)
        .loans.filter(col("start_date").isNotNull())
        .groupBy(month_start())
        .agg(
            count("*").alias("loans"),
            hll_sketch_agg("member_id", _SKETCH_BITS).alias("members"),
            hll_sketch_agg("book_id", _SKETCH_BITS).alias("books"),
        )
    )
    table = StoredTable(output_folder(spark, output) / "monthly_sketches")
    return period_estimates(table.replace(sketches))


def period_estimates(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up sketches into loan, member and book counts per ``YYYY-MM``, ``YYYY`` and ``all``."""
    year = date_format("month_start", "yyyy")
    periods = array(month_label("month_start"), year, lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("loans").alias("loans"),
            _merged_estimate("members"),
            _merged_estimate("books"),
        )
    )


def approx_author_readers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact loan count and approximate distinct reader count per author id.

    Readers are pre-aggregated into one sketch per book, so popular books don't skew the join.
    """
    library = open_library(spark, source)
    return (
        library.loans.groupBy("book_id")
        .agg(
            count("*").alias("loans"),
            hll_sketch_agg("member_id", _SKETCH_BITS).alias("readers"),
        )
        .join(library.books.filter(col("author_id").isNotNull()), "book_id")
        .groupBy("author_id")
        .agg(F.sum("loans").alias("loans"), _merged_estimate("readers"))
    )


def approx_heavy_books(
    spark: SparkSession, source: Source, *, share: float = 0.001
) -> DataFrame:
    """Find each year's heavy-hitter books in a single pass, without a counter per book.

    Includes every book with at least ``share`` of its year's loans and none with under half of
    that. The count error, relative to the year's loans, is under a quarter of ``share``. Books are
    hashed into buckets with a small sketch each, so no task merges the sketches of a whole year.
    """
    num_buckets = shuffle_partitions(spark)
    num_counters = max(
        _MIN_COUNTERS, math.ceil(2 * _COUNTERS_PER_HEAVY_BOOK / share / num_buckets)
    )
    top_books = call_function(
        "approx_top_k", col("book_id"), lit(num_counters // 4), lit(num_counters)
    )
    return (
        open_library(spark, source)
        .loans.filter(all_not_null("start_date", "book_id"))
        .groupBy(
            F.year("start_date").alias("year"),
            pmod(xxhash64("book_id"), lit(num_buckets)),
        )
        .agg(top_books.alias("heaviest"), count("*").alias("bucket_loans"))
        .withColumn(
            "year_loans", F.sum("bucket_loans").over(Window.partitionBy("year"))
        )
        .select("year", inline("heaviest").alias("book_id", "loans"), "year_loans")
        .filter(col("loans") >= col("year_loans") * (0.75 * share))
    )


def approx_book_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and 90th percentile loan duration per book, to indicate wait times."""
    quantiles = percentile_approx("days", [0.5, 0.9], _PERCENTILE_ACCURACY)
    return (
        open_library(spark, source)
        .loans.withColumn("days", loan_days())
        .filter(all_not_null("book_id", "days"))
        .groupBy("book_id")
        .agg(
            count("*").alias("loans"),
            quantiles[0].alias("p50_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def _merged_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)
