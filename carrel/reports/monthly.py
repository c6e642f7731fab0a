"""The monthly report, its component tables and its validation queries."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    desc,
    lit,
)

from carrel.defaults import CODE_POINT_ORDER, REPORT_YEAR
from carrel.functions import labels
from carrel.functions.arithmetic import percent, ratio
from carrel.functions.dates import ALL_MONTHS, started_in_months, year_and_month
from carrel.functions.text import ordered_string_agg
from carrel.operators.calendars import month_calendar
from carrel.operators.ordering import rank_all, top_per_group
from carrel.reports.catalog import catalog_size, with_titles
from carrel.sources.library import Library, Source, open_library

MONTH_KEYS = ["year", "month"]
FIRST_QUARTER = (1, 2, 3)


def most_borrowed_first() -> list[Column]:
    """Return the sort order for a month's books. Null ids rank as one book and win ties."""
    return [desc("loans"), asc_nulls_first("book_id")]


def monthly_report(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR, k: int = 3
) -> DataFrame:
    """Return each month's loan count, active members, catalog utilization and top titles.

    Always returns twelve rows: a month without loans has zero metrics and the actual catalog size.
    """
    return report_of_years(open_library(spark, source), [year], k).orderBy(*MONTH_KEYS)


def report_of_years(
    library: Library,
    years: Sequence[int],
    k: int = 3,
    book_loans: DataFrame | None = None,
) -> DataFrame:
    """Build the unsorted rows of :func:`monthly_report` for multiple years.

    Pass precomputed :func:`monthly_book_loans` for these years as ``book_loans`` to save a scan.
    """
    spark = library.loans.sparkSession
    loans = _loans_in_period(library, years)
    book_loans = _book_loans(loans) if book_loans is None else book_loans
    return (
        month_calendar(spark, years)
        .join(_member_stats(loans).drop("loans"), MONTH_KEYS, "left")
        # Take the loan total from here so both uses of book_loans reuse the same shuffle.
        .join(_book_stats(book_loans), MONTH_KEYS, "left")
        .join(_top_titles(book_loans, library.books, k), MONTH_KEYS, "left")
        .withColumn("catalog_size", catalog_size(spark, library).scalar())
        .select(
            *MONTH_KEYS,
            _month_name(labels.ENGLISH_MONTHS),
            "loans",
            "active_members",
            _loans_per_member(),
            percent("books_borrowed", "catalog_size").alias("pct_borrowed"),
            "books_borrowed",
            "catalog_size",
            coalesce("top_books", lit(labels.NO_LOANS)).alias("top_books"),
        )
        .fillna(0)
    )


def monthly_activity_report(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_YEAR,
    months: Sequence[int] = FIRST_QUARTER,
    k: int = 3,
    moderate_from: int = 10,
    high_from: int = 50,
    collation: str = CODE_POINT_ORDER,
) -> DataFrame:
    """Return loans, members, activity level and top titles for ``months``, with French labels.

    Unlike in the main report, top books are deduplicated by title and loan count. Set
    ``collation`` to ``UNICODE_CI_AI`` for case- and accent-insensitive title comparison.
    """
    library = open_library(spark, source)
    loans = _loans_in_period(library, [year], months)
    label = labels.title_with_loans()
    top_titles = (
        _top_books(_book_loans(loans), library.books, k)
        .groupBy(*MONTH_KEYS, "loans", collate(label, collation).alias("compared"))
        .agg(F.min(label).alias("label"))
        .groupBy(*MONTH_KEYS)
        .agg(
            ordered_string_agg("label", [-col("loans"), "compared"], " | ").alias(
                "top_books"
            )
        )
    )
    return (
        month_calendar(spark, [year], months)
        .join(_member_stats(loans).select("*", _loans_per_member()), MONTH_KEYS, "left")
        .join(top_titles, MONTH_KEYS, "left")
        .fillna(0)
        .select(
            *MONTH_KEYS,
            _month_name(labels.FRENCH_MONTHS),
            "loans",
            "active_members",
            "loans_per_member",
            labels.activity_level("loans", moderate_from, high_from).alias(
                "activity_level"
            ),
            coalesce("top_books", lit(labels.NOT_AVAILABLE)).alias("top_books"),
        )
        .orderBy(*MONTH_KEYS)
    )


def year_loans(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return one year's loans with calendar columns: the base table of the monthly report."""
    return _loans_in_period(open_library(spark, source), [year]).select(
        "*", _month_name(labels.ENGLISH_MONTHS)
    )


def year_coverage(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a year's loan date range and loan count, to check completeness before reporting."""
    return _loans_in_period(open_library(spark, source), [year]).agg(
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
        count("*").alias("loans"),
    )


def selected_months_summary(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_YEAR,
    months: Sequence[int] = FIRST_QUARTER,
) -> DataFrame:
    """Count loans and distinct members and books in ``months`` to validate the monthly report."""
    return (
        _loans_in_period(open_library(spark, source), [year], months)
        .groupBy("month")
        .agg(
            count("*").alias("loans"),
            count_distinct("member_id").alias("members"),
            count_distinct("book_id").alias("books"),
        )
        .orderBy("month")
    )


def monthly_member_stats(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return loan count, distinct borrowers and loans per borrower for each month with loans."""
    stats = _member_stats(_loans_in_period(open_library(spark, source), [year]))
    return stats.select(
        *MONTH_KEYS,
        _month_name(labels.ENGLISH_MONTHS),
        "loans",
        "active_members",
        _loans_per_member(),
    )


def monthly_book_loans(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count loans per month and book id, with null ids grouped into one row per month."""
    return _book_loans(_loans_in_period(open_library(spark, source), [year]))


def monthly_book_ranking(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank all borrowed books by loan count within each month."""
    book_loans = monthly_book_loans(spark, source, year=year)
    ranked = rank_all(book_loans, most_borrowed_first(), within=MONTH_KEYS)
    return ranked.withColumn("rank", col("rank").cast("int"))


def monthly_top_books(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR, k: int = 3
) -> DataFrame:
    """Return each month's top ``k`` titles, concatenated as ``Title (loans), Title (loans)``."""
    library = open_library(spark, source)
    return _top_titles(monthly_book_loans(spark, library, year=year), library.books, k)


def monthly_distinct_books(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the distinct book ids borrowed in each month with loans."""
    return _book_stats(monthly_book_loans(spark, source, year=year)).drop("loans")


def monthly_utilization(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the percentage of the catalog borrowed in each month with loans."""
    library = open_library(spark, source)
    return (
        monthly_distinct_books(spark, library, year=year)
        .withColumn("catalog_size", catalog_size(spark, library).scalar())
        .withColumn("pct_borrowed", percent("books_borrowed", "catalog_size"))
    )


def _loans_in_period(
    library: Library, years: Sequence[int], months: Sequence[int] = ALL_MONTHS
) -> DataFrame:
    in_period = started_in_months(product(years, months))
    return (
        library.narrowed_to(years)
        .loans.filter(in_period)
        .select("*", *year_and_month())
    )


def _member_stats(loans: DataFrame) -> DataFrame:
    return loans.groupBy(*MONTH_KEYS).agg(
        count("*").alias("loans"), count_distinct("member_id").alias("active_members")
    )


def _book_loans(loans: DataFrame) -> DataFrame:
    return loans.groupBy(*MONTH_KEYS, "book_id").agg(count("*").alias("loans"))


def _book_stats(book_loans: DataFrame) -> DataFrame:
    return book_loans.groupBy(*MONTH_KEYS).agg(
        F.sum("loans").alias("loans"), count("book_id").alias("books_borrowed")
    )


def _top_books(book_loans: DataFrame, books: DataFrame, k: int) -> DataFrame:
    """Take each month's top ``k`` books, then join titles. Unknown books still consume a rank."""
    return with_titles(
        top_per_group(book_loans, MONTH_KEYS, most_borrowed_first(), k), books
    )


def _top_titles(book_loans: DataFrame, books: DataFrame, k: int) -> DataFrame:
    titles = ordered_string_agg(labels.title_with_loans(), ["rank"], ", ")
    return (
        _top_books(book_loans, books, k)
        .groupBy(*MONTH_KEYS)
        .agg(titles.alias("top_books"))
    )


def _month_name(names: Sequence[str]) -> Column:
    return labels.lookup_label("month", names).alias("month_name")


def _loans_per_member() -> Column:
    return ratio("loans", "active_members").alias("loans_per_member")
