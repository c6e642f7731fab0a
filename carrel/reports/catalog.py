"""Reports on catalog contents and utilization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    month,
    when,
)

from carrel.defaults import CODE_POINT_ORDER, IDLE_DAYS, REPORT_DATE, REPORT_YEAR
from carrel.functions.arithmetic import percent
from carrel.functions.dates import is_idle, month_start, started_in_year
from carrel.operators.joins import lookup
from carrel.operators.ordering import rank_all, top_per_group
from carrel.operators.spans import open_loan_deltas
from carrel.sources.library import Library, Source, open_library


def author_names(library: Library) -> DataFrame:
    """Return ``(author_id, author)``, with ``name`` renamed for use in reports."""
    return library.authors.withColumnRenamed("name", "author")


def with_titles(top_books: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``title`` to a small set of top books per group, dropping those not in the catalog.

    The number of groups, such as months, must not grow with the data: ``top_books`` is broadcast
    to avoid shuffling titles.
    """
    return books.select("book_id", "title").join(broadcast(top_books), "book_id")


def catalog_size(spark: SparkSession, source: Source) -> DataFrame:
    """Count the books in the catalog."""
    return open_library(spark, source).books.agg(count("*").alias("catalog_size"))


def catalog_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count books, available books and distinct author ids, with the percentage available."""
    return (
        open_library(spark, source)
        .books.agg(
            count("*").alias("books"),
            F.sum("available").alias("available_books"),
            count_distinct("author_id").alias("authors"),
        )
        .withColumn("pct_available", percent("available_books", "books"))
    )


def catalog_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of books that were borrowed at least once."""
    pct_borrowed = percent(count_if(col("loans") > 0), count("*"))
    return open_library(spark, source).books_with_loans.agg(
        pct_borrowed.alias("pct_borrowed")
    )


def never_borrowed_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of never-borrowed books, with or without a known author."""
    unborrowed = count_if(col("loans") == 0)
    return open_library(spark, source).books_with_loans.agg(
        unborrowed.alias("books"),
        percent(unborrowed, count("*")).alias("pct_never_borrowed"),
    )


def never_borrowed_books(
    spark: SparkSession, source: Source, *, collation: str = CODE_POINT_ORDER
) -> DataFrame:
    """Return never-borrowed books with author and availability, sorted by title.

    Only books by known authors are listed, so there may be fewer than the summary counts. Set
    ``collation`` to ``UNICODE_CI_AI`` for a case- and accent-insensitive sort.
    """
    library = open_library(spark, source)
    unborrowed = library.books_with_loans.filter(col("loans") == 0)
    return (
        lookup(
            unborrowed,
            author_names(library),
            "author_id",
            "inner",
            skewed_like=library.books,
        )
        .select("book_id", "title", "author", "available")
        .orderBy(collate("title", collation), "book_id")
    )


def top_books_of_year(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR, k: int = 10
) -> DataFrame:
    """Return the year's top ``k`` books by loans, with author and number of months with loans.

    Only books by known authors are ranked. If too few were borrowed, books without loans pad
    the result.
    """
    library = open_library(spark, source).narrowed_to([year])
    loans = library.loans.filter(started_in_year(year))
    derived_columns = {"month": month("start_date"), "loans": lit(1)}
    return top_books_from_counts(library, loans.withColumns(derived_columns), k)


def top_books_from_counts(
    library: Library, book_loans: DataFrame, k: int = 10
) -> DataFrame:
    """Compute :func:`top_books_of_year` from one year's ``(book_id, month, loans)`` counts."""
    month_bit = call_function("shiftleft", lit(1), col("month"))
    stats = book_loans.groupBy("book_id").agg(
        F.sum("loans").alias("loans"),
        # Count distinct months with a bitmask to avoid a second shuffle.
        bit_count(bit_or(month_bit)).cast("bigint").alias("active_months"),
    )
    books = library.books.join(stats, "book_id", "left").fillna(
        0, ["loans", "active_months"]
    )
    return (
        lookup(
            books,
            author_names(library),
            "author_id",
            "inner",
            skewed_like=library.books,
        )
        .orderBy(desc("loans"), "book_id")
        .limit(k)
        .select("title", "author", "loans", "active_months")
    )


def book_profiles(
    spark: SparkSession,
    source: Source,
    *,
    today: date = REPORT_DATE,
    idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Return each book's usage and status (active, idle or never borrowed) to guide retention."""
    library = open_library(spark, source)
    reader_counts = library.loans_per(
        "book_id", count_distinct("member_id").alias("readers")
    )
    history = library.for_each("book_id", _lending_history)
    status = (
        when(col("loans") == 0, "never")
        .when(is_idle("last_loan", today, idle_days), "idle")
        .otherwise("active")
    )
    count_columns = ["loans", "readers", "active_months"]
    return (
        library.books.join(history, "book_id", "left")
        .join(reader_counts, "book_id", "left")
        .fillna(0, count_columns)
        .select("book_id", "title", *count_columns, "last_loan", status.alias("status"))
    )


def book_peak_demand(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each book's peak end-of-day open loans in a year, i.e. the copies it needed.

    ``peak_day`` is the first day at that peak. Books never on loan overnight are omitted.
    """
    library = open_library(spark, source)
    open_loans = F.sum("change").over(Window.partitionBy("book_id").orderBy("day"))

    def compute_peaks(loans: DataFrame) -> DataFrame:
        daily_counts = (
            open_loan_deltas(loans, year, keep=["book_id"])
            .groupBy("book_id", "day")
            .agg(F.sum("change").alias("change"))
            .withColumn("peak_loans", open_loans)
            .filter(col("peak_loans") > 0)
        )
        return top_per_group(daily_counts, ["book_id"], [desc("peak_loans"), "day"], 1)

    return (
        library.for_each("book_id", compute_peaks)
        .join(library.books, "book_id")
        .select("book_id", "title", "peak_loans", col("day").alias("peak_day"))
    )


def demand_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all catalog books by loan count, with the cumulative share of their total loans."""
    books = open_library(spark, source).books_with_loans.select("book_id", "loans")
    ranked = rank_all(books, [desc("loans"), "book_id"])

    # The running sum grows linearly among tied books, so the global window needs only one row per
    # distinct loan count. With n loans there are at most sqrt(2n) + 1 such rows.
    group_loans = col("loans") * col("books")
    tie_groups = (
        ranked.groupBy("loans")
        .agg(count("*").alias("books"), F.max("rank").alias("last_rank"))
        .withColumn(
            "through_tie", F.sum(group_loans).over(Window.orderBy(desc("loans")))
        )
        .withColumn("all_loans", F.sum(group_loans).over(Window.partitionBy()))
    )
    remaining_group_loans = (col("last_rank") - col("rank")) * col("loans")
    return (
        ranked.join(tie_groups, "loans")
        .withColumn("running_loans", col("through_tie") - remaining_group_loans)
        .withColumn("running_pct", percent("running_loans", "all_loans"))
        .select("book_id", "loans", "rank", "running_loans", "running_pct")
    )


def _lending_history(loans: DataFrame) -> DataFrame:
    return (
        loans.groupBy("book_id", month_start())
        .agg(count("*").alias("loans"), F.max("start_date").alias("last_loan"))
        .groupBy("book_id")
        .agg(
            F.sum("loans").alias("loans"),
            count("month_start").alias("active_months"),
            F.max("last_loan").alias("last_loan"),
        )
    )
