"""Reports on book counts and loan demand per author."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lag, month

from carrel.defaults import REPORT_YEAR
from carrel.functions.arithmetic import percent, percent_change, ratio
from carrel.functions.dates import month_label, month_start, started_in_year
from carrel.functions.labels import title_with_loans
from carrel.functions.text import ordered_string_agg
from carrel.operators.joins import lookup
from carrel.operators.ordering import top_per_group
from carrel.reports.catalog import author_names
from carrel.sources.library import Library, Source, open_library


def books_by_author_id(spark: SparkSession, source: Source) -> DataFrame:
    """Count books per author id; books with a null author id are grouped into one row."""
    return (
        open_library(spark, source)
        .books.groupBy("author_id")
        .agg(count("*").alias("books"))
    )


def prolific_author_ids(
    spark: SparkSession, source: Source, *, more_than: int = 1
) -> DataFrame:
    """Return author ids whose book count exceeds ``more_than``."""
    return books_by_author_id(spark, source).filter(col("books") > more_than)


def prolific_authors(
    spark: SparkSession, source: Source, *, more_than: int = 1
) -> DataFrame:
    """Return the names of authors whose book count exceeds ``more_than``, by descending count."""
    library = open_library(spark, source)
    return (
        prolific_author_ids(spark, library, more_than=more_than)
        .join(author_names(library), "author_id")
        .orderBy(desc("books"), "author_id")
        .select("author", "books")
    )


def books_by_author(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name and book count of every author with a book, by descending count."""
    return prolific_authors(spark, source, more_than=0)


def loans_by_author(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name and loan count of every author with a book, by descending count."""
    demand = _author_demand(open_library(spark, source))
    return demand.orderBy(desc("loans"), "author_id").select("author", "loans")


def high_demand_authors(
    spark: SparkSession, source: Source, *, more_than: float = 2
) -> DataFrame:
    """Return authors whose average loans per book exceeds ``more_than``, highest first.

    The average includes never-borrowed books, and the threshold is applied before rounding.
    """
    return (
        _author_demand(open_library(spark, source))
        .filter(col("loans") > col("books") * more_than)
        .withColumn("loans_per_book", ratio("loans", "books"))
        .orderBy(desc("loans_per_book"), "author_id")
        .select("author", "loans", "books", "loans_per_book")
    )


def author_scorecard(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """Summarize each author's books, borrowed books, loans, distinct readers and top titles."""
    library = open_library(spark, source)
    books = library.books_with_loans
    has_loans = col("loans") > 0
    author_totals = books.groupBy("author_id").agg(
        count("*").alias("books"),
        count_if(has_loans).alias("books_borrowed"),
        F.sum("loans").alias("loans"),
    )
    eligible_books = books.filter(has_loans & col("title").isNotNull())
    top_books = (
        top_per_group(eligible_books, ["author_id"], [desc("loans"), "book_id"], k)
        .groupBy("author_id")
        .agg(ordered_string_agg(title_with_loans(), ["rank"], ", ").alias("top_books"))
    )
    loans = library.loans.select("loan_id", "book_id", "member_id")
    book_authors = library.books.select("book_id", "author_id")
    reader_counts = (
        lookup(loans, book_authors, "book_id", "inner", skewed_like=library.loan_sample)
        .groupBy("author_id")
        .agg(count_distinct("member_id").alias("readers"))
    )
    count_columns = ["books", "books_borrowed", "loans", "readers"]
    return (
        author_names(library)
        .join(author_totals, "author_id", "left")
        .join(reader_counts, "author_id", "left")
        .join(top_books, "author_id", "left")
        .fillna(0, count_columns)
        .withColumn("loans_per_book", ratio("loans", "books"))
        .select("author_id", "author", *count_columns, "loans_per_book", "top_books")
    )


def monthly_top_authors(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR, k: int = 3
) -> DataFrame:
    """Return each month's top ``k`` authors by loans, with their share of the monthly total."""
    library = open_library(spark, source).narrowed_to([year])
    loans = library.loans.filter(started_in_year(year)).withColumn(
        "month", month("start_date")
    )
    author_loans = _loans_per_author(loans, library.books, "month")
    known_author_loans = author_loans.join(author_names(library), "author_id")
    return (
        top_per_group(known_author_loans, ["month"], [desc("loans"), "author_id"], k)
        .join(loans.groupBy("month").agg(count("*").alias("month_loans")), "month")
        .withColumn("pct_of_month", percent("loans", "month_loans"))
        .select("month", "rank", "author_id", "author", "loans", "pct_of_month")
        .orderBy("month", "rank")
    )


def author_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans per author id and month, with the change from the previous month with loans."""
    library = open_library(spark, source)
    loans = library.loans.filter(col("start_date").isNotNull()).select(
        "book_id", month_start()
    )
    author_window = Window.partitionBy("author_id").orderBy("month_start")
    return (
        _loans_per_author(loans, library.books, "month_start")
        .withColumn("year_month", month_label("month_start"))
        .select(
            "author_id",
            "year_month",
            "loans",
            lag("year_month").over(author_window).alias("prev_month"),
            lag("loans").over(author_window).alias("prev_loans"),
        )
        .withColumn("pct_change", percent_change("loans", "prev_loans"))
    )


def _author_demand(library: Library) -> DataFrame:
    """Return book and loan counts for each known author with at least one book."""
    return (
        library.books_with_loans.groupBy("author_id")
        .agg(F.sum("loans").alias("loans"), count("*").alias("books"))
        .join(author_names(library), "author_id")
    )


def _loans_per_author(
    loans: DataFrame, books: DataFrame, period_column: str
) -> DataFrame:
    """Count loans per author id and period, pre-aggregating by book and period before the join."""
    return (
        loans.groupBy("book_id", period_column)
        .count()
        .join(books.filter(col("author_id").isNotNull()), "book_id")
        .groupBy("author_id", period_column)
        .agg(F.sum("count").alias("loans"))
    )
