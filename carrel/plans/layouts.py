"""Loan tables partitioned or bucketed by access pattern, in place of database indexes.

A layout is a :mod:`carrel.storage.indexes` index that is rebuilt on every run. Any report can read
one through ``Library.with_stored_loans``: by year with partition pruning, or by member or book
without shuffling loans. :mod:`carrel.plans.indexing` keeps indexes up to date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from carrel.functions.dates import loan_days
from carrel.operators.joins import lookup
from carrel.reports.catalog import author_names
from carrel.reports.members import member_names
from carrel.sources.library import Source, open_library
from carrel.sources.schemas import LOAN_COLUMNS
from carrel.storage.folders import Folder, output_folder
from carrel.storage.indexes import DateIndex, LoanIndex, open_index
from carrel.storage.scratch import materialize
from carrel.storage.tables import StoredTable


def layout_by_member(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write ``loans_by_member_layout`` and return each borrower's loan count and date range.

    :func:`loans_of_member` can then read a member's loans from a single bucket.
    """
    index = store_layout(
        open_library(spark, source).loans, "member", output_folder(spark, output)
    )
    return index.per_key(count("*").alias("loans"), *_date_range_aggs())


def layout_by_book(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write ``loans_by_book_layout`` and return loan statistics for every book in the catalog.

    :func:`loans_of_book` can then read a book's loans from a single bucket.
    """
    library = open_library(spark, source)
    books = library.books.select("book_id")
    index = store_layout(library.loans, "book", output_folder(spark, output))
    loan_stats = index.per_key(
        *_loan_count_aggs(), F.max("start_date").alias("last_date")
    )
    return books.join(loan_stats, "book_id", "left").fillna(0, ["loans", "open_loans"])


def layout_by_date(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write ``loans_by_date_layout``, partitioned by start year, and return a summary per year.

    Files are sorted by start date, then end date. :func:`loans_of_year` reads a single partition.
    """
    index = store_layout(
        open_library(spark, source).loans, "date", output_folder(spark, output)
    )
    return index.read().groupBy("year").agg(*_loan_count_aggs(), *_date_range_aggs())


def loan_details(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write ``loan_details``, a denormalized loan table for ad hoc queries.

    Adds member, title, author and duration. Every loan is kept; unmatched lookups yield nulls.
    """
    library = open_library(spark, source).checked()
    books = materialize(
        lookup(library.books.drop("available"), author_names(library), "author_id")
    )
    details = library.loans_with(member_id=member_names(library), book_id=books).select(
        *LOAN_COLUMNS,
        "member",
        "title",
        "author_id",
        "author",
        loan_days().alias("days"),
    )
    table = StoredTable(
        output_folder(spark, output) / "loan_details", compression="zstd"
    )
    return table.replace(details)


def layout_folder(output: Folder, layout: str) -> Folder:
    """Return the folder of the ``date``, ``member`` or ``book`` layout."""
    return output / f"loans_by_{layout}_layout"


def store_layout(loans: DataFrame, layout: str, output: Folder) -> LoanIndex:
    """Write the loans in the ``date``, ``member`` or ``book`` layout and return the index."""
    keys = DateIndex.keys if layout == "date" else (f"{layout}_id",)
    index = open_index(layout_folder(output, layout), keys)
    index.build(loans)
    return index


def loans_of_member(layout: DataFrame, member_id: int) -> DataFrame:
    """Return a member's loans from the table written by :func:`layout_by_member`."""
    return layout.filter(col("member_id") == member_id).select(*LOAN_COLUMNS)


def loans_of_book(layout: DataFrame, book_id: int) -> DataFrame:
    """Return a book's loans from the table written by :func:`layout_by_book`."""
    return layout.filter(col("book_id") == book_id).select(*LOAN_COLUMNS)


def loans_of_year(layout: DataFrame, year: int) -> DataFrame:
    """Return a year's loans from the table written by :func:`layout_by_date`."""
    return layout.filter(col("year") == year).select(*LOAN_COLUMNS)


def _loan_count_aggs() -> list[Column]:
    return [
        count("*").alias("loans"),
        count_if(col("end_date").isNull()).alias("open_loans"),
    ]


def _date_range_aggs() -> list[Column]:
    return [
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
    ]
