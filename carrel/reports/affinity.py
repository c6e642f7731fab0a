"""Book affinity reports based on co-borrowing and borrowing order.

No member is down-weighted, even an account with a large share of all loans.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from carrel.defaults import REPORT_YEAR
from carrel.functions.columns import all_not_null
from carrel.functions.dates import started_in_year
from carrel.operators.components import connected_components
from carrel.operators.joins import lookup
from carrel.operators.ordering import lag_pairs
from carrel.operators.page_rank import page_rank
from carrel.operators.pairs import find_frequent_pairs, top_partners
from carrel.sources.library import Library, Source, open_library
from carrel.storage.scratch import materialize


def books_borrowed_together(
    spark: SparkSession, source: Source, *, min_members: int = 3
) -> DataFrame:
    """Return book pairs that at least ``min_members`` members each borrowed on a single day.

    Useful for deciding which books to shelve together.
    """
    baskets = _complete_loans(open_library(spark, source)).select(
        col("member_id").alias("owner"),
        col("start_date").alias("basket"),
        col("book_id").alias("item"),
    )
    return find_frequent_pairs(baskets, min_members).toDF("book_a", "book_b", "members")


def readers_also_borrowed(
    spark: SparkSession,
    source: Source,
    *,
    year: int = REPORT_YEAR,
    k: int = 5,
    min_readers: int = 3,
) -> DataFrame:
    """For each catalog book, return the top ``k`` other books by shared readers in a year."""
    library = open_library(spark, source).narrowed_to([year])
    loans = library.loans.filter(started_in_year(year) & col("member_id").isNotNull())
    interactions = loans.select(
        col("member_id").alias("owner"), col("book_id").alias("item")
    )
    catalog = library.books.select(col("book_id").alias("item"))
    return top_partners(interactions, catalog, min_readers, k).select(
        col("item").alias("book_id"),
        "rank",
        col("partner").alias("other_book_id"),
        col("owners").alias("shared_readers"),
    )


def book_families(
    spark: SparkSession, source: Source, *, min_members: int = 3
) -> DataFrame:
    """Group books into families, such as series, by connected components of co-borrowed pairs.

    ``family_id`` is the lowest book id in the component, and ``links`` is the book's degree.
    """
    pairs = books_borrowed_together(spark, source, min_members=min_members)
    edges = materialize(
        pairs.select(col("book_a").alias("a"), col("book_b").alias("b"))
    )
    components = connected_components(edges)
    families = components.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("links"))
    )
    return (
        lookup(components, families, "component", "inner")
        .join(degrees, "node")
        .select(col("node").alias("book_id"), "family_id", "family_size", "links")
    )


def book_influence(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Score books by PageRank over members' borrowing sequences.

    Each loan adds an edge from the member's previous book to the current one. Scores sum to 1,
    and each is within ``tolerance`` of its exact value.
    """
    loans = _complete_loans(open_library(spark, source))
    edges = (
        lag_pairs(loans, "member_id", ["start_date", "loan_id"], "book_id")
        .filter(col("earlier") != col("later"))
        .groupBy(col("earlier").alias("source"), col("later").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = loans.select(col("book_id").alias("node")).distinct()
    return page_rank(nodes, edges, damping, tolerance).withColumnRenamed(
        "node", "book_id"
    )


def _complete_loans(library: Library) -> DataFrame:
    """Return loans with a non-null member id, book id and start date."""
    return library.loans.filter(all_not_null("member_id", "book_id", "start_date"))
