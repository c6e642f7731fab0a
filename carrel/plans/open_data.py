"""Open data release of loan counts, with small-cell suppression to protect borrowers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from carrel.functions.columns import all_not_null, union_by_name
from carrel.functions.dates import year_and_month
from carrel.operators.joins import lookup
from carrel.plans.scripts import ControlTotalError
from carrel.sources.library import Library, Source, open_library
from carrel.storage.folders import output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable

# Aggregation levels, tried in order from the finest to the coarsest grain.
LEVELS = {
    "book_month": ["book_id", "year", "month"],
    "book_year": ["book_id", "year"],
    "author_year": ["author_id", "year"],
    "year": ["year"],
}
_COLUMNS = ("level", "book_id", "author_id", "year", "month", "loans", "members")


def open_data_release(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    min_members: int = 5,
) -> DataFrame:
    """Write ``open_data``: loan and borrower counts at the finest grain with enough borrowers.

    Loans are grouped by book and month. Groups with fewer than ``min_members`` borrowers, or with
    a null in their key, are rolled up by book and year, then by author and year, then by year.
    Each loan is counted in at most one row, so differencing rows cannot reveal a small group.

    The release contains no loan or member ids and is committed only after validation.
    Returns its rows plus one ``withheld`` row for the suppressed loans, which is not stored.
    """
    library = open_library(spark, source)
    table = StoredTable(output_folder(spark, output) / "open_data")
    with Scratch():
        released, suppressed = _pooled(library, min_members)
        staged = table.stage(released.select(*_COLUMNS))
        loans, members = suppressed.agg(
            F.sum("loans"), count_distinct("member_id")
        ).first()
    check_release(staged.read(), min_members, library.loans.count() - (loans or 0))
    withheld = spark.range(1, numPartitions=1).select(
        lit("withheld").alias("level"),
        lit(loans or 0).cast("bigint").alias("loans"),
        lit(members).cast("bigint").alias("members"),
    )
    return staged.commit().unionByName(withheld, allowMissingColumns=True)


def check_release(release: DataFrame, min_members: int, expected_loans: int) -> None:
    """Raise unless every row meets ``min_members`` and the loans sum to ``expected_loans``."""
    min_count, loans = release.agg(
        F.min("members"), coalesce(F.sum("loans"), lit(0))
    ).first()
    if min_count is not None and min_count < min_members:
        raise ControlTotalError(
            f"A row of the release rests on only {min_count} borrowers"
        )
    if loans != expected_loans:
        raise ControlTotalError(
            f"The release has {loans} loans, and should have {expected_loans}"
        )


def _pooled(library: Library, min_members: int) -> tuple[DataFrame, DataFrame]:
    """Return the released groups of all levels and the suppressed counts per member and year.

    Each level pre-aggregates by group and member, which collapses high-volume accounts early.
    """
    loan_sum = F.sum("loans").alias("loans")
    remaining = library.loans.select(
        "member_id", "book_id", *year_and_month(), lit(1).alias("loans")
    )
    released = []
    for level, keys in LEVELS.items():
        if "author_id" in keys:
            remaining = lookup(
                remaining, library.books.select("book_id", "author_id"), "book_id"
            )
        member_loans = materialize(remaining.groupBy(*keys, "member_id").agg(loan_sum))
        groups = materialize(
            member_loans.filter(all_not_null(*keys))
            .groupBy(*keys)
            .agg(loan_sum, count("member_id").alias("members"))
            .filter(col("members") >= min_members)
        )
        released.append(groups.withColumn("level", lit(level)))
        remaining = lookup(member_loans, groups.select(*keys), keys, "left_anti")
    return union_by_name(released), remaining
