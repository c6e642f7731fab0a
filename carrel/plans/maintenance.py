"""Jobs that apply the change log to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from carrel.functions.dates import started_in_months, year_and_month
from carrel.operators.changes import apply_changes, is_cancellation, latest_changes
from carrel.operators.presence import monthly_counts, monthly_presence
from carrel.reports.monthly import MONTH_KEYS
from carrel.sources.library import Source, open_library
from carrel.storage.folders import output_folder
from carrel.storage.scratch import materialize
from carrel.storage.tables import StoredTable

_METRIC_COLUMNS = ["loans_before", "loans", "active_members", "books_borrowed"]


def loan_changes_merge(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge the log of new loans, returns, corrections and deletions into ``merged_loans``.

    Only the latest change per loan is applied, so the merge is idempotent and tolerates
    duplicate and out-of-order changes.
    """
    library = open_library(spark, source)
    merged = apply_changes(
        library.loans, materialize(latest_changes(library.loan_changes))
    )
    return StoredTable(output_folder(spark, output) / "merged_loans").replace(merged)


def monthly_stats_refresh(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh ``monthly_stats``, recomputing only the months affected by changes.

    The first run writes baseline statistics from the loan snapshot. Every run, including the
    first, then overwrites the old and new months of each changed loan. The change log may grow
    between runs, but a new loan snapshot requires a new ``output``.
    """
    library = open_library(spark, source)
    loans = library.loans
    changes = library.loan_changes
    table = StoredTable(output_folder(spark, output) / "monthly_stats")
    if not table.exists():
        stats = _compute_monthly_counts(loans).withColumn("loans_before", col("loans"))
        _store(table, stats.withColumn("refreshed", lit(False)))

    latest = materialize(latest_changes(changes))
    stale_months = materialize(_months_to_refresh(loans, latest, table.read()))
    months = [(row.year, row.month) for row in stale_months.collect()]
    if months:
        counts = _compute_monthly_counts(
            apply_changes(loans, latest).filter(started_in_months(months))
        )
        _store(table, stale_months.join(counts, MONTH_KEYS, "left").fillna(0))
    ever_had_loans = (col("loans_before") > 0) | (col("loans") > 0)
    return table.read().filter(ever_had_loans).drop("period")


def _months_to_refresh(
    loans: DataFrame, changes: DataFrame, stored_stats: DataFrame
) -> DataFrame:
    """Return the months to recompute, with ``loans_before`` and whether changes now affect them.

    Previously refreshed months are included, since a newer change may have moved a loan out.
    """
    old_dates = loans.join(changes, "loan_id", "left_semi").select("start_date")
    new_dates = changes.filter(~is_cancellation()).select("start_date")
    affected_months = (
        old_dates.union(new_dates)
        .filter(col("start_date").isNotNull())
        .select(*year_and_month(), lit(True).alias("touched"))
        .distinct()
    )
    return (
        affected_months.join(stored_stats, MONTH_KEYS, "full")
        .filter(col("touched") | col("refreshed"))
        .select(
            *MONTH_KEYS, "loans_before", col("touched").isNotNull().alias("refreshed")
        )
    )


def _compute_monthly_counts(loans: DataFrame) -> DataFrame:
    return monthly_counts(monthly_presence(loans))


def _store(table: StoredTable, stats: DataFrame) -> None:
    period = format_string("%04d-%02d", *MONTH_KEYS).alias("period")
    table.replace_periods(
        stats.select(*MONTH_KEYS, *_METRIC_COLUMNS, "refreshed", period), "period"
    )
