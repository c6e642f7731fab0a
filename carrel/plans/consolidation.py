"""Merge loans from the database, the offline desks and the change log into one table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from carrel.defaults import REPORT_YEAR
from carrel.functions.dates import started_in_year, year_and_month
from carrel.operators.changes import apply_changes, latest_changes
from carrel.plans.csv_load import loaded_loans, classify_lines
from carrel.plans.scripts import ControlTotalError
from carrel.reports.monthly import MONTH_KEYS, report_of_years
from carrel.sources.library import Source, open_library
from carrel.storage.folders import output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable

_SOURCE_BY_COUNT_COLUMN = {
    "from_database": "database",
    "from_desks": "desk",
    "from_log": "log",
}


def consolidated_report_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    year: int = REPORT_YEAR,
    k: int = 3,
) -> DataFrame:
    """Merge the three loan sources and publish the monthly report with loan counts per source.

    The database overrides the desks, and the log overrides both. Writes ``consolidated_loans``
    with each loan's ``source``, ``quarantined_lines`` and ``consolidated_report``. All three are
    staged and the control total is checked before any is committed.
    """
    library = open_library(spark, source)
    folder = output_folder(spark, output)
    with Scratch():
        statuses, rejected = classify_lines(library.loan_csv_lines)
        staged_quarantine = StoredTable(folder / "quarantined_lines").stage(rejected)
        staged_loans = StoredTable(folder / "consolidated_loans").stage(
            _merge_sources(library.loans, loaded_loans(statuses), library.loan_changes)
        )

    loans_in_year = staged_loans.read().filter(started_in_year(year))
    source_counts = loans_in_year.groupBy(*year_and_month()).agg(
        *(
            count_if(col("source") == name).alias(column)
            for column, name in _SOURCE_BY_COUNT_COLUMN.items()
        )
    )
    monthly_report = report_of_years(
        library.with_tables(loans=staged_loans.read()), [year], k
    )
    leading_columns = [*MONTH_KEYS, "month_name", "loans"]
    staged_report = StoredTable(folder / "consolidated_report").stage(
        monthly_report.join(source_counts, MONTH_KEYS, "left")
        .fillna(0, list(_SOURCE_BY_COUNT_COLUMN))
        .select(
            *leading_columns,
            *_SOURCE_BY_COUNT_COLUMN,
            *monthly_report.drop(*leading_columns).columns,
        )
    )

    reported_count = staged_report.read().agg(F.sum("loans")).first()[0]
    stored_count = loans_in_year.count()
    if reported_count != stored_count:
        raise ControlTotalError(
            f"The report has {reported_count} loans, the stored year has {stored_count}"
        )
    staged_quarantine.commit()
    staged_loans.commit()
    return staged_report.commit().orderBy(*MONTH_KEYS)


def _merge_sources(
    loans: DataFrame, desk_loans: DataFrame, changes: DataFrame
) -> DataFrame:
    desk_only_loans = desk_loans.join(loans.select("loan_id"), "loan_id", "left_anti")
    base_loans = loans.withColumn("source", lit("database")).unionByName(
        desk_only_loans.withColumn("source", lit("desk"))
    )
    latest = materialize(latest_changes(changes))
    return apply_changes(base_loans, latest.withColumn("source", lit("log")))
