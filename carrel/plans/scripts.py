"""The scheduled runs, each of which stores a set of reports and returns control totals."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from carrel.defaults import REPORT_DATE, REPORT_YEAR
from carrel.plans.layouts import layout_folder, store_layout
from carrel.reports import authors, catalog, daily, durations, members, monthly, trends
from carrel.session import run_concurrently
from carrel.sources.library import Source, open_library
from carrel.storage.folders import output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import NewVersion, StoredTable

_STATISTICS = (
    members.member_count,
    members.avg_loans_per_member,
    members.loans_by_member_id,
    members.frequent_borrowers,
    members.loans_by_member,
    members.top_members,
    authors.books_by_author_id,
    authors.books_by_author,
    authors.prolific_author_ids,
    authors.prolific_authors,
    authors.loans_by_author,
    authors.high_demand_authors,
    catalog.catalog_summary,
    catalog.catalog_utilization,
    catalog.never_borrowed_books,
    catalog.never_borrowed_summary,
    trends.loans_by_weekday,
    trends.monthly_trend,
    durations.avg_loan_duration,
)
_STATISTICS_OF_TODAY = (trends.current_year_by_month, members.inactive_members)


class ControlTotalError(RuntimeError):
    """Reports that count the same loans disagree, as when the input changes during a run."""


def statistics_script_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Store the 21 standing statistics, each as its own table, and list their stored rows.

    The loans are summed once per member, book and day, and all reports start from those sums.
    """
    library = open_library(spark, source).checked().with_stored_totals()
    folder = output_folder(spark, output)

    def store(report) -> tuple[str, DataFrame]:
        options = {"today": today} if report in _STATISTICS_OF_TODAY else {}
        table = StoredTable(folder / report.__name__)
        return report.__name__, table.replace(report(spark, library, **options))

    return _summarize_tables(
        dict(run_concurrently(spark, store, _STATISTICS + _STATISTICS_OF_TODAY))
    )


def annual_script_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Store a year's monthly report with its companions, and list their rows and loan totals.

    The year's coverage is recorded first. The other four tables are written, checked against it
    and against each other, and only then shown to readers. Books are counted once for both reports
    that rank them; the coverage and the quarter's summary count the loans on their own.
    """
    library = open_library(spark, source).checked()
    folder = output_folder(spark, output)

    def stage(name: str) -> tuple[str, NewVersion]:
        return name, StoredTable(folder / name).stage(reports[name])

    coverage = monthly.year_coverage(spark, library, year=year)
    stored = {"year_coverage": StoredTable(folder / "year_coverage").replace(coverage)}
    with Scratch():
        book_loans = materialize(monthly.monthly_book_loans(spark, library, year=year))
        months = monthly.report_of_years(library, [year], book_loans=book_loans)
        reports = {
            "monthly_report": months.orderBy("month"),
            "selected_months_summary": monthly.selected_months_summary(
                spark, library, year=year
            ),
            "daily_activity": daily.daily_activity(spark, library, year=year),
            "top_books_of_year": catalog.top_books_from_counts(library, book_loans),
        }
        staged = dict(run_concurrently(spark, stage, reports))
    check_control_totals(
        staged["monthly_report"].read(),
        stored["year_coverage"],
        staged["selected_months_summary"].read(),
    )
    stored |= {name: version.commit() for name, version in staged.items()}
    return _summarize_tables(stored, coalesce(F.sum("loans"), lit(0)).alias("loans"))


def reports_from_layouts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    year: int = REPORT_YEAR,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Store the three layouts of the loans and two reports from each; list their rows and loans.

    ``loans`` is null for a report that has no such column.
    """
    library = open_library(spark, source).checked()
    folder = output_folder(spark, output)
    readers = {
        "date": {
            monthly.year_coverage: {"year": year},
            monthly.monthly_report: {"year": year},
        },
        "member": {
            members.loans_by_member_id: {},
            members.inactive_members: {"today": today},
        },
        "book": {authors.loans_by_author: {}, catalog.never_borrowed_books: {}},
    }

    def store(layout: str) -> DataFrame:
        store_layout(library.loans, layout, folder)
        laid_out = library.with_stored_loans(spark, layout_folder(folder, layout).path)
        totals = []
        for report, options in readers[layout].items():
            rows = StoredTable(folder / report.__name__).replace(
                report(spark, laid_out, **options)
            )
            loans = (
                coalesce(F.sum("loans"), lit(0))
                if "loans" in rows.columns
                else lit(None)
            )
            totals.append(
                _summarize_tables(
                    {report.__name__: rows}, loans.cast("bigint").alias("loans")
                )
            )
        return reduce(DataFrame.union, totals).withColumn("layout", lit(layout))

    inventory = reduce(DataFrame.union, run_concurrently(spark, store, readers))
    return inventory.select("report", "layout", "row_count", "loans")


def check_control_totals(
    report: DataFrame, coverage: DataFrame, summary: DataFrame
) -> None:
    """Raise unless the report's twelve rows match the year's count and the quarter's recount."""
    months = report.filter(col("loans") > 0).collect()
    reported = sum(row.loans for row in months)
    counted = coverage.first().loans
    if reported != counted:
        raise ControlTotalError(
            f"The monthly report has {reported} loans, the year has {counted}"
        )

    quarter = {
        row.month: (row.loans, row.active_members, row.books_borrowed)
        for row in months
        if row.month in monthly.FIRST_QUARTER
    }
    recount = {
        row.month: (row.loans, row.members, row.books) for row in summary.collect()
    }
    if quarter != recount:
        raise ControlTotalError(
            f"Loans, members and books per month are {quarter} in the monthly report, "
            f"but {recount} in the recount"
        )


def _summarize_tables(tables: Mapping[str, DataFrame], *totals: Column) -> DataFrame:
    """One row per stored table: its name, its number of rows and any further totals."""
    rows = (
        table.agg(lit(name).alias("report"), count("*").alias("row_count"), *totals)
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, rows)
