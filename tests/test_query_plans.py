"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from carrel import Library
from carrel.jobs import JOBS
from carrel.reports import catalog, daily, durations, members, monthly, trends
from carrel.session import run_concurrently
from tests.support import assert_same_rows, counting_reads, final_plan, rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")

REPORTS = [
    job
    for job in JOBS.values()
    if job.__module__.startswith("carrel.reports")
    and not job.__module__.endswith("affinity")
]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def explain_writes(monkeypatch):
    """Print the query plan of each intermediate table that a report writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)


@pytest.mark.parametrize(
    "report",
    [
        monthly.monthly_report,
        monthly.selected_months_summary,
        catalog.top_books_of_year,
        trends.current_year_by_month,
        trends.rising_books,
        daily.daily_activity,
        durations.long_open_loans,
    ],
)
def test_date_filters_are_pushed_down_to_every_loan_scan(spark, small, capsys, report):
    nodes = get_query_plan(report(spark, small), capsys).split("\n\n")
    scans = [node for node in nodes if re.search("ReadSchema: .*start_date", node)]
    assert scans and all("LessThan(start_date," in scan for scan in scans)


def test_columns_for_unused_aggregates_are_pruned(spark, small, capsys):
    plan = get_query_plan(members.top_members(spark, small), capsys)
    assert "ReadSchema: struct<member_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan


def test_monthly_report_reuses_exchange_and_applies_group_limit_before_shuffle(
    spark, messy
):
    plan = final_plan(monthly.monthly_report(spark, messy))
    assert "ReusedExchange" in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        ("integrity_audit", 4),
        ("loan_details", 2),
        ("loan_duration_forecast", 5),
        ("lending_cube", 4),
    ],
)
def test_loan_scan_count_is_bounded(spark, small, job, passes):
    library = Library.from_folder(spark, small)
    loans_df, rows_read = counting_reads(library.loans)
    rows_of(JOBS[job](spark, library.with_tables(loans=loans_df)))
    assert 0 < rows_read.value <= passes * library.loans.count()


def test_single_year_reports_prune_other_year_partitions(spark, messy, output):
    JOBS["layout_by_date"](spark, messy, output=output)
    # Corrupt the files in all other partitions so that reading any of them fails.
    for file in output.rglob("*.parquet"):
        if file.parent.name != "year=2025":
            file.write_bytes(b"not Parquet")
    baseline = Library.from_folder(spark, messy)
    partitioned = baseline.with_stored_loans(spark, output / "loans_by_date_layout")

    def assert_matches_baseline(report) -> None:
        assert_same_rows(report(spark, partitioned), rows_of(report(spark, baseline)))

    reports = monthly.monthly_report, monthly.year_coverage, catalog.top_books_of_year
    run_concurrently(
        spark,
        assert_matches_baseline,
        [*reports, trends.current_year_by_month, daily.daily_activity],
    )
    plan = final_plan(monthly.year_coverage(spark, partitioned))
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 2025", plan)
