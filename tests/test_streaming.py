"""Test that streaming results match batch results regardless of batching, arrival order or restarts."""

import threading
import time
from datetime import datetime, timedelta

import pytest

from carrel import read_stored
from carrel.jobs import load_equivalent_sql
from carrel.session import temporary_settings
from carrel.streaming.changes import (
    current_loan_returns,
    stream_hourly_changes,
    stream_loan_returns,
    stream_open_loans,
)
from carrel.streaming.loans import (
    stream_inactive_members,
    stream_monthly_stats,
    stream_monthly_top_books,
)
from tests.libraries import MESSY_LIBRARY, SMALL_LIBRARY, make_change, parse_date, loans
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    stopping_at_commit,
    write_library,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (stream_monthly_stats, "loans"),
        (stream_monthly_top_books, "loans"),
        (stream_inactive_members, "loans"),
        (stream_open_loans, "loan_changes"),
        (stream_hourly_changes, "loan_changes"),
    ],
)
def test_batch_committed_before_failure_is_applied_exactly_once(
    spark, tmp_path, output, job, feed
):
    source_dir = tmp_path / "source"
    source = write_library(
        source_dir, files=2, **(MESSY_LIBRARY | {feed: MESSY_LIBRARY[feed][::2]})
    )
    with stopping_at_commit(2, after=True):
        job(spark, source, output=output, batch_bytes=1)
    add_file(source_dir, feed, MESSY_LIBRARY[feed][1::2])

    result_df = job(spark, source, output=output, batch_bytes=1)

    assert_matches_sql(result_df, source, load_equivalent_sql(job))
    assert spark.streams.active == []


def test_outranked_book_is_removed_from_top_k(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    source = write_library(
        source_dir,
        books=SMALL_LIBRARY["books"],
        loans=loans((1, 1, "2025-05-01", None)),
    )

    def refresh_top_books():
        return rows_of(stream_monthly_top_books(spark, source, output=output, k=1))

    assert refresh_top_books() == [(5, 1, 1, "Alpha", 1)]
    add_file(
        source_dir,
        "loans",
        [(n, 99, 1, parse_date("2025-05-02"), None) for n in (2, 3)],
    )
    assert refresh_top_books() == []


def test_stale_change_does_not_reopen_deleted_or_returned_loan(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    newer_changes = [
        make_change(11, 4, "delete"),
        make_change(12, 8, "update", end="2025-10-02"),
    ]
    source = write_library(source_dir, **SMALL_LIBRARY, loan_changes=newer_changes)
    stream_open_loans(spark, source, output=output)
    add_file(
        source_dir, "loan_changes", [make_change(n, n, "update") for n in (1, 4, 8)]
    )
    assert_same_rows(
        stream_open_loans(spark, source, output=output),
        [(1, 1, 1, None), (10, 3, 4, parse_date("2025-04-04"))],
    )


def test_returns_join_late_arriving_checkout_without_duplicates(
    spark, tmp_path, output
):
    source_dir = tmp_path / "source"
    checkout = make_change(
        1, 7, "insert", "2025-01-01T10:00:00.900", book=3, member=None
    )
    returns = [
        make_change(2, 7, "update", "2025-01-01T10:00:00.899", end="2025-01-01"),
        make_change(3, 7, "update", "2025-01-01T10:00:02.100", end="2025-01-01"),
        make_change(4, 7, "update", "2025-01-02T00:30:00", end="2025-01-01"),
        make_change(5, 7, "update", "2025-06-30T10:00:00.900", end="2025-06-30"),
        make_change(6, 7, "update", "2025-06-30T10:00:00.901", end="2025-06-30"),
    ]
    source = write_library(source_dir, loan_changes=returns)
    assert rows_of(stream_loan_returns(spark, source, output=output)) == []

    add_file(source_dir, "loan_changes", [checkout, checkout])
    add_file(
        source_dir, "loan_changes", [*returns, checkout, make_change(7, 7, "delete")]
    )

    assert_same_rows(
        stream_loan_returns(spark, source, output=output, batch_bytes=1),
        [(1, 3, 7, None, 3, 1), (1, 5, 7, None, 3, 180 * 86400)],
    )


def test_many_to_many_join_emits_each_match_once(spark, tmp_path):
    change_log = [
        (change_id, 7, *rest) for change_id, _, *rest in MESSY_LIBRARY["loan_changes"]
    ]
    source = write_library(tmp_path, loan_changes=change_log)
    matches_df = stream_loan_returns(spark, source)
    assert matches_df.count() > 100
    assert_matches_sql(matches_df, source, load_equivalent_sql(stream_loan_returns))


def test_stream_with_skewed_join_key_resumes_after_failure(spark, tmp_path, output):
    def make_changes(op: str, first_id: int, start: datetime) -> list[tuple]:
        timestamps = (start + timedelta(seconds=n) for n in range(50_000))
        return [
            make_change(n, 7, op, str(t), end=str(t.date()))
            for n, t in enumerate(timestamps, first_id)
        ]

    # A cross join would compare 2.5 billion pairs. Only the last two returns are at or after a checkout.
    returns = make_changes("update", 0, datetime(2025, 1, 1))
    checkouts = make_changes(
        "insert", 50_000, datetime(2025, 1, 1) + timedelta(seconds=49_998)
    )
    source = write_library(
        tmp_path / "source", files=2, loan_changes=returns + checkouts
    )
    with stopping_at_commit(5, after=True):
        stream_loan_returns(spark, source, output=output, batch_bytes=1)

    stream_loan_returns(spark, source, output=output, batch_bytes=1)

    assert_same_rows(
        current_loan_returns(spark, output).select(
            "checkout_id", "return_id", "seconds_out"
        ),
        [(50_000, 49_998, 0), (50_000, 49_999, 1), (50_001, 49_999, 0)],
    )


@pytest.mark.parametrize("job", [stream_hourly_changes, stream_loan_returns])
def test_empty_source_directory_produces_empty_table(spark, tmp_path, output, job):
    (tmp_path / "loan_changes.parquet").mkdir()
    assert rows_of(job(spark, str(tmp_path), output=output)) == []


def test_interval_trigger_updates_table_as_files_arrive(spark, tmp_path, output):
    source_dir = tmp_path / "source"
    source = write_library(source_dir, loans=loans((1, 1, "2025-05-01", None)))
    options = {"output": output, "interval": "100 milliseconds"}
    stream_thread = threading.Thread(
        target=stream_monthly_stats, args=(spark, source), kwargs=options
    )

    def wait_for_rows(min_commits: int) -> list[tuple]:
        deadline = time.monotonic() + 120
        while len(list(output.glob("live_monthly_stats/_committed/v*"))) < min_commits:
            assert stream_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)
        return rows_of(read_stored(spark, output / "live_monthly_stats"))

    stream_thread.start()
    try:
        assert wait_for_rows(1) == [(2025, 5, 1, 1, 1, 1.0)]
        add_file(source_dir, "loans", [(2, 2, 1, parse_date("2025-05-02"), None)])
        assert wait_for_rows(2) == [(2025, 5, 2, 1, 2, 2.0)]
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
