"""Tests for batch job outputs, including their state after an interruption and a rerun."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from carrel import Library, SchemaError, read_stored
from carrel.jobs import JOBS, load_equivalent_sql
from carrel.plans import layouts, scripts
from carrel.plans.audit import integrity_audit
from carrel.plans.backfill import monthly_report_backfill
from carrel.plans.csv_load import loan_csv_load
from carrel.plans.maintenance import loan_changes_merge, monthly_stats_refresh
from carrel.reports import monthly
from carrel.sources.schemas import LOAN_COLUMNS
from tests.libraries import (
    CSV_LINES,
    MESSY_LIBRARY,
    SMALL_LIBRARY,
    make_change,
    parse_date,
    loans,
)
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    file_mtimes,
    rows_of,
    stopping_at_commit,
    write_library,
)


def assert_stored_reports_match_sql(spark, source, output, manifest_df):
    for name, *_ in rows_of(manifest_df):
        unordered_sql = f"FROM ({load_equivalent_sql(JOBS[name])})".replace("\n", " ")
        assert_matches_sql(read_stored(spark, output / name), source, unordered_sql)


def get_new_partitions(output, mtimes_before) -> set[str]:
    """Return partitions written since ``mtimes_before``, asserting existing files are unchanged."""
    mtimes_after = file_mtimes(output)
    assert mtimes_before.items() <= mtimes_after.items()
    return {
        path.parent.name
        for path in mtimes_after.keys() - mtimes_before.keys()
        if path.suffix == ".parquet"
    }


def test_annual_reports_are_published_only_if_control_totals_match(
    spark, small, output, monkeypatch
):
    manifest_df = scripts.annual_script_run(spark, small, output=output)

    coverage_2025_df = monthly.year_coverage(spark, small)
    monkeypatch.setattr(monthly, "year_coverage", lambda *_, year: coverage_2025_df)
    with pytest.raises(scripts.ControlTotalError, match="has 1 loans, the year has 9"):
        scripts.annual_script_run(spark, small, output=output, year=2024)

    assert_stored_reports_match_sql(spark, small, output, manifest_df)


def test_control_totals_reconcile_each_month_of_the_quarter(spark, small):
    report_df = monthly.monthly_report(spark, small)
    coverage_df = monthly.year_coverage(spark, small)
    summary_df = monthly.selected_months_summary(spark, small).withColumn(
        "books", lit(2)
    )
    with pytest.raises(scripts.ControlTotalError, match="in the recount"):
        scripts.check_control_totals(report_df, coverage_df, summary_df)


@pytest.mark.parametrize(
    "job",
    ["statistics_script_run", "annual_script_run", "integrity_audit", "loan_details"],
)
def test_missing_column_fails_job_before_writing(spark, small, output, job):
    valid = Library.from_folder(spark, small)
    library = Library.from_frames(
        authors=valid.authors.drop("name"),
        members=valid.members,
        books=valid.books,
        loans=valid.loans,
    )
    with pytest.raises(
        SchemaError, match=r"Table authors: column name \(string\) is missing"
    ):
        JOBS[job](spark, library, output=output)
    assert not output.exists()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "table", "find", "position"),
    [
        (
            layouts.layout_by_member,
            "loans_by_member_layout",
            layouts.loans_of_member,
            2,
        ),
        (layouts.layout_by_book, "loans_by_book_layout", layouts.loans_of_book, 1),
    ],
)
def test_hot_key_lookup_prunes_unrelated_files(
    spark, messy, output, job, table, find, position
):
    job(spark, messy, output=output)
    job(spark, messy, output=output)
    layout_df = read_stored(spark, output / table)
    assert_same_rows(layout_df.select(*LOAN_COLUMNS), MESSY_LIBRARY["loans"])

    [(hot_key, _)] = Counter(
        loan[position] for loan in MESSY_LIBRARY["loans"]
    ).most_common(1)
    files = [file.removeprefix("file://") for file in layout_df.inputFiles()]
    hot_key_files = [
        f for f in files if hot_key in pq.ParquetFile(f).read()[position].to_pylist()
    ]
    assert len({file.rpartition("/")[0] for file in hot_key_files}) == 1
    assert len(hot_key_files) > 1

    # Corrupt all files outside the key's partition and bucket so that reading any of them fails.
    [(bucket,)] = spark.sql(f"SELECT pmod(hash({hot_key}L), 8)").collect()
    for file in set(files) - set(hot_key_files):
        if f"_{bucket:05d}." not in file:
            with open(file, "wb") as corrupt_file:
                corrupt_file.write(b"not Parquet")
    expected = [loan for loan in MESSY_LIBRARY["loans"] if loan[position] == hot_key]
    assert_same_rows(find(layout_df, hot_key), expected)


@pytest.mark.usefixtures("as_if_large")
def test_date_layout_is_partitioned_by_year_and_sorted_within_files(
    spark, messy, output
):
    layouts.layout_by_date(spark, messy, output=output)
    layout_df = read_stored(spark, output / "loans_by_date_layout")
    assert_same_rows(layout_df.select(*LOAN_COLUMNS), MESSY_LIBRARY["loans"])
    for file in output.rglob("*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        dates = [
            (str(row["start_date"] or ""), str(row["end_date"] or "")) for row in rows
        ]
        assert dates == sorted(dates)
        assert all(
            file.parent.name == f"year={start[:4]}" for start, _ in dates if start
        )
    expected = [
        loan for loan in MESSY_LIBRARY["loans"] if loan[3] and loan[3].year == 2024
    ]
    assert_same_rows(layouts.loans_of_year(layout_df, 2024), expected)


def test_csv_lines_are_loaded_or_quarantined_once(spark, tmp_path, output):
    lines = [(number, line) for number, (line, _) in enumerate(CSV_LINES)]
    source = write_library(tmp_path / "source", loan_csv_lines=lines)
    loan_csv_load(spark, source, output=output)

    result = loan_csv_load(spark, source, output=output)

    assert [row[1] for row in sorted(rows_of(result))] == [
        status for _, status in CSV_LINES
    ]
    assert_same_rows(
        read_stored(spark, output / "loaded_loans"),
        [
            (7, 2, 3, parse_date("2025-01-01"), parse_date("2024-02-29")),
            (2**63 - 1, None, None, None, None),
            (0, 0, 0, parse_date("1000-01-01"), parse_date("1582-10-10")),
        ],
    )
    assert_same_rows(
        read_stored(spark, output / "quarantined_lines"),
        [
            (n, status, line)
            for n, (line, status) in enumerate(CSV_LINES)
            if "bad" in status
        ],
    )


def test_audit_records_each_failing_row(spark, tmp_path, output):
    source = write_library(
        tmp_path / "source",
        authors=[(1, "Hugo"), (2, " ")],
        members=[(1, "\t"), (2, None)],
        books=[(1, "Alpha", 1, 1), (2, "", None, 2), (3, "Gamma", 9, 0)],
        loans=loans(
            (1, 1, "2025-10-01", "2025-10-01"),
            (1, 1, "2025-10-01", None),
            (9, 9, "2025-10-02", "2025-10-01"),
            (None, None, None, None),
            (1, None, "2025-01-01", None),
            (1, None, "2025-01-01", None),
        ),
    )
    integrity_audit(spark, source, output=output)
    failing_ids_by_check = {
        "author_name_blank": [2],
        "member_name_blank": [2],
        "book_author_null": [2],
        "book_author_unknown": [3],
        "book_title_blank": [2],
        "book_flag_invalid": [2],
        "loan_repeated": [2],
        "loan_member_unknown": [3],
        "loan_book_unknown": [3],
        "loan_start_future": [3],
        "loan_end_before_start": [3],
        "loan_member_null": [4, 5, 6],
        "loan_book_null": [4],
        "loan_start_null": [4],
    }
    expected = [
        (check, row_id)
        for check, row_ids in failing_ids_by_check.items()
        for row_id in row_ids
    ]
    assert_same_rows(read_stored(spark, output / "audit_findings"), expected)


def test_interrupted_merge_preserves_previous_table_and_input(spark, tmp_path, output):
    source = write_library(tmp_path / "source", **SMALL_LIBRARY)
    loan_changes_merge(spark, source, output=output)
    changes = [
        make_change(2, 1, "delete"),
        make_change(1, 1, "update"),
        make_change(3, 50, "update", book=6),
    ]
    add_file(tmp_path / "source", "loan_changes", changes)
    source_mtimes = file_mtimes(source)

    with stopping_at_commit(1):
        loan_changes_merge(spark, source, output=output)
    assert_same_rows(
        read_stored(spark, output / "merged_loans"), SMALL_LIBRARY["loans"]
    )

    expected = [*SMALL_LIBRARY["loans"][1:], (50, 6, 1, None, None)]
    assert_same_rows(loan_changes_merge(spark, source, output=output), expected)
    assert file_mtimes(source) == source_mtimes


def test_incremental_refresh_rewrites_only_affected_months(spark, tmp_path, output):
    source = write_library(tmp_path / "source", **SMALL_LIBRARY)
    sql = load_equivalent_sql(monthly_stats_refresh)

    def run_refresh() -> set[str]:
        mtimes_before = file_mtimes(output)
        assert_matches_sql(
            monthly_stats_refresh(spark, source, output=output), source, sql
        )
        return get_new_partitions(output, mtimes_before)

    add_file(
        tmp_path / "source",
        "loan_changes",
        [make_change(1, 1, "update", start="2025-06-01")],
    )
    with stopping_at_commit(2):
        run_refresh()
    assert run_refresh() == {"period=2024-12", "period=2025-06"}

    add_file(
        tmp_path / "source",
        "loan_changes",
        [make_change(2, 1, "update", start="2025-03-01")],
    )
    assert run_refresh() == {"period=2024-12", "period=2025-03", "period=2025-06"}


def test_backfill_resumes_and_rebuilds_single_years(spark, tmp_path, output):
    source = write_library(tmp_path / "source", **SMALL_LIBRARY)
    sql = load_equivalent_sql(monthly_report_backfill)

    def run_backfill(**options) -> set[str]:
        mtimes_before = file_mtimes(output)
        result = monthly_report_backfill(spark, source, output=output, **options)
        assert_matches_sql(result, source, sql)
        return get_new_partitions(output, mtimes_before)

    with stopping_at_commit(2):
        run_backfill(loans_per_commit=1)
    assert run_backfill() == {"year=2025"}
    assert run_backfill() == set()

    add_file(tmp_path / "source", "loans", [(99, 2, 2, parse_date("2024-05-05"), None)])
    assert run_backfill(rebuild=[2024]) == {"year=2024"}


def test_rebuilding_empty_year_drops_only_that_partition(
    spark, small, tmp_path, output
):
    monthly_report_backfill(spark, small, output=output)
    mtimes_before = file_mtimes(output)
    source = write_library(
        tmp_path / "source", **SMALL_LIBRARY | {"loans": SMALL_LIBRARY["loans"][1:]}
    )

    result = monthly_report_backfill(spark, source, output=output, rebuild=[2024])

    assert {row[0] for row in rows_of(result)} == {2025}
    assert get_new_partitions(output, mtimes_before) == set()
    assert monthly_report_backfill(spark, small, output=output).count() == 24
