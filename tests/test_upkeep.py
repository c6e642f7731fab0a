"""Tests for the table consolidation, archival, merge and versioning jobs."""

import unicodedata
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from carrel import Library, read_stored
from carrel.jobs import JOBS, load_equivalent_sql
from carrel.plans import consolidation
from carrel.plans.archive import loan_archive_run
from carrel.plans.cube import lending_cube
from carrel.plans.history import loan_version_history
from carrel.plans.member_merge import duplicate_member_merge
from carrel.plans.scripts import ControlTotalError
from tests.libraries import MESSY_LIBRARY, SMALL_LIBRARY, make_change, parse_date, loans
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    input_rows,
    rows_of,
    stopping_at_commit,
    write_library,
)


def test_source_precedence_is_change_log_then_database_then_desk(
    spark, tmp_path, output, monkeypatch
):
    csv_lines = "1,2,2,2025-02-01, 7,2,2,2025-06-01, 7,2,2,2025-01-09, 8,1,1,, 9,1,1,, x".split()
    change_log = [
        make_change(1, 2, "delete"),
        *[make_change(2, 8, "update", member=3, start="2025-01-02")] * 2,
    ]
    source = write_library(
        tmp_path / "source",
        books=SMALL_LIBRARY["books"],
        loans=loans((1, 1, "2025-01-01", None), (1, 1, "2025-03-01", None)),
        loan_csv_lines=list(enumerate(csv_lines)),
        loan_changes=change_log,
    )
    with stopping_at_commit(3):
        consolidation.consolidated_report_run(spark, source, output=output)

    january, *other_months = rows_of(
        consolidation.consolidated_report_run(spark, source, output=output)
    )

    assert january == (
        2025,
        1,
        "January",
        3,
        1,
        1,
        1,
        3,
        1.0,
        33.33,
        2,
        6,
        "Alpha (2), Beta (1)",
    )
    assert [(row[1], *row[3:7]) for row in other_months] == [
        (n, 0, 0, 0, 0) for n in range(2, 13)
    ]
    consolidated_df = read_stored(spark, output / "consolidated_loans").select(
        "loan_id", "source"
    )
    assert_same_rows(
        consolidated_df, [(1, "database"), (7, "desk"), (8, "log"), (9, "desk")]
    )
    assert_same_rows(
        read_stored(spark, output / "quarantined_lines"), [(5, "bad_shape", "x")]
    )

    report_2024 = consolidation.report_of_years(
        Library.from_folder(spark, source), [2024], 3
    )
    monkeypatch.setattr(consolidation, "report_of_years", lambda *_: report_2024)
    with pytest.raises(ControlTotalError, match="has 0 loans, the stored year has 3"):
        consolidation.consolidated_report_run(spark, source, output=output)
    assert_same_rows(
        read_stored(spark, output / "consolidated_report"), [january, *other_months]
    )


def test_consolidated_report_matches_monthly_report_of_loaded_and_merged_loans(
    spark, messy
):
    load_sql, merge_sql, report_sql = (
        load_equivalent_sql(JOBS[name]).replace("\n", " ")
        for name in ("loan_csv_load", "loan_changes_merge", "monthly_report")
    )
    sql = f"""
        WITH desk AS (SELECT * EXCLUDE (line_id, status) FROM ({load_sql}) WHERE status = 'loaded'),
        known AS (FROM loans UNION ALL FROM desk ANTI JOIN loans USING (loan_id)),
        merged AS (WITH loans AS (FROM known) FROM ({merge_sql}))
        FROM (WITH loans AS (FROM merged) FROM ({report_sql}))
    """
    result_df = consolidation.consolidated_report_run(spark, messy)
    assert_matches_sql(
        result_df.drop("from_database", "from_desks", "from_log"), messy, sql
    )
    assert result_df.filter("loans != from_database + from_desks + from_log").isEmpty()


def test_archive_is_correct_after_prior_interrupted_and_repeated_runs(
    spark, small, output
):
    loan_archive_run(spark, small, output=output, today=date(2025, 7, 8))
    assert_same_rows(
        read_stored(spark, output / "archived_loans").select("loan_id"), [(2,), (3,)]
    )
    with stopping_at_commit(3):
        loan_archive_run(spark, small, output=output, today=date(2030, 1, 1))

    # Loan 7 was returned exactly 180 days before the run date, so it is not archived.
    for _ in range(2):
        result_df = loan_archive_run(
            spark, small, output=output, today=date(2025, 9, 5)
        )

    expired = [loan for loan in SMALL_LIBRARY["loans"] if loan[0] in (1, 2, 3, 5, 6)]
    anonymized = [
        (loan_id, book_id, start, end) for loan_id, book_id, _, start, end in expired
    ]
    assert_same_rows(read_stored(spark, output / "archived_loans"), anonymized)
    assert_same_rows(
        read_stored(spark, output / "live_loans"),
        set(SMALL_LIBRARY["loans"]) - set(expired),
    )
    expected_totals = [
        (1, 3, parse_date("2025-01-05")),
        (2, 2, parse_date("2025-01-31")),
    ]
    assert_same_rows(
        read_stored(spark, output / "archived_member_totals"), expected_totals
    )
    assert min(rows_of(result_df)) == (1, 1, 3, parse_date("2025-03-02"))

    incomplete_source = Library.from_frames(
        loans=Library.from_folder(spark, small).loans.filter("loan_id > 1")
    )
    with pytest.raises(ControlTotalError, match="There are 9 loans, but 10"):
        loan_archive_run(spark, incomplete_source, output=output)


def test_same_name_members_merge_transitively_on_shared_loan_dates(
    spark, tmp_path, output
):
    # Members 3 and 1 share exactly a quarter of their loan dates, and 1 shares all of 2's.
    # Members 4 and 5 are one shared date below the match threshold.
    profiles = {
        3: ("Zoé  Roy", range(1, 13)),
        1: (" ZOE\N{NO-BREAK SPACE}ROY\n", range(10, 22)),
        2: ("zoe\N{COMBINING ACUTE ACCENT} roy", range(19, 22)),
        6: ("Zoe Roy", [1, 2, 2]),
        7: ("Zoe Roi", range(1, 13)),
        4: ("Ben", range(1, 14)),
        5: ("Ben", range(11, 24)),
        **{n: (name, range(1, 4)) for n, name in enumerate([None, None, " ", ""], 8)},
    }
    checkouts = [
        (1, n, f"2025-01-{d:02d}", None)
        for n, (_, days) in profiles.items()
        for d in days
    ]
    loan_rows = loans(
        *checkouts, (1, 3, None, None), (1, None, None, None), (1, 99, None, None)
    )
    members = [(n, name) for n, (name, _) in profiles.items()] + [(12, "Ben")]
    source = write_library(tmp_path / "source", members=members, loans=loan_rows)

    result_df = duplicate_member_merge(spark, source, output=output)

    unmatched_rows = [
        (n, n, 1, len(days), len(days)) for n, (_, days) in profiles.items() if n > 3
    ]
    merged_rows = [(1, 1, 3, 12, 28), (2, 1, 3, 3, 0), (3, 1, 3, 13, 0)]
    assert_same_rows(result_df, [*merged_rows, *unmatched_rows, (12, 12, 1, 0, 0)])
    deduplicated_members = [member for member in members if member[0] not in (2, 3)]
    assert_same_rows(
        read_stored(spark, output / "merged_members"), deduplicated_members
    )
    remapped_loans = [
        (n, book_id, 1 if m in (2, 3) else m, *dates)
        for n, book_id, m, *dates in loan_rows
    ]
    assert_same_rows(
        read_stored(spark, output / "loans_of_merged_members"), remapped_loans
    )


def test_member_merge_matches_pairwise_comparison_on_sample(spark, sample):
    dates, ids_by_name, canonical_ids = defaultdict(set), defaultdict(list), {}
    for _, _, member_id, start, _ in input_rows(sample, "loans"):
        dates[member_id] |= {start} - {None}
    for member_id, name in input_rows(sample, "members"):
        nfd_name = unicodedata.normalize("NFD", name or "")
        tokens = (
            "".join(c for c in nfd_name if unicodedata.category(c) != "Mn")
            .lower()
            .split()
        )
        ids_by_name[tuple(tokens) or member_id].append(member_id)
        canonical_ids[member_id] = member_id
    for candidate_ids in ids_by_name.values():
        for a, b in combinations(candidate_ids, 2):
            if len(dates[a] & dates[b]) >= max(
                3, min(len(dates[a]), len(dates[b])) / 4
            ):
                root_ids = canonical_ids[a], canonical_ids[b]
                canonical_ids |= {
                    m: min(root_ids)
                    for m in candidate_ids
                    if canonical_ids[m] in root_ids
                }

    assert len(set(canonical_ids.values())) < len(canonical_ids)
    result_df = duplicate_member_merge(spark, sample)
    assert_same_rows(result_df.select("member_id", "kept_id"), canonical_ids.items())


def test_history_handles_overlapping_out_of_order_change_batches(
    spark, messy, tmp_path, output
):
    change_log = MESSY_LIBRARY["loan_changes"]
    first_source, second_source = (
        write_library(tmp_path / name, loans=MESSY_LIBRARY["loans"], loan_changes=batch)
        for name, batch in {
            "first": change_log[:200],
            "second": change_log[100:],
        }.items()
    )
    loan_version_history(spark, first_source, output=output)
    with stopping_at_commit(1):
        loan_version_history(spark, second_source, output=output)
    result_df = loan_version_history(spark, second_source, output=output)
    assert_matches_sql(result_df, messy, load_equivalent_sql(loan_version_history))


def test_each_cube_level_has_a_partition_and_counts_all_loans(spark, small, output):
    cube_df = lending_cube(spark, small, output=output)
    level_totals = dict(rows_of(cube_df.groupBy("level").sum("loans")))
    assert len(level_totals) == 12 and set(level_totals.values()) == {10}
    assert {file.parent.name for file in output.rglob("*.parquet")} == {
        f"level={n}" for n in level_totals
    }
    assert_same_rows(
        cube_df.filter("level IN ('total', 'year')").drop(
            "month", "weekday", "author_id"
        ),
        [
            ("total", None, 10, 5, 4, 6.14),
            ("year", 2024, 1, 1, 1, 10.0),
            ("year", 2025, 9, 5, 4, 5.5),
        ],
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("consolidated_report_run", 12),
        ("duplicate_member_merge", 0),
        ("loan_return_curve", 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty, job, rows):
    assert JOBS[job](spark, empty).count() == rows
