"""Tests for reports and their options against hand-calculated results."""

import unicodedata
from collections import Counter, defaultdict
from datetime import date

import pytest

from carrel.reports import (
    authors,
    catalog,
    daily,
    durations,
    members,
    monthly,
    quality,
    retention,
    trends,
)
from tests.libraries import MESSY_LIBRARY, parse_date, loans
from tests.support import assert_same_rows, rows_of, write_library

ORDERED_REPORT_CASES = [
    (members.member_count, {}, [(6,)]),
    (members.avg_loans_per_member, {}, [(2.0,)]),
    (members.top_members, {}, [("Ana", 4), ("Ben", 3), ("Ben", 1)]),
    (members.top_members, {"k": 1}, [("Ana", 4)]),
    (members.frequent_borrowers, {"at_least": 4}, [(1, 4)]),
    (
        members.loans_by_member,
        {},
        [("Ana", 4), ("Ben", 3), ("Ben", 1), ("Chloe", 1), ("Dev", 1), ("Eli", 0)],
    ),
    (
        members.inactive_members,
        {},
        [
            ("Ben", 3, parse_date("2025-01-05"), 269),
            ("Ana", 1, parse_date("2025-03-02"), 213),
            ("Ben", 2, parse_date("2025-03-02"), 213),
            ("Dev", 5, parse_date("2025-04-03"), 181),
            ("Eli", 6, None, None),
        ],
    ),
    (
        members.inactive_members,
        {"today": parse_date("2025-04-05"), "idle_days": 60},
        [("Ben", 3, parse_date("2025-01-05"), 90), ("Eli", 6, None, None)],
    ),
    (authors.books_by_author, {}, [("Hugo", 2), ("Dumas", 2), ("Dumas", 1)]),
    (authors.prolific_authors, {}, [("Hugo", 2), ("Dumas", 2)]),
    (authors.prolific_author_ids, {"more_than": 2}, []),
    (authors.loans_by_author, {}, [("Hugo", 4), ("Dumas", 4), ("Dumas", 2)]),
    (authors.high_demand_authors, {}, [("Dumas", 4, 1, 4.0)]),
    (
        authors.high_demand_authors,
        {"more_than": 1.5},
        [("Dumas", 4, 1, 4.0), ("Hugo", 4, 2, 2.0)],
    ),
    (catalog.catalog_summary, {}, [(6, 4, 3, 66.67)]),
    (catalog.catalog_utilization, {}, [(66.67,)]),
    (catalog.never_borrowed_books, {}, [(5, "Delta", "Dumas", 1)]),
    (catalog.never_borrowed_summary, {}, [(2, 33.33)]),
    (
        catalog.top_books_of_year,
        {},
        [
            ("Gamma", "Dumas", 4, 3),
            ("Alpha", "Hugo", 2, 1),
            ("Gamma", "Dumas", 2, 2),
            ("Beta", "Hugo", 1, 1),
            ("Delta", "Dumas", 0, 0),
        ],
    ),
    (catalog.top_books_of_year, {"year": 2024, "k": 1}, [("Alpha", "Hugo", 1, 1)]),
    (durations.avg_loan_duration, {}, [(6.14,)]),
    (
        durations.long_open_loans,
        {"more_than_days": 213},
        [(4, 3, "Ben", 2, "Beta", parse_date("2025-01-05"), 269)],
    ),
    (
        trends.loans_by_weekday,
        {},
        [
            (1, "Dimanche", 5, 0.71),
            (3, "Mardi", 1, 0.14),
            (4, "Mercredi", 1, 0.14),
            (5, "Jeudi", 1, 0.14),
            (6, "Vendredi", 2, 0.29),
        ],
    ),
    (
        trends.current_year_by_month,
        {"today": parse_date("2024-02-01")},
        [(2024, 12, "December", 1)],
    ),
    (
        trends.monthly_trend,
        {},
        [
            ("2024-12", 1, None, None),
            ("2025-01", 5, 1, 400.0),
            ("2025-03", 2, 5, -60.0),
            ("2025-04", 2, 2, 0.0),
        ],
    ),
    (
        trends.rising_books,
        {"k": 1},
        [
            (1, 1, 1, "Alpha", 2, 1, 1),
            (3, 1, 3, "Gamma", 1, 0, 1),
            (4, 1, 3, "Gamma", 2, 1, 1),
        ],
    ),
    (
        monthly.year_coverage,
        {},
        [(parse_date("2025-01-01"), parse_date("2025-04-04"), 9)],
    ),
    (monthly.year_coverage, {"year": 2023}, [(None, None, 0)]),
    (monthly.selected_months_summary, {}, [(1, 5, 3, 4), (3, 2, 2, 2)]),
    (
        monthly.selected_months_summary,
        {"months": [4, 1, 4]},
        [(1, 5, 3, 4), (4, 2, 2, 1)],
    ),
    (
        monthly.monthly_activity_report,
        {},
        [
            (
                2025,
                1,
                "Janvier",
                5,
                3,
                1.67,
                "Faible activité",
                "Alpha (2) | Beta (1) | Gamma (1)",
            ),
            (2025, 2, "Février", 0, 0, 0.0, "Aucune activité", "N/A"),
            (2025, 3, "Mars", 2, 2, 1.0, "Faible activité", "Gamma (1)"),
        ],
    ),
    (
        monthly.monthly_activity_report,
        {"year": 2024, "months": [12], "moderate_from": 1},
        [(2024, 12, "Décembre", 1, 1, 1.0, "Activité modérée", "Alpha (1)")],
    ),
    (
        daily.daily_activity,
        {},
        [
            (parse_date("2025-01-01"), 1, "Ana"),
            (parse_date("2025-01-05"), 3, "Ana, Ben"),
            (parse_date("2025-01-31"), 1, "Ben"),
        ],
    ),
    (daily.daily_activity, {"month": 3}, [(parse_date("2025-03-02"), 2, "Ana, Ben")]),
]


@pytest.mark.parametrize(("report", "options", "expected"), ORDERED_REPORT_CASES)
def test_report_returns_expected_rows_for_small_library(
    spark, small, report, options, expected
):
    assert rows_of(report(spark, small, **options)) == expected


def test_monthly_report_fills_empty_months(spark, small):
    rows = rows_of(monthly.monthly_report(spark, small))
    assert rows[:4] == [
        (2025, 1, "January", 5, 3, 1.67, 66.67, 4, 6, "Alpha (2), Beta (1), Gamma (1)"),
        (2025, 2, "February", 0, 0, 0.0, 0.0, 0, 6, "Aucun emprunt ce mois"),
        (2025, 3, "March", 2, 2, 1.0, 33.33, 2, 6, "Gamma (1), Gamma (1)"),
        (2025, 4, "April", 2, 2, 1.0, 16.67, 1, 6, "Gamma (2)"),
    ]
    assert [row[3:] for row in rows[4:]] == [rows[1][3:]] * 8


def test_null_unknown_and_untitled_books_count_toward_top_k_limit(spark, tmp_path):
    january = [(book, None, "2025-01-10", None) for book in (None, 99, 1) * 2 + (2,)]
    february = [(book, 1, "2025-02-10", None) for book in (99, 99, None, 2, 3)]
    books = [(1, None, 1, 1), (2, "Second", 1, 1), (3, "Third", 1, 1)]
    source = write_library(tmp_path, books=books, loans=loans(*january, *february))
    assert rows_of(monthly.monthly_report(spark, source))[:2] == [
        (2025, 1, "January", 7, 0, 0.0, 100.0, 3, 3, "Aucun emprunt ce mois"),
        (2025, 2, "February", 5, 1, 5.0, 100.0, 3, 3, "Second (1)"),
    ]


def test_activity_spell_ends_only_after_more_than_180_inactive_days(spark, tmp_path):
    start_dates = ["2024-01-01", "2024-01-01", "2024-06-29", "2024-12-27"]
    source = write_library(
        tmp_path, loans=loans(*((1, 1, start, None) for start in start_dates))
    )
    assert_same_rows(
        retention.member_activity_spells(spark, source),
        [
            (1, 1, parse_date("2024-01-01"), parse_date("2024-06-29"), 3, None),
            (1, 2, parse_date("2024-12-27"), parse_date("2024-12-27"), 1, 181),
        ],
    )


def test_daily_reports_cover_a_leap_year(spark, small):
    active_members = rows_of(retention.rolling_active_members(spark, small, year=2024))
    open_loans = rows_of(daily.daily_open_loans(spark, small, year=2024))
    assert len(active_members) == len(open_loans) == 366
    assert active_members[-2:] == [
        (parse_date("2024-12-30"), 0, 6),
        (parse_date("2024-12-31"), 1, 5),
    ]
    assert open_loans[-2:] == [
        (parse_date("2024-12-30"), 0, 0, 0),
        (parse_date("2024-12-31"), 1, 0, 1),
    ]


def test_collation_ignores_case_and_accents_in_titles(spark, tmp_path):
    books = list(enumerate(["Été", "ete", "Zoo", "Zèbre", "école", "Fable"], start=1))
    source = write_library(
        tmp_path,
        authors=[(1, "Hugo")],
        books=[(*book, 1, 1) for book in books],
        loans=loans(*((book, 1, "2025-01-10", None) for book in (1, 2, 3))),
    )
    never_borrowed_df = catalog.never_borrowed_books(
        spark, source, collation="UNICODE_CI_AI"
    )
    assert [row[1] for row in rows_of(never_borrowed_df)] == ["école", "Fable", "Zèbre"]
    activity_df = monthly.monthly_activity_report(
        spark, source, collation="UNICODE_CI_AI"
    )
    assert rows_of(activity_df)[0][-1] == "ete (1) | Zoo (1)"


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower()


@pytest.mark.usefixtures("as_if_large")
def test_namesakes_match_brute_force(spark, messy):
    members_by_name = defaultdict(list)
    for member, name in MESSY_LIBRARY["members"]:
        if name and name.strip(" "):
            members_by_name[normalize_name(name)].append((member, name))
    loan_counts = Counter(loan[2] for loan in MESSY_LIBRARY["loans"])
    expected = [
        (member, name, min(group)[0], len(group), loan_counts[member])
        for group in members_by_name.values()
        for member, name in group
        if len(group) > 1
    ]
    assert_same_rows(quality.namesake_members(spark, messy), expected)


@pytest.mark.usefixtures("as_if_large")
def test_folded_daily_activity_matches_brute_force(spark, messy):
    member_names = dict(MESSY_LIBRARY["members"])
    borrowers_by_date = defaultdict(list)
    for _, _, member, start, _ in MESSY_LIBRARY["loans"]:
        if (
            member in member_names
            and start
            and date(2025, 1, 1) <= start <= date(2025, 1, 31)
        ):
            borrowers_by_date[start].append(member_names[member])
    expected = []
    for start, raw_names in sorted(borrowers_by_date.items()):
        canonical_names = {
            normalize_name(name): name
            for name in sorted(set(raw_names) - {None}, reverse=True)
        }
        joined_names = (
            ", ".join(canonical_names[key] for key in sorted(canonical_names))
            if canonical_names
            else None
        )
        expected.append((start, len(raw_names), len(canonical_names), joined_names))
    assert rows_of(daily.daily_activity_folded(spark, messy)) == expected


def test_daily_borrower_list_is_null_when_all_names_are_null(spark, tmp_path):
    rows = loans((1, 1, "2025-01-02", None), (1, 2, "2025-01-03", None))
    source = write_library(tmp_path, members=[(1, None), (2, "")], loans=rows)
    assert rows_of(daily.daily_activity_folded(spark, source)) == [
        (parse_date("2025-01-02"), 1, 0, None),
        (parse_date("2025-01-03"), 1, 1, ""),
    ]
