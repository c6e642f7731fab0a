"""Tests for the series read-through report, using fictional titles."""

from carrel.jobs import load_equivalent_sql
from carrel.reports.series import series_read_through
from tests.libraries import loans
from tests.support import assert_matches_sql, assert_same_rows, write_library

TITLES = [
    ("L'Été, tome 2", 1),
    (" l'ete,\N{NO-BREAK SPACE} TOME\t0002 ", 1),
    ("L'E\N{COMBINING ACUTE ACCENT}te, tome 10", 1),
    ("L'Été, tome 5", 1),
    ("L'Été, tome 1", None),
    ("L'Été, tome 3", None),
    ("L'Été, tome 1, tome 2", 1),
    *(
        (title, 1)
        for title in (
            ", tome 1",
            "L'Été, tome 12345",
            "L'Été tome 1",
            "X, tome ٣",
            None,
        )
    ),
]


def test_read_through_counts_only_volumes_borrowed_in_order(
    spark, as_if_large, tmp_path
):
    loan_histories = {
        "in order, the last two on one day": [(1, "01-01"), (4, "01-05"), (3, "01-05")],
        "skips a volume": [(2, "01-01"), (3, "02-01")],
        "looks ahead and comes back": [
            (4, "01-01"),
            (1, "01-02"),
            (3, "01-03"),
            (4, "01-04"),
        ],
        "never starts": [(4, "01-01"), (3, "01-02"), (6, "01-03")],
    }
    rows = [
        (book, member, f"2025-{start}", None)
        for member, history in enumerate(loan_histories.values())
        for book, start in history
    ]
    rows += [
        (1, None, "2025-01-01", None),
        (1, 3, None, None),
        (9, 3, "2025-01-01", None),
    ]
    books = [(n, title, author, 1) for n, (title, author) in enumerate(TITLES, start=1)]
    source = write_library(tmp_path, books=books, loans=loans(*rows))

    result = series_read_through(spark, source)

    assert_same_rows(
        result,
        [(1, 2, 2, 3, 3), (1, 5, 1, 3, 2), (1, 10, 1, 4, 1)]
        + [(5, 1, 1, 0, 0), (5, 3, 1, 1, 0), (7, 2, 1, 0, 0)],
    )
    assert_matches_sql(result, source, load_equivalent_sql(series_read_through))
