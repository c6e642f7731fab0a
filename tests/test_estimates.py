"""Check that sketch-based estimates match exact results within their error bounds."""

from collections import Counter, defaultdict

import pytest

from carrel import read_stored
from carrel.reports import estimates
from tests.libraries import loans
from tests.support import assert_same_rows, input_rows, rows_of, write_library


@pytest.fixture(params=["sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def about(ids: list):
    return pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2)


def test_active_members_per_period(spark, source, output):
    loans_by_period = defaultdict(list)
    for _, book, member, start, _ in input_rows(source, "loans"):
        for period in (f"{start:%Y-%m}", f"{start:%Y}", "all") if start else ():
            loans_by_period[period].append((member, book))

    result = estimates.approx_active_members(spark, source, output=output)

    assert {row[0]: row[1:] for row in rows_of(result)} == {
        period: (len(rows), *map(about, zip(*rows)))
        for period, rows in loans_by_period.items()
    }
    assert all("monthly_sketches" in file for file in result.inputFiles())
    sketches = rows_of(read_stored(spark, output / "monthly_sketches"))
    assert len(sketches) == sum("-" in period for period in loans_by_period)


def test_author_readers(spark, source):
    author_by_book = {
        book: author for book, _, author, _ in input_rows(source, "books")
    }
    readers_by_author = defaultdict(list)
    for _, book, member, _, _ in input_rows(source, "loans"):
        if author_by_book.get(book) is not None:
            readers_by_author[author_by_book[book]].append(member)
    assert {
        row[0]: row[1:]
        for row in rows_of(estimates.approx_author_readers(spark, source))
    } == {author: (len(ids), about(ids)) for author, ids in readers_by_author.items()}


def test_distinct_estimate_is_zero_when_all_ids_are_null(spark, tmp_path):
    rows = loans((1, None, "2025-01-01", None))
    source = write_library(tmp_path, books=[(1, "Alpha", 5, 1)], loans=rows)
    assert rows_of(estimates.approx_author_readers(spark, source)) == [(5, 1, 0)]
    assert_same_rows(
        estimates.approx_active_members(spark, source),
        [(period, 1, 0, 1) for period in ("2025-01", "2025", "all")],
    )


def assert_finds_heavy_books(spark, source, share):
    valid_loans = [
        row for row in input_rows(source, "loans") if row[3] and row[1] is not None
    ]
    counts = Counter((start.year, book) for _, book, _, start, _ in valid_loans)
    totals = Counter(row[3].year for row in valid_loans)
    rows = rows_of(estimates.approx_heavy_books(spark, source, share=share))
    assert {k for k, n in counts.items() if n >= share * totals[k[0]]} <= {
        r[:2] for r in rows
    }
    for year, book, estimate, year_loans in rows:
        assert year_loans == totals[year]
        assert counts[year, book] >= share / 2 * year_loans
        assert abs(estimate - counts[year, book]) <= share / 4 * year_loans


def test_finds_heavy_hitters(spark, source):
    assert_finds_heavy_books(spark, source, 0.001)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    book_ids = [
        -1 if n % 1000 == 0 else -2 if n % 2500 == 1 else n for n in range(100_000)
    ]
    rows = loans(*((book, 1, "2025-01-01", None) for book in book_ids))
    assert_finds_heavy_books(spark, write_library(tmp_path, files=3, loans=rows), 0.001)


def test_book_durations(spark, source):
    durations = defaultdict(list)
    for _, book, _, start, end in input_rows(source, "loans"):
        if start and end and book is not None:
            durations[book].append((end - start).days)
    rows = rows_of(estimates.approx_book_durations(spark, source))
    assert sorted(r[:2] for r in rows) == sorted(
        (b, len(days)) for b, days in durations.items()
    )
    for book, count, *values in rows:
        for quantile, value in zip((0.5, 0.9), values):
            assert value in durations[book]
            assert (
                sum(days < value for days in durations[book])
                <= (quantile + 0.01) * count
            )
            assert (
                sum(days <= value for days in durations[book])
                >= (quantile - 0.01) * count
            )
