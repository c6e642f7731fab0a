from carrel.operators import baskets
from carrel.reports.affinity import book_families
from tests.libraries import loans
from tests.support import assert_same_rows, write_library


def test_book_links_count_distinct_members_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(baskets, "block_count", lambda *_: 4)
    rows = [
        (book, member, "2025-01-01", None) for member in range(3) for book in (1, 2)
    ]
    # A single member borrowing the same pair of books three times must not create a link.
    rows += [(book, 9, f"2025-01-0{day}", None) for day in (1, 2, 3) for book in (2, 3)]
    families_df = book_families(spark, write_library(tmp_path, loans=loans(*rows)))
    assert_same_rows(families_df, [(1, 1, 2, 1), (2, 1, 2, 1)])
