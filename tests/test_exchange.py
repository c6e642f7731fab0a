"""Tests for dumps, snapshot diffs and open data. All dump text, valid or corrupt, is synthetic."""

import gzip
from datetime import UTC, datetime

import pytest

from carrel import Library, read_stored
from carrel.plans import open_data
from carrel.plans.maintenance import loan_changes_merge
from carrel.plans.open_data import check_release, open_data_release
from carrel.plans.scripts import ControlTotalError
from carrel.plans.snapshots import loan_snapshot_diff
from carrel.reports.members import loans_by_member
from tests.libraries import MESSY_LIBRARY, SMALL_LIBRARY, parse_date, loans
from tests.support import assert_same_rows, make_df, rows_of, write_library

TRICKY_NAMES = [
    "NULL",
    "'),(2,'",
    "\\",
    "\\n",
    "\\\\'",
    "''",
    "\0\x1a\r\n\b",
    "a\x85\u2028",
    ");",
]

SQL_DUMP = r"""-- INSERT INTO `abonne` VALUES (90,'in a comment');
/*!40101 SET NAMES utf8mb4 */;

CREATE TABLE `abonne` (
  `id_abonne` bigint NOT NULL
);
INSERT INTO `rayon` VALUES (1,'another table');
INSERT INTO `abonne` VALUES (1,'Zoé'),(2,NULL),(-3,'l''eau\t\"d\'or\"\\n');
INSERT INTO `abonne` (`id_abonne`, `nom`) VALUES (4,'');
INSERT INTO `emprunt` VALUES (1,NULL,1,'2025-01-02 10:30:00',NULL);
UNLOCK TABLES;
"""
MALFORMED_STATEMENTS = {
    b"INSERT INTO `abonne` VALUES (5,'cut sh": "bad_syntax",
    b"INSERT INTO `abonne` VALUES (5,'fine'),(6,'one','too many');": "bad_syntax",
    b"INSERT INTO `abonne` (`nom`, `id_abonne`) VALUES ('swapped',5);": "bad_syntax",
    b"INSERT INTO `abonne` VALUES (5,'Latin-1: \xe9');": "bad_syntax",
    b"insert ignore into abonne values (5,'another spelling');\r": "bad_syntax",
    b"(7,'a row on its own line'),": "bad_syntax",
    b"INSERT IN": "bad_syntax",
    b"INSERT INTO `abonne` VALUES (NULL,'no key');": "bad_value",
    b"INSERT INTO `abonne` VALUES (9223372036854775808,'too large');": "bad_value",
    b"INSERT INTO `ouvrage` VALUES (1,'fine',1,1),(2,'flag',1,2147483648);": "bad_value",
    b"INSERT INTO `emprunt` VALUES (2,1,1,'2025-02-29','0000-00-00');": "bad_value",
}


def test_merging_snapshot_diff_reproduces_later_snapshot(
    spark, small, tmp_path, output
):
    later_rows = [
        (1, 1, None, parse_date("2024-12-31"), None),
        *SMALL_LIBRARY["loans"][:1:-1],
        (99, *[None] * 4),
    ]
    snapshot = write_library(tmp_path / "later", loans=later_rows)
    assert (
        rows_of(loan_snapshot_diff(spark, snapshot, output=output, later=snapshot))
        == []
    )

    result = loan_snapshot_diff(
        spark, small, output=output, later=snapshot, first_change_id=50
    )

    assert sorted(rows_of(result)) == [
        (1, "update", 1, None, parse_date("2024-12-31"), None, "member_id,end_date"),
        (2, "delete", None, None, None, None, None),
        (99, "insert", None, None, None, None, None),
    ]
    log = Library.from_folder(spark, output).loan_changes
    changed_at = datetime(2025, 10, 1, tzinfo=UTC)
    assert_same_rows(
        log.select("change_id", "changed_at"), [(n, changed_at) for n in (50, 51, 52)]
    )
    library = Library.from_folder(spark, small).with_tables(loan_changes=log)
    assert_same_rows(loan_changes_merge(spark, library), later_rows)

    with_duplicate = write_library(
        tmp_path / "doubled", loans=SMALL_LIBRARY["loans"] + SMALL_LIBRARY["loans"][:1]
    )
    with pytest.raises(
        ControlTotalError, match="lead to 10 loans, but the later copy has 11"
    ):
        loan_snapshot_diff(spark, small, output=output, later=with_duplicate)
    assert read_stored(spark, output / "loan_changes").count() == 3


def test_small_groups_are_rolled_up_and_invalid_release_is_not_published(
    spark, tmp_path, output, monkeypatch
):
    # Tuples are (book, member, start). A group needs two borrowers; books 1 and 2 share an author.
    records = [(1, 1, "2025-01-01"), (1, 2, "2025-01-09"), (1, None, "2025-01-09")]
    records += [(3, 1, "2025-01-01"), (3, 2, "2025-02-01")]
    records += [(1, 1, "2025-02-01"), (1, 1, "2025-02-02"), (2, 2, "2025-03-01")]
    records += [(6, 1, "2025-01-01"), (None, 2, "2025-01-01"), (None, 3, "2025-01-01")]
    records += [(1, 1, "2024-01-01"), (1, 1, None), (1, 2, None)]
    rows = loans(*((*loan, None) for loan in records))
    source = write_library(
        tmp_path / "source", books=SMALL_LIBRARY["books"], loans=rows
    )
    expected_release = [
        ("book_month", 1, None, 2025, 1, 3, 2),
        ("book_year", 3, None, 2025, None, 2, 2),
        ("author_year", None, 1, 2025, None, 3, 2),
        ("year", None, None, 2025, None, 3, 3),
    ]
    result = open_data_release(spark, source, output=output, min_members=2)
    assert_same_rows(
        result, [*expected_release, ("withheld", None, None, None, None, 3, 2)]
    )

    original_pooled = open_data._pooled
    monkeypatch.setattr(
        open_data, "_pooled", lambda library, _: original_pooled(library, 1)
    )
    with pytest.raises(ControlTotalError, match="only 1 borrowers"):
        open_data_release(spark, source, output=output, min_members=2)
    assert_same_rows(read_stored(spark, output / "open_data"), expected_release)


def test_check_release_rejects_loan_count_mismatch(spark):
    with pytest.raises(ControlTotalError, match="has 9 loans, and should have 10"):
        check_release(make_df(spark, "loans bigint, members bigint", [(9, 5)]), 5, 10)
