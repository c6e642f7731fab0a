"""Find rows that reports would drop or miscount, and deduplicate double-scanned loans."""

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
)

from carrel.defaults import REPORT_DATE
from carrel.functions.columns import all_not_null, any_true
from carrel.functions.text import is_blank
from carrel.operators.joins import lookup
from carrel.operators.sieve import sift
from carrel.sources.library import Library, Source, open_library
from carrel.sources.schemas import LOAN_COLUMNS
from carrel.storage.folders import output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable

# Loans with equal, non-null values in all of these columns are duplicate scans of the same loan.
_SCAN_KEYS = ["member_id", "book_id", "start_date"]


class FailingValues(NamedTuple):
    """Materialized failing values. A row fails if it matches one on ``on`` and meets ``where``."""

    values: DataFrame
    on: list[str]
    where: str = "true"


class TableChecks(NamedTuple):
    """Checks for one table: ``conditions`` true for failing rows, and ``failures`` to look up."""

    rows: DataFrame
    key: str
    conditions: dict[str, Column]
    failures: dict[str, FailingValues]

    def findings(self) -> DataFrame:
        """Return ``(check_name, row_id)`` for every check that a row fails.

        A single shuffle-free scan selects the rows that may fail any check. Only those are joined.
        """
        flagged = self.rows
        for name, failure in self.failures.items():
            flagged = sift(flagged, failure.values.select(failure.on), name)
        may_fail = any_true([*self.conditions.values(), *map(col, self.failures)])
        candidates = materialize(flagged.filter(may_fail))

        failed_checks = array(
            *(when(condition, name) for name, condition in self.conditions.items())
        )
        results = [candidates.select(explode(array_compact(failed_checks)), self.key)]
        for name, (values, on, where) in self.failures.items():
            failing_rows = lookup(candidates.filter(name), values, on, "inner").filter(
                where
            )
            results.append(failing_rows.select(lit(name), self.key))
        return reduce(DataFrame.union, results).toDF("check_name", "row_id")

    def coverage(self) -> DataFrame:
        """Return ``(check_name, rows_checked)`` for every check."""
        names = explode(lit([*self.conditions, *self.failures])).alias("check_name")
        return self.rows.agg(count("*").alias("rows_checked")).select(
            names, "rows_checked"
        )


def integrity_audit(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    today: date = REPORT_DATE
) -> DataFrame:
    """Validate the four main tables and return the checked and failed row counts for each check.

    Writes ``audit_findings``, with the check name and id of every failing row.
    """
    with Scratch():
        table_checks = _build_checks(open_library(spark, source).checked(), today)
        findings = reduce(
            DataFrame.union, (checks.findings() for checks in table_checks)
        )
        stored_findings = StoredTable(
            output_folder(spark, output) / "audit_findings"
        ).replace(findings)
    failed_counts = stored_findings.groupBy("check_name").agg(
        count("*").alias("rows_failed")
    )
    checked_counts = reduce(
        DataFrame.union, (checks.coverage() for checks in table_checks)
    )
    return checked_counts.join(failed_counts, "check_name", "left").fillna(0)


def double_scan_cleanup(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write ``single_scan_loans``: the loans without the duplicate scans that the audit flags.

    Reports count every row, so duplicates inflate them. The first scan is kept unchanged.
    """
    null_key_group = when(~all_not_null(*_SCAN_KEYS), col("loan_id")).alias("own_group")
    first_scans = (
        open_library(spark, source)
        .loans.groupBy(*_SCAN_KEYS, null_key_group)
        .agg(
            F.min("loan_id").alias("loan_id"),
            min_by("end_date", "loan_id").alias("end_date"),
        )
    )
    table = StoredTable(output_folder(spark, output) / "single_scan_loans")
    return table.replace(first_scans.select(*LOAN_COLUMNS))


def _build_checks(library: Library, today: date) -> list[TableChecks]:
    loans, books = library.loans, library.books
    loan_conditions = {
        "loan_member_null": col("member_id").isNull(),
        "loan_book_null": col("book_id").isNull(),
        "loan_start_null": col("start_date").isNull(),
        "loan_start_future": col("start_date") > today,
        "loan_end_before_start": col("end_date") < col("start_date"),
    }
    loan_foreign_keys = _distinct_foreign_keys(loans, "member_id", "book_id")
    loan_failures = {
        "loan_member_unknown": _find_orphan_keys(
            loan_foreign_keys, "member_id", library.members
        ),
        "loan_book_unknown": _find_orphan_keys(loan_foreign_keys, "book_id", books),
        "loan_repeated": _find_duplicate_scans(loans),
    }
    book_conditions = {
        "book_author_null": col("author_id").isNull(),
        "book_title_blank": is_blank("title"),
        "book_flag_invalid": col("available").isNull() | ~col("available").isin(0, 1),
    }
    book_foreign_keys = _distinct_foreign_keys(books, "author_id")
    book_failures = {
        "book_author_unknown": _find_orphan_keys(
            book_foreign_keys, "author_id", library.authors
        )
    }
    return [
        TableChecks(loans, "loan_id", loan_conditions, loan_failures),
        TableChecks(books, "book_id", book_conditions, book_failures),
        TableChecks(
            library.members, "member_id", {"member_name_blank": is_blank("name")}, {}
        ),
        TableChecks(
            library.authors, "author_id", {"author_name_blank": is_blank("name")}, {}
        ),
    ]


def _distinct_foreign_keys(rows: DataFrame, *foreign_keys: str) -> DataFrame:
    """Return the distinct values of each foreign key, one key per row, using a single scan."""
    return materialize(
        rows.groupingSets([[key] for key in foreign_keys], *foreign_keys).count()
    )


def _find_orphan_keys(
    key_values: DataFrame, foreign_key: str, target: DataFrame
) -> FailingValues:
    """Return the values of ``foreign_key`` that have no matching row in ``target``."""
    referenced = key_values.select(foreign_key).dropna()
    return FailingValues(
        materialize(referenced.join(target, foreign_key, "left_anti")), [foreign_key]
    )


def _find_duplicate_scans(loans: DataFrame) -> FailingValues:
    """Return the duplicated scan keys. Every loan in a group except the first fails the check."""
    duplicates = materialize(
        loans.filter(all_not_null(*_SCAN_KEYS))
        .groupBy(*_SCAN_KEYS)
        .agg(F.min("loan_id").alias("first_id"), count("*").alias("scans"))
        .filter(col("scans") > 1)
    )
    return FailingValues(duplicates, _SCAN_KEYS, "loan_id > first_id")
