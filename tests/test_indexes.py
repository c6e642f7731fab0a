"""Tests for loan indexes: shuffle avoidance, file pruning and incremental maintenance."""

import random
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from carrel import Library, read_stored, stored_folders
from carrel.cli import run_job
from carrel.jobs import load_equivalent_sql
from carrel.plans.indexing import loan_index_upkeep, open_indexes, with_indexes
from carrel.plans.layouts import layout_by_member, loans_of_member
from carrel.reports import catalog, members, monthly
from carrel.sources.schemas import LOAN_COLUMNS, SCHEMAS, as_ddl
from carrel.storage.folders import Folder
from carrel.storage.indexes import DateIndex, KeyIndex
from tests.libraries import MESSY_LIBRARY, make_change
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    file_mtimes,
    final_plan,
    make_df,
    rows_of,
    stopping_at_commit,
    write_library,
)

HEAVY_KEY = 7
# One member has a third of the loans. Start dates span two years.
LOANS = [
    (
        n,
        n % 50,
        n % 200 + 10 if n % 3 else HEAVY_KEY,
        date(2024, 1, 1) + timedelta(n % 700),
        None,
    )
    for n in range(3000)
]


def make_loans_df(spark, rows):
    return make_df(spark, as_ddl(SCHEMAS["loans"]), rows)


def branch_plans(df) -> list[str]:
    """Return the plans of the Union's regular-key and heavy-key branches."""
    return re.split(r"\n +\+- ", final_plan(df).partition("Union")[2], maxsplit=1)


def corrupt_files(files) -> None:
    """Overwrite files with invalid Parquet so that any attempt to read them fails."""
    for file in files:
        file.write_bytes(b"not Parquet")


def reset_catalog(spark) -> None:
    """Drop all carrel tables from the catalog to simulate a new session."""
    for table in spark.sql("SHOW TABLES LIKE 'carrel_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")


def test_count_on_bucketed_layout_shuffles_only_heavy_keys(
    spark, as_if_large, tmp_path
):
    library = Library.from_frames(loans=make_loans_df(spark, LOANS))
    output = tmp_path / "it's é"
    layout_by_member(spark, library, output=output)
    initial_mtimes = file_mtimes(output)
    reset_catalog(spark)

    bucketed = library.with_stored_loans(spark, output / "loans_by_member_layout")
    counts_df = members.loans_by_member_id(spark, bucketed)

    assert_same_rows(counts_df, rows_of(members.loans_by_member_id(spark, library)))
    regular_plan, heavy_plan = branch_plans(counts_df)
    assert "Bucketed: true" in regular_plan and "Exchange" not in regular_plan
    assert heavy_plan.index("Exchange") < heavy_plan.index("partial_count")
    partition_ids = bucketed.loans.filter(col("member_id") == HEAVY_KEY).select(
        spark_partition_id()
    )
    assert partition_ids.distinct().count() > 1
    assert file_mtimes(output) == initial_mtimes
    folders = stored_folders(spark, output / "loans_by_member_layout")
    assert [spark.read.parquet(folder).count() for folder in folders] == [2000, 1000]


def test_amended_index_avoids_shuffle_and_prunes_buckets(spark, as_if_large, output):
    index = KeyIndex(Folder(spark, str(output)), "member_id")
    index.build(make_loans_df(spark, LOANS))
    initial_mtimes = file_mtimes(output)
    upserts = [
        (0, 1, 11, None, None),
        (1, 1, HEAVY_KEY, None, None),
        (-1, None, None, None, None),
    ]

    index.amend(
        make_loans_df(spark, LOANS[:3]), make_loans_df(spark, upserts), position=1
    )

    expected = upserts + LOANS[3:]
    assert initial_mtimes.items() < file_mtimes(output).items()
    assert [version.note["rows"] for version in index.tiers()] == [3000, 6]
    assert_same_rows(index.read(), expected)
    assert_same_rows(index.read(as_of=1), LOANS)
    assert "Exchange" not in branch_plans(index.per_key(F.max("loan_id")))[0]
    with pytest.raises(ValueError, match="has amendments"):
        stored_folders(spark, output)

    [(bucket,)] = spark.sql("SELECT pmod(hash(11L), 8)").collect()
    corrupt_files(
        file for file in output.rglob("*.parquet") if f"_{bucket:05d}." not in file.name
    )
    assert_same_rows(
        loans_of_member(index.read(), 11), [row for row in expected if row[2] == 11]
    )


def test_date_range_query_prunes_year_partitions(spark, output):
    index = DateIndex(Folder(spark, str(output)))
    index.build(make_loans_df(spark, LOANS))
    updates = [(0, 1, 1, date(2025, 3, 2), None), (425, 1, 1, None, None)]
    index.amend(
        make_loans_df(spark, [LOANS[0], LOANS[425]]),
        make_loans_df(spark, updates),
        position=1,
    )
    corrupt_files(Path(index.tiers()[0].folder.path).glob("year=2024/*.parquet"))

    result = index.started_between(date(2025, 3, 1), date(2025, 3, 2))

    unchanged_rows = [
        loan for loan in LOANS if loan[0] % 700 in (425, 426) and loan[0] != 425
    ]
    assert_same_rows(result, [updates[0], *unchanged_rows])


def test_amendments_compact_in_tiers_and_new_heavy_key_triggers_rebuild(spark, output):
    index = KeyIndex(Folder(spark, str(output)), "book_id")
    index.build(make_loans_df(spark, LOANS))
    expected_by_id = {loan[0]: loan for loan in LOANS}

    def upsert_and_get_tier_sizes(loans) -> list[int]:
        existing_df = index.with_ids(make_loans_df(spark, loans).select("loan_id"))
        index.amend(existing_df, make_loans_df(spark, loans), index.position() + 1)
        expected_by_id.update((loan[0], loan) for loan in loans)
        assert_same_rows(index.read(), expected_by_id.values())
        return [version.note["rows"] for version in index.tiers()]

    assert upsert_and_get_tier_sizes(
        [(n, n, None, None, None) for n in range(100)]
    ) == [3000, 200]
    assert upsert_and_get_tier_sizes([LOANS[0]]) == [3000, 200, 2]
    assert upsert_and_get_tier_sizes(LOANS[:30]) == [3000, 140]
    assert upsert_and_get_tier_sizes(
        [(-n, None, 1, None, None) for n in range(1, 251)]
    ) == [3250]
    assert index.latest().note["heavy_keys"] == [None]
    assert len(index.outdated_folders()) == 4


def test_maintenance_handles_unordered_changes_and_interruption(
    spark, messy, tmp_path, output
):
    log = random.Random(3).sample(
        MESSY_LIBRARY["loan_changes"], len(MESSY_LIBRARY["loan_changes"])
    )
    first = write_library(
        tmp_path / "first", loans=MESSY_LIBRARY["loans"], loan_changes=log[:150]
    )
    # Loans are only needed for the initial build, so the second source omits them.
    second = write_library(tmp_path / "second", loan_changes=log[140:])
    input_mtimes = file_mtimes(first)
    # Interrupt after committing the three indexes, the ledger and one of the three amendments.
    with stopping_at_commit(6):
        loan_index_upkeep(spark, first, output=output)
    index_mtimes = file_mtimes(output)
    indexes = sorted(
        open_indexes(spark, output).values(), key=lambda index: index.position()
    )
    assert [index.position() for index in indexes] == [0, 0, 1]
    assert_same_rows(indexes[0].read().select(*LOAN_COLUMNS), MESSY_LIBRARY["loans"])
    with pytest.raises(RuntimeError, match="stopped midway"):
        with_indexes(spark, Library.from_folder(spark, messy), output)
    reset_catalog(spark)

    result = loan_index_upkeep(spark, second, output=output)

    assert_matches_sql(result, messy, load_equivalent_sql(loan_index_upkeep))
    assert (
        index_mtimes.items() < file_mtimes(output).items()
        and file_mtimes(first) == input_mtimes
    )
    metadata = read_stored(spark, output / "loan_indexes").collect()
    assert {
        row.index_name: (row["keys"], row.built_rows, row.last_run) for row in metadata
    } == {
        "member": (["member_id"], 3000, 2),
        "book": (["book_id"], 3000, 2),
        "dates": (["start_date", "end_date"], 3000, 2),
    }

    merged_library = Library.from_folder(spark, messy).with_tables(
        loans=indexes[0].read()
    )
    for report in (
        members.inactive_members,
        catalog.never_borrowed_books,
        monthly.year_coverage,
    ):
        indexed_result = run_job(spark, report, messy, None, indexes=str(output))
        assert_same_rows(indexed_result, rows_of(report(spark, merged_library)))

    # Changes that are duplicates or older than the loan's latest change leave the indexes as is.
    stale = [make_change(-(2**63) + 1, max(log)[1], "insert"), *log[:20]]
    versions = [index.latest().number for index in indexes]
    loan_index_upkeep(
        spark, write_library(tmp_path / "third", loan_changes=stale), output=output
    )
    assert [index.latest().number for index in indexes] == versions
