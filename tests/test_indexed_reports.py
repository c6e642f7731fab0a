"""Check that indexed joins and per-key reports return correct rows without shuffling loans."""

from collections.abc import Iterator
from datetime import date

import pytest

from carrel import Library
from carrel.jobs import load_equivalent_sql
from carrel.plans.layouts import loan_details
from carrel.reports import catalog, retention
from carrel.sources.schemas import SCHEMAS, as_ddl
from carrel.storage.folders import Folder
from carrel.storage.indexes import KeyIndex
from tests.libraries import MESSY_LIBRARY
from tests.support import assert_matches_sql, assert_same_rows, final_plan, make_df

HEAVY_KEY = 7
# One member has a third of the loans, and another third have a null member_id.
LOANS = [
    (n, n % 50, (HEAVY_KEY, None, n % 200 + 10)[n % 3], None, None) for n in range(3000)
]
NAMES = {
    HEAVY_KEY: "school",
    5000: "never came",
    **{n: f"member {n}" for n in range(10, 150)},
}


def make_loans_df(spark, rows):
    return make_df(spark, as_ddl(SCHEMAS["loans"]), rows)


def build_key_index(spark, folder, key, loans) -> KeyIndex:
    index = KeyIndex(Folder(spark, str(folder / key)), key)
    index.build(make_loans_df(spark, loans))
    return index


def steps_after_scans(plan: str) -> Iterator[str]:
    """Yield each FileScan in a plan with its ancestor operators, up to the nearest Union."""
    path = []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        path = [*(node for node in path if node[0] < depth), (depth, operator)]
        if "FileScan" in operator:
            yield "\n".join(text for _, text in path).rpartition("Union")[2]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    index = build_key_index(
        spark, tmp_path_factory.mktemp("skewed"), "member_id", LOANS
    )
    assert set(index.latest().note["heavy_keys"]) == {HEAVY_KEY, None}
    return Library.from_frames().with_loan_indexes(index)


@pytest.fixture(scope="module")
def amended(spark, tmp_path_factory):
    """Build indexes from incomplete and incorrect loans, then amend them to match the messy set."""
    folder = tmp_path_factory.mktemp("amended")
    late = MESSY_LIBRARY["loans"][:60]
    initial = MESSY_LIBRARY["loans"][60:]
    incorrect = [(*loan[:3], date(2025, 5, 5), None) for loan in late[:30]]
    indexes = {
        key: build_key_index(spark, folder, key, initial + incorrect)
        for key in ("member_id", "book_id")
    }
    for index in indexes.values():
        index.amend(
            make_loans_df(spark, incorrect), make_loans_df(spark, late), position=1
        )
        assert len(index.tiers()) == 2 and index.latest().note["heavy_keys"]
    return indexes


@pytest.fixture
def names(spark):
    return make_df(spark, "member_id bigint, name string", NAMES.items())


def test_join_does_not_shuffle_loans_for_regular_heavy_or_null_keys(
    skewed, names, as_if_large
):
    joined_df = skewed.loans_with(member_id=names).select("loan_id", "name")

    assert_same_rows(joined_df, [(loan[0], NAMES.get(loan[2])) for loan in LOANS])
    regular, *heavy = steps_after_scans(final_plan(joined_df))
    assert "Bucketed: true" in regular and "Broadcast" not in regular
    assert len(heavy) == 2 and not any("Exchange" in plan for plan in [regular, *heavy])


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_inner_semi_and_anti_joins_filter_loans(skewed, names, as_if_large, how):
    expected = [
        (loan[0],) for loan in LOANS if (loan[2] in NAMES) != (how == "left_anti")
    ]
    assert_same_rows(
        skewed.loans_with(how, member_id=names).select("loan_id"), expected
    )


def test_rejects_join_that_would_duplicate_dimension_rows(skewed, names):
    with pytest.raises(ValueError, match="once for each part"):
        skewed.loans_with("right", member_id=names)


def test_join_on_empty_index_returns_no_rows(spark, names, tmp_path):
    assert (
        build_key_index(spark, tmp_path, "member_id", [])
        .arrangement()
        .joined(names)
        .count()
        == 0
    )


@pytest.mark.parametrize(
    "report",
    [
        retention.cohort_retention,
        retention.member_activity_spells,
        catalog.book_profiles,
        catalog.book_peak_demand,
    ],
)
def test_per_key_reports_do_not_shuffle_bucketed_loans(
    spark, messy, amended, as_if_large, report
):
    result = report(
        spark, Library.from_folder(spark, messy).with_loan_indexes(*amended.values())
    )

    assert_matches_sql(result, messy, load_equivalent_sql(report))
    bucketed = [
        plan
        for plan in steps_after_scans(final_plan(result))
        if "carrel_buckets" in plan
    ]
    assert bucketed and not any("Exchange" in plan for plan in bucketed)


@pytest.mark.parametrize("key", ["member_id", "book_id"])
def test_loan_details_with_either_index(
    spark, messy, amended, as_if_large, output, key
):
    library = Library.from_folder(spark, messy).with_loan_indexes(amended[key])
    details_df = loan_details(spark, library, output=output)
    assert_matches_sql(details_df, messy, load_equivalent_sql(loan_details))
