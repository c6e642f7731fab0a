from carrel.plans.maintenance import _compute_monthly_counts
from carrel.sources.schemas import SCHEMAS, as_ddl
from tests.libraries import loans
from tests.support import assert_same_rows, final_plan, make_df


def test_monthly_counts_are_exact_without_expand_operator(spark):
    # September 2025 is 64 months after May 2020, so both map to the same bit position.
    rows = loans(
        (7, 7, "2020-05-01", None),
        (7, 8, "2020-05-31", None),
        (7, None, "2025-09-01", None),
        (None, None, "9999-12-31", None),
        (1, 1, None, None),
    )
    counts_df = _compute_monthly_counts(make_df(spark, as_ddl(SCHEMAS["loans"]), rows))
    assert_same_rows(
        counts_df, [(2020, 5, 2, 2, 1), (2025, 9, 1, 0, 1), (9999, 12, 1, 0, 0)]
    )
    assert "Expand" not in final_plan(counts_df)
