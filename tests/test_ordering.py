import random
from itertools import groupby

import pytest
from pyspark.sql.functions import desc

from carrel.operators.lists import concat_per_group
from carrel.operators.ordering import latest_per_key, rank_all, explode_ranks, lag_pairs
from carrel.operators.percentiles import exact_percentiles
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "team bigint, id bigint, score bigint"
_rng = random.Random(1)
# Team 0 holds half of the rows, and most scores are tied.
ROWS = [
    (_rng.choice([0, _rng.randint(1, 40)]), i, _rng.choice([1, 1, 1, i]))
    for i in range(400)
]
TEAMS = [list(team) for _, team in groupby(sorted(ROWS), key=lambda row: row[0])]


def test_ranks_continue_across_partitions_and_restart_per_group(spark):
    expected = [
        (*row, rank)
        for team in TEAMS
        for rank, row in enumerate(
            sorted(team, key=lambda row: (-row[2], row[1])), start=1
        )
    ]
    ranked_df = rank_all(
        make_df(spark, SCHEMA, ROWS), [desc("score"), "id"], within=["team"]
    )
    assert_same_rows(ranked_df, expected)


@pytest.mark.parametrize(("reach", "block_rows"), [(1, 7), (3, 2)])
def test_lag_pairs_span_blocks_but_not_groups(spark, reach, block_rows):
    expected = [
        (earlier[2], later[2])
        for team in TEAMS
        for offset in range(1, reach + 1)
        for earlier, later in zip(team, team[offset:])
    ]
    df = make_df(spark, SCHEMA, ROWS)
    assert_same_rows(
        lag_pairs(df, "team", ["id"], "score", reach, block_rows), expected
    )


def test_explode_ranks_emits_each_rank_once(spark):
    rows = [(1, 0), (2, 1), (3, 4), (4, 5), (5, 13)]
    result = explode_ranks(
        make_df(spark, "id bigint, last bigint", rows), "last", block_rows=4
    )
    assert_same_rows(
        result, [(key, rank) for key, last in rows for rank in range(1, last + 1)]
    )


def test_latest_per_key_preserves_nulls_and_ranks_null_version_lowest(spark):
    rows = [
        (1, None, 5),
        (2, None, 5),
        (2, -(2**63), 6),
        (3, 1, 7),
        (3, 2, None),
        (None, 1, 8),
    ]
    latest_df = latest_per_key(make_df(spark, SCHEMA, rows), "team", "id")
    assert_same_rows(
        latest_df, [(1, None, 5), (2, -(2**63), 6), (3, 2, None), (None, 1, 8)]
    )


def test_concat_per_group_keeps_all_values_in_code_point_order(spark):
    names = [
        f"{initial}{n}" for n in range(300) for initial in ("a", "B", "é", "＊", "📚")
    ] + [""]
    rows = [(1, name, 2) for name in names] + [(1, None, 1), (2, None, 1)]
    df = make_df(spark, "day int, name string, loans bigint", rows)
    assert_same_rows(
        concat_per_group(
            df, "day", "name", order="name", separator="; ", sums=["loans"]
        ),
        [(1, 2 * len(names) + 1, "; ".join(sorted(names))), (2, 1, None)],
    )


def test_exact_percentiles_do_not_interpolate(spark):
    rows = [(1, i, score) for i, score in enumerate([-5, 0, 10, 1000, None])] + [
        (2, 0, None)
    ]
    result = exact_percentiles(
        make_df(spark, SCHEMA, rows), ["team"], "score", (25, 26, 50, 100)
    )
    assert_same_rows(result, [(1, 4, 1005, -5, 0, 0, 1000)])
