from carrel import session
from carrel.jobs import load_equivalent_sql
from carrel.plans.cube import lending_cube
from tests.libraries import MESSY_LIBRARY
from tests.support import assert_matches_sql


def test_cube_matches_sql_with_many_small_partitions(spark, messy, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", len(MESSY_LIBRARY["loans"]) // 12)
    assert session.task_count_for_rows(spark, len(MESSY_LIBRARY["loans"])) >= 12
    assert_matches_sql(
        lending_cube(spark, messy), messy, load_equivalent_sql(lending_cube)
    )
