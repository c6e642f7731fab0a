import re
from datetime import date

from carrel import Library, session
from carrel.models.lapse import _build_member_features
from tests.support import final_plan


def test_member_feature_partition_count_scales_with_loan_count(
    spark, messy, monkeypatch
):
    library = Library.from_folder(spark, messy)
    monkeypatch.setattr(session, "ROWS_PER_TASK", library.loans.count() // 20)
    plan = final_plan(_build_member_features(library, date(2025, 4, 4), 180, 2))
    [num_partitions] = re.findall(
        r"hashpartitioning\(member_id#\d+L, (\d+)\), REPARTITION", plan
    )
    assert int(num_partitions) >= 20
    assert not re.search(r"hashpartitioning\([^)]*periods_back", plan)
