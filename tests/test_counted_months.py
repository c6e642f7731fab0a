from carrel import read_stored
from carrel.streaming.loans import stream_monthly_stats
from tests.libraries import loans
from tests.support import add_file, assert_same_rows, stopping_at_commit, write_library


def test_state_keeps_one_row_per_member_and_per_book_for_a_year(
    spark, tmp_path, output
):
    rows = loans(
        *((5, 5, f"2024-{month:02d}-01", None) for month in [*range(1, 13), 1])
    )
    source = write_library(tmp_path / "source", loans=rows[:-1])
    with stopping_at_commit(3, after=True):
        stream_monthly_stats(spark, source, output=output)
    add_file(tmp_path / "source", "loans", rows[-1:])

    assert_same_rows(
        stream_monthly_stats(spark, source, output=output),
        [
            (2024, 1, 2, 1, 1, 2.0),
            *((2024, month, 1, 1, 1, 1.0) for month in range(2, 13)),
        ],
    )
    assert read_stored(spark, output / "counted_months").count() == 2
