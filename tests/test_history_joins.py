from carrel.jobs import load_equivalent_sql
from carrel.plans import history
from tests.libraries import make_change, loans
from tests.support import assert_matches_sql, write_library


def test_most_unchanged_loans_are_filtered_before_the_join(
    spark, tmp_path, monkeypatch
):
    rows = loans(*[(1, 1, "2025-01-01", None)] * 2000)
    changes = [
        make_change(1, 5, "update"),
        make_change(2, 6, "delete"),
        make_change(3, 9000, "insert"),
    ]
    source = write_library(tmp_path, loans=rows, loan_changes=changes)
    join_input_counts = []
    original_lookup = history.lookup
    job = history.loan_version_history

    def lookup_spy(df, *args):
        join_input_counts.append(df.count())
        return original_lookup(df, *args)

    # Shrink the Bloom filter to one word so that some unchanged loans are false positives.
    original_sift = history.sift
    monkeypatch.setattr(history, "sift", lambda *args: original_sift(*args, slots=1))
    monkeypatch.setattr(history, "lookup", lookup_spy)
    assert_matches_sql(job(spark, source), source, load_equivalent_sql(job))
    assert 2 < sum(join_input_counts) < 100
