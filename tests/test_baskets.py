from carrel.operators import baskets
from carrel.operators.pairs import find_frequent_pairs
from tests.support import assert_same_rows, make_df
from tests.test_pairs import SCHEMA, generate_random_entries, count_shared_owners


def test_pair_counts_across_multiple_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(baskets, "block_count", lambda *_: 5)
    entries = [
        (owner, basket, (item - 35) * 2**57)
        for owner, basket, item in generate_random_entries(4)
    ]
    assert_same_rows(
        find_frequent_pairs(make_df(spark, SCHEMA, entries), 2, bulk_basket=15),
        [(*pair, count) for pair, count in count_shared_owners(entries, 2).items()],
    )
