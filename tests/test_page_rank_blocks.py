import random

import numpy as np
import pytest

from carrel.operators import page_rank
from tests.support import make_df, rows_of
from tests.test_graphs import reference_page_rank


def test_scores_match_reference_with_hubs_split_across_blocks(spark, monkeypatch):
    rng = random.Random(2)
    weights = {tuple(rng.sample(range(50), 2)): rng.randint(1, 4) for _ in range(200)}
    weights |= {
        edge: 2 for hub in (0, 1) for n in range(2, 40) for edge in ((hub, n), (n, hub))
    }
    weights[0, 1] = 5
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges = make_df(spark, "source bigint, target bigint, weight bigint", edges)
    monkeypatch.setattr(page_rank, "block_count", lambda *_: 3)
    monkeypatch.setattr(page_rank, "busy_ids", lambda *_: [np.array([0, 1])])

    scores = rows_of(page_rank.page_rank(spark.range(55).toDF("node"), edges))

    assert len(scores) == 55
    assert dict(scores) == pytest.approx(
        reference_page_rank(list(range(55)), weights), rel=0.001
    )
