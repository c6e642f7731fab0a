import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from carrel.operators.components import connected_components
from carrel.operators.page_rank import page_rank
from carrel.reports.affinity import book_influence
from tests.libraries import MESSY_LIBRARY
from tests.support import make_df, rows_of, watching_scratch


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    nodes = random.Random(3).sample(range(-(10**12), 10**12), 1600)
    chain = nodes[:1000]
    star = nodes[1000:1500]
    pair_nodes = nodes[1500:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), *pairs]

    components = {}
    with watching_scratch(spark) as table_counts:
        node_labels = rows_of(
            connected_components(make_df(spark, "a bigint, b bigint", edges))
        )
    for node, component in node_labels:
        components.setdefault(component, set()).add(node)

    assert len(node_labels) == len(nodes) and table_counts[-1] == 1
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, [chain, star, *pairs])
    )


def reference_page_rank(
    nodes: list[int], weights: dict[tuple, int]
) -> dict[int, float]:
    node_index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


@pytest.mark.parametrize(
    "weights",
    [
        {},
        {(n, 0): 1 for n in range(1, 10)},
        {(0, 1): 1, (1, 0): 1, (2, 0): 3, (2, 3): 1},
    ],
    ids=["no links", "one sink", "slowly fading cycle"],
)
def test_page_rank_converges_within_tolerance(spark, weights):
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges = make_df(spark, "source bigint, target bigint, weight bigint", edges)
    with watching_scratch(spark) as table_counts:
        scores = dict(rows_of(page_rank(spark.range(10).toDF("node"), edges)))
    assert max(table_counts) == 3
    assert scores == pytest.approx(
        reference_page_rank(list(range(10)), weights), rel=0.001
    )


@pytest.mark.usefixtures("as_if_large")
def test_book_influence_matches_reference_page_rank(spark, messy):
    rows = [(m, start, loan, b) for loan, b, m, start, _ in MESSY_LIBRARY["loans"]]
    history = sorted(loan for loan in rows if None not in loan)
    weights = Counter(
        (a[3], b[3]) for a, b in pairwise(history) if a[0] == b[0] and a[3] != b[3]
    )
    expected = reference_page_rank(sorted({loan[3] for loan in history}), weights)

    scores = dict(rows_of(book_influence(spark, messy)))

    assert scores == pytest.approx(expected, rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)
