"""Weighted PageRank, iterated until every score is within a given relative error.

The scores solve ``score = base + damping * received``. A dangling node distributes its score evenly
to all nodes, which only increases ``base``, and the solution is proportional to ``base``. Any
positive base therefore works, as long as the final scores are normalized to sum to 1.

Each node tracks a ``residual``: the correction its score needs to satisfy the equation. In each
iteration, a node with a large residual adds it to its score and pushes it along its outgoing links
(Andersen, Chung and Lang, 2006). Converged nodes send nothing, so later iterations shuffle less.

Links are partitioned into blocks by source, and contributions are shuffled as packed message
batches (parcels). The links of a high-degree (``busy``) source are instead distributed across all
blocks, each of which holds a replica of that node's state.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from carrel.operators.parcels import (
    PARCELS,
    block_count,
    busy_ids,
    dealt,
    in_parcels,
    kept_in_place,
    link_blocks,
    looked_up,
    opened,
    packed,
    per_block,
    summed,
    to_holders,
    xxhash64,
)
from carrel.storage.scratch import Scratch, materialize

_STEPS_PER_CHECKPOINT = 7


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return ``(node, score)`` for each of ``nodes``, which must be distinct integers.

    ``links`` must have one ``(source, target, weight)`` row per link and no self-loops.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    nodes = materialize(nodes.select(col("node").cast("bigint")))
    endpoints = (col(name).cast("bigint") for name in ("source", "target"))
    links = materialize(links.select(*endpoints, col("weight").cast("double")))
    blocks = block_count(links.sparkSession, links.count() + nodes.count())
    (busy,), checkpoints = busy_ids(links, "source"), Scratch(keep=1)
    # Residuals within e * base bound each score's relative error by e; normalizing doubles that.
    epsilon = tolerance / (2 + tolerance)

    def to_messages(state: DataFrame) -> DataFrame:
        return in_parcels(state, lambda *columns: to_holders(busy, blocks, *columns))

    with kept_in_place(
        _build_transition_blocks(links, busy, blocks), blocks
    ) as transitions:
        run_step = partial(_run_iteration, transitions, busy, blocks, damping)
        messages = to_messages(
            nodes.withColumns({"score": lit(0.0), "residual": lit(1.0)})
        )
        messages = run_step(messages, settled_below=0, shift=0)
        base, shift = 1.0, damping
        while True:
            # The residual common to all nodes decays slowest, so subtract it from the base.
            base -= shift
            threshold = epsilon * base
            for step in range(_STEPS_PER_CHECKPOINT):
                messages = run_step(messages, threshold, 0 if step else shift)
            state = checkpoints.store(_aggregate_state(messages, blocks))
            summary = state.agg(
                F.sum("score"), avg("residual"), F.max(F.abs("residual"))
            )
            total_score, mean, max_residual = summary.fillna(0).first()
            if max_residual <= threshold:
                return state.select("node", (col("score") / total_score).alias("score"))
            messages, shift = to_messages(state), mean if abs(mean) > threshold else 0.0


def _build_transition_blocks(
    links: DataFrame, busy: np.ndarray, blocks: int
) -> DataFrame:
    """Pack each block's sources, out-degrees, out-weights, targets and weighted links."""
    busy_totals = (
        links.filter(col("source").isin(busy.tolist())).groupBy("source").sum("weight")
    )
    busy_weights = np.array(
        [weight for _, weight in sorted(busy_totals.collect())], float
    )

    def partition_links(source, target, weight) -> pa.Table:
        return dealt(link_blocks(source, target, busy, blocks), source, target, weight)

    def build_block(messages: pa.Table) -> pa.Table:
        columns = opened(messages)
        order = np.argsort(columns[0])
        source, target, weight = (column[order] for column in columns)
        sources, starts, degrees = np.unique(
            source, return_index=True, return_counts=True
        )
        out_weights = np.add.reduceat(weight.view(float), starts)
        is_busy = np.isin(sources, busy)
        out_weights[is_busy] = busy_weights[np.searchsorted(busy, sources[is_busy])]
        payload = [
            sources,
            degrees,
            out_weights,
            *np.unique(target, return_inverse=True),
            weight,
        ]
        return packed([(messages["block"][0].as_py(), payload)])

    by_block = (
        in_parcels(links, partition_links).repartition(blocks, "block").groupBy("block")
    )
    return by_block.applyInArrow(build_block, PARCELS)


def _run_iteration(
    moves: DataFrame,
    busy: np.ndarray,
    blocks: int,
    damping: float,
    state: DataFrame,
    settled_below: float,
    shift: float,
) -> DataFrame:
    """Return the next state, as packed ``(node, score, residual)`` messages to sum per node."""

    def push_residuals(links: pa.Table, messages: pa.Table) -> pa.Table:
        if not len(messages):
            return packed([])
        block, (nodes, score, residual) = messages["block"][0].as_py(), summed(messages)
        residual -= shift
        pushed = np.where(np.abs(residual) > settled_below, residual, 0.0)
        # Sender -1 sorts first, so all blocks sum a replicated node's values in the same order.
        local_state = packed(
            [(block, [nodes, score + pushed, residual - pushed])], sender=-1
        )
        if not len(links):
            return local_state
        sources, degrees, out_weights, targets, target_idx, weights = opened(links)
        rates = looked_up(sources, nodes, pushed) * damping / out_weights.view(float)
        contribs = np.bincount(
            target_idx, np.repeat(rates, degrees) * weights.view(float)
        )
        targets = targets[contribs != 0]
        contribs = contribs[contribs != 0]
        outgoing = to_holders(
            busy, blocks, targets, np.zeros(len(targets)), contribs, sender=block
        )
        return pa.concat_tables([local_state, outgoing])

    return per_block(moves, state, blocks, push_residuals, PARCELS)


def _aggregate_state(messages: DataFrame, blocks: int) -> DataFrame:
    """Aggregate state messages into one row per node."""

    def sum_messages(received: pa.Table) -> pa.Table:
        state = summed(received)
        is_primary = xxhash64(state[0]) % blocks == received["block"][0].as_py()
        return pa.table(state, ["node", "score", "residual"]).filter(is_primary)

    by_block = messages.repartition(blocks, "block").groupBy("block")
    return by_block.applyInArrow(
        sum_messages, "node bigint, score double, residual double"
    )
