"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    xxhash64,
)

from carrel.functions.columns import explode_symmetric_pairs
from carrel.operators.joins import lookup
from carrel.storage.scratch import Scratch

# Real-world graphs contract fastest around their hubs, so the first steps favour high-degree nodes.
_DEGREE_PRIORITY_STEPS = 3
# Number of additional parent pointers to follow beyond each node's own parent.
_EXTRA_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node of the distinct undirected edges ``(a, b)``.

    Each component is labelled with the id of one of its nodes. In each step, every node merges
    with its highest-priority neighbour, and the groups become the nodes of the next step. Random
    priorities shrink the graph by a constant factor, so even one long chain takes a logarithmic
    number of steps. ``edges`` is read more than once and should be materialized.
    """
    step_labels, result_scratch = [], Scratch(keep=1)
    with Scratch(keep=2) as temp_scratch, Scratch() as label_scratch:
        while not step_labels or not edges.isEmpty():
            parents = temp_scratch.store(_choose_parents(edges, step=len(step_labels)))
            step_labels.append(label_scratch.store(_follow_parents(parents)))
            edges = temp_scratch.store(_contract_edges(step_labels[-1], edges))

        components = step_labels.pop()
        if not step_labels:
            return result_scratch.store(components)
        for labels in reversed(step_labels):
            components = result_scratch.store(_relabel(labels, components))
        return components


def _choose_parents(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the highest-priority node among itself and its neighbours."""
    directed_edges = edges.select(
        explode_symmetric_pairs("a", "b").alias("node", "choice")
    )
    random_priority = xxhash64(lit(step), "choice") / 2.0**64
    priority = (
        random_priority + count("*")
        if step < _DEGREE_PRIORITY_STEPS
        else random_priority
    )
    priorities = directed_edges.groupBy("choice").agg(priority.alias("priority"))
    return (
        lookup(directed_edges, priorities, "choice", "inner")
        .unionByName(priorities.withColumn("node", col("choice")))
        .groupBy("node")
        .agg(max_by("choice", "priority").alias("component"))
    )


def _follow_parents(parents: DataFrame) -> DataFrame:
    labels = parents
    for _ in range(_EXTRA_HOPS):
        labels = _relabel(labels, parents)
    return labels


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Remap component labels using ``label_mapping``, leaving unmatched labels unchanged."""
    joined_df = lookup(
        labels, label_mapping.toDF("component", "merged_into"), "component"
    )
    return joined_df.select(
        "node", coalesce("merged_into", "component").alias("component")
    )


def _contract_edges(labels: DataFrame, edges: DataFrame) -> DataFrame:
    joined_df = lookup(edges, labels.toDF("a", "group_a"), "a", "inner")
    joined_df = lookup(
        joined_df, labels.toDF("b", "group_b"), "b", "inner", skewed_like=edges
    )
    return (
        joined_df.filter(col("group_a") != col("group_b"))
        .select(
            least("group_a", "group_b").alias("a"),
            greatest("group_a", "group_b").alias("b"),
        )
        .distinct()
    )
