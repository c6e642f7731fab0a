"""Helpers for collecting Spark SQL metrics from a job's physical plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame

from carrel.operators.joins import estimated_bytes
from carrel.storage.scratch import Scratch


@contextmanager
def watching_metric(name: str) -> Iterator[tuple[list[tuple[str, int]], list[int]]]:
    """Collect ``(plan node, metric value)`` pairs and byte sizes for the block's scratch tables."""
    original_store = Scratch.store
    metrics = []
    sizes = []

    def store_with_metrics(scratch: Scratch, df: DataFrame) -> DataFrame:
        stored_df = original_store(scratch, df)
        sizes.append(estimated_bytes(stored_df))
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        metrics.extend(_metric_values(plan, name))
        return stored_df

    with patch.object(Scratch, "store", store_with_metrics):
        yield metrics, sizes


def _metric_values(plan, name: str) -> Iterator[tuple[str, int]]:
    node_name = plan.nodeName()
    children = plan.children()
    if plan.metrics().contains(name):
        yield node_name, plan.metrics().apply(name).value()
    if node_name == "AdaptiveSparkPlan":
        yield from _metric_values(plan.executedPlan(), name)
    elif node_name.endswith("QueryStage"):
        yield from _metric_values(plan.plan(), name)
    for index in range(children.size()):
        yield from _metric_values(children.apply(index), name)
