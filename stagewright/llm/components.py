"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from stagewright.llm.frames import IntermediateStore


def connected_components(edges: DataFrame, store: IntermediateStore) -> DataFrame:
    """Return a `(node, component)` row for each node in the edges `(a, b)`, ignoring self-loops.

    `component` is an arbitrary node of the component. Each iteration labels every node with the
    lowest-ranked of itself and its neighbours, then drops edges whose endpoints share a label. The
    first iteration ranks by node id, which contracts star graphs immediately. Later iterations rank
    by a reseeded hash, which shrinks any graph by a constant factor, so even a chain converges in a
    logarithmic number of iterations.

    Every iteration is materialised. Both sides of each join are then plain scans, which lets Spark
    split the skewed partitions caused by high-degree nodes.
    """
    edges = edges.select("a", "b").filter("a != b")
    label_history = []
    for iteration in count():
        endpoints = explode(array("a", "b"))
        candidates = edges.select(endpoints.alias("node"), "a", "b").select(
            "node", endpoints.alias("choice")
        )
        rank = xxhash64("choice", lit(iteration)) if iteration else col("choice")
        labels = store(
            candidates.groupBy("node").agg(min_by("choice", rank).alias("component"))
        )
        label_history.append(labels)
        edges = store(
            edges.join(labels.toDF("a", "label_a"), "a")
            .join(labels.toDF("b", "label_b"), "b")
            .filter("label_a != label_b")
            .selectExpr(
                "least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b"
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        relabelled = labels.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = relabelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components
