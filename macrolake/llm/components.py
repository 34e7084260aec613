"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edges of a task, about, once tasks have connected what they saw of the graph.
TASK_EDGES = 100_000


def least_connected(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` points, the least index that ``pairs`` of indexes connect it to."""
    a, b = pairs.T
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, b, before[a])
        np.minimum.at(label, a, before[b])
        label = label[label]
        if (label == before).all():
            return label


def _star_edges(edges: np.ndarray) -> np.ndarray:
    """Edges that connect the same nodes as ``edges``, each to the least of them."""
    nodes, pairs = np.unique(edges, return_inverse=True)
    least = nodes[least_connected(pairs.reshape(edges.shape), len(nodes))]
    apart = nodes != least
    return np.stack([nodes[apart], least[apart]], axis=1)


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the same nodes within a task, in parts of bounded size."""
    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _star_edges(np.concatenate(held)).T], ["a", "b"])

    held, n = [], 0
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
        n += batch.num_rows
        if n >= 4 * TASK_EDGES:
            yield out()
            held, n = [], 0
    if n:
        yield out()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes in ``edges``.

    ``edges`` has whole numbers ``a`` and ``b``, in any direction and with repeats.  Tasks
    first connect what they can see of the graph.  What is left is dealt to as many tasks as
    its size asks for, and these do the same: edges that many tasks found between the same
    nodes are gone before the rounds, which would read them each time.  Then every round
    takes the smallest label among a node's neighbours and then its label's own label, so
    long chains shrink by halves.  Labels are aggregated before they are shuffled and are
    written to the checkpoint folder after every round; the graph stays in Spark.

    Edges that a Python function finds should be checkpointed before: else each task holds
    two Python workers at once, and both stay in memory for later stages.
    """
    stars = "a bigint, b bigint"
    seen = edges.select("a", "b").filter("a <> b").mapInArrow(_stars, stars).checkpoint()
    tasks = seen.count() // TASK_EDGES + 1
    seen = seen.coalesce(tasks).mapInArrow(_stars, stars).checkpoint()
    both = seen.union(seen.select("b", "a")).distinct().coalesce(tasks).checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
        "node", F.least("node", "least").alias("component")).coalesce(tasks).checkpoint()
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        own = labels.select(F.col("node").alias("target"), F.col("component").alias("next"))
        found = lower.join(own, lower["new"] == own["target"]).select(
            "node", "old", F.least("new", "next").alias("component")).coalesce(tasks).checkpoint()
        labels = found.select("node", "component")
        if not found.filter("component <> old").head(1):
            return labels
