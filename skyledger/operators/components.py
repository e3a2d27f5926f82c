"""Connected components by iterative graph contraction.

Each pass range-partitions the edges by node id. Each task contracts its local components, and the
contracted nodes shared between tasks form the smaller graph for the next pass. When nearby ids are
close in the graph, as on a grid, one pass does almost all the work. In any graph, choosing the roots at
random gives a logarithmic number of passes (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). No task needs to hold an entire component, however large.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

EDGES_PER_TASK = 2_000_000


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest id in its component, given edges ``src`` to ``dst``."""
    parent = np.arange(n_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent


def _contract_components(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to a randomly chosen ``root`` of its partition-local component."""
    if not (edge_batches := list(batches)):
        return
    edges = pa.Table.from_batches(edge_batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    rank = np.random.default_rng(seed).permutation(len(nodes))
    parent = min_component_labels(len(nodes), *rank[endpoints].reshape(2, -1))
    yield pa.record_batch(
        [nodes, nodes[np.argsort(rank)][parent[rank]]], ["node", "root"]
    )


def label_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component`` for each ``node``: a node id shared by all nodes connected through ``edges`` (``a``, ``b``)."""
    labelled = nodes.withColumn("component", F.col("node"))
    min_partitions = nodes.sparkSession.sparkContext.defaultParallelism
    layers = []
    while n_edges := (edges := materialize(edges)).count():
        n_partitions = max(
            math.ceil(n_edges / edges_per_task), 1 if layers else min_partitions
        )
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        partitioned = (
            edges.repartition(1)
            if n_partitions == 1
            else symmetric_edges.repartitionByRange(n_partitions, "a", "b")
        )
        roots = materialize(
            partitioned.mapInArrow(
                partial(_contract_components, len(layers)), "node bigint, root bigint"
            )
        )
        layers.append(roots.groupBy("node").agg(F.min("root").alias("label")))
        if n_partitions == 1:
            break
        edges = (
            roots.join(layers[-1], "node")
            .filter("root != label")
            .selectExpr("root AS a", "label AS b")
            .distinct()
        )
    if not layers:
        return labelled
    # Later layers are smaller, so compose the label mappings from last to first.
    labels = layers.pop()
    while layers:
        labels = _relabel(layers.pop(), "label", labels)
    return _relabel(labelled, "component", labels)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.selectExpr(f"node AS {column}", "label AS _label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
