"""Distributed connected components using iterative local contraction.

Each task contracts its own partition of the graph, which has a bounded number of edges.
Representative nodes are re-randomized on every pass, so even a long chain shrinks by
a constant factor per pass (Łącki, Mirrokni and Włodarczyk, 2018).
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.arrays import column, mix64, collect_partition
from paylens.llm.storage import stored
from paylens.operators.joins import salted_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the materialized edges ``(a, b)`` to its ``component``'s root node."""
    parent_maps = []
    for seed in itertools.count():
        n_tasks = math.ceil(edges.count() / edges_per_task)
        if n_tasks <= 1:
            break
        stars = stored(
            _contract_partitions(edges.repartition(n_tasks, "a", "b"), seed), "stars"
        )
        parents = stars.groupBy("node").agg(
            F.min_by("component", "priority").alias("component")
        )
        parent_maps.append(stored(parents, "parents"))
        edges = stars.select(F.col("node").alias("a"), F.col("component").alias("b"))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", parent_maps[-1]),
            "b",
            parent_maps[-1],
            like=edges,
        )
        edges = stored(edges.filter(F.col("a") != F.col("b")).distinct(), "links")

    components = stored(
        _contract_partitions(edges.coalesce(1), seed).drop("priority"), "components"
    )
    for parents in reversed(parent_maps):
        components = stored(
            _relabel_nodes(parents, "component", components), "components"
        )
    return components


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component. Node ids start at 0."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root


def _contract_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-priority node reachable within its partition."""

    def contract(batches):
        if (partition := collect_partition(batches)) is None:
            return
        endpoints = np.concatenate([column(partition, "a"), column(partition, "b")])
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        priorities, indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        root = find_component_roots(len(indices), *inverse.reshape(2, -1))
        nodes = endpoints[indices]
        yield pa.record_batch(
            {"node": nodes, "component": nodes[root], "priority": priorities[root]}
        )

    return edges.mapInArrow(contract, "node bigint, component bigint, priority bigint")


def _relabel_nodes(
    df: DataFrame, node_col: str, components: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace node ids in ``node_col`` with their component ids, leaving unmatched nodes as is."""
    joined = salted_join(
        df, components.toDF(node_col, "_new"), [node_col], "left", like=like
    )
    return joined.withColumn(node_col, F.coalesce("_new", node_col)).select(*df.columns)
