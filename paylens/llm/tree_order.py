"""Compute the depth-first order of arbitrary trees without collecting a large tree in one task.

An Euler tour enters and exits every node once, and each step's predecessor can be derived from the
node's parent, siblings and children. Pointer jumping then ranks the steps in a logarithmic number
of joins (Tarjan and Vishkin, 1985). No two steps ever share a predecessor, so these joins have no
hot keys. Small trees use the same algorithm in memory, one band (range of root ids) at a time.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.arrays import column, find_run_starts
from paylens.llm.storage import stored
from paylens.operators.joins import shuffle_join

NODES_PER_BAND = 1000


def depth_first_order(
    nodes: DataFrame, nodes_per_band: int = NODES_PER_BAND
) -> DataFrame:
    """Return the zero-based preorder ``position`` and ``depth`` of each ``node`` in its tree.

    ``nodes`` must be materialized and have ``node``, ``parent`` (null for a root), ``root`` and
    ``tree_size``. A tree's node ids are consecutive from its root; siblings are visited in id order.
    """
    is_small = F.col("tree_size") <= nodes_per_band
    band = F.floor(F.col("root") / nodes_per_band).alias("band")
    bands = nodes.filter(is_small).select("node", "parent", band).groupBy("band")
    small_tree_order = bands.applyInArrow(
        _traverse_in_memory, "node bigint, position bigint, depth bigint"
    )
    max_tree_size = nodes.agg(F.max("tree_size")).first()[0] or 0
    if max_tree_size <= nodes_per_band:
        return small_tree_order
    steps = stored(_build_euler_tour(nodes.filter(~is_small), nodes_per_band), "walk")
    return small_tree_order.union(_rank_by_pointer_jumping(steps, 2 * max_tree_size))


def _traverse_in_memory(trees: pa.Table) -> pa.Table:
    trees = trees.sort_by("node")
    node = column(trees, "node")
    child = np.flatnonzero(trees["parent"].is_valid().to_numpy())
    parent = np.searchsorted(node, trees["parent"].drop_null().to_numpy())
    by_parent = np.argsort(parent, kind="stable")
    child = child[by_parent]
    parent = parent[by_parent]
    first_child_idx = find_run_starts(parent)
    last_child_idx = first_child_idx + np.diff(first_child_idx, append=len(child)) - 1

    is_exit = np.arange(2 * len(node)) % 2
    predecessor = np.where(is_exit, np.arange(len(is_exit)) - 1, -1)
    predecessor[2 * child[1:]] = 2 * child[:-1] + 1
    predecessor[2 * child[first_child_idx]] = 2 * parent[first_child_idx]
    predecessor[2 * parent[last_child_idx] + 1] = 2 * child[last_child_idx] + 1

    counts = np.stack([1 - is_exit, is_exit])
    while len(active := np.flatnonzero(predecessor >= 0)):
        counts[:, active] += counts[:, predecessor[active]]
        predecessor[active] = predecessor[predecessor[active]]
    n_entered, n_exited = counts[:, ::2]
    return pa.table(
        {"node": node, "position": n_entered - 1, "depth": n_entered - n_exited - 1}
    )


def _build_euler_tour(nodes: DataFrame, nodes_per_band: int) -> DataFrame:
    """Build entry (``2 * node``) and exit (``2 * node + 1``) steps, linked through ``before``."""
    node, parent = F.col("node"), F.col("parent")
    band_keys = ["parent", "band"]
    children = nodes.filter(parent.isNotNull())
    children = children.select(
        "node", "parent", F.floor(node / nodes_per_band).alias("band")
    )
    bands = children.groupBy(*band_keys).agg(F.max("node").alias("last"))
    prev_band_last = F.lag("last").over(Window.partitionBy("parent").orderBy("band"))
    prev_in_band = F.lag("node").over(Window.partitionBy(*band_keys).orderBy("node"))
    prev_siblings = shuffle_join(
        children.withColumn("in_band", prev_in_band),
        bands.withColumn("previous", prev_band_last),
        band_keys,
    ).select("node", F.coalesce("in_band", "previous").alias("sibling"))
    last_children = bands.groupBy(parent.alias("node")).agg(
        F.max("last").alias("child")
    )

    def build_step(step_id: Column, predecessor: Column, is_entry: bool) -> Column:
        return F.struct(
            step_id.alias("step"),
            predecessor.alias("before"),
            F.lit(is_entry).cast("bigint").alias("entered"),
            F.lit(not is_entry).cast("bigint").alias("left"),
            (2 * F.col("tree_size")).alias("n_steps"),
        )

    entry_step = build_step(
        2 * node, F.coalesce(2 * F.col("sibling") + 1, 2 * parent), is_entry=True
    )
    exit_step = build_step(
        2 * node + 1, F.coalesce(2 * F.col("child") + 1, 2 * node), is_entry=False
    )
    joined = shuffle_join(nodes, prev_siblings, ["node"], "left")
    joined = shuffle_join(joined, last_children, ["node"], "left")
    return joined.select(F.inline(F.array(entry_step, exit_step)))


def _rank_by_pointer_jumping(steps: DataFrame, max_tour_length: int) -> DataFrame:
    """Rank every tour by pointer jumping, excluding finished tours from later iterations."""
    finished, jump_distance = [], 1
    while jump_distance < max_tour_length:
        finished.append(steps.filter(F.col("n_steps") <= jump_distance))
        steps = stored(
            _jump_pointers(steps.filter(F.col("n_steps") > jump_distance)), "walk"
        )
        jump_distance *= 2
    entry_steps = reduce(DataFrame.union, finished, steps).filter(
        F.col("step") % 2 == 0
    )
    return entry_steps.select(
        F.shiftright("step", 1).alias("node"),
        (F.col("entered") - 1).alias("position"),
        (F.col("entered") - F.col("left") - 1).alias("depth"),
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Add the predecessor's counts to each step and repoint it to the predecessor's predecessor."""
    predecessors = steps.select(
        F.col("step").alias("before"), F.struct("*").alias("earlier")
    )
    joined = shuffle_join(
        steps.filter(F.col("before").isNotNull()), predecessors, ["before"]
    )
    updated = joined.select(
        "step",
        "earlier.before",
        *(
            (F.col(name) + F.col(f"earlier.{name}")).alias(name)
            for name in ("entered", "left")
        ),
        "n_steps",
    )
    return updated.unionByName(steps.filter(F.col("before").isNull()))
