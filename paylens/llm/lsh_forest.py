"""Group near-duplicate documents with an LSH forest (Bawa, Condie and Ganesan, 2005).

Documents with identical shingle sets are collapsed into one node. Each tree sorts the nodes by
their MinHash signatures, read from a different offset. Nodes that share the first few values in a
tree form a bucket (the ``region`` column). The number of trees is chosen so that any similar pair
shares a bucket with high probability.

1. Generate candidates from each node's neighbours with the longest common prefix. The prefix length
   adapts to the bucket: short in sparse buckets, long in those with thousands of near duplicates.
   In a dense bucket each node is also paired with the hub node, which is usually the original.
2. Verify candidates against their full shingle sets and compute connected components.
3. Run an exact comparison on buckets that still span several components, to recover edges missed
   by checking only the top candidates.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.arrays import column, find_run_starts
from paylens.llm.components import connected_components
from paylens.llm.documents import DOC_KEY, to_keyed_rows, from_keyed_rows
from paylens.llm.set_blocks import (
    SHINGLES_PER_BLOCK,
    find_cross_component_edges,
    meets_jaccard_threshold,
)
from paylens.llm.shingles import SIGNATURE_VALUE, set_sketch, shingle_set
from paylens.llm.storage import stored, materialize_with_ids
from paylens.operators.joins import salted_join, shuffle_join

_ENTRY_SCHEMA = "node bigint, region bigint, size bigint, near array<struct<other: bigint, depth: bigint>>"


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``threshold``. ``miss_chance`` is the probability that a pair exactly at the
    threshold shares no bucket. Prefix lengths range from ``min_depth`` to ``max_depth`` values.
    The other settings affect only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    min_depth: int = 5
    max_depth: int = 16
    neighbours: int = 2
    block_size: int = SHINGLES_PER_BLOCK

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_chance in (0, 1).")
        if (
            min(self.shingle_words, self.neighbours) < 1
            or not 0 < self.min_depth < self.max_depth
        ):
            raise ValueError(
                "Counts must be positive, and max_depth must exceed min_depth."
            )

    @property
    def n_trees(self) -> int:
        tree_miss_prob = max(1 - self.threshold**self.min_depth, self.miss_chance)
        return math.ceil(math.log(self.miss_chance) / math.log(tree_miss_prob))

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def group_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the id of the earliest document in the connected component. ``kept`` is true
    for that document, including any duplicate rows of it. Texts without words never match, and long
    texts are not truncated. Null ids sort last, and ties on id are broken by a hash of the text.
    Extra columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(to_keyed_rows(docs), config).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group, keeping the earliest document."""
    rows = to_keyed_rows(docs)
    kept_counts = (
        _assign_duplicate_groups(rows, config).filter("kept").groupBy(*DOC_KEY).count()
    )
    rows = shuffle_join(rows, stored(kept_counts, "kept-documents"), DOC_KEY)
    deduplicated = rows.filter(F.col("count") > 1).dropDuplicates(DOC_KEY)
    return from_keyed_rows(
        rows.filter(F.col("count") == 1).unionByName(deduplicated), docs
    )


def _assign_duplicate_groups(rows: DataFrame, config: LshForestConfig) -> DataFrame:
    n_hashes = max(config.n_trees * config.min_depth, config.max_depth)
    sketch = set_sketch("text", config.shingle_words, n_hashes).alias("sketch")
    sketches = rows.select(*DOC_KEY, "row.doc_id", sketch).select(
        *DOC_KEY, "doc_id", "sketch.*"
    )
    sketches = stored(sketches, "sketches")
    document = F.struct(*DOC_KEY, "doc_id")
    nodes = sketches.filter(F.col("n_shingles") > 0).groupBy("digest", "n_shingles")
    nodes = nodes.agg(
        F.min(document).alias("earliest"), F.first("signature").alias("signature")
    )
    nodes = materialize_with_ids(nodes, "node", "distinct-sets")

    components = _find_components(rows, nodes, config)
    linked = shuffle_join(nodes.select("node", "earliest"), components, ["node"])
    canonical = stored(
        linked.groupBy("component").agg(F.min("earliest").alias("winner")), "winners"
    )
    canonical = salted_join(components, canonical, ["component"])
    canonical = shuffle_join(nodes, canonical, ["node"], "left")
    canonical = canonical.select(
        "digest", F.coalesce("winner", "earliest").alias("winner")
    )
    canonical = stored(canonical, "winners-of-sets")

    assigned = salted_join(sketches.drop("signature"), canonical, ["digest"], "left")
    canonical_doc = F.coalesce("winner", document)
    return assigned.select(
        *DOC_KEY,
        "doc_id",
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc == document).alias("kept"),
    )


def _find_components(
    rows: DataFrame, nodes: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    entries = stored(_build_tree_entries(nodes, config), "forest")
    sets = stored(_build_shingle_sets(rows, nodes, entries, config), "shingle-sets")
    pairs = _pair_prefix_neighbours(entries, config).union(
        _pair_with_hub_nodes(entries, config)
    )
    edges = stored(_verify_candidate_pairs(pairs, sets, config), "confirmed-links")
    components = connected_components(edges)
    unresolved = _find_unresolved_nodes(entries, components, sets, config)
    missed = find_cross_component_edges(
        unresolved, sets, config.exact_threshold, config.block_size
    )
    return components if missed is None else connected_components(edges.union(missed))


def _build_tree_entries(nodes: DataFrame, config: LshForestConfig) -> DataFrame:
    """Sort the nodes once per tree and keep the entries that may share a bucket."""
    tree = F.col("tree")
    min_depth = config.min_depth
    neighbours = config.neighbours

    def slice_signature(start: Column, count: int) -> Column:
        item_size = SIGNATURE_VALUE.itemsize
        return F.substring("circle", start * item_size + 1, count * item_size)

    def scan_batches(batches):
        for batch in batches:
            yield _scan_sorted_batch(batch, min_depth, neighbours)

    entries = nodes.select("node", F.concat("signature", "signature").alias("circle"))
    entries = entries.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(config.n_trees - 1)))
    )
    entries = entries.select(
        F.xxhash64(tree, slice_signature(tree * min_depth, min_depth)).alias("region"),
        slice_signature((tree + 1) * min_depth, config.max_depth - min_depth).alias(
            "branch"
        ),
        "node",
    )
    trees = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    return trees.mapInArrow(scan_batches, _ENTRY_SCHEMA)


def _scan_sorted_batch(
    entries: pa.RecordBatch, min_depth: int, neighbours: int
) -> pa.RecordBatch:
    """Drop singleton buckets from a sorted batch; add neighbours and the in-batch bucket ``size``.

    The first and last buckets may continue in another batch, so they are always kept.
    """
    bucket_ids = column(entries, "region")
    bucket_sizes = np.diff(find_run_starts(bucket_ids), append=len(bucket_ids))
    sizes = np.repeat(bucket_sizes, bucket_sizes)
    mask = (sizes > 1) | (bucket_ids == bucket_ids[0]) | (bucket_ids == bucket_ids[-1])
    entries = entries.filter(mask)
    nearest = _find_subtree_neighbours(entries, min_depth, neighbours)
    return pa.record_batch(
        {
            "node": entries["node"],
            "region": entries["region"],
            "size": sizes[mask],
            "near": nearest,
        }
    )


def _find_subtree_neighbours(
    entries: pa.RecordBatch, min_depth: int, neighbours: int
) -> pa.Array:
    """Return each entry's nearest neighbours in its subtree, with the common prefix ``depth``.

    Uses the deepest subtree with at least ``neighbours`` other entries, or else the whole bucket.
    """
    node_ids = column(entries, "node")
    bucket_ids = column(entries, "region")
    branches = np.frombuffer(b"".join(entries["branch"].to_pylist()), SIGNATURE_VALUE)
    branches = branches.reshape(len(node_ids), -1)
    prefix_lengths = np.logical_and.accumulate(
        branches[1:] == branches[:-1], axis=1
    ).sum(axis=1)
    adjacent_depths = np.where(
        bucket_ids[1:] == bucket_ids[:-1], min_depth + prefix_lengths, 0
    )

    windows = sliding_window_view(np.pad(adjacent_depths, neighbours), 2 * neighbours)
    sides = (windows[:, neighbours - 1 :: -1], windows[:, neighbours:])
    depths = np.hstack([np.minimum.accumulate(side, axis=1) for side in sides])
    shifts = np.concatenate(
        [-np.arange(1, neighbours + 1), np.arange(1, neighbours + 1)]
    )
    subtree_depth = np.maximum(np.sort(depths, axis=1)[:, -neighbours], min_depth)
    entry_idx, neighbour_idx = np.nonzero(depths >= subtree_depth[:, None])
    fields = [
        node_ids[entry_idx + shifts[neighbour_idx]],
        depths[entry_idx, neighbour_idx],
    ]
    offsets = np.searchsorted(entry_idx, np.arange(len(node_ids) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["other", "depth"])
    )


def _build_shingle_sets(
    rows: DataFrame, nodes: DataFrame, entries: DataFrame, config: LshForestConfig
) -> DataFrame:
    candidates = shuffle_join(nodes, entries.select("node").distinct(), ["node"])
    candidates = candidates.select("node", *(f"earliest.{name}" for name in DOC_KEY))
    texts = shuffle_join(rows, candidates, DOC_KEY).select("node", "text").distinct()
    return texts.select(
        "node", shingle_set("text", config.shingle_words).alias("shingles")
    )


def _pair_prefix_neighbours(entries: DataFrame, config: LshForestConfig) -> DataFrame:
    """Pair each node with its top neighbours by common prefix length summed over all trees."""
    pairs = (
        entries.select("node", "near")
        .repartition("node")
        .select("node", F.inline("near"))
    )
    pairs = pairs.groupBy("node", "other").agg(F.sum("depth").alias("depth"))
    ranked = F.sort_array(F.collect_list(F.struct("depth", "other")), asc=False)
    top_k = pairs.groupBy("node").agg(
        F.slice(ranked, 1, config.neighbours).alias("best")
    )
    return top_k.select("node", F.explode("best.other").alias("other"))


def _pair_with_hub_nodes(entries: DataFrame, config: LshForestConfig) -> DataFrame:
    """Pair each node in a dense bucket with the hub of its largest bucket.

    A bucket's hub is the member whose dense buckets have the largest total size.
    """
    dense_entries = entries.filter(F.col("size") > config.neighbours + 1)
    nodes = dense_entries.groupBy("node").agg(
        F.sum("size").alias("company"),
        F.collect_list("region").alias("regions"),
        F.max(F.struct("size", "region"))["region"].alias("region"),
    )
    nodes = stored(nodes, "crowded-nodes")
    hubs = nodes.withColumn("region", F.explode("regions")).groupBy("region")
    hubs = hubs.agg(F.max(F.struct("company", "node"))["node"].alias("other"))
    largest_buckets = nodes.select("node", "region")
    return salted_join(largest_buckets, stored(hubs, "centres"), ["region"]).select(
        "node", "other"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, config: LshForestConfig
) -> DataFrame:
    endpoints = F.least("node", "other").alias("a"), F.greatest("node", "other").alias(
        "b"
    )
    pairs = stored(
        pairs.select(*endpoints).filter(F.col("a") != F.col("b")).distinct(),
        "candidates",
    )
    joined = salted_join(pairs, sets.toDF("a", "set_a"), ["a"])
    joined = salted_join(joined, sets.toDF("b", "set_b"), ["b"], like=pairs)
    intersection = F.array_intersect("set_a", "set_b")
    sizes = (
        F.size(set_col).cast("bigint") for set_col in (intersection, "set_a", "set_b")
    )
    return joined.filter(
        meets_jaccard_threshold(*sizes, config.exact_threshold)
    ).select("a", "b")


def _find_unresolved_nodes(
    entries: DataFrame, components: DataFrame, sets: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Return the nodes that may have an edge to another component in one of their buckets.

    Overlapping multi-component buckets are merged into a ``neighbourhood``, so that each pair is
    compared once rather than once per tree.
    """
    nodes = shuffle_join(
        _prune_unmatchable_nodes(sets, config), components, ["node"], "left"
    )
    nodes = stored(
        nodes.withColumn("component", F.coalesce("component", "node")), "linkable-nodes"
    )
    entries = entries.select("region", "node")
    matchable_entries = shuffle_join(entries, nodes, ["node"])
    buckets = matchable_entries.groupBy("region").agg(
        F.min("node").alias("b"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    mixed_buckets = stored(
        buckets.filter("is_mixed").select("region", "b"), "mixed-regions"
    )
    overlaps = salted_join(matchable_entries, mixed_buckets, ["region"], like=entries)
    overlaps = overlaps.select(F.col("node").alias("a"), "b").distinct()
    neighbourhoods = connected_components(stored(overlaps, "overlaps"))
    unresolved = shuffle_join(
        nodes, neighbourhoods.toDF("node", "neighbourhood"), ["node"]
    )
    return stored(unresolved, "unsettled-nodes")


def _prune_unmatchable_nodes(sets: DataFrame, config: LshForestConfig) -> DataFrame:
    """Drop nodes that share too few shingles with other nodes to reach the similarity threshold.

    This removes the many documents that fall into a dense bucket only through shared boilerplate.
    """
    shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unshared = (
        counts.filter(F.col("n") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    sizes = sets.select("node", F.size("shingles").cast("bigint").alias("n_shingles"))
    size = F.col("n_shingles")
    n_shared = size - F.coalesce("n_private", F.lit(0))
    nodes = shuffle_join(sizes, unshared, ["node"], "left")
    return nodes.filter(
        meets_jaccard_threshold(n_shared, size, n_shared, config.exact_threshold)
    ).drop("n_private")
