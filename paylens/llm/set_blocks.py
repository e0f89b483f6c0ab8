"""Find edges between the components of a neighbourhood by exact, blockwise set comparison.

A neighbourhood of similar sets can be arbitrarily large, so it is split into blocks of bounded
size. Each task compares two blocks by matrix multiplication and returns only a spanning forest,
rather than all similar pairs. A large component gets dedicated blocks, which do not need to be
compared with each other.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.arrays import column, counts_to_offsets, concat_ranges, find_run_starts
from paylens.llm.components import find_component_roots
from paylens.llm.storage import stored
from paylens.operators.joins import salted_join, shuffle_join

SHINGLES_PER_BLOCK = 500_000

# Each set counts as at least this many shingles, which bounds the number of sets in a block.
_MIN_WEIGHT = 400
_COLUMNS_PER_PRODUCT = 1024
_SHARED_FAMILY_ID = -1


def meets_jaccard_threshold(n_shared, size_a, size_b, threshold: Fraction):
    """Check whether Jaccard similarity is at least ``threshold``. Accepts columns or arrays."""
    return (
        n_shared * threshold.denominator
        >= (size_a + size_b - n_shared) * threshold.numerator
    )


def find_cross_component_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame | None:
    """Return edges ``(a, b)`` connecting all components with similar sets in a neighbourhood.

    ``members`` has ``node``, ``n_shingles``, ``component`` and ``neighbourhood`` columns.
    ``shingle_sets`` has the ``shingles`` of each ``node``. Returns None if no neighbourhood has
    more than one component.
    """
    block_plans = stored(_plan_blocks(members, block_size), "blocks")
    if block_plans.isEmpty():
        return None
    df = salted_join(members, block_plans, ["neighbourhood"])
    has_own_family = F.array_contains("families.family", F.col("component"))
    df = df.withColumn(
        "family",
        F.when(has_own_family, F.col("component")).otherwise(_SHARED_FAMILY_ID),
    )
    n_family_blocks = F.map_from_entries("families")[F.col("family")]
    own_block = F.struct(
        "family", F.pmod(F.xxhash64("node"), n_family_blocks).alias("number")
    )
    df = df.select(
        "node", "component", "neighbourhood", own_block.alias("own"), "families"
    )

    df = shuffle_join(df, shingle_sets, ["node"]).select("*", F.inline("families"))
    df = df.filter(
        (F.col("family") == _SHARED_FAMILY_ID)
        | (F.col("family") != F.col("own.family"))
    )
    block_idx = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1))
    df = df.withColumn("number", block_idx).withColumn(
        "other", F.struct("family", "number")
    )
    tile_key = F.array(F.least("own", "other"), F.greatest("own", "other"))
    df = df.select(
        "neighbourhood",
        tile_key.cast("string").alias("tile"),
        (F.col("own") <= F.col("other")).alias("is_row"),
        (F.col("own") >= F.col("other")).alias("is_column"),
        "component",
        "shingles",
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        return _find_spanning_edges(block_pair, threshold)

    tiles = df.groupBy("neighbourhood", "tile")
    return stored(
        tiles.applyInArrow(compare_blocks, "a bigint, b bigint"), "block-links"
    )


def _plan_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Plan the block groups (``families``) for each neighbourhood with multiple components.

    A component that fills at least half a block gets its own family, and the rest share one. The
    list therefore has at most two entries per block.
    """
    weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))).alias("weight")
    component_weights = members.groupBy("neighbourhood", "component").agg(weight)
    family_id = F.when(2 * F.col("weight") >= block_size, F.col("component")).otherwise(
        _SHARED_FAMILY_ID
    )
    families = component_weights.groupBy(
        "neighbourhood", family_id.alias("family")
    ).agg(
        F.ceil(F.sum("weight") / block_size).alias("n_blocks"),
        F.count("*").alias("components"),
    )
    block_plans = families.groupBy("neighbourhood").agg(
        F.collect_list(F.struct("family", "n_blocks")).alias("families"),
        F.sum("components").alias("components"),
    )
    return block_plans.filter(F.col("components") > 1).drop("components")


def _find_spanning_edges(block_pair: pa.Table, threshold: Fraction) -> pa.Table:
    sizes = pc.list_value_length(block_pair["shingles"]).to_numpy().astype(np.int64)
    is_row = column(block_pair, "is_row")
    is_column = column(block_pair, "is_column")
    shingles = pc.list_flatten(block_pair["shingles"]).to_numpy()
    n_shared = _intersection_sizes(shingles, sizes, is_row, is_column)
    row_idx, col_idx = np.nonzero(
        meets_jaccard_threshold(
            n_shared, sizes[is_row, None], sizes[is_column], threshold
        )
    )
    components, component_idx = np.unique(
        column(block_pair, "component"), return_inverse=True
    )
    roots = find_component_roots(
        len(components),
        component_idx[is_row][row_idx],
        component_idx[is_column][col_idx],
    )
    is_merged = roots != np.arange(len(roots))
    return pa.table({"a": components[roots[is_merged]], "b": components[is_merged]})


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, is_row: np.ndarray, is_column: np.ndarray
) -> np.ndarray:
    """Return the number of shingles each row set shares with each column set.

    Shingles that occur in only one set are skipped. The rest are ordered by the first set that
    contains them, so each matrix product involves few sets unless they are all similar.
    """
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    starts = find_run_starts(shingles[order])
    counts = np.diff(starts, append=len(order))
    shared_idx = np.flatnonzero(counts > 1)
    shared_idx = shared_idx[
        np.argsort(np.minimum.reduceat(set_ids, starts)[shared_idx])
    ]
    row_idx = counts_to_offsets(is_row)
    col_idx = counts_to_offsets(is_column)

    n_shared = np.zeros((row_idx[-1], col_idx[-1]), np.int64)
    for start, end in pairwise(
        [*range(0, len(shared_idx), _COLUMNS_PER_PRODUCT), len(shared_idx)]
    ):
        batch = shared_idx[start:end]
        batch_set_ids = set_ids[concat_ranges(starts[batch], counts[batch])]
        active_sets = np.flatnonzero(np.bincount(batch_set_ids))
        incidence = np.zeros((len(active_sets), len(batch)), np.float32)
        incidence[
            np.searchsorted(active_sets, batch_set_ids),
            np.repeat(np.arange(len(batch)), counts[batch]),
        ] = 1
        row_mask = is_row[active_sets]
        col_mask = is_column[active_sets]
        cells = np.ix_(row_idx[active_sets[row_mask]], col_idx[active_sets[col_mask]])
        n_shared[cells] += (incidence[row_mask] @ incidence[col_mask].T).astype(
            np.int64
        )
    return n_shared
