"""Bin-pack document chunks into as few training sequences as possible, without splitting chunks.

The packing plan is computed for the whole corpus from its length histogram. Chunks of equal length
are interchangeable, so a chunk's length and its rank within that length determine its slot.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.arrays import counts_to_offsets
from paylens.llm.documents import columns_to_struct
from paylens.llm.packing_plan import Layout, plan_layouts
from paylens.llm.storage import broadcast, materialize_with_ids
from paylens.operators.joins import shuffle_join
from paylens.workspace import get_shuffle_parallelism

SEQUENCE_CAPACITY = 2048


def pack_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    groups: int = 384,
    small_shares: Sequence[float] = (1 / 4, 1 / 3),
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk based on its ``length``.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Every row is packed,
    including duplicates. A length that is null, below 1 or above the capacity raises ``ValueError``.
    Empty input produces empty output. Extra columns are preserved, but existing ``sequence_id`` and
    ``offset`` columns are overwritten.

    More ``groups`` waste fewer tokens on rounding but take longer to plan. The best cutoff between
    small and large chunks depends on the length distribution, so :func:`plan_layouts` is run for
    each of ``small_shares`` and the plan with the fewest sequences is used.
    """
    if groups < 1 or not all(0 <= share <= 1 for share in small_shares):
        raise ValueError(
            "groups must be positive, and small_shares must lie in [0, 1]."
        )
    chunks = chunks.drop("sequence_id", "offset")
    rows = chunks.select(
        F.col("length").cast("bigint"), columns_to_struct(chunks).alias("row")
    )
    rows = materialize_with_ids(rows, "row_id", "pieces")
    histogram = _build_length_histogram(rows, capacity)
    plans = (plan_layouts(histogram, groups, share) for share in small_shares)
    best_plan = min(plans, key=lambda layouts: sum(layout.count for layout in layouts))
    slot_index = broadcast(chunks.sparkSession, _SlotIndex(best_plan, capacity))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        slots = slot_index.value.find(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    packed = _rank_within_lengths(rows).select(
        "row", assign_slot("length", "rank").alias("place")
    )
    return packed.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_length_histogram(rows: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    return histogram


def _rank_within_lengths(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting the window since lengths can be very skewed."""
    salted_key = ["length", "slice"]
    rows = rows.withColumn(
        "slice",
        F.pmod(F.xxhash64("row_id"), get_shuffle_parallelism(rows.sparkSession)),
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - F.col(
        "count"
    )
    offsets = (
        rows.groupBy(*salted_key).count().select(*salted_key, offset.alias("earlier"))
    )
    row_number = F.row_number().over(Window.partitionBy(*salted_key).orderBy("row_id"))
    joined = shuffle_join(rows.withColumn("number", row_number), offsets, salted_key)
    return joined.withColumn("rank", F.col("earlier") + F.col("number") - 1)


class _SlotIndex:
    """Run-length encoded index of the slots in a packing plan, sorted by length."""

    def __init__(self, layouts: list[Layout], capacity: int):
        runs, sequence_id = [], 0
        for layout in layouts:
            offset = 0
            for length, copies in layout.contents:
                runs.append(
                    (length, sequence_id, offset, copies, layout.count * copies)
                )
                offset += length * copies
            sequence_id += layout.count
        run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        lengths, self._sequences, self._offsets, self._copies, run_sizes = run_table.T
        self._run_starts = counts_to_offsets(run_sizes)
        self._length_starts = self._run_starts[
            np.searchsorted(lengths, np.arange(capacity + 1))
        ]

    def find(self, length: np.ndarray, rank: np.ndarray) -> list[np.ndarray]:
        """Return the sequence id and offset of the ``rank``-th slot of each length."""
        slot = self._length_starts[length] + rank
        run = np.searchsorted(self._run_starts, slot, "right") - 1
        sequence_idx, copy_idx = np.divmod(
            slot - self._run_starts[run], self._copies[run]
        )
        return [
            self._sequences[run] + sequence_idx,
            self._offsets[run] + copy_idx * length,
        ]
