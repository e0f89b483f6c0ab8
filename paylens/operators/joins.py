"""Equi-joins that handle data skew by broadcasting or salting."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from paylens.sources.tables import create_local_dataframe
from paylens.workspace import get_shuffle_parallelism

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SLICE = 100_000

_BYTES_PER_VALUE = 16
_SLICES_PER_TASK = 4
_SAMPLED_ROWS_PER_SLICE = 100

# A key bitmap has at most 2^21 rows, each holding a 64-bit word and its index.
_BITMAP_WORD_BITS = 21


def balanced_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast ``partners`` if its measured size is within the limit, or else use a salted join."""
    if measure_bytes(partners) <= max_broadcast_bytes:
        return rows.join(F.broadcast(partners), list(keys), how)
    return salted_join(rows, partners, keys, how)


def shuffle_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, for when both sides grow with the data and must not be broadcast.

    Without the hint, Spark relies on a size estimate that can be 100x too low for a few columns
    of a wide Parquet table. Inputs already partitioned by the join keys are not reshuffled.
    """
    return rows.join(partners.hint("merge"), list(keys), how)


def measure_bytes(rows: DataFrame) -> int:
    """Scan a DataFrame to estimate its in-memory size in bytes."""
    return rows.agg(F.sum(row_bytes(rows))).first()[0] or 0


def row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    return _value_bytes(F.struct(*rows.columns), rows.schema)


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys on whichever side is skewed.

    For each key, every pair of left and right salt buckets (slices) is joined in exactly one
    task, so the result equals that of a plain join. Null keys never match but are salted too.
    ``like`` is a proxy for hot key detection, with the same keys as ``rows`` but cheaper to scan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    for key in keys:
        partners = partners.filter(F.col(key).isNotNull())
    hot_keys = _find_hot_keys(
        rows if like is None else like, partners, keys, rows_per_slice
    )
    if hot_keys is None:
        return shuffle_join(rows, partners, keys, how)

    left = _slice(rows, hot_keys, keys, own="_row", other="_partner")
    right = _slice(partners, hot_keys, keys, own="_partner", other="_row")
    right = right.drop("_row_slices", "_partner_slices").withColumn(
        "_matched", F.lit(True)
    )
    joined = shuffle_join(left, right, [*keys, "_row_slice", "_partner_slice"], how)
    # A key salted on the right always has a match, so drop unmatched rows caused by empty buckets.
    is_valid = F.col("_matched").isNotNull() | (F.col("_partner_slices") == 1)
    non_key_cols = [
        name for name in rows.columns + partners.columns if name not in keys
    ]
    return joined.filter(is_valid).select(*keys, *non_key_cols)


def flag_possible_matches(
    rows: DataFrame, key: Column, lookup: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose key may be in the single-column ``lookup``, without shuffling ``rows``.

    This is a single-hash Bloom filter: each lookup key sets one bit in a broadcast bitmap whose
    size is bounded regardless of the key count. Collisions cause false positives, so the flag
    only identifies candidates for an exact join. False positives are rare up to about ten million
    keys. Both key columns must have the same type.
    """

    def get_word_index(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 64 - _BITMAP_WORD_BITS).alias(
            "_word"
        )

    def get_bit_mask(value: Column) -> Column:
        bit_index = F.xxhash64(value).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    bitmap = lookup.groupBy(get_word_index(lookup[0])).agg(
        F.bit_or(get_bit_mask(lookup[0])).alias("_bits")
    )
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(get_bit_mask(key)) != 0
    joined = rows.select("*", get_word_index(key)).join(
        F.broadcast(bitmap), "_word", "left"
    )
    return joined.withColumn(flag_col, is_set).drop("_word", "_bits")


def _find_hot_keys(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame | None:
    """Return the hot keys and their salt bucket counts per side, or None if there are none.

    Sizes are estimated from a sample, or from file statistics for tiny tables; errors affect only
    load balancing. The number of keys is capped in proportion to the shuffle parallelism: any key
    beyond the cap holds less than one task's share of the rows.
    """
    if all(
        _estimated_bytes(df) < rows_per_slice * _BYTES_PER_VALUE
        for df in (rows, partners)
    ):
        return None
    spark = rows.sparkSession
    max_slices = _SLICES_PER_TASK * get_shuffle_parallelism(spark)
    sampled_per_slice = min(rows_per_slice, _SAMPLED_ROWS_PER_SLICE)
    key_struct = F.struct(*keys).alias("_key")
    is_left = F.col("is_row")
    combined = rows.select(*keys, F.lit(True).alias("is_row"))
    combined = combined.union(partners.select(*keys, F.lit(False)))
    key_counts = (
        combined.sample(sampled_per_slice / rows_per_slice, seed=0)
        .groupBy(key_struct)
        .agg(
            F.count_if(is_left).alias("_row_slices"),
            F.count_if(~is_left).alias("_partner_slices"),
        )
    )
    size = F.greatest("_row_slices", "_partner_slices")
    hot_keys = (
        key_counts.filter(size > sampled_per_slice)
        .orderBy(size.desc())
        .limit(max_slices)
        .collect()
    )
    if not hot_keys:
        return None
    log.info("Slicing %d hot values of %s", len(hot_keys), ", ".join(keys))

    def count_slices(sample_count: int) -> int:
        return min(max_slices, max(1, math.ceil(sample_count / sampled_per_slice)))

    salt_plan = [
        (key.asDict(recursive=True), *map(count_slices, counts))
        for key, *counts in hot_keys
    ]
    return create_local_dataframe(spark, salt_plan, key_counts.schema)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _slice(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side.

    The salt is a hash of the row and its input partition ID. This spreads even exact duplicates
    and keeps the assignment deterministic across task retries.
    """
    joined = df.withColumn("_key", F.struct(*keys)).join(
        F.broadcast(hot_keys), "_key", "left"
    )
    joined = joined.drop("_key").fillna(1, ["_row_slices", "_partner_slices"])
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    salted = joined.withColumn(f"{own}_slice", F.pmod(row_hash, F.col(f"{own}_slices")))
    other_salts = F.sequence(F.lit(0), F.col(f"{other}_slices") - 1)
    return salted.withColumn(f"{other}_slice", F.explode(other_salts))


def _value_bytes(value: Column, dtype: DataType) -> Column:
    base_bytes = F.lit(_BYTES_PER_VALUE).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in dtype),
            base_bytes,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = F.aggregate(
            value, base_bytes, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
        return F.coalesce(array_bytes, base_bytes)
    if isinstance(dtype, (StringType, BinaryType)):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return base_bytes
