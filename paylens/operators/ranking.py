"""Top-k ranking and exact row numbering without moving a whole table to a single partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.workspace import checkpoint, limit_fan_in

# Expected number of sampled rows that fall within the limit when estimating a cutoff.
_CUTOFF_SAMPLE_ROWS = 200


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with a 1-based ``rank_no``.

    Intended for small ``k``. Each task emits only its local top ``k`` rows per group.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in by]
    ranked_df = df.select(*by, rank.alias("rank_no"), *other_cols)
    return ranked_df.filter(F.col("rank_no") <= k) if by else ranked_df


def with_row_index(
    df: DataFrame, order_by: Sequence[Column], index_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``index_col``, a 0-based row index in the given order within each group.

    Range partitioning spreads the rows evenly, even within a large group or a run of ties. A row's
    index is its position in its partition plus the group's row count in all preceding partitions.
    """
    sorted_df = checkpoint(
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*by, *order_by, "_source")
        .select(
            *df.columns,
            F.struct(F.spark_partition_id().alias("_number"), *by).alias("_slice"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    running_window = Window.partitionBy(*(f"_slice.{key}" for key in by)).orderBy(
        "_slice._number"
    )
    preceding_count = F.sum("size").over(running_window) - F.col("size")
    offsets_df = (
        sorted_df.groupBy("_slice")
        .agg(F.count("*").alias("size"), F.min("_place").alias("start"))
        .select("_slice", (preceding_count - F.col("start")).alias("_shift"))
    )
    row_index = F.col("_place") + F.col("_shift")
    return sorted_df.join(offsets_df, "_slice").select(
        *df.columns, row_index.alias(index_col)
    )


def take_ordered(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order of ``columns``, nulls last.

    Scales to any ``limit``, unlike ``orderBy().limit()``, which sends ``limit`` rows from every
    task to a single one. Rows are prefiltered on the leading sort column and then indexed.
    """
    if limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}.")
    if df.count() <= limit:
        return df
    candidates_df = _prefilter_by_cutoff(df, columns[0], limit)
    order_by = [F.asc_nulls_last(name) for name in columns]
    return (
        with_row_index(candidates_df, order_by, "_row")
        .filter(F.col("_row") < limit)
        .drop("_row")
    )


def _prefilter_by_cutoff(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return a superset of the first ``limit`` rows, using a sampled cutoff verified by a count."""
    fraction = min(1.0, _CUTOFF_SAMPLE_ROWS / limit)
    padded_sample_size = math.ceil(
        _CUTOFF_SAMPLE_ROWS + 5 * math.sqrt(_CUTOFF_SAMPLE_ROWS)
    )
    sample_df = (
        df.select(column).filter(F.col(column).isNotNull()).sample(fraction, seed=0)
    )
    lowest_df = limit_fan_in(sample_df).orderBy(column).limit(padded_sample_size)
    cutoff = lowest_df.agg(F.max(column)).first()[0]
    candidates_df = df.filter(F.col(column) <= F.lit(cutoff))
    return candidates_df if candidates_df.count() >= limit else df
