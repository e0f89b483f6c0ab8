"""Exact running totals over groups that are too large for one task.

A window function sorts each group in a single task. To avoid that, each group is split into
*range buckets* on its sort column. Running totals are computed within each bucket and then offset
by the totals of the preceding buckets.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.joins import shuffle_join
from paylens.workspace import get_shuffle_parallelism, limit_fan_in

RANGE_BUCKET = "_band"

_BUCKETS_PER_TASK = 4


def with_quantile_buckets(
    df: DataFrame, column: str, like: DataFrame | None = None
) -> DataFrame:
    """Assign rows to roughly equal-sized buckets by the quantiles of a finite numeric column.

    ``like`` is a DataFrame with the same values that is cheaper to scan than ``df``. The quantiles
    are approximate, which affects only load balancing.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    values_df = limit_fan_in(df if like is None else like)
    quantiles = values_df.approxQuantile(column, probabilities, 0.5 / num_buckets)
    splits = [
        -math.inf,
        *sorted({quantile + 0.0 for quantile in quantiles} or {0.0}),
        math.inf,
    ]
    return Bucketizer(splits=splits, inputCol=column, outputCol=RANGE_BUCKET).transform(
        df
    )


def with_running_totals(
    bucketed_df: DataFrame,
    by: Sequence[str],
    order_col: str,
    measure_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive running sum ``running_<measure>`` and the group sum ``total_<measure>``.

    ``bucketed_df`` must have one row per group and ``order_col`` value, no null keys or measures,
    and a :data:`RANGE_BUCKET` column that is non-decreasing in ``order_col``.
    """
    sort_order = F.desc if descending else F.asc
    bucket_keys = [RANGE_BUCKET, *by]
    # With a nullable bucket, the join would push a filter down into one of the two branches that
    # read this DataFrame, preventing them from reusing the same scan and shuffle.
    bucketed_df = bucketed_df.withColumn(
        RANGE_BUCKET, F.coalesce(F.col(RANGE_BUCKET).cast("bigint"), F.lit(0))
    )

    group_window = Window.partitionBy(*by).orderBy(sort_order(RANGE_BUCKET))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .select(
            *bucket_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measure_cols
            ),
            *(
                F.sum(name).over(unbounded_window).alias(f"total_{name}")
                for name in measure_cols
            ),
        )
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(sort_order(order_col))
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_sums_df = bucketed_df.withColumns(
        {f"running_{name}": F.sum(name).over(running_window) for name in measure_cols}
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + F.coalesce(f"_before_{name}", F.lit(0))
        for name in measure_cols
    }
    temp_cols = (RANGE_BUCKET, *(f"_before_{name}" for name in measure_cols))
    return (
        shuffle_join(partial_sums_df, offsets_df, bucket_keys)
        .withColumns(running_totals)
        .drop(*temp_cols)
    )
