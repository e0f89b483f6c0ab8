"""Measure feature drift between a model's training data and its scoring requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.fields import all_finite_sql
from paylens.operators.running import with_running_totals, with_quantile_buckets
from paylens.sources.tables import create_local_dataframe
from paylens.workspace import checkpoint


def input_drift(
    training: DataFrame, requests: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Compute usable and out-of-range request counts and the drift distance for each input.

    ``training`` holds a ``weight`` per ``input_name`` and ``value``. A request value is usable if
    it is finite. ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum difference
    between the two empirical CDFs. Metrics are null when a dataset they depend on has no values.
    """
    name_col, value = "input_name", F.col("value")
    request_values = requests.select(
        *(F.col(column).cast("double") for column in input_cols)
    )
    request_values = request_values.unpivot([], None, name_col, "value")
    finite_value = F.when(F.expr(all_finite_sql(["value"])), value).alias("value")
    placeholders = create_local_dataframe(
        training.sparkSession,
        [(column, None, 0, 0) for column in input_cols],
        f"{name_col} string, value double, trained bigint, asked bigint",
    )
    combined = placeholders.union(training.select(name_col, value, "weight", F.lit(0)))
    combined = combined.union(
        request_values.select(name_col, finite_value, F.lit(0), F.lit(1))
    )
    count_cols = ["trained", "asked"]
    counts = checkpoint(
        combined.groupBy(name_col, "value").agg(
            *(F.sum(c).alias(c) for c in count_cols)
        )
    )

    cumulative = with_quantile_buckets(counts.filter(value.isNotNull()), "value")
    cumulative = with_running_totals(cumulative, [name_col], "value", count_cols)
    cumulative = cumulative.unionByName(
        counts.filter(value.isNull()), allowMissingColumns=True
    )

    def count_requests(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("asked")).otherwise(0))

    def count_out_of_range(condition: Column) -> Column:
        return F.when(F.sum("trained") > 0, count_requests(condition))

    training_rows_below = F.col("running_trained") - F.col("trained")
    cdfs = [F.try_divide(f"running_{c}", f"total_{c}") for c in count_cols]
    return cumulative.groupBy(name_col).agg(
        F.sum("trained").alias("training_rows"),
        count_requests(value.isNotNull()).alias("usable"),
        count_requests(value.isNull()).alias("unusable"),
        count_out_of_range(F.col("running_trained") == 0).alias("below_range"),
        count_out_of_range(training_rows_below == F.col("total_trained")).alias(
            "above_range"
        ),
        F.max(F.abs(cdfs[0] - cdfs[1])).alias("distance"),
    )
