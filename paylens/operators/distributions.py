"""Full-table statistics for histograms, box plots and density plots.

Each exact operator scans its input once to build a frequency table and derives its results
from those counts. Null, NaN and infinite values are excluded.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.fields import all_finite_sql
from paylens.functions.groups import GROUP, build_group_key, expand_group_key
from paylens.functions.quoting import identifier
from paylens.operators.joins import balanced_join, salted_join
from paylens.operators.running import with_running_totals, with_quantile_buckets
from paylens.sources.tables import create_local_dataframe
from paylens.workspace import checkpoint, limit_fan_in

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MAX_VALUES_PER_TASK = 100_000

_MAX_AUTOMATIC_BINS = 50
_WHISKER_IQR_MULTIPLIER = 1.5
_GRID_MARGIN_BANDWIDTHS = 3
_NEGLIGIBLE_KERNEL_MEAN = 1e-30


def histogram(df: DataFrame, column: str, bins: int | None = 100) -> DataFrame:
    """Count values in equal-width bins between the minimum and maximum, including empty bins.

    The last bin includes its upper edge. With ``bins=None`` the bin count follows the
    Freedman-Diaconis rule. A constant column yields one bin, and empty input yields no rows.
    """
    if bins is not None and bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}.")
    spark = df.sparkSession
    counts = _compute_frequencies(df, value=F.col(column).cast("double"))
    stats = counts.agg(F.min("value"), F.max("value"), F.sum("weight"), F.count("*"))
    min_value, max_value, total_count, distinct_count = stats.first()
    if distinct_count == 0:
        return create_local_dataframe(
            spark, [], "bin int, low double, high double, payments bigint"
        )
    span = max_value - min_value
    if distinct_count == 1:
        bins = 1
    elif bins is None:
        quartiles = _compute_quartiles(
            counts, few_values=distinct_count <= MAX_VALUES_PER_TASK
        ).first()
        bins = _choose_bin_count(total_count, span, quartiles.q3 - quartiles.q1)

    bin_index = F.least(
        F.floor((F.col("value") - min_value) * bins / (span or 1.0)), F.lit(bins - 1)
    )
    empty_bins = spark.range(0, bins, 1, 1).select("id", F.lit(0))
    return (
        counts.select(bin_index.alias("bin"), "weight")
        .union(empty_bins)
        .groupBy("bin")
        .agg(
            (min_value + F.col("bin") * span / bins).alias("low"),
            (min_value + (F.col("bin") + 1) * span / bins).alias("high"),
            F.sum("weight").alias("payments"),
        )
        .withColumn("bin", F.col("bin").cast("int"))
    )


def box_stats(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute exact quartiles, Tukey whiskers (1.5 IQR) and the outlier count per group."""
    counts = _compute_frequencies(df, by, value=F.col(column))
    if counts.count() <= max_values_per_task:
        with_quartiles = counts.join(
            F.broadcast(_compute_quartiles(counts, few_values=True)), GROUP
        )
    else:
        quartiles = checkpoint(_compute_quartiles(counts, few_values=False))
        with_quartiles = balanced_join(counts, quartiles, [GROUP])

    fence_offset = _WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    stats = with_quartiles.groupBy(GROUP, "payments", *QUARTILES).agg(
        F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
        F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("weight"))).alias("outliers"),
    )
    return expand_group_key(stats, by)


def approximate_quartiles(
    df: DataFrame, column: str, by: Sequence[str] = (), rank_error: float = 0.001
) -> DataFrame:
    """Compute exact count, min and max plus sketch-based quartiles per group, in one pass."""
    quartiles = F.percentile_approx(
        column, list(QUARTILES.values()), math.ceil(2 / rank_error)
    )
    return (
        limit_fan_in(df.filter(all_finite_sql([column])))
        .groupBy(*by)
        .agg(
            F.count("*").alias("payments"),
            F.min(column).alias("smallest"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(column).alias("largest"),
        )
    )


def density_2d(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    grid_size: int = 100,
    max_broadcast_groups: int = 10_000,
    weight: str | None = None,
) -> DataFrame:
    """Estimate a Gaussian kernel density per group, on a grid padded by three bandwidths.

    Bandwidths follow Scott's rule. Groups that are constant on either axis produce no rows. The
    kernel is separable, so it is applied one axis at a time: each distinct point costs
    ``grid_size`` terms rather than its square. Pass the lower-cardinality column as ``x``.
    For pre-aggregated input, pass the name of the count column as ``weight``.
    """
    if grid_size < 2:
        raise ValueError(
            f"A grid needs at least two positions per axis, not {grid_size}."
        )
    points = _compute_frequencies(
        df, by, weight, x=F.col(x).cast("double"), y=F.col(y).cast("double")
    )
    means = points.groupBy(GROUP).agg(
        *(F.expr(f"sum(weight * {axis}) / sum(weight) AS {axis}_mean") for axis in "xy")
    )
    can_broadcast = means.count() <= max_broadcast_groups

    def join_to_points(group_stats: DataFrame) -> DataFrame:
        if can_broadcast:
            return points.join(F.broadcast(group_stats), GROUP)
        return salted_join(points, checkpoint(group_stats), [GROUP])

    axes = _compute_grid_axes(join_to_points(means), grid_size)

    def smooth_axis(weights: DataFrame, axis: str, other_axis: str) -> DataFrame:
        distance = f"(({axis}_start + i{axis} * {axis}_step - {axis}) / {axis}_width)"
        return (
            weights.selectExpr("*", f"explode(sequence(0, {grid_size - 1})) AS i{axis}")
            .groupBy(GROUP, f"i{axis}", other_axis)
            .agg(
                F.expr(f"sum(weight * exp(-{distance} * {distance} / 2)) AS weight"),
                *(
                    F.any_value(name).alias(name)
                    for name in axes.columns
                    if name != GROUP
                ),
            )
        )

    density = smooth_axis(
        smooth_axis(join_to_points(axes), "y", "x"), "x", "iy"
    ).selectExpr(
        identifier(GROUP),
        "ix",
        "iy",
        "x_start + ix * x_step AS x",
        "y_start + iy * y_step AS y",
        f"""if(weight / size < {_NEGLIGIBLE_KERNEL_MEAN}, 0,
               weight / size / (2 * pi() * x_width * y_width)) AS density""",
    )
    return expand_group_key(density, by)


def _compute_frequencies(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None, **values: Column
) -> DataFrame:
    """Return the ``weight`` of each distinct finite point per group, defaulting to its row count.

    The filter is applied last so that Spark does not evaluate an expensive column twice.
    """
    columns = [*by, *(value.alias(name) for name, value in values.items())]
    if weight is None:
        counts = (
            df.select(*columns).groupBy(*by, *values).agg(F.count("*").alias("weight"))
        )
    else:
        counts = df.select(*columns, F.col(weight).alias("weight"))
    counts = checkpoint(counts.select(build_group_key(by), *values, "weight"))
    return counts.filter(all_finite_sql(values))


def _compute_quartiles(counts: DataFrame, few_values: bool) -> DataFrame:
    """Compute each group's size and quartiles, interpolated at zero-based rank p * (n - 1).

    Spark's exact ``percentile`` holds a group's distinct values in one task's memory. Unless
    cardinality is known to be low, the ranks are located with running totals instead.
    """
    if few_values:
        quartiles = F.percentile("value", list(QUARTILES.values()), F.col("weight"))
        return counts.groupBy(GROUP).agg(
            F.sum("weight").alias("payments"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )

    cumulative = with_running_totals(
        with_quantile_buckets(counts, "value"), [GROUP], "value", ["weight"]
    )

    def get_value_at(position: Column) -> Column:
        return F.min(
            F.when(F.col("running_weight") > position, F.col("value").cast("double"))
        )

    def interpolate_quantile(p: float) -> Column:
        position = p * (F.col("payments") - 1)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    return (
        cumulative.withColumnRenamed("total_weight", "payments")
        .groupBy(GROUP, "payments")
        .agg(*(interpolate_quantile(p).alias(name) for name, p in QUARTILES.items()))
    )


def _choose_bin_count(total_count: int, span: float, iqr: float) -> int:
    """Return the fewest bins no wider than 2 * IQR / cbrt(n), capped at ``_MAX_AUTOMATIC_BINS``.

    Cubes are compared to avoid floating-point error.
    """
    if iqr == 0:
        return min(math.isqrt(total_count), _MAX_AUTOMATIC_BINS)
    min_bins_cubed = (Fraction(span) / (2 * Fraction(iqr))) ** 3 * total_count
    candidates = (
        bins for bins in range(1, _MAX_AUTOMATIC_BINS) if bins**3 >= min_bins_cubed
    )
    return next(candidates, _MAX_AUTOMATIC_BINS)


def _compute_grid_axes(points: DataFrame, grid_size: int) -> DataFrame:
    """Compute ``size`` and per-axis bandwidth and grid for each group that varies on both axes."""

    def build_axis_aggs(axis: str) -> list[Column]:
        variance = (
            f"try_divide(sum(weight * pow({axis} - {axis}_mean, 2)), sum(weight) - 1)"
        )
        bandwidth = f"sqrt({variance}) * pow(sum(weight), -1 / 6)"
        margin = f"{_GRID_MARGIN_BANDWIDTHS} * {bandwidth}"
        return [
            F.expr(f"if(min({axis}) < max({axis}), {bandwidth}, NULL) AS {axis}_width"),
            F.expr(f"min({axis}) - {margin} AS {axis}_start"),
            F.expr(
                f"(max({axis}) - min({axis}) + 2 * {margin}) / {grid_size - 1} AS {axis}_step"
            ),
        ]

    size = F.sum("weight").alias("size")
    return (
        points.groupBy(GROUP)
        .agg(size, *build_axis_aggs("x"), *build_axis_aggs("y"))
        .dropna()
    )
