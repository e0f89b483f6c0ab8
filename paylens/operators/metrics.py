"""Binary classification metrics for payment dispute scores.

The metrics work on any table of labels and probabilities and are computed per ``by`` group.
A row is valid if its label is 0 or 1 and its probability is in [0, 1]. Metrics that depend on
a missing class are null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.groups import GROUP, build_group_key, expand_group_key
from paylens.operators.joins import balanced_join
from paylens.operators.running import with_running_totals, with_quantile_buckets
from paylens.schemas import LABEL
from paylens.workspace import checkpoint, limit_fan_in

SCORE = "probability"

# Conventional letter grades and the minimum AUROC for each.
GRADES = {"A": 0.9, "B": 0.8, "C": 0.7, "D": 0.6, "F": 0.0}

# Precision over the rows at or above a threshold, and over those strictly above it.
_PRECISION_SQL = "true_positives / (true_positives + false_positives)"
_PREVIOUS_PRECISION_SQL = """try_divide(
    true_positives - new_positives,
    true_positives - new_positives + false_positives - new_negatives)"""


def threshold_counts(
    scores: DataFrame,
    by: Sequence[str] = (),
    label_col: str = LABEL,
    score_col: str = SCORE,
) -> DataFrame:
    """Compute class counts per distinct score, as input for the exact curves and their areas.

    ``new_*`` count the rows at the ``threshold``, ``true_positives`` and ``false_positives``
    count those at or above it, and ``positives`` and ``negatives`` are the group totals.
    """
    valid_df = _select_valid_scores(scores, by, label_col, score_col).withColumnRenamed(
        "score", "threshold"
    )
    counts = valid_df.groupBy(*by, "threshold").agg(*_class_counts())
    count_cols = ["new_positives", "new_negatives"]
    grouped = counts.select(build_group_key(by), "threshold", *count_cols)
    bucketed = with_quantile_buckets(grouped, "threshold", like=valid_df)
    cumulative = with_running_totals(
        bucketed, [GROUP], "threshold", count_cols, descending=True
    )
    return expand_group_key(cumulative, by).withColumnsRenamed(
        {
            "running_new_positives": "true_positives",
            "running_new_negatives": "false_positives",
            "total_new_positives": "positives",
            "total_new_negatives": "negatives",
        }
    )


def roc_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the true and false positive rates for each row of :func:`threshold_counts`."""
    return counts.select(
        *by,
        "threshold",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "positives").alias("tpr"),
        F.try_divide("false_positives", "negatives").alias("fpr"),
    )


def pr_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute recall and precision for each row of :func:`threshold_counts`."""
    recall = F.try_divide("true_positives", "positives").alias("recall")
    return counts.select(
        *by, "threshold", recall, F.expr(_PRECISION_SQL).alias("precision")
    )


def curve_areas(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact AUROC and AUPR from :func:`threshold_counts`, plus an AUROC letter grade.

    ``auroc`` is the fraction of correctly ranked positive-negative pairs, with ties counting as
    half. ``aupr`` uses the trapezoidal rule, extending the first point's precision to zero recall.
    """
    areas = counts.groupBy(*by, "positives", "negatives").agg(*_auc_aggregates())
    when_clauses = " ".join(
        f"WHEN auroc >= {cutoff} THEN '{grade}'" for grade, cutoff in GRADES.items()
    )
    return areas.withColumn("grade", F.expr(f"CASE {when_clauses} END"))


def areas_and_error(counts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute AUROC, AUPR and the :func:`prediction_errors` RMSE in one pass over the counts."""
    false_positives = F.when(F.col("threshold") > threshold, F.col("new_negatives"))
    error_count = F.sum(false_positives.otherwise(F.col("new_positives")))
    rmse = F.sqrt(error_count / (F.col("positives") + F.col("negatives"))).alias("rmse")
    return counts.groupBy("positives", "negatives").agg(*_auc_aggregates(), rmse)


def prediction_errors(
    scores: DataFrame,
    by: Sequence[str] = (),
    label_col: str = LABEL,
    score_col: str = SCORE,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute the confusion matrix and RMSE, predicting 1 for scores above the threshold."""
    actual = F.col("positive")
    predicted = F.col("score") > threshold
    return (
        _select_valid_scores(scores, by, label_col, score_col)
        .groupBy(*by)
        .agg(
            F.count_if(predicted & actual).alias("true_positives"),
            F.count_if(predicted & ~actual).alias("false_positives"),
            F.count_if(~predicted & ~actual).alias("true_negatives"),
            F.count_if(~predicted & actual).alias("false_negatives"),
            F.sqrt(F.avg((predicted != actual).cast("int"))).alias("rmse"),
        )
    )


def compact_roc_curve(
    scores: DataFrame,
    by: Sequence[str] = (),
    label_col: str = LABEL,
    score_col: str = SCORE,
    steps: int = 500,
) -> DataFrame:
    """Compute at most ``2 * steps + 1`` exact ROC points for each group that has both classes.

    Thresholds are per-class quantiles, so each interval holds at most ``1.5 / steps`` of either
    class, and the AUROC error is at most half of that. Only sketches and counts are shuffled,
    never the scores.
    """
    valid_df = _select_valid_scores(scores, by, label_col, score_col).select(
        build_group_key(by), "positive", "score"
    )
    is_positive = F.col("positive")
    value = F.col("score")

    quantile_levels = F.expr(
        f"array({', '.join(f'{step / steps}D' for step in range(1, steps + 1))})"
    )
    quantiles = [
        F.percentile_approx(F.when(in_class, value), quantile_levels, 4 * steps)
        for in_class in (is_positive, ~is_positive)
    ]
    thresholds = F.sort_array(
        F.array_distinct(F.concat(F.array(F.min(value)), *quantiles))
    )
    thresholds_df = limit_fan_in(valid_df).groupBy(GROUP).agg(thresholds.alias("cuts"))
    group_thresholds = checkpoint(thresholds_df.dropna())

    bucketed = _assign_threshold_bucket(
        balanced_join(valid_df, group_thresholds, [GROUP]), 2 * steps + 1
    )
    counts = bucketed.groupBy(GROUP, "threshold").agg(*_class_counts())
    group_window = Window.partitionBy(GROUP)
    cumulative_window = group_window.orderBy(F.desc("threshold"))

    def compute_rate(count_col: str) -> Column:
        return F.sum(count_col).over(cumulative_window) / F.sum(count_col).over(
            group_window
        )

    rates = (
        compute_rate("new_positives").alias("tpr"),
        compute_rate("new_negatives").alias("fpr"),
    )
    return expand_group_key(counts.select(GROUP, "threshold", *rates), by)


def _auc_aggregates() -> list[Column]:
    concordant_pairs = "sum(new_negatives * (true_positives - new_positives / 2))"
    mean_precision = f"({_PRECISION_SQL} + coalesce({_PREVIOUS_PRECISION_SQL}, {_PRECISION_SQL})) / 2"
    return [
        F.expr(
            f"try_divide({concordant_pairs}, double(positives) * negatives) AS auroc"
        ),
        F.expr(f"try_divide(sum(new_positives * {mean_precision}), positives) AS aupr"),
    ]


def _select_valid_scores(
    scores: DataFrame, by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    return scores.filter(
        F.col(label_col).isin(0, 1) & F.col(score_col).between(0.0, 1.0)
    ).select(
        *by,
        (F.col(label_col) == 1).alias("positive"),
        F.col(score_col).cast("double").alias("score"),
    )


def _class_counts() -> list[Column]:
    is_positive = F.col("positive")
    return [
        F.count_if(is_positive).alias("new_positives"),
        F.count_if(~is_positive).alias("new_negatives"),
    ]


def _assign_threshold_bucket(df: DataFrame, max_thresholds: int) -> DataFrame:
    """Binary search the sorted ``cuts`` for the largest value <= ``score``, as ``threshold``."""
    df = df.withColumn("place", F.lit(0))
    for power in reversed(range(math.ceil(math.log2(max_thresholds)))):
        step = f"if(get(cuts, place + {2**power}) <= score, {2**power}, 0)"
        df = df.withColumn("place", F.expr(f"place + {step}"))
    return df.withColumn("threshold", F.expr("cuts[place]"))
