"""Evaluation metrics for past model runs, computed from their scores and observed labels."""

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import metrics
from paylens.sources.tables import read_table

_RUN_KEYS = ["run_id"]

_VALID_SCORES_SQL = """
    SELECT * FROM past_run_scores
    WHERE disputed IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)"""

_CURVE_POINTS_SQL = f"""
    SELECT run_id, probability AS threshold,
           (sum(sum(disputed)) OVER falling)::BIGINT AS true_positives,
           (sum(sum(1 - disputed)) OVER falling)::BIGINT AS false_positives,
           (sum(sum(disputed)) OVER run)::BIGINT AS positives,
           (sum(sum(1 - disputed)) OVER run)::BIGINT AS negatives,
           true_positives / nullif(positives, 0) AS recall,
           true_positives / (true_positives + false_positives) AS "precision"
    FROM ({_VALID_SCORES_SQL})
    GROUP BY run_id, probability
    WINDOW run AS (PARTITION BY run_id),
           falling AS (PARTITION BY run_id ORDER BY probability DESC)"""


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_run_scores")


def _compute_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_counts(_read_scores(spark, data_dir), _RUN_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each run, with one point per distinct score."""
    return metrics.roc_curve(_compute_threshold_counts(spark, data_dir), _RUN_KEYS)


ROC_CURVE_SQL = f"""
    SELECT run_id, threshold, true_positives, false_positives,
           recall AS tpr, false_positives / nullif(negatives, 0) AS fpr
    FROM ({_CURVE_POINTS_SQL})"""


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC curve with a bounded number of points for plotting."""
    return metrics.compact_roc_curve(_read_scores(spark, data_dir), _RUN_KEYS)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve and a letter grade for each run."""
    return metrics.curve_areas(
        _compute_threshold_counts(spark, data_dir), _RUN_KEYS
    ).drop("aupr")


AREA_UNDER_ROC_SQL = f"""
    WITH ranked AS (
        SELECT run_id, disputed,
               rank() OVER (PARTITION BY run_id ORDER BY probability)
                   + (count(*) OVER (PARTITION BY run_id, probability) - 1) / 2 AS mid_rank
        FROM ({_VALID_SCORES_SQL}))
    SELECT run_id, sum(disputed)::BIGINT AS positives, sum(1 - disputed)::BIGINT AS negatives,
           (sum(mid_rank * disputed) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auroc,
           CASE WHEN auroc >= 0.9 THEN 'A' WHEN auroc >= 0.8 THEN 'B' WHEN auroc >= 0.7 THEN 'C'
                WHEN auroc >= 0.6 THEN 'D' WHEN auroc >= 0 THEN 'F' END AS grade
    FROM ranked
    GROUP BY run_id"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve for each run, with one point per distinct score."""
    return metrics.pr_curve(_compute_threshold_counts(spark, data_dir), _RUN_KEYS)


PR_CURVE_SQL = (
    f'SELECT run_id, threshold, recall, "precision" FROM ({_CURVE_POINTS_SQL})'
)


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve for each run."""
    return metrics.curve_areas(
        _compute_threshold_counts(spark, data_dir), _RUN_KEYS
    ).drop("auroc", "grade")


AREA_UNDER_PR_SQL = f"""
    SELECT run_id, positives, negatives, sum(width * height) AS aupr
    FROM (SELECT run_id, positives, negatives,
                 recall - lag(recall, 1, 0) OVER falling AS width,
                 ("precision" + lag("precision", 1, "precision") OVER falling) / 2 AS height
          FROM ({_CURVE_POINTS_SQL})
          WINDOW falling AS (PARTITION BY run_id ORDER BY threshold DESC))
    GROUP BY ALL"""


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and RMSE for each run's binary predictions."""
    return metrics.prediction_errors(_read_scores(spark, data_dir), _RUN_KEYS)


PREDICTION_ERRORS_SQL = f"""
    SELECT run_id,
           count(*) FILTER (predicted = 1 AND disputed = 1) AS true_positives,
           count(*) FILTER (predicted = 1 AND disputed = 0) AS false_positives,
           count(*) FILTER (predicted = 0 AND disputed = 0) AS true_negatives,
           count(*) FILTER (predicted = 0 AND disputed = 1) AS false_negatives,
           sqrt(avg((predicted - disputed) ** 2)) AS rmse
    FROM (SELECT *, (probability > 0.5)::INTEGER AS predicted FROM ({_VALID_SCORES_SQL}))
    GROUP BY run_id"""
