import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from paylens.operators import metrics
from paylens.queries.evaluation import approx_roc_curve
from paylens.sources.tables import create_local_dataframe, table_path
from tests import brute_force


def create_scores_df(spark, rows):
    return create_local_dataframe(spark, rows, "disputed int, probability double")


def compute_curve_areas(spark, rows):
    return metrics.curve_areas(
        metrics.threshold_counts(create_scores_df(spark, rows))
    ).first()


def test_auroc_counts_ties_as_half_and_ignores_invalid_rows(spark):
    invalid_rows = [
        (None, 0.3),
        (2, 0.3),
        (1, None),
        (1, math.nan),
        (0, 1.5),
        (1, -0.5),
    ]
    areas = compute_curve_areas(
        spark, [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), *invalid_rows]
    )
    assert (areas.positives, areas.negatives, areas.auroc, areas.grade) == (
        2,
        2,
        0.875,
        "B",
    )


def test_constant_score_is_no_better_than_chance(spark):
    areas = compute_curve_areas(spark, [(0, 0.0), (0, -0.0), (0, 0.0), (1, -0.0)])
    assert (areas.auroc, areas.aupr, areas.grade) == (0.5, 0.25, "F")


def test_auroc_on_grade_boundary_gets_higher_grade(spark):
    assert (
        compute_curve_areas(spark, [(1, 0.5)] + [(0, 0.1)] * 7 + [(0, 0.9)] * 3).grade
        == "C"
    )


def test_metrics_are_null_when_required_class_is_missing(spark):
    assert compute_curve_areas(spark, [(0, 0.2)])[2:] == (None, None, None)
    assert compute_curve_areas(spark, [(1, 0.2)])[2:] == (None, 1.0, None)


def test_probability_at_decision_threshold_predicts_no_dispute(spark):
    scores_df = create_scores_df(spark, [(1, 0.5), (0, 0.5), (0, 0.2), (1, 0.51)])
    assert metrics.prediction_errors(scores_df).collect() == [(1, 0, 2, 1, 0.5)]


@given(
    rows=st.lists(
        st.tuples(st.integers(0, 1), st.floats(0, 1) | st.just(0.5)), max_size=80
    )
)
def test_curve_areas_match_brute_force(spark, rows):
    rows = [*rows, (0, 0.5), (1, 0.25)]
    labels, scores = np.array(rows).T
    areas = compute_curve_areas(spark, rows)
    assert areas.auroc == pytest.approx(brute_force.auroc(labels, scores))
    assert areas.aupr == pytest.approx(brute_force.aupr(labels, scores))


def test_curve_areas_match_mllib(spark):
    rng = np.random.default_rng(0)
    scores = rng.random(3000).round(3)
    rows = list(zip((rng.random(3000) < scores).astype(int).tolist(), scores.tolist()))
    areas = compute_curve_areas(spark, rows)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="disputed", numBins=0
    )
    for metric_name, area in (
        ("areaUnderROC", areas.auroc),
        ("areaUnderPR", areas.aupr),
    ):
        assert evaluator.setMetricName(metric_name).evaluate(
            create_scores_df(spark, rows)
        ) == pytest.approx(area)


def assert_compact_curves(curves: pd.DataFrame, scores: pd.DataFrame) -> None:
    valid_scores = scores[
        scores.disputed.isin([0, 1]) & scores.probability.between(0, 1)
    ]
    scores_by_run = {
        run_id: group
        for run_id, group in valid_scores.groupby("run_id")
        if group.disputed.nunique() == 2
    }
    assert set(curves.run_id) == set(scores_by_run)
    for run_id, points in curves.sort_values("threshold", ascending=False).groupby(
        "run_id"
    ):
        labels = scores_by_run[run_id].disputed.to_numpy()
        probabilities = scores_by_run[run_id].probability.to_numpy()
        assert points.threshold.is_unique and len(points) <= 1001
        assert points.threshold.min() <= probabilities.min()
        for label, rates in ((1, points.tpr), (0, points.fpr)):
            class_scores = probabilities[labels == label]
            assert rates.tolist() == [
                np.mean(class_scores >= threshold) for threshold in points.threshold
            ]
        area = brute_force.trapezoid_area([0, *points.fpr], [0, *points.tpr])
        assert area == pytest.approx(
            brute_force.auroc(labels, probabilities), abs=0.0015
        )


def test_compact_roc_curves_for_past_runs(spark, any_data_dir):
    scores = pd.read_parquet(table_path(any_data_dir, "past_run_scores"))
    assert_compact_curves(approx_roc_curve(spark, any_data_dir).toPandas(), scores)


def test_compact_roc_curves_with_clustered_scores_ties_and_class_imbalance(spark):
    rng, n = np.random.default_rng(1), 20_000
    uniform_scores = rng.random(n)
    runs = [
        (rng.random(n) < uniform_scores, 0.14 + uniform_scores * 1e-9),
        (
            rng.random(n) < uniform_scores,
            np.where(rng.random(n) < 0.5, 0.4, uniform_scores),
        ),
        (rng.random(n) < uniform_scores / 2000, uniform_scores),
    ]
    scores = pd.concat(
        pd.DataFrame(
            {
                "run_id": run_id,
                "disputed": labels.astype(int),
                "probability": probabilities,
            }
        )
        for run_id, (labels, probabilities) in enumerate(runs)
    )
    scores_df = spark.createDataFrame(
        pa.Table.from_pandas(scores, preserve_index=False)
    )
    assert_compact_curves(
        metrics.compact_roc_curve(scores_df, ["run_id"]).toPandas(), scores
    )
