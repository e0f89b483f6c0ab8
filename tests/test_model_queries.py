"""Compare each training query with a reference model that minimises the objective exactly."""

import math

import numpy as np
import pandas as pd
import pytest

from paylens.plans import exploration
from paylens.queries import features, models, samples
from paylens.schemas import LABEL, MODEL_INPUTS, RECORD_ID
from paylens.sources.tables import table_path
from tests import brute_force
from tests.comparing import connect_duckdb

INPUTS = list(MODEL_INPUTS)


def load_non_null_features(
    data_dir: str, sql: str = features.FEATURES_FULL_SQL
) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        pdf = connection.sql(sql).df()
    return pdf.dropna(subset=pdf.columns.drop(RECORD_ID))


def fit_reference_coefficients(pdf, reg_param=0.01, inputs=MODEL_INPUTS):
    return brute_force.fit_coefficients(
        pdf[list(inputs)].to_numpy(float), labels(pdf), reg_param
    )


def predict_reference_probabilities(pdf, coefficients, inputs=MODEL_INPUTS):
    return brute_force.predict_probabilities(
        pdf[list(inputs)].to_numpy(float), coefficients
    )


def labels(pdf):
    return pdf[LABEL].to_numpy()


def assert_nearly_all_close(actual, expected):
    assert np.mean(np.abs(np.asarray(actual) - expected) <= 0.01) >= 0.99


@pytest.fixture(scope="module")
def rows(data_dir):
    return load_non_null_features(data_dir)


@pytest.fixture(scope="module")
def sides(spark, data_dir):
    """Return a function that splits feature rows by record ID to match `train_test_split`."""
    train_pdf = (
        samples.train_test_split(spark, data_dir).where("side = 'train'").toPandas()
    )

    def split_train_test(pdf):
        is_train = (
            pdf[RECORD_ID].fillna("none").isin(train_pdf[RECORD_ID].fillna("none"))
        )
        return pdf[is_train], pdf[~is_train]

    return split_train_test


def holdout_metrics(train, test, reg_param=0.01):
    scores = predict_reference_probabilities(
        test, fit_reference_coefficients(train, reg_param)
    )
    metrics = (brute_force.auroc, brute_force.aupr, brute_force.rmse)
    return [metric(labels(test), scores) for metric in metrics]


def objective(pdf, coefficients):
    return brute_force.objective(
        pdf[INPUTS].to_numpy(float), labels(pdf), coefficients, 0.01
    )


def test_coefficients_approximately_minimise_objective(spark, data_dir, rows):
    fitted = models.fit_logistic(spark, data_dir).toPandas()
    assert fitted.term.tolist() == [*INPUTS, "intercept"]
    assert set(fitted.training_rows) == {len(rows)}
    actual = objective(rows, fitted.coefficient.to_numpy())
    assert actual == pytest.approx(
        objective(rows, fit_reference_coefficients(rows)), rel=0.001
    )


def test_objective_decreases_from_label_entropy_to_minimum(spark, data_dir, rows):
    history = models.objective_history(spark, data_dir).toPandas()
    positive_rate = labels(rows).mean()
    entropy = -(
        positive_rate * math.log(positive_rate)
        + (1 - positive_rate) * math.log(1 - positive_rate)
    )
    assert (
        history.iteration.tolist() == list(range(len(history))) and len(history) <= 11
    )
    assert history.objective.is_monotonic_decreasing
    assert history.objective.iloc[0] == pytest.approx(entropy, abs=1e-6)
    assert history.objective.iloc[-1] == pytest.approx(
        objective(rows, fit_reference_coefficients(rows)), rel=0.001
    )


def test_training_scores_match_reference_model(spark, data_dir, rows):
    scored = models.score_payments(spark, data_dir).toPandas()
    assert len(scored) == len(rows)
    assert_nearly_all_close(
        scored.probability,
        predict_reference_probabilities(scored, fit_reference_coefficients(rows)),
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_holdout_is_scored_by_model_fitted_on_train_split(spark, data_dir, rows, sides):
    train, test = sides(rows)
    scored = models.score_holdout(spark, data_dir).toPandas()
    assert sorted(scored[RECORD_ID].fillna("")) == sorted(test[RECORD_ID].fillna(""))
    assert_nearly_all_close(
        scored.probability,
        predict_reference_probabilities(scored, fit_reference_coefficients(train)),
    )
    assert brute_force.auroc(labels(scored), scored.probability.to_numpy()) > 0.6


def test_requests_are_scored_by_saved_model(spark, data_dir, rows):
    requests = pd.read_parquet(table_path(data_dir, "scoring_requests"))
    scorable = requests[np.isfinite(requests[INPUTS]).all(axis=1)]
    expected = scorable.assign(
        probability=predict_reference_probabilities(
            scorable, fit_reference_coefficients(rows)
        )
    )

    responses = models.score_requests(spark, data_dir).toPandas()

    assert len(responses) == len(requests)
    assert (
        responses[~responses.scorable][["probability", "result"]].isna().all(axis=None)
    )
    actual, expected = (
        pdf.sort_values(["idx", "probability"]).probability.to_numpy()
        for pdf in (responses[responses.scorable], expected)
    )
    assert_nearly_all_close(actual, expected)


def test_model_roundtrip_preserves_scores(spark, data_dir, rows):
    scored = models.model_roundtrip(spark, data_dir).toPandas()
    assert (scored.probability_fitted == scored.probability_loaded).all()
    expected = predict_reference_probabilities(rows, fit_reference_coefficients(rows))
    assert_nearly_all_close(np.sort(scored.probability_loaded), np.sort(expected))


def test_experiment_reports_holdout_metrics(spark, data_dir, rows, sides):
    train, test = sides(rows)
    (run,) = models.run_experiment(spark, data_dir).collect()
    assert run[:5] == (10, 0.01, len(rows), len(train), len(test))
    assert list(run[5:]) == pytest.approx(holdout_metrics(train, test), abs=0.01)


def test_sweep_covers_param_grid_and_flags_best_run(spark, data_dir, rows, sides):
    runs = models.experiment_sweep(spark, data_dir).collect()
    grid = [
        (max_iter, reg_param)
        for max_iter in (10, 100)
        for reg_param in (0.001, 0.01, 0.1)
    ]
    assert [run[:4] for run in runs] == [
        (n, *params, len(rows)) for n, params in enumerate(grid, 1)
    ]
    for run in runs:
        expected = holdout_metrics(*sides(rows), run.reg_param)
        assert [run.auroc, run.aupr, run.rmse] == pytest.approx(expected, abs=0.01)
    assert [run for run in runs if run.best] == [max(runs, key=lambda run: run.auroc)]


def test_encodings_are_compared_on_same_split(spark, data_dir, sides):
    sql_by_encoding = {
        "hash32": features.FEATURES_FULL_SQL,
        "fnv64": features.FEATURES_FNV_SQL,
        "indexed": features.FEATURES_INDEXED_SQL,
    }
    results = models.compare_encodings(spark, data_dir).collect()
    assert [result.encoding for result in results] == list(sql_by_encoding)
    for encoding, complete_row_count, auroc in results:
        encoded = load_non_null_features(data_dir, sql_by_encoding[encoding])
        assert complete_row_count == len(encoded)
        assert auroc == pytest.approx(holdout_metrics(*sides(encoded))[0], abs=0.01)


def test_exploration_compares_two_feature_sets(spark, data_dir, rows):
    with connect_duckdb(data_dir) as connection:
        label_rows = connection.sql(
            f"SELECT {features.LABEL_SQL} FROM general_payments"
        ).fetchall()
    summary = {
        row.feature_set: row
        for row in models.explore_and_fit(spark, data_dir).collect()
    }
    assert summary.keys() == exploration.FEATURE_SETS.keys()
    for name, inputs in exploration.FEATURE_SETS.items():
        scores = predict_reference_probabilities(
            rows, fit_reference_coefficients(rows, inputs=inputs), inputs
        )
        expected_auroc = brute_force.auroc(labels(rows), scores)
        counts = (
            len(label_rows),
            label_rows.count((0,)),
            label_rows.count((1,)),
            len(rows),
        )
        assert summary[name][1:5] == counts
        assert summary[name].auroc == pytest.approx(expected_auroc, abs=0.005)
