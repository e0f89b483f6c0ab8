"""Train, evaluate and apply the dispute model on general payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paylens.model.scoring import Scorer
from paylens.model.store import load_scorer, save_model
from paylens.model.training import FittedModel, TrainingSettings, TrainingSet, fit
from paylens.operators.drift import input_drift
from paylens.operators.features import (
    FNV64,
    complete_rows,
    encode,
    encode_by_frequency,
    encode_complete,
    input_frequencies,
)
from paylens.plans import experiments, exploration
from paylens.queries.features import FEATURES_FULL_SQL, store_features
from paylens.schemas import AMOUNT, LABEL, MODEL_INPUTS, RECORD_ID
from paylens.sources.tables import read_general, read_table
from paylens.workspace import materialize, run_together, create_scratch_folder

# Externally trained dispute model, as (term, coefficient) pairs.
IMPORTED_MODEL = (
    ("intercept", -9.0),
    ("specialty", 1.37e10),
    ("recipient_type", 2.03e10),
    ("drug", -7.61e9),
    ("state", 1.49e16),
    ("pay_month", 2.9e8),
    ("amount", 0.00005),
)

IMPORTED_LOG_ODDS_SQL = " + ".join(
    f"{coefficient:e}" if term == "intercept" else f"{coefficient:e} * {term}"
    for term, coefficient in IMPORTED_MODEL
)


def _materialize_training_data(complete_features: DataFrame) -> DataFrame:
    """Materialize the training columns to avoid re-encoding them on every pass."""
    return materialize(
        complete_features.select(RECORD_ID, *MODEL_INPUTS, LABEL), "training"
    )


def _prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialize_training_data(encode_complete(read_general(spark, data_dir)))


def _fit_on_all(spark: SparkSession, data_dir: str) -> FittedModel:
    """Fit the model on all complete rows.

    Callers need only the model, so record IDs are neither read nor stored.
    """
    complete_features = encode_complete(read_general(spark, data_dir))
    return fit(TrainingSet.store(complete_features.select(*MODEL_INPUTS, LABEL)))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all payments with a non-null amount and return its coefficients."""
    return _fit_on_all(spark, data_dir).coefficients(spark)


def objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and return the training objective at each iteration."""
    return _fit_on_all(spark, data_dir).objective_history(spark)


def score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and return the probability and prediction for each training row."""
    training_data = _prepare_training_data(spark, data_dir)
    return fit(training_data).scorer.score(training_data)


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on 70% of payments and score the 30% holdout set."""
    _, predictions = experiments.score_holdout(_prepare_training_data(spark, data_dir))
    return predictions


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the model, then use it to score all requests."""
    model_path = create_scratch_folder(spark, "model")
    save_model(spark, _fit_on_all(spark, data_dir).pipeline, model_path)
    return load_scorer(spark, model_path).answer(
        read_table(spark, data_dir, "scoring_requests")
    )


def score_with_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all payments using the imported model's coefficients."""
    predictions = Scorer.from_terms(IMPORTED_MODEL).score(
        encode(read_general(spark, data_dir))
    )
    return predictions.select(RECORD_ID, "probability", "prediction")


IMPORTED_MODEL_SCORES_SQL = f"""
    SELECT record_id, 1 / (1 + exp(-z)) AS probability, (z > 0)::INTEGER AS prediction
    FROM (SELECT record_id, {IMPORTED_LOG_ODDS_SQL} AS z FROM ({FEATURES_FULL_SQL}))"""


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved two-input model with the full one and score before and after reloading."""
    training_data = _prepare_training_data(spark, data_dir)
    model_path = create_scratch_folder(spark, "model")
    two_input_settings = TrainingSettings(
        inputs=exploration.FEATURE_SETS["specialty_drug"]
    )
    _, model = run_together(
        spark,
        [
            lambda: save_model(
                spark, fit(training_data, two_input_settings).pipeline, model_path
            ),
            partial(fit, training_data),
        ],
    )
    save_model(spark, model.pipeline, model_path)
    fitted_scores = model.scorer.score(training_data).withColumnRenamed(
        "probability", "probability_fitted"
    )
    loaded_scores = load_scorer(spark, model_path).score(fitted_scores)
    return loaded_scores.select(
        RECORD_ID,
        LABEL,
        "probability_fitted",
        loaded_scores["probability"].alias("probability_loaded"),
    )


def explore_and_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory analysis and return training metrics for the 6- and 2-input models."""
    table, _ = store_features(spark, data_dir)
    return exploration.explore_and_fit(
        spark, table, create_scratch_folder(spark, "exploration")
    )


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one experiment with default settings: split, train, evaluate, log and save."""
    _, features_path = store_features(spark, data_dir)
    output_dir = create_scratch_folder(spark, "experiment")
    return experiments.run_experiment(
        spark, features_path, f"{output_dir}/runs", f"{output_dir}/model"
    )


def experiment_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two iteration limits and three regularization settings, and flag the best run."""
    _, features_path = store_features(spark, data_dir)
    output_dir = create_scratch_folder(spark, "experiment")
    runs = experiments.sweep(
        spark,
        features_path,
        f"{output_dir}/runs",
        f"{output_dir}/model",
        "default-grid",
    )
    return runs.drop("train_rows", "test_rows")


def compare_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's holdout performance across the three feature encodings."""
    payments = read_general(spark, data_dir)
    encoders = {
        "hash32": lambda: _materialize_training_data(encode_complete(payments)),
        "fnv64": lambda: _materialize_training_data(encode_complete(payments, FNV64)),
        "indexed": lambda: _materialize_training_data(
            complete_rows(encode_by_frequency(payments))
        ),
    }
    features_by_encoding = dict(zip(encoders, run_together(spark, encoders.values())))
    return experiments.compare_encodings(spark, features_by_encoding)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each model input between the training data and scoring requests."""
    training_frequencies = input_frequencies(
        read_general(spark, data_dir).filter(f"{AMOUNT} IS NOT NULL")
    )
    return input_drift(
        training_frequencies,
        read_table(spark, data_dir, "scoring_requests"),
        MODEL_INPUTS,
    )


def _input_drift_sql(name: str) -> str:
    return f"""(
    WITH t AS (SELECT {name}::DOUBLE AS v FROM training),
    r AS (SELECT {name} AS v FROM scoring_requests WHERE isfinite({name})),
    sizes AS (
        SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, (SELECT count(*) FROM r) AS m FROM t),
    sums AS (
        SELECT sum(trained) OVER (ORDER BY v) AS a, sum(1 - trained) OVER (ORDER BY v) AS b
        FROM (SELECT v, 1 AS trained FROM t UNION ALL SELECT v, 0 FROM r))
    SELECT '{name}' AS input_name, n AS training_rows, m AS usable,
           (SELECT count(*) FROM scoring_requests) - m AS unusable,
           if(n > 0, (SELECT count(*) FROM r WHERE v < lo), NULL) AS below_range,
           if(n > 0, (SELECT count(*) FROM r WHERE v > hi), NULL) AS above_range,
           (SELECT max(abs(a / nullif(n, 0) - b / nullif(m, 0))) FROM sums) AS distance
    FROM sizes)"""


REQUEST_DRIFT_SQL = f"""
    WITH training AS MATERIALIZED (SELECT * FROM ({FEATURES_FULL_SQL}) WHERE amount IS NOT NULL)
    {" UNION ALL ".join(map(_input_drift_sql, MODEL_INPUTS))}"""
