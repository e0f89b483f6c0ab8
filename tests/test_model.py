import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from paylens.model.scoring import Scorer
from paylens.model.store import load_model, load_scorer, save_model
from paylens.model.training import TrainingSettings, fit
from paylens.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows

TWO_INPUT_SETTINGS = TrainingSettings(inputs=("drug", "amount"))


@pytest.fixture(scope="module")
def mostly_disputed(spark):
    """Training data in which large amounts are disputed and form the majority class."""
    return spark.range(100).selectExpr(
        "int(id > 20) AS disputed", "1e-10 AS drug", "id AS amount"
    )


@pytest.fixture(scope="module")
def model(mostly_disputed):
    return fit(mostly_disputed, TWO_INPUT_SETTINGS)


def test_disputed_is_positive_class_even_when_majority(model):
    assert model.scorer.coefficients["amount"] > 0


def test_constant_feature_has_zero_coefficient(model):
    assert model.scorer.coefficients["drug"] == 0


def test_scorer_matches_pipeline_predictions(model, mostly_disputed):
    unlabelled_df = mostly_disputed.drop("disputed")
    pipeline_df = model.pipeline.transform(unlabelled_df)
    assert_same_rows(
        model.scorer.score(unlabelled_df),
        pipeline_df.select(
            "drug",
            "amount",
            vector_to_array("probability")[1],
            pipeline_df.prediction.cast("int"),
        ),
    )


@pytest.mark.parametrize("kept", ["disputed = 0", "disputed = 1", "false"])
def test_fit_requires_both_classes(mostly_disputed, kept):
    with pytest.raises(ValueError, match="needs both classes"):
        fit(mostly_disputed.filter(kept), TWO_INPUT_SETTINGS)


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("amount", "NULL"),
        ("drug", "double('NaN')"),
        ("disputed", "NULL"),
        ("disputed", "2"),
    ],
)
def test_fit_rejects_missing_features_and_invalid_labels(
    mostly_disputed, column, value
):
    df = mostly_disputed.withColumn(
        column, F.expr(f"if(amount = 50, {value}, {column})")
    )
    with pytest.raises(ValueError, match="1 of the training rows"):
        fit(df, TWO_INPUT_SETTINGS)


def test_save_model_fully_replaces_previous_model(
    spark, tmp_path, model, mostly_disputed
):
    previous_model = fit(
        mostly_disputed, TrainingSettings(reg_param=1.0, inputs=("amount",))
    )
    previous_model.pipeline.stages[-1].setThreshold(0.9)
    save_model(spark, previous_model.pipeline, str(tmp_path))
    assert load_scorer(spark, str(tmp_path)).threshold == 0.9

    save_model(spark, model.pipeline, str(tmp_path))

    assert load_scorer(spark, str(tmp_path)) == model.scorer
    assert list(load_model(spark, str(tmp_path)).stages[0].labels) == ["0", "1"]


def test_load_model_raises_on_empty_location(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        load_model(spark, str(tmp_path))


def test_scorer_responds_to_valid_and_invalid_requests(spark):
    scorer = Scorer.from_terms([("a", 2e16), ("intercept", math.log(3)), ("b", -1e16)])
    cases = {
        ("plain", 0.0, 0.0): (True, 0.75, 1),
        (None, 1.0, 3.0): (True, 0.0, 0),
        ("overflows both ways", 1e308, 1e308): (True, 1.0, 1),
        ("cancels out", 0.5e308, 1e308): (True, 0.75, 1),
        ("null", None, 1.0): (False, None, None),
        ("nan", 1.0, math.nan): (False, None, None),
        ("infinite", -math.inf, 1.0): (False, None, None),
    }
    requests_df = create_local_dataframe(spark, cases, "idx string, a double, b double")
    assert_same_rows(
        scorer.answer(requests_df), [(key[0], *value) for key, value in cases.items()]
    )


def test_probability_equal_to_threshold_predicts_undisputed(spark):
    df = spark.range(-1, 2).withColumnRenamed("id", "a")
    assert [row.prediction for row in Scorer(0.0, {"a": 1.0}).score(df).collect()] == [
        0,
        0,
        1,
    ]
    low_threshold_scorer = Scorer(0.0, {"a": 1.0}, threshold=0.3)
    assert [row.prediction for row in low_threshold_scorer.score(df).collect()] == [
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("terms", [[("a", 1.0), ("a", 2.0)], [("a", np.nan)]])
def test_scorer_rejects_duplicate_or_nan_coefficients(terms):
    with pytest.raises(ValueError, match="coefficient"):
        Scorer.from_terms(terms)
