"""A resumable four-stage pipeline from delivered files to batch predictions."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from paylens.model.store import load_scorer, write_pipeline
from paylens.model.training import DEFAULT_SETTINGS, TrainingSettings, fit
from paylens.operators.features import complete_rows, encode
from paylens.plans.loading import load_files
from paylens.schemas import GENERAL
from paylens.sources.snapshots import Snapshots
from paylens.sources.tables import read_parquet


def run_prediction_pipeline(
    spark: SparkSession,
    folder: str,
    requests_location: str,
    output: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the general payment files, encode them, train a model and score the requests.

    The stages are published under ``output`` as ``payments``, ``features``, ``model`` and
    ``predictions``. The first three record their lineage and are skipped if their inputs are
    unchanged, so a rerun resumes from the first incomplete stage.
    """
    payments = load_files(
        spark, folder, GENERAL, f"{output}/payments", skip_if_unchanged=True
    )

    feature_store = Snapshots(spark, f"{output}/features")
    feature_snapshot = feature_store.publish_once(
        encode(payments.rows), payments=payments.path
    )

    def train_and_save(path: str) -> None:
        write_pipeline(
            fit(complete_rows(feature_store.read()), settings).pipeline, path
        )

    model_location = f"{output}/model"
    Snapshots(spark, model_location).publish_once(
        train_and_save, features=feature_snapshot.path, **asdict(settings)
    )
    return score_and_publish_requests(
        spark, model_location, requests_location, f"{output}/predictions"
    )


def score_and_publish_requests(
    spark: SparkSession, model_location: str, requests_location: str, location: str
) -> DataFrame:
    """Score a table of requests with a saved model and publish the predictions."""
    scorer = load_scorer(spark, model_location)
    prediction_store = Snapshots(spark, location)
    prediction_store.publish(scorer.answer(read_parquet(spark, requests_location)))
    return prediction_store.read()
