"""Save and load the dispute model."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from paylens.model.scoring import Scorer
from paylens.sources.snapshots import Snapshots


def save_model(spark: SparkSession, pipeline: PipelineModel, location: str) -> None:
    """Atomically replace the model at ``location``.

    MLlib's overwrite deletes the old model before writing the new one, so a crash in between
    leaves no model to score with. Here the old snapshot is served until the new one is complete.
    """
    Snapshots(spark, location).publish(partial(write_pipeline, pipeline))


def write_pipeline(pipeline: PipelineModel, version_path: str) -> None:
    """Write a new model version: label encoding, feature columns, coefficients and threshold."""
    pipeline.save(f"{version_path}/pipeline")


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest pipeline from ``location``, using only its saved files."""
    return PipelineModel.load(f"{Snapshots(spark, location).current().path}/pipeline")


def load_scorer(spark: SparkSession, location: str) -> Scorer:
    """Load the latest model from ``location`` as a scorer for unlabeled rows."""
    return Scorer.from_pipeline(load_model(spark, location))
