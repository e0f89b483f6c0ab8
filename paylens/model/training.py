"""Fit the L2-regularised logistic regression that predicts payment disputes."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.functions.fields import all_finite_sql
from paylens.model.scoring import Scorer
from paylens.schemas import LABEL, MODEL_INPUTS, RECORD_ID
from paylens.sources.tables import create_local_dataframe
from paylens.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. The L2 penalty applies to features scaled to unit variance."""

    max_iter: int = 10
    reg_param: float = 0.01
    inputs: tuple[str, ...] = MODEL_INPUTS


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class FittedModel:
    """A fitted pipeline with label indexer, vector assembler and classifier stages."""

    pipeline: PipelineModel
    training_rows: int

    @cached_property
    def scorer(self) -> Scorer:
        return Scorer.from_pipeline(self.pipeline)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, on its original scale, plus one for the intercept."""
        rows = [
            (term, value, self.training_rows) for term, value in self.scorer.terms()
        ]
        return create_local_dataframe(
            spark, rows, "term string, coefficient double, training_rows bigint"
        )

    def objective_history(self, spark: SparkSession) -> DataFrame:
        """Return the mean log loss plus penalty per iteration. Iteration 0 is the initial value."""
        history = self.pipeline.stages[-1].summary.objectiveHistory
        return create_local_dataframe(
            spark, enumerate(history), "iteration int, objective double"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Materialized feature rows, validated to be complete and to contain both classes."""

    rows: DataFrame
    total: int
    undisputed: int
    disputed: int

    def __post_init__(self) -> None:
        if invalid_count := self.total - self.undisputed - self.disputed:
            raise ValueError(
                f"{invalid_count} of the training rows lack an input or a label of 0 or 1. "
                "Drop them first."
            )
        if not (self.undisputed and self.disputed):
            raise ValueError(
                "The dispute model needs both classes, but the training rows have "
                f"{self.undisputed} undisputed and {self.disputed} disputed payments."
            )

    @classmethod
    def check(
        cls, df: DataFrame, feature_cols: Iterable[str] = MODEL_INPUTS
    ) -> "TrainingSet":
        """Validate an already materialized DataFrame in a single scan."""
        return cls(df, **df.agg(*_class_counts(feature_cols)).first().asDict())

    @classmethod
    def store(
        cls, df: DataFrame, feature_cols: Iterable[str] = MODEL_INPUTS
    ) -> "TrainingSet":
        """Materialize a DataFrame to scratch space and validate it in the same pass."""
        observation = Observation()
        materialized = materialize(
            df.observe(observation, *_class_counts(feature_cols)), "training"
        )
        return cls(materialized, **observation.get)


def fit(
    training: TrainingSet | DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
) -> FittedModel:
    """Fit on complete feature rows. Materialize them first, as they are scanned several times.

    The label encoding is fixed rather than frequency-based, so 1 means disputed even when
    disputed rows are the majority class.
    """
    if isinstance(training, DataFrame):
        training = TrainingSet.check(training, settings.inputs)
    df, row_count = training.rows, training.total
    log.info(
        "Fitting %s on %d rows, %d of them disputed",
        settings,
        row_count,
        training.disputed,
    )
    classifier = LogisticRegression(
        maxIter=settings.max_iter, regParam=settings.reg_param
    )
    examples = df.select(
        _label_column(),
        array_to_vector(_input_array(settings.inputs)).alias("features"),
    )
    stages = [
        StringIndexerModel.from_labels(["0", "1"], inputCol=LABEL, outputCol="label"),
        VectorAssembler(inputCols=list(settings.inputs), outputCol="features"),
        classifier.fit(examples),
    ]
    return FittedModel(PipelineModel(stages), row_count)


def assemble_training_data(
    df: DataFrame, feature_cols: tuple[str, ...] = MODEL_INPUTS
) -> DataFrame:
    """Return the label and features that the classifier receives for each complete feature row.

    Equivalent to the pipeline's first two stages, which take twice as long as these expressions.
    """
    return df.select(
        RECORD_ID, _label_column(), _input_array(feature_cols).alias("features")
    )


def _class_counts(feature_cols: Iterable[str]) -> list[Column]:
    label = F.when(F.expr(all_finite_sql(feature_cols)), F.col(LABEL))
    return [
        F.count("*").alias("total"),
        F.count_if(label == 0).alias("undisputed"),
        F.count_if(label == 1).alias("disputed"),
    ]


def _label_column() -> Column:
    return F.col(LABEL).cast("double").alias("label")


def _input_array(feature_cols: tuple[str, ...]) -> Column:
    return F.array(*feature_cols).cast("array<double>")
