"""Train and evaluate models on a train/test split, and log every experiment run."""

import logging
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.model.store import save_model
from paylens.model.training import (
    DEFAULT_SETTINGS,
    FittedModel,
    TrainingSettings,
    TrainingSet,
    fit,
)
from paylens.operators import metrics
from paylens.operators.features import complete_rows
from paylens.operators.sampling import SEED, split
from paylens.sources.delivery import RECURSIVE_GLOB_SUFFIX, compute_fingerprint
from paylens.sources.folders import Folder
from paylens.sources.tables import create_local_dataframe, read_parquet
from paylens.workspace import run_together

log = logging.getLogger(__name__)

DEFAULT_GRID = tuple(
    TrainingSettings(max_iter, reg_param)
    for max_iter in (10, 100)
    for reg_param in (0.001, 0.01, 0.1)
)

# Limit concurrency because MLlib caches a copy of the training data for each running fit.
CONCURRENT_FITS = 2

_RUN_SCHEMA = (
    "max_iter int, reg_param double, complete_rows bigint, train_rows bigint, test_rows bigint, "
    "auroc double, aupr double, rmse double"
)
_RECORD_SCHEMA = (
    "experiment string, seed bigint, features string, run_no int, inputs array<string>, "
    + _RUN_SCHEMA
)


@dataclass(frozen=True)
class RunResult:
    """Hyperparameters and test set metrics for one run. Undefined metrics are None."""

    max_iter: int
    reg_param: float
    complete_rows: int
    train_rows: int
    test_rows: int
    auroc: float | None
    aupr: float | None
    rmse: float | None


@dataclass(frozen=True)
class Holdout:
    """A 70/30 train/test split of the complete feature rows, reusable across runs."""

    train: TrainingSet
    test: DataFrame

    @classmethod
    def of(
        cls, features: DataFrame, grid: Iterable[TrainingSettings], seed: int = SEED
    ) -> "Holdout":
        """Split the rows and validate the training set once for the whole parameter grid."""
        train_df, test_df = split(complete_rows(features), seed=seed)
        input_columns = {name for settings in grid for name in settings.inputs}
        return cls(TrainingSet.check(train_df, sorted(input_columns)), test_df)


def score_holdout(
    features: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS, seed: int = SEED
) -> tuple[FittedModel, DataFrame]:
    """Fit on 70% of the complete rows and return the model and the scored 30% test set."""
    holdout = Holdout.of(features, [settings], seed)
    model = fit(holdout.train, settings)
    return model, model.scorer.score(holdout.test)


def evaluate(
    holdout: Holdout, settings: TrainingSettings = DEFAULT_SETTINGS
) -> tuple[FittedModel, RunResult]:
    """Fit on the training set and compute exact metrics in two scans of the test set."""
    model = fit(holdout.train, settings)
    counts = metrics.threshold_counts(model.scorer.score(holdout.test))
    positives, negatives, *metric_values = metrics.areas_and_error(counts).first() or (
        0,
        0,
        *[None] * 3,
    )
    sizes = (model.training_rows, positives + negatives)
    return model, RunResult(
        settings.max_iter, float(settings.reg_param), sum(sizes), *sizes, *metric_values
    )


def run_experiment(
    spark: SparkSession,
    features_location: str,
    runs_location: str,
    model_location: str,
    max_iter: int = DEFAULT_SETTINGS.max_iter,
    reg_param: float = DEFAULT_SETTINGS.reg_param,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate one hyperparameter setting on stored features, save the model and log the run."""
    settings = TrainingSettings(max_iter, reg_param)
    features = read_parquet(spark, features_location)
    (model, run), trial = run_together(
        spark,
        [
            lambda: evaluate(Holdout.of(features, [settings], seed), settings),
            lambda: _Trial.on(
                spark, f"single-{uuid.uuid4().hex}", seed, features_location
            ),
        ],
    )
    save_model(spark, model.pipeline, model_location)
    _append_run(spark, runs_location, trial, 1, settings, run)
    return create_local_dataframe(spark, [astuple(run)], _RUN_SCHEMA)


def sweep(
    spark: SparkSession,
    features_location: str,
    runs_location: str,
    model_location: str,
    experiment: str,
    grid: Sequence[TrainingSettings] = DEFAULT_GRID,
    seed: int = SEED,
    concurrent_fits: int = CONCURRENT_FITS,
) -> DataFrame:
    """Run a grid search on one train/test split and save the model with the best AUROC.

    Each run is logged under ``experiment`` as soon as it finishes. Rerunning the experiment
    executes only the missing runs, and raises ``ValueError`` if the feature files have changed.
    Returns all runs, with the best one flagged in the ``best`` column.
    """
    trial = _Trial.on(spark, experiment, seed, features_location)
    planned_runs = dict(enumerate(grid, 1))
    runs = _read_completed_runs(spark, runs_location, trial, planned_runs)
    holdout = Holdout.of(read_parquet(spark, features_location), grid, seed)
    models: dict[int, FittedModel] = {}

    def execute_run(run_no: int) -> None:
        models[run_no], runs[run_no] = evaluate(holdout, planned_runs[run_no])
        _append_run(
            spark, runs_location, trial, run_no, planned_runs[run_no], runs[run_no]
        )

    pending_tasks = [
        partial(execute_run, run_no) for run_no in planned_runs if run_no not in runs
    ]
    run_together(spark, pending_tasks, concurrent_fits)

    best_run_no = max(
        planned_runs,
        key=lambda n: -math.inf if runs[n].auroc is None else runs[n].auroc,
    )
    if best_run_no not in models:
        models[best_run_no] = fit(holdout.train, planned_runs[best_run_no])
    save_model(spark, models[best_run_no].pipeline, model_location)
    rows = [
        (run_no, *astuple(runs[run_no]), run_no == best_run_no)
        for run_no in planned_runs
    ]
    return create_local_dataframe(
        spark, rows, f"run_no int, {_RUN_SCHEMA}, best boolean"
    )


def compare_encodings(
    spark: SparkSession,
    features_by_encoding: Mapping[str, DataFrame],
    settings: TrainingSettings = DEFAULT_SETTINGS,
    seed: int = SEED,
) -> DataFrame:
    """Compare holdout AUROC across stored encodings of the same payments, using the same split."""

    def evaluate_encoding(name: str) -> tuple:
        _, run = evaluate(
            Holdout.of(features_by_encoding[name], [settings], seed), settings
        )
        return name, run.complete_rows, run.auroc

    rows = run_together(
        spark,
        [partial(evaluate_encoding, name) for name in features_by_encoding],
        CONCURRENT_FITS,
    )
    return create_local_dataframe(
        spark, rows, "encoding string, complete_rows bigint, auroc double"
    )


def read_runs(spark: SparkSession, location: str) -> DataFrame:
    """Read all logged runs with their ``recorded_at`` timestamps."""
    schema = f"{_RECORD_SCHEMA}, recorded_at timestamp"
    if not Folder(spark, location).names():
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(location, recursiveFileLookup=True)


@dataclass(frozen=True)
class _Trial:
    """Metadata shared by all runs of an experiment. ``features`` is the input file fingerprint."""

    experiment: str
    seed: int
    features: str

    @classmethod
    def on(
        cls, spark: SparkSession, experiment: str, seed: int, location: str
    ) -> "_Trial":
        data_file_globs = location.rstrip("/") + RECURSIVE_GLOB_SUFFIX, "[^_.]*"
        return cls(experiment, seed, compute_fingerprint(spark, *data_file_globs))


def _append_run(
    spark: SparkSession,
    location: str,
    trial: _Trial,
    run_no: int,
    settings: TrainingSettings,
    run: RunResult,
) -> None:
    """Append a run in its own partition, so concurrent writers never share temporary files."""
    row = (*astuple(trial), run_no, list(settings.inputs), *astuple(run))
    run_df = create_local_dataframe(spark, [row], _RECORD_SCHEMA)
    run_df = run_df.withColumn("recorded_at", F.current_timestamp())
    run_df.write.parquet(f"{location}/entry=run-{uuid.uuid4().hex}")
    log.info("Recorded run %d of %s: %s", run_no, trial.experiment, run)


def _read_completed_runs(
    spark: SparkSession,
    location: str,
    trial: _Trial,
    planned_runs: Mapping[int, TrainingSettings],
) -> dict[int, RunResult]:
    """Return the results of planned runs completed by a previous attempt of the experiment."""
    experiment = trial.experiment
    is_planned_run = (F.col("experiment") == experiment) & F.col("run_no").isin(
        *planned_runs
    )
    runs = {}
    for row in read_runs(spark, location).filter(is_planned_run).collect():
        settings = TrainingSettings(row.max_iter, row.reg_param, tuple(row.inputs))
        if (settings, row.seed) != (planned_runs[row.run_no], trial.seed):
            raise ValueError(
                f"Experiment {experiment!r} was started with another grid or seed."
            )
        if row.features != trial.features:
            raise ValueError(
                f"Experiment {experiment!r} was started on other features."
            )
        runs[row.run_no] = RunResult(*(row[field.name] for field in fields(RunResult)))
    return runs
