"""Explore a feature table: class balance, small-amount distributions and two baseline models."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.model.training import DEFAULT_SETTINGS, TrainingSettings, fit
from paylens.operators import distributions, metrics
from paylens.operators.features import complete_rows
from paylens.operators.profiling import class_balance
from paylens.operators.sampling import sample_rows
from paylens.schemas import LABEL, MODEL_INPUTS
from paylens.sources.snapshots import Snapshots
from paylens.workspace import materialize, run_together

# Charts only include amounts below this dollar threshold, since the long tail would flatten them.
SMALL_AMOUNT = 50

# Input columns of the two models being compared.
FEATURE_SETS = {"all": MODEL_INPUTS, "specialty_drug": ("specialty", "drug")}


def explore_and_fit(
    spark: SparkSession,
    table: str,
    location: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    sample_fraction: float | None = None,
) -> DataFrame:
    """Publish the tables for the exploratory charts and return the ``summary`` table.

    Also writes ``histogram``, ``box`` and ``density`` for amounts below 50; ``roc`` for both
    models; and ``objective``, ``pr`` and ``scored`` for the model with all inputs. There is no
    holdout set, so the summary's ``auroc`` is a training metric. For a faster run, set
    ``sample_fraction`` to compute everything except the class counts on a sample.
    """
    full_df = spark.table(table)
    features = (
        full_df if sample_fraction is None else sample_rows(full_df, sample_fraction)
    )

    def write_snapshot(path: str) -> None:
        run_together(
            spark,
            [
                partial(_write_small_amount_distributions, features, path),
                partial(
                    _compare_feature_sets,
                    features,
                    class_balance(full_df),
                    settings,
                    path,
                ),
            ],
        )

    Snapshots(spark, location).publish(write_snapshot, main="summary", table=table)
    return read_exploration_table(spark, location, "summary")


def read_exploration_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table from the latest published exploration snapshot."""
    return spark.read.parquet(f"{Snapshots(spark, location).current().path}/{name}")


def _write_small_amount_distributions(features: DataFrame, path: str) -> None:
    small_amounts_df = features.filter(F.col("amount") < SMALL_AMOUNT)
    _write_tables(
        features.sparkSession,
        path,
        histogram=lambda: distributions.histogram(
            small_amounts_df, "amount", bins=None
        ),
        box=lambda: distributions.box_stats(small_amounts_df, "amount", [LABEL]),
        density=lambda: distributions.density_2d(
            small_amounts_df, "state", "amount", [LABEL]
        ),
    )


def _compare_feature_sets(
    features: DataFrame, classes: DataFrame, settings: TrainingSettings, path: str
) -> None:
    spark = features.sparkSession
    train_df = complete_rows(features)
    variants = [replace(settings, inputs=inputs) for inputs in FEATURE_SETS.values()]
    fit_tasks = [partial(fit, train_df, variant) for variant in variants]
    class_counts, *fitted_models = run_together(spark, [classes.first, *fit_tasks])
    models = dict(zip(FEATURE_SETS, fitted_models))

    group_by = ["feature_set"]
    scored_dfs = (
        model.scorer.score(train_df).withColumn("feature_set", F.lit(name))
        for name, model in models.items()
    )
    counts = materialize(
        metrics.threshold_counts(reduce(DataFrame.union, scored_dfs), group_by),
        "curves",
    )
    row_counts = {**class_counts.asDict(), "training": models["all"].training_rows}
    count_columns = (
        F.lit(n).cast("bigint").alias(f"{kind}_rows") for kind, n in row_counts.items()
    )
    _write_tables(
        spark,
        path,
        summary=lambda: metrics.curve_areas(counts, group_by).select(
            *group_by, *count_columns, "auroc"
        ),
        roc=lambda: metrics.roc_curve(counts, group_by),
        pr=lambda: metrics.pr_curve(counts.filter(F.col("feature_set") == "all")),
        objective=lambda: models["all"].objective_history(spark),
        scored=lambda: models["all"].scorer.score(train_df),
    )


def _write_tables(
    spark: SparkSession, path: str, **table_builders: Callable[[], DataFrame]
) -> None:
    def write_table(name: str) -> None:
        table_builders[name]().write.parquet(f"{path}/{name}")

    run_together(spark, [partial(write_table, name) for name in table_builders])
