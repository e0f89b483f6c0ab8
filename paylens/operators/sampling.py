"""Deterministic sampling and train/test splits.

Rows are selected by hashing the seed and a key, so results do not depend on row order or
partitioning, and rows with the same key stay together. Null is treated like any other key. Simple
sampling, stratified sampling and splitting are mutually independent, even with the same seed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.schemas import LABEL, RECORD_ID

# Default seed, sampling fraction and training fraction.
SEED = 83
SAMPLE_FRACTION = 0.01
TRAIN_FRACTION = 0.7

# Sampling fractions for comparing the classes: all disputed payments and 10% of the rest.
BALANCING_FRACTIONS = {1: 1.0, 0: 0.1}


def sample_rows(
    rows: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    key: str = RECORD_ID,
) -> DataFrame:
    """Sample by key, keeping all rows of each key with probability ``fraction``."""
    return rows.filter(
        _uniform_hash("sample", seed, key) < _validate_fraction(fraction)
    )


def sample_by_class(
    rows: DataFrame,
    fractions: Mapping[object, float] = BALANCING_FRACTIONS,
    label: str = LABEL,
    seed: int = SEED,
    key: str = RECORD_ID,
) -> DataFrame:
    """Return a stratified sample. Classes missing from ``fractions`` are dropped."""
    fraction_exprs = [
        F.when(F.col(label) == value, _validate_fraction(fraction))
        for value, fraction in fractions.items()
    ]
    return rows.filter(
        _uniform_hash("class", seed, key) < F.coalesce(*fraction_exprs, F.lit(0.0))
    )


def with_train_test_split(
    rows: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str = RECORD_ID,
) -> DataFrame:
    """Add a ``side`` column: ``train`` with probability ``train_fraction``, otherwise ``test``."""
    is_train = _uniform_hash("split", seed, key) < _validate_fraction(train_fraction)
    return rows.withColumn("side", F.when(is_train, "train").otherwise("test"))


def split(
    rows: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str = RECORD_ID,
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from :func:`with_train_test_split` as separate DataFrames."""
    split_df = with_train_test_split(rows, train_fraction, seed, key)
    is_train = F.col("side") == "train"
    return split_df.filter(is_train).drop("side"), split_df.filter(~is_train).drop(
        "side"
    )


def _uniform_hash(salt: str, seed: int, key: str) -> Column:
    """Hash the key to a uniform value in [0, 1), using the 53 bits a double represents exactly."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies from 0 to 1, but {fraction} was given.")
    return float(fraction)
