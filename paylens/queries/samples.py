"""Deterministic samples and splits of general payments.

Rows that share a record ID are always sampled together and assigned to the same split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.fields import dispute_label
from paylens.operators import sampling
from paylens.schemas import AMOUNT, LABEL, PHYSICIAN_ID, RECORD_ID
from paylens.sources.tables import read_general


def sample_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1% of records without replacement."""
    return sampling.sample_rows(_read_labelled_payments(spark, data_dir))


def downsample_undisputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all disputed payments and 10% of undisputed ones to reduce class imbalance."""
    return sampling.sample_by_class(_read_labelled_payments(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment to train or test using the 70/30 split shared by all experiments."""
    return sampling.with_train_test_split(_read_labelled_payments(spark, data_dir))


def _read_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_general(spark, data_dir).select(
        RECORD_ID,
        PHYSICIAN_ID,
        dispute_label().alias(LABEL),
        F.col(AMOUNT).alias("amount"),
    )
