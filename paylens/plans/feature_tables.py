"""Build and validate the feature tables used for profiling and training."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.fields import dispute_label
from paylens.operators.features import HASH32, Encoding, encode
from paylens.operators.parsing import split_plain_lines
from paylens.operators.profiling import column_profile
from paylens.operators.ranking import take_ordered
from paylens.schemas import DISPUTE_STATUS, FEATURES, GENERAL, LABEL, RECORD_ID
from paylens.sources.catalog import create_cached_view, replace_table
from paylens.sources.delivery import read_lines
from paylens.sources.tables import create_local_dataframe
from paylens.workspace import checkpoint, run_together

log = logging.getLogger(__name__)

# Typical row limit for a sample extract.
TRIAL_ROWS = 250_000


@dataclass(frozen=True)
class ValidatedFeatures:
    """A feature table and its label reconciliation. ``agrees`` is True if all labels match."""

    rows: DataFrame
    check: DataFrame
    agrees: bool


def write_feature_table(
    payments: DataFrame,
    table: str,
    encoding: Encoding = HASH32,
    *,
    location: str | None = None,
    file_format: str = "parquet",
    max_rows: int | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Encode the payments, overwrite the feature table and read it back.

    ``max_rows`` limits the output to the first rows ordered by record id and then by the
    remaining columns, so the extract is deterministic.
    """
    features = encode(payments, encoding, quoted)
    if max_rows is not None:
        features = take_ordered(features, features.columns, max_rows)
    return replace_table(features, table, encoding.schema, file_format, location)


def build_features_from_plain_files(
    spark: SparkSession, folder: str, table: str, file_format: str = "orc"
) -> DataFrame:
    """Build a feature table from general payment files in one pass, using a plain comma split."""
    payments = split_plain_lines(
        read_lines(spark, folder, GENERAL.file_pattern), GENERAL
    )
    return write_feature_table(payments, table, file_format=file_format, quoted=True)


def build_validated_features(
    payments: DataFrame,
    table: str,
    encoding: Encoding = HASH32,
    *,
    quoted: bool = False,
    **write_options,
) -> ValidatedFeatures:
    """Run :func:`write_feature_table`, then save :func:`reconcile_labels` as ``<table>_check``."""
    features = write_feature_table(
        payments, table, encoding, quoted=quoted, **write_options
    )
    reconciliation_df = replace_table(
        reconcile_labels(features, payments, quoted), f"{table}_check"
    )
    labels_match = reconciliation_df.filter("NOT matches").isEmpty()
    if not labels_match:
        log.warning(
            "%s does not hold the labels of its payments; see %s_check", table, table
        )
    return ValidatedFeatures(features, reconciliation_df, labels_match)


def reconcile_labels(
    features: DataFrame, payments: DataFrame, quoted: bool = False
) -> DataFrame:
    """Reconcile ``payments`` counts per raw dispute status with ``feature_rows`` counts per label.

    A label ``matches`` if its row count and record id checksum are equal on both sides. Labels
    found only in the features get a null status. Labels other than 0 and 1 are reported as null.
    """
    spark, label = payments.sparkSession, F.col(LABEL)
    checksum = F.sum(F.xxhash64(RECORD_ID).cast("decimal(20,0)")).alias("checksum")
    status_stats = payments.groupBy(F.col(DISPUTE_STATUS).alias("status"))
    status_stats = status_stats.agg(F.count("*").alias("payments"), checksum)
    status_stats = status_stats.withColumn(LABEL, dispute_label("status", quoted))
    feature_stats = features.groupBy(F.when(label.isin(0, 1), label)).agg(
        F.count("*"), checksum
    )
    status_stats, feature_stats = run_together(
        spark, [partial(checkpoint, status_stats), feature_stats.collect]
    )
    payment_stats = (
        status_stats.groupBy(LABEL).agg(F.sum("payments"), F.sum("checksum")).collect()
    )
    expected, actual = (
        {row[0]: row[1:] for row in stats} for stats in (payment_stats, feature_stats)
    )

    def compare_label(value: int | None) -> tuple[int, bool]:
        return actual.get(value, (0,))[0], actual.get(value) == expected.get(value)

    def build_result_column(index: int) -> Column:
        return F.when(label == 1, compare_label(1)[index]).otherwise(
            compare_label(0)[index]
        )

    unexpected_labels_df = create_local_dataframe(
        spark,
        [
            (None, value, 0, *compare_label(value))
            for value in actual.keys() - expected.keys()
        ],
        f"status string, {LABEL} int, payments bigint, feature_rows bigint, matches boolean",
    )
    return unexpected_labels_df.union(
        status_stats.select(
            "status", LABEL, "payments", build_result_column(0), build_result_column(1)
        )
    )


def profile_feature_table(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Count nulls per feature column, then register the table as a cached view.

    The cache is populated lazily on first query. Any previous view is dropped and uncached.
    """
    spark.catalog.dropTempView(view)
    profile_df = column_profile(spark.table(table).select(*FEATURES)).drop("empties")
    local_profile_df = create_local_dataframe(
        spark, profile_df.collect(), profile_df.schema
    )
    create_cached_view(spark, table, view)
    return local_profile_df
