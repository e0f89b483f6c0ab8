"""Categorical feature statistics: value counts, hash codes, collisions and dispute rates.

Any number of columns is counted in one scan and one shuffle. Hashing and indexing run after
the aggregation, so they are computed once per distinct value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.fields import (
    date_suffix,
    dispute_label,
    month_prefix,
    zip_prefix,
)
from paylens.functions.hashing import get_hash_function, scale_hash
from paylens.operators.ranking import with_row_index
from paylens.schemas import (
    AMOUNT,
    DISPUTE_STATUS,
    LABEL,
    MODEL_INPUTS,
    PAYMENT_DATE,
    PHYSICIAN_ID,
)

# Feature name to general payments column, for features that encode the full column value.
CATEGORY_SOURCES = {
    "physician": PHYSICIAN_ID,
    "specialty": "physician_specialty",
    "recipient_type": "covered_recipient_type",
    "drug": "associated_drug_ndc_1",
    "state": "recipient_state",
}


def source_categories() -> dict[str, Column]:
    """Return the source columns that are encoded in full, keyed by column name."""
    return {source: F.col(source) for source in CATEGORY_SOURCES.values()}


def model_categories() -> dict[str, Column]:
    """Return string expressions for the five categorical model inputs, using the calendar month."""
    columns = {
        name: F.col(source)
        for name, source in CATEGORY_SOURCES.items()
        if name in MODEL_INPUTS
    }
    return {**columns, "pay_month": month_prefix()}


def value_counts(df: DataFrame, categories: Mapping[str, Column]) -> DataFrame:
    """Count ``payments`` per ``column_name`` and ``value``, including nulls."""
    long_df = _unpivot_categories(df, categories)
    return long_df.groupBy("column_name", "value").agg(F.count("*").alias("payments"))


def build_codebook(
    df: DataFrame, categories: Mapping[str, Column], hash_method: str
) -> DataFrame:
    """Map each distinct value to its hash ``code`` and ``scaled`` feature value."""
    hashed = value_counts(df, categories).withColumn(
        "code", get_hash_function(hash_method)(F.col("value"))
    )
    scaled = scale_hash(F.col("code")).alias("scaled")
    return hashed.select("column_name", "value", "code", scaled, "payments")


def index_by_frequency(
    df: DataFrame, categories: Mapping[str, Column], keep_null: bool = False
) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties by value.

    The index stays distributed, so there is no limit on column cardinality.
    """
    counts = value_counts(df, categories)
    if not keep_null:
        counts = counts.filter(F.col("value").isNotNull())
    sort_order = [F.desc("payments"), F.asc_nulls_last("value")]
    indexed = with_row_index(counts, sort_order, "value_index", by=["column_name"])
    return indexed.select("column_name", "value", "value_index", "payments")


def hash_collisions(payments: DataFrame) -> DataFrame:
    """Find feature values shared by multiple categories under the 32-bit encoding.

    ``pay_month`` uses the full date as its category, so dates that differ only in the character
    truncated by the encoding are also reported. Null and empty categories are excluded.
    """
    categories = {
        **{name: F.col(source) for name, source in CATEGORY_SOURCES.items()},
        "zip": zip_prefix(),
        "pay_month": F.col(PAYMENT_DATE),
    }
    feature = F.col("column_name")
    value = F.col("value")
    hash_input = F.when(feature == "pay_month", date_suffix("value")).otherwise(value)
    magnitude = F.abs(get_hash_function("poly31")(hash_input).cast("bigint"))
    return (
        value_counts(payments, categories)
        .filter(value != "")
        .select(
            feature.alias("feature"), magnitude.alias("magnitude"), "value", "payments"
        )
        .groupBy("feature", "magnitude")
        .agg(
            F.count("*").alias("categories"),
            F.min("value").alias("first_category"),
            F.max("value").alias("last_category"),
            F.sum("payments").alias("payments"),
        )
        .filter(F.col("categories") > 1)
    )


def dispute_rates(payments: DataFrame, categories: Mapping[str, Column]) -> DataFrame:
    """Compute payment and dispute counts, dispute rate and total amount per category value."""
    long_df = _unpivot_categories(
        payments, categories, dispute_label().alias("label"), F.col(AMOUNT)
    )
    return long_df.groupBy(F.col("column_name").alias("category"), "value").agg(
        F.count("*").alias("payments"),
        F.sum("label").alias(LABEL),
        (F.sum("label") / F.count("*")).alias("dispute_rate"),
        F.sum(AMOUNT).alias("amount_total"),
    )


def status_counts(payments: DataFrame, quoted: bool = False) -> DataFrame:
    """Count payments per raw dispute status and add the label each status maps to."""
    counts = payments.groupBy(F.col(DISPUTE_STATUS).alias("status")).count()
    label = dispute_label("status", quoted).alias(LABEL)
    return counts.select("status", label, F.col("count").alias("payments"))


def ranked_status_counts(payments: DataFrame, quoted: bool = False) -> DataFrame:
    """Return :func:`status_counts` by descending frequency, with a one-based ``rank_no``.

    Misaligned fields can put arbitrary text in the status, so low cardinality is not assumed.
    """
    counts = status_counts(payments, quoted)
    indexed = with_row_index(
        counts, [F.desc("payments"), F.asc_nulls_last("status")], "place"
    )
    rank = (F.col("place") + 1).cast("int").alias("rank_no")
    return indexed.select(rank, *counts.columns).orderBy("rank_no")


def _unpivot_categories(
    df: DataFrame, categories: Mapping[str, Column], *id_cols: Column
) -> DataFrame:
    """Unpivot to one ``column_name`` and ``value`` row per input row and category."""
    wide_df = df.select(
        *id_cols, *(expr.alias(name) for name, expr in categories.items())
    )
    return wide_df.unpivot(
        wide_df.columns[: len(id_cols)], list(categories), "column_name", "value"
    )
