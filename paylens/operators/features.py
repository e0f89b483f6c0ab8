"""Encode general payments as numeric features for the dispute model."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.functions.fields import (
    date_suffix,
    dispute_label,
    month_prefix,
    zip_prefix,
)
from paylens.functions.hashing import (
    HASH_DIVISOR,
    NULL_PRESERVING_METHODS,
    get_hash_function,
    scale_hash,
)
from paylens.operators.categories import (
    CATEGORY_SOURCES,
    index_by_frequency,
    model_categories,
)
from paylens.operators.joins import MAX_BROADCAST_BYTES, row_bytes, salted_join
from paylens.schemas import (
    AMOUNT,
    DISPUTE_STATUS,
    FEATURES,
    LABEL,
    MODEL_INPUTS,
    PAYMENT_DATE,
    RECORD_ID,
)
from paylens.workspace import checkpoint, run_together

# Payment columns required to build a feature row.
SOURCE_COLUMNS = (
    RECORD_ID,
    *CATEGORY_SOURCES.values(),
    "recipient_zip_code",
    PAYMENT_DATE,
    DISPUTE_STATUS,
    AMOUNT,
)


@dataclass(frozen=True)
class Encoding:
    """Feature encoding settings: hash method, date substring and amount type.

    The amount is truncated or rounded to ``amount_precision`` and stored as ``amount_type``.
    Derive a variant with ``dataclasses.replace``, for example to use the strict ``label``.
    """

    hash_method: str
    date_slice: Callable[..., Column]
    amount_precision: str
    amount_type: str
    label: Callable[..., Column] = dispute_label
    divisor: float = HASH_DIVISOR

    @property
    def schema(self) -> StructType:
        types = {LABEL: "int", "amount": self.amount_type}
        columns = [f"{name} {types.get(name, 'double')}" for name in FEATURES]
        return StructType.fromDDL(", ".join([f"{RECORD_ID} string", *columns]))

    def texts(self, quoted: bool = False) -> dict[str, Column]:
        """Return the source string expression for each hashed feature."""
        return {
            **{name: F.col(source) for name, source in CATEGORY_SOURCES.items()},
            "zip": zip_prefix(quoted=quoted),
            "pay_month": self.date_slice(quoted=quoted),
        }

    def code(self, text: Column) -> Column:
        """Hash and scale a string. This runs in Python, so group by ``text`` first if possible."""
        return scale_hash(get_hash_function(self.hash_method)(text), self.divisor)

    def amount(self) -> Column:
        return F.col(AMOUNT).cast(self.amount_precision).cast(self.amount_type)


HASH32 = Encoding("poly31", date_suffix, amount_precision="int", amount_type="int")
HASH32_CENTS = Encoding(
    "poly31", date_suffix, amount_precision="float", amount_type="double"
)
FNV64 = Encoding("fnv1a64", month_prefix, amount_precision="float", amount_type="float")


def encode(
    payments: DataFrame, encoding: Encoding = HASH32, quoted: bool = False
) -> DataFrame:
    """Return each payment's record ID and nine features. Needs no shuffle and supports streaming.

    Set ``quoted`` if the payments come from a plain comma split and still contain quotes.
    """
    feature_exprs = {
        **{name: encoding.code(text) for name, text in encoding.texts(quoted).items()},
        LABEL: encoding.label(quoted=quoted),
        "amount": encoding.amount(),
    }
    return payments.select(
        RECORD_ID, *(feature_exprs[name].alias(name) for name in FEATURES)
    )


def encode_complete(payments: DataFrame, encoding: Encoding = HASH32) -> DataFrame:
    """Apply :func:`encode` to complete rows, filtering out the rest at the scan, before hashing."""
    required_cols = [AMOUNT]
    if encoding.hash_method in NULL_PRESERVING_METHODS:
        required_cols += [
            *CATEGORY_SOURCES.values(),
            "recipient_zip_code",
            PAYMENT_DATE,
        ]
    non_null_df = payments.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    )
    return encode(non_null_df.filter(encoding.label().isNotNull()), encoding)


def input_frequencies(payments: DataFrame, encoding: Encoding = HASH32) -> DataFrame:
    """Count payments per ``input_name`` and ``value``, returning the count as ``weight``.

    Strings are counted before hashing, so strings whose hashes collide produce separate rows.
    """
    string_exprs = encoding.texts() | {"amount": encoding.amount().cast("string")}
    inputs = payments.select(*(string_exprs[name].alias(name) for name in MODEL_INPUTS))
    counts = (
        inputs.unpivot([], None, "input_name", "text")
        .groupBy("input_name", "text")
        .count()
    )
    amount = F.when(
        F.col("input_name") == "amount", F.col("text").cast(encoding.amount_type)
    )
    value = amount.otherwise(encoding.code(F.col("text")))
    return counts.select(
        "input_name", value.alias("value"), F.col("count").alias("weight")
    )


def complete_rows(features: DataFrame) -> DataFrame:
    """Drop rows of a stored feature table with a null or NaN in any feature, even an unused one."""
    return features.dropna(
        subset=[name for name in features.columns if name != RECORD_ID]
    )


def encode_by_frequency(
    payments: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Encode the six model inputs in the range [0, 1] without hashing.

    Each category's frequency index is divided by the maximum index, so the most frequent value
    maps to 0. Null is treated as its own category. The amount is min-max scaled.
    """
    categories = model_categories()
    index_df, (min_amount, max_amount) = run_together(
        payments.sparkSession,
        [
            lambda: checkpoint(
                index_by_frequency(payments, categories, keep_null=True)
            ),
            payments.agg(F.min(AMOUNT), F.max(AMOUNT)).first,
        ],
    )
    stats = index_df.groupBy("column_name").agg(
        F.max("value_index"), F.sum(row_bytes(index_df))
    )
    column_stats = {
        name: (max_index, num_bytes) for name, max_index, num_bytes in stats.collect()
    }

    amount_range = float(max_amount - min_amount) if min_amount != max_amount else 1.0
    # Wrap the join keys in structs for null-safe equality.
    encoded_df = base_df = payments.select(
        RECORD_ID,
        *(
            F.struct(expr.alias("value")).alias(f"_{name}")
            for name, expr in categories.items()
        ),
        ((F.col(AMOUNT) - F.lit(min_amount)).cast("double") / amount_range).alias(
            "amount"
        ),
        dispute_label().alias(LABEL),
    )
    for name in categories:
        join_key, (max_index, num_bytes) = f"_{name}", column_stats.get(name, (0, 0))
        lookup_df = index_df.filter(F.col("column_name") == name).select(
            F.struct("value").alias(join_key),
            (F.col("value_index") / max(max_index, 1)).alias(name),
        )
        if num_bytes <= max_broadcast_bytes:
            encoded_df = encoded_df.join(F.broadcast(lookup_df), join_key)
        else:
            encoded_df = salted_join(encoded_df, lookup_df, [join_key], like=base_df)
        encoded_df = encoded_df.drop(join_key)
    return encoded_df.select(RECORD_ID, *MODEL_INPUTS, LABEL)
