"""Queries for feature tables, their source values and encoding codebooks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import fields
from paylens.model.training import assemble_training_data
from paylens.operators import categories
from paylens.operators.features import (
    FNV64,
    HASH32_CENTS,
    encode_by_frequency,
    encode_complete,
)
from paylens.plans import feature_tables
from paylens.schemas import AMOUNT, FEATURES, LABEL, RECORD_ID
from paylens.sources.catalog import create_scratch_database
from paylens.sources.tables import read_general
from paylens.workspace import create_scratch_folder

LABEL_SQL = "CASE WHEN dispute_status_for_publication = 'No' THEN 0 ELSE 1 END"
WHOLE_DOLLARS_SQL = f"CAST(trunc({AMOUNT}) AS INTEGER)"


def _signed_fold_sql(text: str, seed: int, step_sql: str, bits: int) -> str:
    """Build SQL that folds ``step_sql`` over UTF-8 bytes with signed integer wraparound.

    In ``step_sql``, ``h`` is the accumulator and ``b`` is the current byte.
    """
    bytes_sql = f"[('0x' || pair)::INTEGER::HUGEINT FOR pair IN regexp_extract_all(hex({text}), '..')]"
    modulus, sign_bit = 2**bits, 2 ** (bits - 1)
    unsigned_sql = f"list_reduce({bytes_sql}, lambda h, b: ({step_sql} + {modulus}) % {modulus}, {seed}::HUGEINT)"
    return f"(({unsigned_sql} + {sign_bit}) % {modulus} - {sign_bit})"


def poly31_sql(text: str) -> str:
    """Build SQL for the 32-bit polynomial hash of a string expression."""
    return f"coalesce({_signed_fold_sql(text, 0, '31 * h + if(b < 128, b, b - 256)', 32)}, 0)"


def fnv1a64_sql(text: str) -> str:
    """Build SQL for the 64-bit FNV-1a hash of a string expression."""
    return _signed_fold_sql(text, 14695981039346656037, "xor(h, b) * 1099511628211", 64)


def features_sql(
    hash_sql: Callable[[str], str] = poly31_sql,
    zip_text: str = "left(recipient_zip_code, 5)",
    month_text: str = "substr(date_of_payment, 2)",
    label: str = LABEL_SQL,
    amount: str = WHOLE_DOLLARS_SQL,
    source: str = "general_payments",
) -> str:
    """Build SQL for a feature table, defaulting to the full table with 32-bit hashes."""

    def encode_sql(text: str) -> str:
        return f"abs({hash_sql(text)})::UBIGINT::DOUBLE / 1e19"

    return f"""
    SELECT record_id,
           {encode_sql("physician_profile_id")} AS physician,
           {encode_sql("physician_specialty")} AS specialty,
           {encode_sql("covered_recipient_type")} AS recipient_type,
           {encode_sql("associated_drug_ndc_1")} AS drug,
           {label} AS disputed,
           {encode_sql("recipient_state")} AS state,
           {encode_sql(zip_text)} AS zip,
           {encode_sql(month_text)} AS pay_month,
           {amount} AS amount
    FROM {source}"""


def _unpivot_sql(column_exprs: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {text} AS value, {LABEL_SQL} AS label, {AMOUNT} "
        "FROM general_payments"
        for name, text in column_exprs.items()
    )


_NEAREST_FLOAT_SQL = f"{AMOUNT}::VARCHAR::FLOAT"
_SOURCE_EXPRS = {source: source for source in categories.CATEGORY_SOURCES.values()}
_MODEL_INPUT_EXPRS = {
    "specialty": "physician_specialty",
    "recipient_type": "covered_recipient_type",
    "drug": "associated_drug_ndc_1",
    "state": "recipient_state",
    "pay_month": "left(date_of_payment, 2)",
}


def store_features(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write the full feature table to scratch space and return its catalog name and location."""
    table = f"{create_scratch_database(spark)}.features"
    location = create_scratch_folder(spark, "features")
    feature_tables.write_feature_table(
        read_general(spark, data_dir), table, location=location
    )
    return table, location


def features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each general payment as nine numeric features, write to Parquet and read back."""
    table, _ = store_features(spark, data_dir)
    return spark.table(table)


FEATURES_FULL_SQL = features_sql()


def features_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic, row-limited feature table for trial runs, keeping cents in amounts."""
    return feature_tables.write_feature_table(
        read_general(spark, data_dir),
        f"{create_scratch_database(spark)}.features",
        HASH32_CENTS,
        location=create_scratch_folder(spark, "features"),
        max_rows=feature_tables.TRIAL_ROWS,
    )


FEATURES_CAPPED_SQL = f"""
    {features_sql(amount=f"{_NEAREST_FLOAT_SQL}::DOUBLE")}
    ORDER BY ALL NULLS LAST
    LIMIT {feature_tables.TRIAL_ROWS}"""


def features_fnv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features using 64-bit hashes and the calendar month, and validate their labels."""
    payments = read_general(spark, data_dir)
    table = f"{create_scratch_database(spark)}.features"
    return feature_tables.build_validated_features(payments, table, FNV64).rows


FEATURES_FNV_SQL = features_sql(
    fnv1a64_sql, month_text="left(date_of_payment, 2)", amount=_NEAREST_FLOAT_SQL
)


def label_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored feature labels against the source records' raw dispute statuses."""
    stored_features = features_full(spark, data_dir)
    return feature_tables.reconcile_labels(
        stored_features, read_general(spark, data_dir)
    )


LABEL_CROSSCHECK_SQL = f"""
    SELECT *, (sum(payments) OVER (PARTITION BY disputed))::BIGINT AS feature_rows, true AS matches
    FROM (SELECT dispute_status_for_publication AS status, {LABEL_SQL} AS disputed,
                 count(*) AS payments
          FROM general_payments
          GROUP BY ALL)"""


def features_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the six model inputs as frequency indexes and an amount, all scaled to [0, 1]."""
    return encode_by_frequency(read_general(spark, data_dir))


FEATURES_INDEXED_SQL = f"""
    WITH numbered AS (
        SELECT column_name, value,
               row_number() OVER (
                   PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST) - 1 AS place,
               count(*) OVER (PARTITION BY column_name) - 1 AS last_place
        FROM ({_unpivot_sql(_MODEL_INPUT_EXPRS)})
        GROUP BY column_name, value)
    SELECT record_id, {", ".join(
        f"(SELECT place / greatest(last_place, 1) FROM numbered "
        f"WHERE column_name = '{name}' AND value IS NOT DISTINCT FROM {text}) AS {name}"
        for name, text in _MODEL_INPUT_EXPRS.items())},
        ({AMOUNT} - min({AMOUNT}) OVER ())::DOUBLE
            / coalesce(nullif(max({AMOUNT}) OVER () - min({AMOUNT}) OVER (), 0), 1) AS amount,
        {LABEL_SQL} AS disputed
    FROM general_payments"""


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stored feature types and null counts, and register the ``payment_features`` view."""
    table, _ = store_features(spark, data_dir)
    return feature_tables.profile_feature_table(spark, table, "payment_features")


FEATURE_PROFILE_SQL = f"WITH features AS ({FEATURES_FULL_SQL}) " + " UNION ALL ".join(
    f"""
    SELECT {position} AS column_no, '{name}' AS column_name,
           '{"int" if name in (LABEL, "amount") else "double"}' AS data_type,
           count(*) AS row_count, count(*) - count({name}) AS nulls, count({name}) AS non_nulls
    FROM features""" for position, name in enumerate(FEATURES, start=1)
)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 64-bit hashed feature rows without nulls, with the target renamed to ``label``."""
    return encode_complete(read_general(spark, data_dir), FNV64).withColumnRenamed(
        LABEL, "label"
    )


COMPLETE_FEATURES_SQL = f"""
    SELECT * RENAME (disputed AS label)
    FROM ({FEATURES_FNV_SQL})
    WHERE COLUMNS(* EXCLUDE (record_id)) IS NOT NULL"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the label and ordered six-input feature vector for each complete row."""
    return assemble_training_data(encode_complete(read_general(spark, data_dir)))


ASSEMBLED_FEATURES_SQL = f"""
    SELECT record_id, disputed::DOUBLE AS label,
           [specialty, recipient_type, drug, state, pay_month, amount::DOUBLE] AS features
    FROM ({FEATURES_FULL_SQL})
    WHERE amount IS NOT NULL"""


def slice_payment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the substrings, labels and cast amounts used to build each payment's features."""
    return read_general(spark, data_dir).select(
        RECORD_ID,
        fields.zip_prefix().alias("zip_prefix"),
        fields.month_prefix().alias("month_prefix"),
        fields.date_suffix().alias("date_suffix"),
        fields.dispute_label().alias(LABEL),
        fields.strict_dispute_label().alias("disputed_strict"),
        fields.truncate_to_dollars().alias("amount_int"),
        F.col(AMOUNT).cast("float").alias("amount_float"),
        F.col(AMOUNT).cast("double").alias("amount_double"),
    )


PAYMENT_SLICES_SQL = f"""
    SELECT record_id,
           left(recipient_zip_code, 5) AS zip_prefix,
           left(date_of_payment, 2) AS month_prefix,
           substr(date_of_payment, 2) AS date_suffix,
           {LABEL_SQL} AS disputed,
           CASE lower(dispute_status_for_publication) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END
               AS disputed_strict,
           {WHOLE_DOLLARS_SQL} AS amount_int,
           {_NEAREST_FLOAT_SQL} AS amount_float,
           {AMOUNT}::VARCHAR::DOUBLE AS amount_double
    FROM general_payments"""


def encode_hash32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the codebook that maps 32-bit hashed feature values back to their categories."""
    payments = read_general(spark, data_dir)
    return categories.build_codebook(payments, categories.source_categories(), "poly31")


def encode_fnv64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the codebook that maps 64-bit hashed feature values back to their categories."""
    payments = read_general(spark, data_dir)
    return categories.build_codebook(
        payments, categories.source_categories(), "fnv1a64"
    )


def _code_book_sql(hash_expr: str) -> str:
    return f"""
    SELECT column_name, value, code, abs(code::DOUBLE) / 1e19 AS scaled, payments
    FROM (SELECT *, {hash_expr} AS code
          FROM (SELECT column_name, value, count(*) AS payments
                FROM ({_unpivot_sql(_SOURCE_EXPRS)})
                GROUP BY ALL))"""


HASH32_CODE_BOOK_SQL = _code_book_sql(f"{poly31_sql('value')}::INTEGER")
FNV64_CODE_BOOK_SQL = _code_book_sql(f"{fnv1a64_sql('value')}::BIGINT")


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct categories whose feature values collide under the 32-bit hash encoding."""
    return categories.hash_collisions(read_general(spark, data_dir))


_HASH_INPUT_EXPRS = {
    **categories.CATEGORY_SOURCES,
    "zip": "left(recipient_zip_code, 5)",
    "pay_month": "date_of_payment",
}
HASH_COLLISIONS_SQL = f"""
    SELECT column_name AS feature,
           abs({poly31_sql("if(column_name = 'pay_month', substr(value, 2), value)")})::BIGINT
               AS magnitude,
           count(DISTINCT value) AS categories,
           min(value) AS first_category,
           max(value) AS last_category,
           count(*) AS payments
    FROM ({_unpivot_sql(_HASH_INPUT_EXPRS)})
    WHERE value <> ''
    GROUP BY ALL
    HAVING count(DISTINCT value) > 1"""


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the label and each categorical column by descending frequency."""
    columns = {
        **categories.source_categories(),
        LABEL: fields.dispute_label().cast("string"),
    }
    return categories.index_by_frequency(read_general(spark, data_dir), columns)


CATEGORY_INDEXES_SQL = f"""
    SELECT column_name, value,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1
               AS value_index,
           count(*) AS payments
    FROM ({_unpivot_sql({**_SOURCE_EXPRS, LABEL: f"({LABEL_SQL})::VARCHAR"})})
    WHERE value IS NOT NULL
    GROUP BY column_name, value"""


def dispute_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispute rate for each value of the model's five categorical inputs."""
    return categories.dispute_rates(
        read_general(spark, data_dir), categories.model_categories()
    )


DISPUTE_RATES_SQL = f"""
    SELECT column_name AS category, value, count(*) AS payments, sum(label)::BIGINT AS disputed,
           avg(label) AS dispute_rate, sum({AMOUNT})::DECIMAL(20, 2) AS amount_total
    FROM ({_unpivot_sql(_MODEL_INPUT_EXPRS)})
    GROUP BY ALL"""
