from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest

from paylens.functions import fields
from paylens.operators import categories
from paylens.operators.features import (
    FNV64,
    HASH32,
    HASH32_CENTS,
    complete_rows,
    encode,
    encode_by_frequency,
    encode_complete,
)
from paylens.plans import feature_tables
from paylens.queries.features import FEATURES_CAPPED_SQL, FEATURES_INDEXED_SQL
from paylens.sources.catalog import ensure_database
from paylens.sources.tables import read_general
from tests.brute_force import fnv1a64, poly31
from tests.builders import header, line, payments, write_files
from tests.comparing import assert_matches_sql, assert_same_rows

PAYMENT = {
    "record": "1",
    "physician": "42",
    "specialty": "Skin Care",
    "recipient_type": "Physician",
    "drug": "9-1",
    "status": "No",
    "state": "OH",
    "zip": "12345-6789",
    "paid": "11/05/2022",
    "amount": "-19.99",
}


def expected_hash_codes(hash_text, *texts):
    return [abs(hash_text(text)) / 1e19 for text in texts]


@pytest.mark.parametrize(
    ("encoding", "hash_text", "month", "amount"),
    [
        (HASH32, poly31, "1/05/2022", -19),
        (HASH32_CENTS, poly31, "1/05/2022", float(np.float32(-19.99))),
        (FNV64, fnv1a64, "11", float(np.float32(-19.99))),
        (replace(HASH32, date_slice=fields.month_prefix), poly31, "11", -19),
    ],
)
def test_each_encoding_produces_expected_features(
    spark, encoding, hash_text, month, amount
):
    features_df = encode(payments(spark, [PAYMENT]), encoding)
    codes_before_label = expected_hash_codes(
        hash_text, "42", "Skin Care", "Physician", "9-1"
    )
    codes_after_label = expected_hash_codes(hash_text, "OH", "12345", month)
    assert features_df.schema.simpleString() == encoding.schema.simpleString()
    assert_same_rows(
        features_df, [("1", *codes_before_label, 0, *codes_after_label, amount)]
    )


def test_plain_split_files_are_encoded_with_quotes_preserved(spark, tmp_path, database):
    input_dir = write_files(
        tmp_path, {"OP_DTL_GNRL_P1.csv": [header(), line(**PAYMENT), ""]}
    )
    ensure_database(spark, database)

    features_df = feature_tables.build_features_from_plain_files(
        spark, input_dir, f"{database}.features"
    )

    assert all(path.endswith(".orc") for path in features_df.inputFiles())
    rows_by_id = {row.record_id: tuple(row)[1:] for row in features_df.collect()}
    codes_before_label = expected_hash_codes(
        poly31, '"42"', '"Skin Care"', '"Physician"', '"9-1"'
    )
    assert rows_by_id['"1"'] == (
        *codes_before_label,
        0,
        *expected_hash_codes(poly31, '"OH"', "12345", '1/05/2022"'),
        -19,
    )
    assert rows_by_id[None] == (0, 0, 0, 0, 1, 0, 0, 0, None)
    assert set(rows_by_id) == {'"1"', None, "Record_Id"}


@pytest.mark.parametrize("quoted", [False, True])
def test_lenient_and_strict_dispute_labels(spark, quoted):
    labels_by_status = {
        "No": (0, 0),
        "Yes": (1, 1),
        "nO": (1, 0),
        "YES": (1, 1),
        "No ": (1, None),
    }
    expected = [
        (f'"{status}"' if quoted else status, *labels)
        for status, labels in labels_by_status.items()
    ]
    expected += [(None, 1, None), ("", 1, None), ("No" if quoted else '"No"', 1, None)]
    df = spark.createDataFrame([row[:1] for row in expected], "s string")
    label_cols = (
        fields.dispute_label("s", quoted),
        fields.strict_dispute_label("s", quoted),
    )
    assert_same_rows(df.select("s", *label_cols), expected)


@pytest.mark.parametrize(
    "encoding", [HASH32, FNV64, replace(HASH32, label=fields.strict_dispute_label)]
)
def test_dropping_incomplete_rows_before_or_after_hashing_is_equivalent(
    spark, awkward_dir, encoding
):
    general_df = read_general(spark, awkward_dir)
    assert_same_rows(
        encode_complete(general_df, encoding),
        complete_rows(encode(general_df, encoding)),
    )


def test_complete_rows_drops_nan_and_null_features_but_keeps_null_ids(spark):
    rows = [(None, 0.5), ("1", float("nan")), ("2", None)]
    features_df = spark.createDataFrame(rows, "record_id string, zip double")
    assert_same_rows(complete_rows(features_df), rows[:1])


@pytest.mark.parametrize("max_rows", [1, 700, 14_990])
def test_max_rows_keeps_first_rows_in_sort_order(spark, data_dir, database, max_rows):
    ensure_database(spark, database)
    shuffled_df = read_general(spark, data_dir).repartition(5)
    limited_df = feature_tables.write_feature_table(
        shuffled_df, f"{database}.trial", HASH32_CENTS, max_rows=max_rows
    )
    sql = f"SELECT * FROM ({FEATURES_CAPPED_SQL}) ORDER BY ALL NULLS LAST LIMIT {max_rows}"
    assert_matches_sql(limited_df, sql, data_dir)


def test_label_reconciliation_detects_stale_feature_table(spark):
    general_df = payments(
        spark, [{"status": status} for status in ("No", "No", "Yes", None)]
    )
    stale_df = encode(
        payments(spark, [{"status": "No"}, {"status": "No"}, {"status": "Yes"}])
    )
    assert_same_rows(
        feature_tables.reconcile_labels(stale_df, general_df),
        [("No", 0, 2, 2, True), ("Yes", 1, 1, 1, False), (None, 1, 1, 1, False)],
    )


def test_profiling_registers_cached_sql_view(spark, database):
    ensure_database(spark, database)
    feature_tables.write_feature_table(
        payments(spark, [PAYMENT, {}]), f"{database}.features"
    )

    profile_df = feature_tables.profile_feature_table(
        spark, f"{database}.features", "profiled"
    )

    assert profile_df.filter("nulls > 0").collect() == [(9, "amount", "int", 2, 1, 1)]
    assert spark.catalog.isCached("profiled")
    assert spark.sql("SELECT sum(disputed) FROM profiled").first()[0] == 1


@pytest.mark.parametrize("max_broadcast_bytes", [0, 600], ids=["none fits", "some fit"])
def test_frequency_encoding_with_indexes_too_large_to_broadcast(
    spark, awkward_dir, max_broadcast_bytes
):
    features_df = encode_by_frequency(
        read_general(spark, awkward_dir), max_broadcast_bytes
    )
    assert_matches_sql(features_df, FEATURES_INDEXED_SQL, awkward_dir)


def test_frequency_encoding_of_constant_columns_is_zero(spark):
    features_df = encode_by_frequency(
        payments(spark, [PAYMENT, PAYMENT | {"amount": None}])
    )
    assert_same_rows(features_df, [("1", *[0.0] * 6, 0), ("1", *[0.0] * 5, None, 0)])


def test_reports_collisions_from_hashing_and_date_slicing(spark):
    rows = [
        {"state": "Aa", "paid": "01/05/2022"},
        {"state": "BB", "paid": "11/05/2022"},
        {"state": "BB", "paid": "03/05/2022"},
        {"state": "", "paid": None},
        {"state": None, "paid": ""},
    ]
    assert_same_rows(
        categories.hash_collisions(payments(spark, rows)),
        [
            ("state", 2112, 2, "Aa", "BB", 3),
            ("pay_month", abs(poly31("1/05/2022")), 2, "01/05/2022", "11/05/2022", 2),
        ],
    )


def test_dispute_rates_distinguish_null_from_empty_string(spark):
    rows = [{"state": "", "status": "No", "amount": 2}, {"state": ""}, {"state": None}]
    rates_df = categories.dispute_rates(
        payments(spark, rows), categories.model_categories()
    )
    assert_same_rows(
        rates_df.filter("category = 'state'"),
        [("state", "", 2, 1, 0.5, Decimal("2.00")), ("state", None, 1, 1, 1.0, None)],
    )
