import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens.functions import hashing
from tests import brute_force
from tests.comparing import assert_same_rows

KNOWN_HASHES = [
    (None, 0, None),
    ("", 0, -3750763034362895579),
    ("a", 97, -5808556873153909620),
    ("abc", 96354, -1792535898324117685),
    ("foobar", -1268878963, -8821353812377114648),
    ('"CA"', 1079330, 7848947886026274321),
    ("Müller", 2107420819, -8944035043463823396),
]


def test_column_hashes_match_known_values(spark):
    df = spark.createDataFrame([row[:1] for row in KNOWN_HASHES], "text string")
    hash_cols = [
        hashing.get_hash_function(method)(F.col("text"))
        for method in ("poly31", "fnv1a64")
    ]
    assert_same_rows(df.select("text", *hash_cols), KNOWN_HASHES)


@pytest.mark.parametrize("method", ["poly31", "fnv1a64"])
@settings(max_examples=200)
@given(texts=st.lists(st.none() | st.text()))
@example(texts=[None, None])
@example(texts=["", "é" * 9000, ""])
def test_vectorized_hash_matches_scalar_reference(method, texts):
    batch = pa.array(["not in the slice", *texts]).slice(1)
    expected = [getattr(brute_force, method)(text) for text in texts]
    assert getattr(hashing, method)(batch).to_pylist() == expected


def test_invalid_utf8_is_hashed_as_raw_bytes(spark):
    # Synthetic input: a lone 0xF8 byte simulates a file in a non-UTF-8 encoding.
    text_col = F.unhex(F.lit("41F8")).cast("string")
    assert (
        spark.range(1).select(hashing.get_hash_function("poly31")(text_col)).first()[0]
        == 31 * 0x41 - 8
    )


def test_minimum_hash_value_scales_to_positive_number(spark):
    min_values_df = spark.createDataFrame(
        [(-(2**31), -(2**63))], "small int, large bigint"
    )
    scaled_df = min_values_df.select(
        hashing.scale_hash(F.col("small")), hashing.scale_hash(F.col("large"))
    )
    assert tuple(scaled_df.first()) == (2**31 / 1e19, 2**63 / 1e19)


def test_rejects_unknown_hash_method():
    with pytest.raises(ValueError, match="Unknown hash method"):
        hashing.get_hash_function("md5")
