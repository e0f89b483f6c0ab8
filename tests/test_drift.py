import math

from paylens.operators.drift import input_drift
from paylens.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows


def test_drift_is_computed_independently_per_input(spark):
    value_counts = [
        ("a", 1.0, 1),
        ("a", 2.0, 2),
        ("a", 3.0, 1),
        ("b", 0.0, 4),
        ("c", 0.0, 4),
    ]
    training_df = create_local_dataframe(
        spark, value_counts, "input_name string, value double, weight bigint"
    )
    request_rows = [
        (2.0, -0.0, None, 1.0),
        (4.0, -1.0, math.inf, 1.0),
        (math.nan, 0.0, None, 1.0),
    ]
    requests_df = create_local_dataframe(
        spark, request_rows, "a double, b double, c double, d double"
    )
    assert_same_rows(
        input_drift(training_df, requests_df, "abcd"),
        [
            ("a", 4, 2, 1, 0, 1, 0.5),
            ("b", 4, 3, 0, 1, 0, 1 / 3),
            ("c", 4, 0, 3, 0, 0, None),
            ("d", 0, 3, 0, None, None, None),
        ],
    )
