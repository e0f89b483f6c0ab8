import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens.operators.joins import (
    balanced_join,
    measure_bytes,
    salted_join,
    flag_possible_matches,
)
from paylens.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, get_physical_plan

keyed_rows = st.lists(
    st.tuples(
        st.sampled_from([None, "", "hot", "hot", "a"]),
        st.integers(0, 1),
        st.integers(0, 3),
    ),
    max_size=40,
)


@pytest.mark.parametrize("how", ["inner", "left"])
@given(left=keyed_rows, right=keyed_rows)
@example(left=[("a", 0, 1), ("b", 0, 1)], right=[("a", 0, 2)] * 30)
@example(left=[(None, 0, 1)] * 20, right=[(None, 0, 2)] * 20)
def test_salted_join_matches_unsalted_join(spark, how, left, right):
    left_df = create_local_dataframe(spark, left, "key string, part int, own int")
    right_df = create_local_dataframe(spark, right, "key string, part int, other int")
    salted_df = salted_join(left_df, right_df, ["key", "part"], how, rows_per_slice=2)
    expected_df = left_df.join(right_df, ["key", "part"], how)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(salted_df, expected_df)


@pytest.mark.parametrize(
    "key",
    [
        "struct(nullif(id & 1, 0) AS inner)",
        "CAST((id & 1) / 10 AS decimal(10,2))",
        "float(if(id & 1 = 0, 'NaN', '0.1'))",
        "date_from_unix_date(int(id & 1))",
    ],
)
def test_salted_join_handles_hot_keys_of_any_type(spark, key):
    left_df = spark.range(40).selectExpr(f"{key} AS key", "id AS own")
    right_df = spark.range(2).selectExpr(f"{key} AS key", "id AS other")
    salted_df = salted_join(left_df, right_df, ["key"], rows_per_slice=2)
    assert_same_rows(salted_df.drop("key"), [(i, i & 1) for i in range(40)])


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, session_settings, hot_key
):
    session_settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    left_df = spark.range(0, 64_000, 1, 64).selectExpr(
        f"if(id & 1 = 0, {hot_key}, id) AS key"
    )
    right_df = spark.range(1000).selectExpr("id AS key", "-id AS other")

    joined_df = salted_join(left_df, right_df, ["key"], "left", rows_per_slice=1000)

    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 64_000 / 4


def test_balanced_join_broadcasts_right_side_only_within_size_limit(
    spark, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    left_df = spark.range(100)
    right_df = spark.range(50).withColumn("note", F.repeat(F.lit("x"), 1000))
    broadcast_join_df, shuffle_join_df = (
        balanced_join(left_df, right_df, ["id"], "left", max_bytes)
        for max_bytes in (60_000, 40_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "BroadcastHashJoin" not in get_physical_plan(shuffle_join_df)
    assert_same_rows(broadcast_join_df, shuffle_join_df)


def test_measure_bytes_includes_nested_structs_and_arrays(spark):
    nested_df = spark.range(10).selectExpr(
        "struct(array(repeat('x', 500), NULL) AS texts) AS value"
    )
    assert 5000 < measure_bytes(nested_df) < 7000
    assert measure_bytes(nested_df.limit(0)) == 0


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(500_000)
    flagged_df = flag_possible_matches(
        spark.range(1_000_000), F.col("id"), keys_df, "flag"
    )
    counts = flagged_df.groupBy(F.col("id") < 500_000, "flag").count().collect()
    confusion_matrix = {(is_match, is_flagged): n for is_match, is_flagged, n in counts}
    assert confusion_matrix[True, True] == 500_000
    assert confusion_matrix[False, True] + confusion_matrix[False, False] == 500_000
    assert confusion_matrix[False, True] < 2500


def test_salted_join_rejects_unsupported_join_types(spark):
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")
