import pytest

from paylens.operators import profiling
from paylens.queries.profiles import approx_column_stats
from paylens.schemas import LAYOUTS
from paylens.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, connect_duckdb


def test_profile_treats_whitespace_as_non_empty_and_handles_special_column_names(spark):
    df = spark.createDataFrame([("", 1), (" ", None), (None, None)], ["it's a.b", "n`"])
    assert_same_rows(
        profiling.column_profile(df),
        [(1, "it's a.b", "string", 3, 1, 2, 1), (2, "n`", "bigint", 3, 2, 1, 0)],
    )


def test_approx_column_stats_are_close_to_exact_counts(spark, any_data_dir):
    stats_by_column = {
        row[:2]: row for row in approx_column_stats(spark, any_data_dir).collect()
    }
    assert len(stats_by_column) == 280
    with connect_duckdb(any_data_dir) as connection:
        tables = {
            layout.table: connection.table(layout.table).to_arrow_table()
            for layout in LAYOUTS
        }
    for (table, column), row in stats_by_column.items():
        values = tables[table][column].drop_null().to_pylist()
        lengths = [len(value) for value in values if isinstance(value, str)]
        distinct_count = len(set(values))
        assert (row.non_nulls, row.max_length) == (
            len(values),
            max(lengths, default=None),
        )
        assert abs(row.distinct_values - distinct_count) <= 0.04 * distinct_count


def test_correlation_is_scale_invariant_and_null_for_constant_column(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "2e-16 + id * 1e-19 AS tiny", "1e9 - id AS large", "0.1D AS constant"
    )
    assert_same_rows(
        profiling.compute_correlations(df, df.columns),
        [
            ("tiny", "large", 1000, -1.0),
            ("tiny", "constant", 1000, None),
            ("large", "constant", 1000, None),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0)]])
def test_correlation_is_null_for_fewer_than_two_rows(spark, rows):
    df = create_local_dataframe(spark, rows, "a double, b double")
    assert profiling.compute_correlations(df, ["a", "b"]).collect() == [
        ("a", "b", len(rows), None)
    ]
