import math

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from paylens.operators import distributions
from paylens.operators.features import encode
from paylens.operators.sampling import sample_by_class
from paylens.queries import distributions as queries
from paylens.queries.features import LABEL_SQL
from paylens.schemas import AMOUNT
from paylens.sources.tables import create_local_dataframe, read_general
from tests.comparing import assert_same_rows, connect_duckdb

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def create_single_column_df(spark, values, data_type="double"):
    return create_local_dataframe(
        spark, [(value,) for value in values], f"v {data_type}"
    )


@pytest.fixture(scope="module")
def amounts(data_dir):
    sql = (
        f"SELECT {LABEL_SQL} AS label, {AMOUNT}::DOUBLE AS amount FROM general_payments"
    )
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df().dropna()


def test_histogram_includes_upper_bound_and_empty_bins(spark):
    histogram_df = distributions.histogram(
        create_single_column_df(
            spark, [-2.0, 0.0, 0.5, 6.0, *NULL_AND_NON_FINITE_VALUES]
        ),
        "v",
        4,
    )
    assert sorted(histogram_df.collect()) == [
        (0, -2, 0, 1),
        (1, 0, 2, 2),
        (2, 2, 4, 0),
        (3, 4, 6, 1),
    ]


@pytest.mark.parametrize("bins", [100, None])
def test_histogram_has_one_bin_for_constant_input_and_none_without_finite_values(
    spark, bins
):
    constant_df = distributions.histogram(
        create_single_column_df(spark, [3.0, 3.0]), "v", bins
    )
    empty_df = distributions.histogram(
        create_single_column_df(spark, NULL_AND_NON_FINITE_VALUES), "v", bins
    )
    assert constant_df.collect() == [(0, 3, 3, 2)]
    assert empty_df.collect() == []
    assert empty_df.dtypes == constant_df.dtypes


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        (list(range(27)), 3),
        (list(range(28)), 4),
        ([0, *[5] * 24, 9], 5),
        ([*range(100), 1_000_000], 50),
    ],
    ids=["exact cube", "just above a cube", "no spread in the middle", "far outlier"],
)
def test_automatic_bin_count(spark, values, bins):
    assert (
        distributions.histogram(
            create_single_column_df(spark, values, "int"), "v", None
        ).count()
        == bins
    )


def test_automatic_bins_above_max_values_per_task(spark):
    values = np.arange(distributions.MAX_VALUES_PER_TASK + 1)
    bins = sorted(
        distributions.histogram(spark.range(len(values)), "id", None).collect()
    )
    assert [row.payments for row in bins] == np.histogram(values, "fd")[0].tolist()


@pytest.mark.parametrize("max_values_per_task", [0, 100])
@given(
    values=st.lists(
        st.integers(-30, 30) | st.integers(-1000, 1000), min_size=1, max_size=80
    )
)
@example(values=[1, 2, 4, 10])
@example(values=[-5, 1, 1, 3, 5, 5, 11])
def test_box_stats_match_numpy(spark, max_values_per_task, values):
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = [v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
    expected_stats = (
        len(values),
        q1,
        median,
        q3,
        min(inliers),
        max(inliers),
        len(values) - len(inliers),
    )
    df = create_local_dataframe(
        spark, [(None, v) for v in values] + [("a", 7)], "kind string, v int"
    )
    assert_same_rows(
        distributions.box_stats(df, "v", ["kind"], max_values_per_task),
        [(None, *expected_stats), ("a", 1, 7.0, 7.0, 7.0, 7, 7, 0)],
    )


@pytest.mark.parametrize("max_broadcast_groups", [0, 100])
def test_density_2d_matches_gaussian_kde(spark, max_broadcast_groups):
    points = np.array(
        [(2e-16, 1), (2e-16, 1), (2.5e-16, 7), (3e-16, -4), (2.5e-16, 30)]
    )
    degenerate_rows = [
        ("flat", 1.0, 1.0),
        ("flat", 1.0, 2.0),
        ("single", 1.0, 1.0),
        (None, math.nan, 1.0),
    ]
    valid_rows = [(None, *point) for point in points.tolist()]
    df = create_local_dataframe(
        spark, valid_rows + degenerate_rows, "kind string, a double, b double"
    )
    bandwidth = points.std(axis=0, ddof=1) * len(points) ** (-1 / 6)
    xs, ys = np.linspace(
        points.min(axis=0) - 3 * bandwidth, points.max(axis=0) + 3 * bandwidth, 7
    ).T

    def expected_density(*grid_point):
        kernels = np.exp(-(((grid_point - points) / bandwidth) ** 2).sum(axis=1) / 2)
        return kernels.mean() / (2 * math.pi * bandwidth.prod())

    assert_same_rows(
        distributions.density_2d(df, "a", "b", ["kind"], 7, max_broadcast_groups),
        [
            (None, i, j, x, y, expected_density(x, y))
            for i, x in enumerate(xs)
            for j, y in enumerate(ys)
        ],
    )


def test_balanced_density_integrates_to_one_per_class(spark, data_dir):
    balanced_df = queries.balanced_density_2d(spark, data_dir)
    for _, cells in balanced_df.toPandas().groupby("disputed"):
        cell_area = np.ptp(cells.x) / 99 * np.ptp(cells.y) / 99
        assert cells.density.sum() * cell_area == pytest.approx(1, abs=0.01)
    unbalanced_df = queries.density_2d(spark, data_dir)
    assert balanced_df.count() == 20_000
    assert_same_rows(
        balanced_df.where("disputed = 1"), unbalanced_df.where("disputed = 1")
    )
    sampled_df = sample_by_class(
        encode(read_general(spark, data_dir).where(f"{AMOUNT} < 50"))
    )
    assert_same_rows(
        balanced_df,
        distributions.density_2d(sampled_df, "state", "amount", ["disputed"]),
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir, amounts):
    rows = queries.approx_amount_quartiles(spark, data_dir).collect()
    assert len(rows) == 2
    for row in rows:
        values = amounts.amount[amounts.label == row.disputed]
        n = len(values)
        assert (n, values.min(), values.max()) == (
            row.payments,
            *map(float, (row[2], row[-1])),
        )
        for name, quantile in distributions.QUARTILES.items():
            assert (values < float(row[name])).sum() <= (quantile + 0.001) * n + 1
            assert (values <= float(row[name])).sum() >= (quantile - 0.001) * n - 1


def test_sampled_histogram_counts_about_ten_percent_of_each_bin(
    spark, data_dir, amounts
):
    bins = sorted(queries.sampled_histogram(spark, data_dir).collect())
    values = np.trunc(amounts.amount[amounts.amount < 100]).astype(int)
    low, high = int(bins[0].low), round(bins[-1].high)
    assert max((values < low).sum(), (values > high).sum()) < 200
    bin_indices = np.minimum(
        (values[values.between(low, high)] - low) * 100 // (high - low), 99
    )
    assert [row.bin for row in bins] == list(range(100))
    for row, n in zip(bins, np.bincount(bin_indices)):
        assert abs(row.sampled - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 3
