from decimal import Decimal

import pytest

from paylens.operators import reports
from paylens.schemas import AMOUNT, INVESTED, LAYOUTS, PHYSICIAN_ID
from paylens.workspace import kept_on_disk
from tests.builders import payments
from tests.comparing import get_physical_plan

# Maps each physician ID to its general, research and ownership amounts.
AMOUNTS = {
    "a": ([10, 20], [15, 20, 30], [100, 200]),
    "b": ([5, None], [], []),
    "c": ([7], [None, 9], []),
    "d": ([], [50], [50]),
    "": ([1, 2], [3], []),
    None: ([4], [8], []),
}


@pytest.fixture(scope="module")
def tables(spark):
    def generate_rows(index):
        for physician_id, amounts in AMOUNTS.items():
            yield from (
                {"physician": physician_id, "amount": amount}
                for amount in amounts[index]
            )

    return [
        payments(spark, generate_rows(index), layout)
        for index, layout in enumerate(LAYOUTS)
    ]


def test_joined_totals_include_join_fanout(tables):
    assert reports.totals_joined(*tables).collect() == [
        (1, "a", 180, 260, 1800),
        (2, "c", 14, 9, None),
        (3, "b", 5, None, None),
    ]


def test_totals_per_source_avoid_join_fanout(tables):
    assert reports.totals_per_source(*tables, k=2).collect() == [
        (1, "a", 30, 65, 300),
        (2, "c", 7, 9, None),
    ]


def test_empty_join_keys_match_unless_drop_blank_is_set(tables):
    expected = [(1, "a", 100, 190, 1200), (2, "c", 7, 9, None), (3, "", 3, 6, None)]
    assert reports.research_exceeds_general(*tables).collect() == expected
    assert (
        reports.research_exceeds_general(*tables, drop_blank=True).collect()
        == expected[:2]
    )


@pytest.mark.parametrize("source", [0, 1], ids=["general", "research"])
def test_cached_table_amounts_are_not_aggregated_twice(tables, source):
    expected = reports.research_exceeds_general(*tables).collect()
    with kept_on_disk(tables[source]):
        report_df = reports.research_exceeds_general(*tables)
        assert report_df.collect() == expected
        assert "InMemoryTableScan" not in get_physical_plan(report_df)


def test_join_fanout_reports_only_ids_with_multiple_joined_rows(tables):
    assert sorted(reports.join_fanout(*tables).collect()) == [
        ("a", 2, 3, 2, 12),
        ("c", 1, 2, 0, 2),
    ]


def test_ties_are_broken_by_id_with_nulls_last(spark):
    general_df = payments(
        spark, [{"physician": id_, "amount": 1} for id_ in (None, "9", "10", "")]
    )
    ranked_rows = reports.top_physicians(general_df).collect()
    assert [row[:2] for row in ranked_rows] == [(1, ""), (2, "10"), (3, "9"), (4, None)]


def test_reports_handle_skewed_key_with_extreme_fanout(spark):
    """Use amounts 1 to n in all three tables so the expected sums have closed forms."""
    n = 200_000

    def create_df(amount_col, dtype):
        columns = (
            f"'7' AS {PHYSICIAN_ID}",
            f"CAST(id AS {dtype}) AS {amount_col}",
            "'r' AS record_id",
        )
        return spark.range(1, n + 1).selectExpr(*columns)

    payments_df = create_df(AMOUNT, "decimal(10,2)")
    ownership_df = create_df(INVESTED, "decimal(18,3)")
    total = n * (n + 1) // 2
    pair_count = n * (n - 1) // 2
    pair_min_sum = (n - 1) * n * (n + 1) // 6

    assert reports.totals_joined(payments_df, payments_df, ownership_df).first() == (
        1,
        "7",
        *[total * n * n] * 3,
    )
    assert reports.research_exceeds_general(
        payments_df, payments_df, ownership_df
    ).first()[2:] == (
        pair_min_sum * n,
        2 * pair_min_sum * n,
        total * pair_count,
    )
    larger_df = reports.larger_research_per_payment(payments_df, payments_df)
    sums = larger_df.selectExpr(
        "count(*)", "sum(larger_count)", "sum(larger_total)"
    ).first()
    assert sums == (n - 1, pair_count, Decimal(2 * pair_min_sum))
