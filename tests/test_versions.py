import pytest
from pyspark.sql import functions as F

from paylens.operators.versions import (
    RecordIdStats,
    compute_record_id_stats,
    get_latest_versions,
    upsert_versions,
)
from paylens.schemas import AMOUNT, DISPUTE_STATUS, PHYSICIAN_ID, PUBLICATION_DATE
from tests.builders import payments
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    ("loser", "winner"),
    [
        ({"published": "12/31/2022", "amount": 9}, {"published": "01/01/2023"}),
        ({"published": "02/30/2030"}, {"published": "01/01/1999"}),
        ({"amount": None, "status": "Yes"}, {"amount": -5}),
        ({"status": "No", "physician": "9"}, {"status": "Yes"}),
        ({"physician": "10"}, {"physician": "9"}),
        ({"payer_name": "A"}, {"payer_name": "B"}),
    ],
)
def test_deduplication_keeps_entire_latest_row_regardless_of_input_order(
    spark, loser, winner
):
    versions_by_id = {"1": (loser, winner), "2": (winner, loser)}
    versions = [
        row | {"record": record_id}
        for record_id, rows in versions_by_id.items()
        for row in rows
    ]
    assert_same_rows(
        get_latest_versions(payments(spark, versions)),
        payments(
            spark, [winner | {"record": record_id} for record_id in versions_by_id]
        ),
    )


@pytest.mark.parametrize(
    ("stored_on", "arrived_on", "origin"),
    [
        ("12/31/2022", "01/01/2023", "file"),
        ("01/01/2023", "01/01/2023", "file"),
        ("01/01/2023", "12/31/2022", "table"),
        ("01/01/2023", "02/30/2030", "table"),
        (None, None, "file"),
    ],
)
def test_upsert_prefers_incoming_record_unless_older(
    spark, stored_on, arrived_on, origin
):
    rows_by_origin = {
        "table": {"record": "1", "published": stored_on, "amount": 9, "state": "OH"},
        "file": {"record": "1", "published": arrived_on, "amount": 1},
    }
    merged_df = upsert_versions(
        *(payments(spark, [row]) for row in rows_by_origin.values())
    )
    assert_same_rows(
        merged_df,
        payments(spark, [rows_by_origin[origin]]).withColumn("origin", F.lit(origin)),
    )


def test_upsert_keeps_unmatched_records_from_both_sides(spark):
    def build_records(start, end, amount):
        blank_columns = (
            f"'' AS {name}" for name in (PUBLICATION_DATE, DISPUTE_STATUS, PHYSICIAN_ID)
        )
        columns = ("string(id) AS record_id", f"{amount} AS {AMOUNT}", *blank_columns)
        return spark.range(start, end).selectExpr(*columns)

    merged_df = upsert_versions(
        build_records(0, 150_000, amount=1), build_records(100_000, 200_000, amount=2)
    )
    totals = merged_df.agg(
        F.count("*"), F.count_distinct("record_id"), F.sum(AMOUNT)
    ).first()
    assert totals == (200_000, 200_000, 300_000)


def test_deduplication_shuffles_once_without_map_side_sort(spark):
    versions_df = payments(
        spark, [{"record": "1", "state": "OH"}, {"record": "1", "state": "WY"}]
    )
    _, pre_shuffle_plan = get_physical_plan(get_latest_versions(versions_df)).split(
        "Exchange"
    )
    assert "Sort" not in pre_shuffle_plan


def test_ties_are_broken_in_schema_order_across_string_and_numeric_columns(spark):
    count_col = "number_of_payments_included"
    tied_pairs = [
        ({"state": None, count_col: 9}, {"state": ""}),
        ({"state": "O", "zip": "9"}, {"state": "OH", "zip": "1"}),
        ({count_col: 9, "year": "2023"}, {count_col: 10, "year": "2022"}),
        (
            {"year": "2022", "published": "never"},
            {"year": "2023", "published": "later"},
        ),
    ]
    versions = [
        row | {"record": str(i)} for i, pair in enumerate(tied_pairs) for row in pair
    ]
    assert_same_rows(
        get_latest_versions(payments(spark, versions)), payments(spark, versions[1::2])
    )


def test_record_id_stats_are_exact_and_exclude_missing_ids_from_hot_keys(spark):
    record_id_expr = "array(NULL, '', 'warm', 'hot', 'hot', 'hot', string(id))[int(id % 7)] AS record_id"
    versions_df = spark.range(350_000, numPartitions=4).selectExpr(record_id_expr)
    hot_key_hashes = list(spark.sql("SELECT xxhash64('hot'), xxhash64('warm')").first())
    assert compute_record_id_stats(versions_df) == RecordIdStats(
        rows=350_000, without_id=100_000, hot=hot_key_hashes
    )
    assert compute_record_id_stats(
        versions_df.filter("record_id = 'absent'")
    ) == RecordIdStats(0, 0, [])


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    blank_columns = (
        f"'' AS {name}" for name in (PUBLICATION_DATE, DISPUTE_STATUS, PHYSICIAN_ID)
    )
    record_id_expr = "if(id < 2, string(id), 'hot') AS record_id"
    versions_df = spark.range(60_000).selectExpr(
        record_id_expr, f"id AS {AMOUNT}", "1 AS seen", *blank_columns
    )
    latest_df = get_latest_versions(versions_df, summed=["seen"]).select(
        "record_id", AMOUNT, "seen"
    )
    assert "partial_max" in get_physical_plan(latest_df).rpartition("Exchange")[2]
    assert_same_rows(latest_df, [("0", 0, 1), ("1", 1, 1), ("hot", 59_999, 59_998)])
