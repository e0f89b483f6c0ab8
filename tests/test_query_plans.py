"""Test physical plans for file scans, shuffles and Python UDF evaluation."""

import re
from collections import Counter

import pytest

from paylens.plans.loading import physician_totals_from_files
from paylens.queries import (
    distributions,
    evaluation,
    features,
    profiles,
    reports,
    samples,
)
from paylens.schemas import AMOUNT, DISPUTE_STATUS, INVESTED, LAYOUTS, PHYSICIAN_ID
from paylens.sources.tables import read_general
from tests import awkward
from tests.builders import write_files
from tests.comparing import get_physical_plan


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df, "formatted"))
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.top_physicians, {PHYSICIAN_ID, AMOUNT}),
        (reports.top_encoded_payees, {PHYSICIAN_ID, AMOUNT}),
        (profiles.class_balance, {DISPUTE_STATUS}),
        (distributions.approx_amount_quartiles, {DISPUTE_STATUS, AMOUNT}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, data_dir, query, columns):
    assert get_scanned_columns(query(spark, data_dir)) == [columns]


def test_null_profile_scans_each_column_once(spark, data_dir):
    assert (
        sum(map(len, get_scanned_columns(profiles.null_profile(spark, data_dir))))
        == 280
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (reports.disputed_payments, f"Not(EqualNullSafe({DISPUTE_STATUS},No))"),
        (features.drop_incomplete, "IsNotNull(recipient_zip_code)"),
    ],
)
def test_predicates_are_pushed_down(spark, data_dir, query, pushed):
    assert pushed in get_physical_plan(query(spark, data_dir), "formatted")


@pytest.mark.parametrize(
    "query",
    [features.drop_incomplete, features.assemble_features, samples.train_test_split],
)
def test_row_level_queries_avoid_shuffle_and_hash_at_most_once(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (reports.physician_totals_joined, 3),
        (reports.join_fanout_audit, 3),
        (features.encode_hash32, 1),
        (features.dispute_rate_by_category, 1),
        (evaluation.roc_curve, 1),
        (evaluation.pr_curve, 1),
        (evaluation.area_under_roc, 1),
        (evaluation.area_under_pr, 1),
    ],
)
def test_each_table_is_scanned_once_without_cross_joins(spark, data_dir, query, scans):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("FileScan") == scans
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles", "broadcasts"),
    [
        (reports.physician_totals_joined, 3, 0),
        (reports.physician_totals_per_source, 3, 0),
        (reports.research_exceeds_general, 8, 1),
        (evaluation.roc_curve, 5, 0),
    ],
)
def test_joins_reuse_partitioning_and_broadcast_only_key_bitmap(
    spark, data_dir, query, shuffles, broadcasts
):
    """Running totals need one full shuffle, plus three shuffles of one row per range bucket."""
    plan = get_executed_plan(query(spark, data_dir))
    assert (plan.count("- Exchange"), plan.count("- BroadcastExchange")) == (
        shuffles,
        broadcasts,
    )


def test_research_exceeds_general_scans_each_amount_column_once(spark, data_dir):
    """The only extra scan reads the research physician IDs to prefilter general payments."""
    plan = get_executed_plan(reports.research_exceeds_general(spark, data_dir))
    scans = [
        re.sub("#[0-9]+", "", scan)
        for scan in re.findall(r"FileScan parquet (\S+)", plan)
    ]
    assert Counter(scans) == {
        f"[{PHYSICIAN_ID},{AMOUNT}]": 2,
        f"[{PHYSICIAN_ID},{INVESTED}]": 1,
        f"[{PHYSICIAN_ID}]": 1,
    }
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_hash_udf_runs_after_aggregation(spark, data_dir):
    labelled_df = read_general(spark, data_dir).selectExpr("*", "0 AS disputed")
    for df in (
        reports.top_encoded_payees(spark, data_dir),
        distributions.count_by_state_and_amount(labelled_df),
    ):
        _, udf_input_plan = get_physical_plan(df).split("ArrowEvalPython")
        assert udf_input_plan.count("HashAggregate") == 2


def test_profiling_caches_view_without_materialising_it(spark, data_dir):
    def count_cached_rdds():
        return len(spark.sparkContext._jsc.sc().getRDDStorageInfo())

    initial_count = count_cached_rdds()
    for _ in range(2):
        features.profile_feature_table(spark, data_dir).collect()
    assert (
        spark.catalog.isCached("payment_features")
        and count_cached_rdds() <= initial_count
    )


def test_each_line_is_parsed_once_regardless_of_filters(spark, tmp_path):
    totals_df = physician_totals_from_files(
        spark, write_files(tmp_path, awkward.delivery())
    )
    assert get_physical_plan(totals_df, "formatted").count("from_csv(") == len(LAYOUTS)


def test_top_k_applies_per_partition_limit_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.top_physicians(spark, data_dir)
    )
    per_year_plan = get_physical_plan(reports.top_physicians_per_year(spark, data_dir))
    assert re.search("WindowGroupLimit .* Partial", per_year_plan)
