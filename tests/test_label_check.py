import pytest

from paylens.plans.feature_tables import build_validated_features, reconcile_labels
from paylens.sources.catalog import ensure_database
from paylens.sources.tables import create_local_dataframe
from tests.builders import payments
from tests.comparing import assert_same_rows

PAYMENTS = [{"record": "a", "status": "No"}, {"record": "b", "status": "Yes"}]


@pytest.mark.parametrize(
    ("features", "mismatches"),
    [
        pytest.param([("a", 0), ("b", 1)], [], id="whole"),
        pytest.param([("a", 0)], [("Yes", 1, 1, 0)], id="missing"),
        pytest.param([("a", 0), ("a", 0), ("b", 1)], [("No", 0, 1, 2)], id="doubled"),
        pytest.param(
            [("a", 0), ("b", 1), ("c", 7)], [(None, None, 0, 1)], id="surplus"
        ),
        pytest.param(
            [("a", 1), ("b", 0)], [("No", 0, 1, 1), ("Yes", 1, 1, 1)], id="swapped"
        ),
    ],
)
def test_reconciliation_detects_missing_duplicate_extra_and_mislabeled_rows(
    spark, features, mismatches
):
    features_df = create_local_dataframe(
        spark, features, "record_id string, disputed int"
    )
    reconciliation_df = reconcile_labels(features_df, payments(spark, PAYMENTS))
    assert_same_rows(
        reconciliation_df.filter("NOT matches").drop("matches"), mismatches
    )


def test_feature_job_writes_reconciliation_table(spark, database):
    ensure_database(spark, database)
    result = build_validated_features(
        payments(spark, [*PAYMENTS, {}]), f"{database}.features"
    )
    assert result.agrees and result.rows.count() == 3
    assert_same_rows(
        spark.table(f"{database}.features_check"),
        [("No", 0, 1, 1, True), ("Yes", 1, 1, 2, True), (None, 1, 1, 2, True)],
    )
