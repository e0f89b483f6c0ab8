"""Tests for jobs that ingest a directory of files, using synthetic and deliberately malformed lines."""

import gzip
from datetime import date

import pyarrow as pa
import pytest

from paylens.operators.features import encode
from paylens.operators.versions import summarize_versions
from paylens.plans import loading, predictions, publication, reporting, warehouse
from paylens.plans.feature_tables import reconcile_labels
from paylens.queries.storage import analyze_warehouse
from paylens.schemas import GENERAL, LAYOUTS, MODEL_INPUTS, OWNERSHIP, RESEARCH
from paylens.sources.catalog import ensure_database, replace_table
from paylens.sources.delivery import read_lines
from paylens.sources.snapshots import Snapshots
from paylens.sources.tables import read_payment_tables
from tests import awkward
from tests.builders import (
    build_arrow_table,
    header,
    line,
    payments,
    write_files,
    write_parquet,
)
from tests.comparing import assert_same_rows, get_physical_plan

GENERAL_FILE = "OP_DTL_GNRL_P1.csv"
SOURCE_FILES = {
    GENERAL_FILE: [
        header(),
        line(physician="7", amount="10.75", status="No"),
        line(physician="7", amount=5, status="No", physician_last_name="Roe, Jr"),
        "",
        '"cut',
    ],
    "OP_DTL_RSRCH_P1.csv": [header(RESEARCH), line(RESEARCH, physician="7", amount=30)],
    "_OWNRSHP_1.csv": [header(OWNERSHIP), line(OWNERSHIP, physician="7", amount="1.5")],
    f"backup/{GENERAL_FILE}": [header(), line(physician="7", amount=1000)],
    "op_dtl_gnrl_p1.csv": [header(), line(physician="7", amount=1000)],
}


def write_general_payments(directory, rows):
    return write_files(
        directory, {GENERAL_FILE: [header(), *(line(**row) for row in rows)]}
    )


def stop(*args, **kwargs):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.name)
def test_rows_round_trip_through_csv(spark, tmp_path, layout):
    rows = [
        {column: value for column, value in row.items() if value not in ("", "No\n")}
        for row in awkward.generate_random_rows(layout, 200)
    ]
    file_name = layout.file_pattern.replace("*", "X")
    lines = [header(layout), *(line(layout, **row) for row in rows), 'stray"quote']
    input_dir = write_files(tmp_path / "in", {file_name: lines})

    result = loading.load_files(spark, input_dir, layout, str(tmp_path / "out"))

    assert result.rows.schema == layout.schema
    assert_same_rows(result.rows, payments(spark, rows, layout))
    assert result.rejected.collect() == [(file_name, 'stray"quote')]


def test_load_overwrites_catalog_table(spark, tmp_path, database):
    ensure_database(spark, database)
    for record_ids in (["1", "2"], ["3"], []):
        input_dir = write_general_payments(
            tmp_path / "in", [{"record": record_id} for record_id in record_ids]
        )
        loading.load_files(
            spark, input_dir, GENERAL, str(tmp_path / "out"), f"{database}.general"
        )
        general_df = spark.table(f"{database}.general")
        assert general_df.schema == GENERAL.schema
        assert sorted(row.record_id for row in general_df.collect()) == record_ids


@pytest.mark.parametrize("suffix", ["", "/", "/**"])
def test_loads_only_matching_files(spark, tmp_path, suffix):
    top_level_files = [
        "A_OWNRSHP_1.csv",
        "_OWNRSHP_2.csv",
        ".x_OWNRSHP_3.csv",
        "_é 1%+[a]OWNRSHP_.csv",
    ]
    nested_files = ["year=1/B_OWNRSHP_4.csv", "a/b/_OWNRSHP_5.csv"]
    ignored_files = [
        "_temporary/C_OWNRSHP_6.csv",
        "_temporary/_OWNRSHP_7.csv",
        "_SUCCESS",
        "_OWNRSHP_.bak",
    ]
    lines = [header(OWNERSHIP), line(OWNERSHIP, amount=1)]
    input_dir = write_files(
        tmp_path / "in box",
        dict.fromkeys(top_level_files + nested_files + ignored_files, lines),
    )

    result = loading.load_files(
        spark, input_dir + suffix, OWNERSHIP, str(tmp_path / "out")
    )

    expected = top_level_files + nested_files if suffix == "/**" else top_level_files
    counts_df = result.counts.select("file_name", "loaded")
    assert_same_rows(counts_df, [(path.rpartition("/")[2], 1) for path in expected])


def test_hidden_file_is_decompressed_and_keeps_its_path(spark, tmp_path):
    (tmp_path / "_packed.gz").write_bytes(gzip.compress(b"head\nrow\n"))
    path = f"file:{tmp_path}/_packed.gz"
    expected = [(path, "_packed.gz", True, "head"), (path, "_packed.gz", False, "row")]
    assert_same_rows(read_lines(spark, tmp_path.as_uri()), expected)


def test_new_session_builds_reports_from_catalog_tables(spark, tmp_path, database):
    warehouse.refresh_warehouse(
        spark, write_general_payments(tmp_path / "earlier", []), database
    )
    input_dir = write_files(tmp_path / "in", SOURCE_FILES)
    stored_df = reporting.build_warehouse_reports(spark, input_dir, database)
    report_rows = (
        stored_df.where("report = 'research_exceeds_general'").drop("report").collect()
    )
    assert report_rows == [(1, None, '"7"', 10.75, None, 30, 1.5)]
    assert spark.table(f"{database}.features_check").where("NOT matches").isEmpty()

    new_session = spark.newSession()
    assert (
        new_session.table(f"{database}.research").dtypes
        == payments(spark, [], RESEARCH).dtypes
    )
    rebuilt_df = reporting.build_catalog_reports(new_session, database)
    assert "Python" not in get_physical_plan(rebuilt_df)
    assert_same_rows(rebuilt_df, stored_df)
    assert warehouse.refresh_warehouse(spark, input_dir, database).count() == 4


def test_reporting_job_reads_payment_files_once(spark, tmp_path, database):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    # Use long payer names so the input files are much larger than any output the job reads back.
    files = {
        layout.file_pattern.replace("*", "1"): [
            line(layout, physician="7", amount=n, payer_name="x" * 20_000)
            for n in range(100)
        ]
        for layout in (GENERAL, RESEARCH)
    }
    input_dir = write_files(tmp_path, files)
    bytes_before = get_bytes_read()
    reporting.build_warehouse_reports(spark, input_dir, database)
    input_bytes = sum(path.stat().st_size for path in tmp_path.iterdir())
    assert get_bytes_read() - bytes_before == pytest.approx(input_bytes, rel=0.1)


def test_reporting_job_output_matches_recomputation_from_full_tables(
    spark, tmp_path, database
):
    files = awkward.delivery()
    physician_ids = (None, "", "7")
    for layout in LAYOUTS:
        edge_case_lines = [
            line(layout, physician=id_, amount=n)
            for id_ in physician_ids
            for n in (None, 1, 2)
        ]
        files[layout.file_pattern.replace("*", "ODD")] = [
            *edge_case_lines,
            *edge_case_lines,
            "",
            "short",
        ]
    stored_df = reporting.build_warehouse_reports(
        spark, write_files(tmp_path, files), database
    )

    general_df, features_df, reconciliation_df = (
        spark.table(f"{database}.{name}")
        for name in ("general", "features", "features_check")
    )
    uncached_df = reporting.build_catalog_reports(spark, database)
    plan = get_physical_plan(uncached_df)
    assert "InMemoryTableScan" not in plan and "ExistingRDD" not in plan
    assert_same_rows(stored_df, uncached_df)
    assert_same_rows(features_df, encode(general_df, quoted=True))
    assert_same_rows(
        reconciliation_df, reconcile_labels(features_df, general_df, quoted=True)
    )


def test_physician_totals_from_files(spark, tmp_path):
    totals_df = loading.physician_totals_from_files(
        spark, write_files(tmp_path, SOURCE_FILES)
    )
    assert totals_df.collect() == [(1, "7", 15.75, 30, 1.5)]


@pytest.mark.parametrize(
    ("plain_split", "expected"),
    [
        (True, [(5, 4, 10.75), (2, 1, 30), (2, 1, 1.5), (5, 4, 10)]),
        (False, [(2, 0, 15.75), (1, 0, 30), (1, 0, 1.5), (2, 0, 15)]),
    ],
)
def test_refresh_overwrites_output_of_previous_and_failed_runs(
    spark, tmp_path, database, monkeypatch, plain_split, expected
):
    previous_input_dir = write_files(tmp_path / "earlier", awkward.delivery())
    warehouse.refresh_warehouse(spark, previous_input_dir, database)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(warehouse, "write_feature_table", stop)
        warehouse.refresh_warehouse(
            spark, write_general_payments(tmp_path / "stopped", []), database
        )

    input_dir = write_files(tmp_path / "in", SOURCE_FILES)
    totals_df = warehouse.refresh_warehouse(
        spark, input_dir, database, plain_split=plain_split
    )

    table_names = ["general", "research", "ownership", "features"]
    assert {row[0]: row[1:] for row in totals_df.collect()} == dict(
        zip(table_names, expected)
    )
    assert spark.table(f"{database}.research").schema == RESEARCH.schema


def test_refresh_from_missing_directory_preserves_tables(spark, tmp_path, database):
    warehouse.refresh_warehouse(spark, write_files(tmp_path, SOURCE_FILES), database)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warehouse.refresh_warehouse(spark, str(tmp_path / "typo"), database)
    assert spark.table(f"{database}.general").count() == 5


def test_parquet_conversion_preserves_rows_and_computes_statistics(
    spark, awkward_dir, database
):
    sources = read_payment_tables(spark, awkward_dir)
    for _ in range(2):
        warehouse.convert_to_parquet(spark, sources, database)
    for name, df in sources.items():
        assert_same_rows(spark.table(f"{database}.{name}"), df)
        details_df = spark.sql(f"DESCRIBE EXTENDED {database}.{name}")
        assert (
            f"{df.count()} rows"
            in details_df.where("col_name = 'Statistics'").first().data_type
        )


def test_statistics_are_returned_and_refreshed_after_table_rebuild(spark, database):
    ensure_database(spark, database)
    spark.sql(f"CREATE VIEW {database}.ignored AS SELECT 1 AS one")
    columns = ("(id - 1.25)::decimal(10,2) AS amount", "if(id = 0, NULL, '') AS text")
    for row_count, expected in [
        (0, [("amount", 0, 0, None, None, 0), ("text", 0, 0, None, None, 0)]),
        (4, [("amount", 4, 0, -1.25, 1.75, 4), ("text", 4, 1, None, None, 1)]),
    ]:
        replace_table(spark.range(row_count).selectExpr(*columns), f"{database}.rows")
        assert (
            warehouse.analyze_warehouse(spark, database).drop("table_name").collect()
            == expected
        )


def test_warehouse_statistics_match_table_data(spark, data_dir):
    stats_by_column = {
        row[:2]: row for row in analyze_warehouse(spark, data_dir).collect()
    }
    assert len(stats_by_column) == 290
    for table, df in read_payment_tables(spark, data_dir).items():
        for column, values in df.toArrow().to_pandas().items():
            row, distinct_count = stats_by_column[table, column], values.nunique()
            assert (row.row_count, row.nulls) == (len(values), values.isna().sum())
            assert row.distinct_values == pytest.approx(distinct_count, rel=0.25, abs=3)


EXISTING_RECORDS = [
    {
        "record": "corrected",
        "published": "12/01/2022",
        "amount": 9,
        "payer_name": "Old",
    },
    {"record": "stale", "published": "01/15/2024", "amount": 1},
    {"record": "same day", "published": "01/15/2023", "amount": 9},
    {"record": "twice", "published": "02/30/2025", "amount": 9},
    {"record": "twice", "published": "01/15/2023", "amount": 2},
    {"record": "", "amount": 7},
]
INCOMING_RECORDS = [
    {"record": "corrected", "published": "01/15/2023", "payer_name": "New, Inc."},
    {"record": "stale", "published": "12/01/2023", "amount": 9},
    {"record": "same day", "published": "01/15/2023", "amount": 3},
    {"record": "new", "amount": 4},
    {"amount": 8},
]
EXPECTED_MERGED_RECORDS = [
    ("corrected", date(2023, 1, 15), None, None, None, "file", "New, Inc."),
    ("new", None, 4, None, None, "file", None),
    ("same day", date(2023, 1, 15), 3, None, None, "file", None),
    ("stale", date(2024, 1, 15), 1, None, None, "table", None),
    ("twice", date(2023, 1, 15), 2, None, None, "table", None),
]


def read_merged_state(spark, location):
    merged = publication.read_merged(spark, location)
    records_df = summarize_versions(merged.records, "origin", "payer_name").orderBy(
        "record_id"
    )
    return records_df.collect(), sorted(
        summarize_versions(merged.without_id).toPandas().amount
    )


def test_merge_is_idempotent(spark, tmp_path):
    input_dir = write_general_payments(tmp_path / "in", INCOMING_RECORDS)
    location = str(tmp_path / "merged")
    publication.merge_publication(
        spark, input_dir, location, payments(spark, EXISTING_RECORDS)
    )
    assert read_merged_state(spark, location) == (EXPECTED_MERGED_RECORDS, [7, 8])
    publication.merge_publication(spark, input_dir, location)
    assert read_merged_state(spark, location) == (EXPECTED_MERGED_RECORDS, [7, 8])


@pytest.mark.parametrize("buckets", [None, 3, 11])
def test_incremental_merge_scans_table_once_and_shuffles_only_incoming_rows(
    spark, tmp_path, monkeypatch, buckets
):
    location = str(tmp_path / "merged")
    plans = []
    original_write = publication.write_bucketed
    empty_input_dir = write_general_payments(tmp_path / "first", [])
    publication.merge_publication(
        spark, empty_input_dir, location, payments(spark, EXISTING_RECORDS), buckets
    )

    def capture_plan_and_write(df, *write_args):
        plans.append(get_physical_plan(df))
        original_write(df, *write_args)

    monkeypatch.setattr(publication, "write_bucketed", capture_plan_and_write)
    hot_key_rows = [INCOMING_RECORDS[0]] * 2000
    input_dir = write_general_payments(
        tmp_path / "next", INCOMING_RECORDS + hot_key_rows
    )
    publication.merge_publication(spark, input_dir, location)

    plan_above_table_scan, _ = plans[0].split(".rows[")
    assert "Exchange" not in plan_above_table_scan and plans[0].count("FileScan") == 2
    assert read_merged_state(spark, location) == (EXPECTED_MERGED_RECORDS, [7, 8])
    assert len(list((tmp_path / "merged/v000002/records").glob("part-*"))) <= (
        buckets or 8
    )


def test_initial_merge_scales_bucket_count_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "paylens.operators.versions.VALUES_PER_PARTITION", len(GENERAL.columns)
    )
    input_dir = write_general_payments(tmp_path / "in", INCOMING_RECORDS)
    location = str(tmp_path / "merged")
    publication.merge_publication(
        spark, input_dir, location, payments(spark, EXISTING_RECORDS)
    )
    assert Snapshots(spark, location).current().note["buckets"] == len(
        EXISTING_RECORDS
    ) + len(INCOMING_RECORDS)
    assert read_merged_state(spark, location) == (EXPECTED_MERGED_RECORDS, [7, 8])


@pytest.mark.parametrize(
    ("stored", "passes", "set_aside"),
    [(EXISTING_RECORDS, 3, [7, 8]), (EXISTING_RECORDS[:-1], 2, [8])],
)
def test_initial_merge_is_planned_in_one_scan(
    spark, tmp_path, stored, passes, set_aside
):
    """Expect one scan to plan, one to merge, and a third only if some existing rows have no ID."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    initial_df = payments(spark, stored).mapInArrow(count_rows, GENERAL.schema)
    input_dir = write_general_payments(tmp_path / "in", INCOMING_RECORDS)
    location = str(tmp_path / "merged")
    publication.merge_publication(spark, input_dir, location, initial_df)
    assert rows_read.value == passes * len(stored)
    assert read_merged_state(spark, location) == (EXPECTED_MERGED_RECORDS, set_aside)


@pytest.mark.parametrize(
    ("stored_ids", "arriving_ids"),
    [
        ([None, None, "", "", " ", " "], [" "]),
        (["1", "1"], [None, None]),
        (["1"], ["2"]),
        ([], []),
    ],
)
def test_merge_quarantines_all_rows_without_id(
    spark, tmp_path, stored_ids, arriving_ids
):
    def build_rows(record_ids):
        return [{"record": record_id, "amount": 1} for record_id in record_ids]

    all_ids = stored_ids + arriving_ids
    input_dir = write_general_payments(tmp_path / "in", build_rows(arriving_ids))
    location = str(tmp_path / "merged")
    for initial_df in (payments(spark, build_rows(stored_ids)), None):
        merged = publication.merge_publication(spark, input_dir, location, initial_df)
        assert_same_rows(
            merged.records.select("record_id"), {(id_,) for id_ in all_ids if id_}
        )
        assert_same_rows(
            merged.without_id,
            payments(spark, build_rows(id_ for id_ in all_ids if not id_)),
        )


def test_diff_previews_merge_outcomes(spark, tmp_path):
    unchanged_row = {"record": "same", "amount": 5}
    existing_df = payments(spark, [*EXISTING_RECORDS, unchanged_row | {"state": ""}])
    input_dir = write_general_payments(
        tmp_path, [*INCOMING_RECORDS, unchanged_row | {"change_type": "UNCHANGED"}]
    )
    assert_same_rows(
        publication.diff_publication(spark, input_dir, existing_df).drop(
            "old_status", "new_status"
        ),
        [
            ("corrected", "changed", f"payer_name,{GENERAL.amount}", 9, None),
            ("new", "added", None, None, 4),
            ("same", "same", "", 5, 5),
            ("same day", "changed", GENERAL.amount, 9, 3),
            ("stale", "stale", GENERAL.amount, 1, 9),
        ],
    )


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by an executed plan, excluding broadcast subtrees."""
    if plan.nodeName() == "BroadcastExchange":
        return 0
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_row_count = records_written.get().value() if records_written.isDefined() else 0
    return node_row_count + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_diff_does_not_shuffle_unmatched_existing_records(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    arrow_table = build_arrow_table(
        {"record": str(n), "amount": n} for n in range(2000)
    )
    existing_df = spark.read.parquet(
        write_parquet(tmp_path / "stored.parquet", arrow_table)
    )
    input_dir = write_general_payments(tmp_path / "in", [{"record": "7", "amount": 8}])
    diff_df = publication.diff_publication(spark, input_dir, existing_df)
    assert_same_rows(diff_df, [("7", "changed", GENERAL.amount, 7, 8, None, None)])
    assert count_shuffled_rows(diff_df._jdf.queryExecution().executedPlan()) == 2


def test_diff_against_merged_table_shuffles_only_incoming_rows(
    spark, tmp_path, session_settings
):
    input_dir = write_general_payments(tmp_path / "in", INCOMING_RECORDS)
    location = str(tmp_path / "merged")
    publication.merge_publication(spark, input_dir, location, buckets=3)
    session_settings({"spark.sql.adaptive.enabled": "false"})
    existing_df = publication.stored_records(spark, location)
    diff_df = publication.diff_publication(spark, input_dir, existing_df, buckets=3)
    assert [row.outcome for row in diff_df.collect()] == ["same"] * 4
    assert count_shuffled_rows(diff_df._jdf.queryExecution().executedPlan()) == 4


def test_failed_merge_preserves_existing_table(spark, tmp_path, monkeypatch):
    location = str(tmp_path / "merged")
    publication.merge_publication(
        spark, write_general_payments(tmp_path / "first", EXISTING_RECORDS), location
    )
    state_before = read_merged_state(spark, location)
    input_dir = write_general_payments(tmp_path / "next", INCOMING_RECORDS)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(publication, "run_together", lambda _, writes: stop(writes[0]()))
        publication.merge_publication(spark, input_dir, location)
    assert read_merged_state(spark, location) == state_before

    publication.merge_publication(spark, input_dir, location)
    assert read_merged_state(spark, location) == (EXPECTED_MERGED_RECORDS, [7, 8])


def test_prediction_pipeline_resumes_after_failure_and_reruns_on_new_input(
    spark, tmp_path, monkeypatch
):
    def write_training_data(high_amount_status, low_amount_status):
        rows = [
            {"amount": n, "status": high_amount_status if n > 50 else low_amount_status}
            for n in range(99)
        ]
        return write_general_payments(tmp_path / "in", rows)

    def run_pipeline():
        predictions_df = predictions.run_prediction_pipeline(
            spark, input_dir, requests_path, str(tmp_path / "out")
        )
        stages = ("payments", "features", "model")
        versions = [
            Snapshots(spark, str(tmp_path / "out" / s)).latest().number for s in stages
        ]
        return (
            dict(predictions_df.select("idx", "result").collect()),
            predictions_df.count(),
            versions,
        )

    columns = dict.fromkeys(MODEL_INPUTS, [0.0] * 3) | {"amount": [1.0, 99.0, None]}
    requests_path = write_parquet(
        tmp_path / "r.parquet", pa.table({"idx": list("abc"), **columns})
    )
    input_dir = write_training_data("Yes", "No")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(predictions, "fit", stop)
        run_pipeline()

    assert (
        run_pipeline() == run_pipeline() == ({"a": 0, "b": 1, "c": None}, 3, [1, 1, 2])
    )
    write_training_data("No", "Yes")
    assert run_pipeline() == ({"a": 1, "b": 0, "c": None}, 3, [2, 2, 3])
