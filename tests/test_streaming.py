"""Test streaming jobs across multiple micro-batches and restarts, including a simulated crash."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paylens.model.scoring import Scorer
from paylens.operators.parsing import filter_loaded_rows, parse_records
from paylens.operators.versions import summarize_versions
from paylens.queries import features, streams
from paylens.queries.models import IMPORTED_MODEL
from paylens.queries.reports import TOP_PHYSICIANS_SQL
from paylens.schemas import GENERAL, LAYOUTS, OWNERSHIP, RESEARCH, TABLE_SCHEMAS
from paylens.sources.delivery import read_lines
from paylens.sources.tables import table_path
from paylens.streaming import io, latest, reports, tables, upserts
from tests import awkward
from tests.builders import build_arrow_table, write_files, write_parquet
from tests.comparing import assert_matches_sql, assert_same_rows

ONE_FILE_PER_BATCH = 1


def simulate_crash_before_commit(location: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = location / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path, awkward_dir):
    """Provide a function that streams a table through a job and returns the output location.

    The table is split into five files, which arrive in reverse order.
    """

    def run_stream(start_query, table=GENERAL.table):
        source_table = pq.read_table(table_path(awkward_dir, table))
        input_dir = tmp_path / "in"
        location = tmp_path / "out"
        batch_size = len(source_table) // 5
        for file_indices in ([4, 3], [2], [1, 0]):
            for i in file_indices:
                write_parquet(
                    input_dir / f"{i}.parquet",
                    source_table.slice(i * batch_size, batch_size),
                )
            stream_df = io.stream_parquet(
                spark, str(input_dir), TABLE_SCHEMAS[table], ONE_FILE_PER_BATCH
            )
            start_query(stream_df, str(location)).awaitTermination()
            if file_indices == [2]:
                simulate_crash_before_commit(location)
        assert (location / "checkpoint" / "commits" / "4").exists()
        return str(location)

    return run_stream


def test_features(spark, feed, awkward_dir):
    features_df = tables.read_features(spark, feed(tables.start_encoding))
    assert_matches_sql(features_df, features.FEATURES_FULL_SQL, awkward_dir)


def test_request_scoring(spark, feed, awkward_dir):
    def start_scoring(requests_df, location):
        return tables.start_request_scoring(
            requests_df, Scorer.from_terms(IMPORTED_MODEL), location
        )

    predictions_df = tables.read_predictions(
        spark, feed(start_scoring, "scoring_requests")
    )
    assert_matches_sql(
        predictions_df.drop("scorable"), streams.SCORED_REQUESTS_SQL, awkward_dir
    )


def test_top_physicians(spark, feed, awkward_dir):
    location = feed(reports.start_top_physicians)
    report_df = reports.read_top_physicians(spark, location)
    assert_matches_sql(report_df, TOP_PHYSICIANS_SQL, awkward_dir)
    assert not Path(location, "checkpoint", "state").exists()


def test_monthly_disputes(spark, feed, awkward_dir):
    report_df = reports.read_monthly_disputes(
        spark, feed(reports.start_monthly_disputes)
    )
    assert_matches_sql(report_df, streams.MONTHLY_DISPUTES_SQL, awkward_dir)


def test_latest_records(spark, feed, awkward_dir):
    latest_df = latest.read_latest_records(spark, feed(latest.start_latest_records))
    assert latest_df.columns == [*GENERAL.columns, latest.ROWS_SEEN]
    summary_df = summarize_versions(latest_df, latest.ROWS_SEEN)
    assert_matches_sql(summary_df, streams.LATEST_RECORDS_SQL, awkward_dir)


def test_loading_text_files(spark, tmp_path, awkward_dir):
    files = list(awkward.delivery().items())
    location = str(tmp_path / "out")
    for new_files in (files[::2], files[1::2]):
        input_dir = write_files(tmp_path / "in", dict(new_files))
        write_files(tmp_path / "in" / "backup", dict(new_files))
        line_streams = {
            layout: io.stream_lines(spark, input_dir, layout, ONE_FILE_PER_BATCH)
            for layout in LAYOUTS
        }
        io.await_all(
            [
                tables.start_loading(line_streams[layout], layout, location)
                for layout in LAYOUTS
            ]
        )
        if new_files == files[::2]:
            simulate_crash_before_commit(tmp_path / "out" / GENERAL.name)

    report_df = tables.build_load_report(spark, location)
    assert_matches_sql(report_df, streams.LOADED_FILES_SQL, awkward_dir)
    assert_same_rows(
        filter_loaded_rows(tables.read_outcomes(spark, location, RESEARCH)),
        parse_records(read_lines(spark, input_dir), RESEARCH),
    )


def test_stream_lines_reports_hidden_file_in_error(spark, tmp_path):
    with pytest.raises(ValueError, match="_OWNRSHP_1.csv"):
        io.stream_lines(
            spark, write_files(tmp_path, {"_OWNRSHP_1.csv": [""]}), OWNERSHIP
        )


def test_physician_can_leave_and_reenter_top_k_across_batches(spark, tmp_path):
    input_dir = tmp_path / "in"
    location = str(tmp_path / "out")
    input_dir.mkdir()
    batches = [[("a", 10), ("b", 5)], [("a", -8)], [("a", 4)]]
    stream_df = io.stream_parquet(spark, str(input_dir), GENERAL.schema)
    query = reports.start_top_physicians(stream_df, location, "100 milliseconds")
    top_rows = []
    try:
        for batch_index, batch in enumerate(batches):
            batch_table = build_arrow_table(
                {"physician": id_, "amount": amount} for id_, amount in batch
            )
            Path(write_parquet(tmp_path / "draft", batch_table)).rename(
                input_dir / f"{batch_index}.parquet"
            )
            query.processAllAvailable()
            top_rows += reports.read_top_physicians(spark, location, k=1).collect()
    finally:
        query.stop()
    assert top_rows == [(1, "a", 10, 1), (1, "b", 5, 1), (1, "a", 6, 3)]
    assert len(list((tmp_path / "out" / "table").iterdir())) == 2


def test_upserts_compact_parts_and_detect_lost_checkpoint(spark, tmp_path):
    snapshot_store = io.get_snapshot_store(spark, str(tmp_path))

    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    def upsert_and_count_parts(batch_id):
        upserts.upsert_batch(
            snapshot_store, sum_ids, spark.range(batch_id, batch_id + 1), batch_id
        )
        return len(snapshot_store.latest().note["older_parts"]) + 1

    assert [
        upsert_and_count_parts(batch_id) for batch_id in (0, 1, 2, 3, 4, 5, 6, 6)
    ] == [1, 1, 2, 1, 2, 2, 3, 3]
    assert upserts.read_upserted(spark, sum_ids, str(tmp_path)).collect() == [(21,)]
    with pytest.raises(ValueError, match="ahead of its stream's checkpoint"):
        upsert_and_count_parts(0)


def test_stream_rejects_existing_table_without_checkpoint(spark, tmp_path, awkward_dir):
    io.get_snapshot_store(spark, str(tmp_path)).publish(spark.range(1), batch_id=0)
    stream_df = io.stream_table(spark, awkward_dir, GENERAL.table)
    with pytest.raises(FileExistsError, match="not the checkpoint"):
        latest.start_latest_records(stream_df, str(tmp_path))


def test_await_all_stops_all_queries_when_one_fails(spark, tmp_path, awkward_dir):
    stream_df = io.stream_table(spark, awkward_dir, "scoring_requests")
    failing_df = stream_df.select(
        F.raise_error(F.lit("stopped")).cast("int").alias("never")
    )
    queries = [
        io.start_append_stream(df, str(tmp_path / name), interval="1 second")
        for name, df in (("healthy", stream_df), ("failing", failing_df))
    ]
    with pytest.raises(StreamingQueryException, match="stopped"):
        io.await_all(queries)
    assert not any(query.isActive for query in queries)


def test_late_file_with_old_mtime_is_processed(spark, tmp_path):
    for record_id, file_times in (("new", None), ("old", (1e9, 1e9))):
        batch_table = build_arrow_table([{"record": record_id}])
        os.utime(
            write_parquet(tmp_path / "in" / f"{record_id}.parquet", batch_table),
            file_times,
        )
        stream_df = io.stream_parquet(spark, str(tmp_path / "in"), GENERAL.schema)
        tables.start_encoding(stream_df, str(tmp_path / "out")).awaitTermination()
    features_df = tables.read_features(spark, str(tmp_path / "out"))
    assert_same_rows(features_df.select("record_id"), [("new",), ("old",)])
