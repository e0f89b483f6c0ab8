from pathlib import Path

import pytest

from paylens.cli import main
from paylens.queries import discover_queries
from paylens.schemas import AMOUNT
from paylens.sources.tables import table_path
from paylens.streaming import tables
from paylens.streaming.reports import read_monthly_disputes
from tests import awkward
from tests.builders import header, line, write_files, write_parquet


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def delivery(tmp_path):
    return write_files(tmp_path / "delivery", awkward.delivery())


def test_named_query_prints_or_writes_result(spark, run, awkward_dir, tmp_path):
    assert "undisputed" in run("query", "class_balance", awkward_dir)
    assert (
        run("query", "class_balance", awkward_dir, "--output", tmp_path / "result")
        == ""
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().total == 300


def test_query_cleans_up_scratch_database(spark, run, awkward_dir):
    assert "pay_month" in run("query", "features_full", awkward_dir)
    assert spark.catalog.listDatabases("paylens_scratch*") == []


def test_unknown_query_raises_usage_error(run, awkward_dir):
    with pytest.raises(SystemExit):
        run("query", "read_general", awkward_dir)


def test_job_startup_failure_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="paylens: Nothing has been published"):
        run("score", tmp_path / "model", tmp_path / "requests", tmp_path / "answers")


def test_sql_reads_files_with_and_without_resolving_quotes(run, tmp_path):
    input_dir = write_files(
        tmp_path, {"OP_DTL_GNRL_P1.csv": [header(), line(state="OH", amount=1)]}
    )
    statement = (
        f"SELECT concat('<', recipient_state, '>') FROM general WHERE {AMOUNT} = 1"
    )
    assert '<"OH">' in run("sql", input_dir, statement)
    assert "<OH>" in run("sql", input_dir, statement, "--resolve-quotes")


def test_readme_lists_every_named_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []


def test_ingestion_and_reporting_end_to_end(spark, run, delivery, database, tmp_path):
    assert "broken_quoting" in run("validate", delivery, tmp_path / "faulty")
    assert "features" in run("refresh", delivery, database, "--resolve-quotes")
    for name in (
        "top",
        "top-encoded",
        "per-source",
        "joined",
        "research-exceeds-general",
    ):
        run("report", name, database, "--rows", 2, "--output", tmp_path / name)
        assert spark.read.parquet(str(tmp_path / name)).count() == 2
    run(
        "load",
        "ownership",
        delivery,
        tmp_path / "loaded",
        "--table",
        f"{database}.loaded",
    )
    assert (
        spark.table(f"{database}.loaded").count()
        == spark.table(f"{database}.ownership").count()
    )
    assert "origin" in run("merge", delivery, tmp_path / "merged")
    assert "distinct_values" in run("analyze", database)


def test_already_merged_files_produce_no_changes(spark, run, delivery, tmp_path):
    for buckets in (2, 3):
        run("merge", delivery, tmp_path / "merged", "--buckets", buckets)
    run("changes", delivery, tmp_path / "merged", "--output", tmp_path / "changes")
    changes = spark.read.parquet(str(tmp_path / "changes")).collect()
    assert {row.outcome for row in changes} == {"same"}
    stdout = run("superseded", tmp_path / "merged", "--retain", 1)
    assert stdout.count("v000001") == 2 and "v000002" not in stdout


@pytest.mark.parametrize("job", [("load", "general"), ("merge",)])
def test_builds_features_from_upstream_job_output(spark, run, database, tmp_path, job):
    # Synthetic test data; the last line is intentionally malformed.
    lines = [header(), line(record="1"), line(record="2"), 'stray"quote']
    input_dir = write_files(tmp_path / "in", {"OP_DTL_GNRL_P1.csv": lines})
    run(*job, input_dir, tmp_path / "payments")
    assert "matches" in run("features", tmp_path / "payments", f"{database}_features")
    assert spark.table(f"{database}_features").count() == 2


def test_training_and_scoring_end_to_end(
    spark, run, awkward_dir, delivery, database, tmp_path
):
    features, runs, model = (tmp_path / name for name in ("features", "runs", "model"))
    general = table_path(awkward_dir, "general_payments")
    requests = tmp_path / "requests"
    write_parquet(
        requests / "0.parquet", awkward.build_edge_case_tables()["scoring_requests"]
    )

    run(
        "features",
        general,
        f"{database}_features",
        "--location",
        features,
        "--max-rows",
        250,
    )
    assert spark.read.parquet(str(features)).count() == 250
    assert "specialty_drug" in run(
        "explore", f"{database}_features", tmp_path / "findings"
    )
    assert "0.25" in run("experiment", features, runs, model, "--reg-param", 0.25)
    assert "true" in run("sweep", "first-grid", features, runs, model)
    assert "scorable" in run("score", model, requests, tmp_path / "answers")
    assert "scorable" in run("predict", delivery, requests, tmp_path / "predicted")
    run("stream-requests", model, requests, tmp_path / "stream")
    assert tables.read_predictions(spark, str(tmp_path / "stream")).count() == 200


def test_streams_process_all_available_input(spark, run, delivery, tmp_path):
    write_parquet(
        tmp_path / "payments" / "0.parquet",
        awkward.build_edge_case_tables()["general_payments"],
    )
    run(
        "stream-payments",
        "monthly-disputes",
        tmp_path / "payments",
        tmp_path / "months",
    )
    assert (
        read_monthly_disputes(spark, str(tmp_path / "months")).toPandas().payments.sum()
        == 300
    )
    run("stream-files", delivery, tmp_path / "loaded")
    report = tables.build_load_report(spark, str(tmp_path / "loaded"))
    assert {row.table_name for row in report.collect()} == {
        "general",
        "research",
        "ownership",
    }
