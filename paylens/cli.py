"""Command-line interface: ``python -m paylens JOB ...``.

Each job is a function in this module. Its positional parameters become command arguments, its
keyword-only parameters become options, and its docstring becomes the help text. Cluster settings
come from ``spark-submit`` or ``spark-defaults.conf``.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from paylens.model.store import load_scorer
from paylens.model.training import DEFAULT_SETTINGS
from paylens.operators import reports
from paylens.operators.features import FNV64, HASH32, HASH32_CENTS
from paylens.operators.sampling import SEED
from paylens.plans import (
    experiments,
    exploration,
    feature_tables,
    loading,
    predictions,
    publication,
    quarantine,
    reporting,
    warehouse,
)
from paylens.queries import discover_queries
from paylens.schemas import GENERAL, LAYOUTS, TABLE_SCHEMAS
from paylens.sources.catalog import create_external_table, drop_scratch_databases
from paylens.sources.delivery import read_lines
from paylens.sources.snapshots import Snapshots, read_result
from paylens.sources.tables import create_local_dataframe
from paylens.streaming import latest, tables
from paylens.streaming import reports as streaming_reports
from paylens.streaming.io import await_all, stream_lines, stream_parquet

_PREVIEW_ROWS = 50
_ENCODINGS = {"hash32": HASH32, "hash32-cents": HASH32_CENTS, "fnv64": FNV64}
_QUERIES = discover_queries()
_RAW_TABLES = tuple(layout.name for layout in LAYOUTS)
_REPORTS = {
    "top": reporting.REPORTS["top_physicians"],
    "top-encoded": reporting.REPORTS["top_encoded_payees"],
    "per-source": (reports.totals_per_source, _RAW_TABLES),
    "joined": reporting.REPORTS["physician_totals_joined"],
    "research-exceeds-general": reporting.REPORTS["research_exceeds_general"],
}
_PAYMENT_STREAMS = {
    "features": tables.start_encoding,
    "top-physicians": streaming_reports.start_top_physicians,
    "monthly-disputes": streaming_reports.start_monthly_disputes,
    "latest-records": latest.start_latest_records,
}
_LAYOUTS = {layout.name: layout for layout in LAYOUTS}

# Help text for each job parameter.
_ARGUMENT_HELP = {
    "answers": "where the answers are published",
    "buckets": "into how many buckets by record id the table is divided",
    "concurrent_fits": "how many models are fitted at once",
    "data_dir": "a folder that holds <table>.parquet for every table",
    "database": "a database in the catalog",
    "faulty_lines": "where the faulty lines are published",
    "feature_folder": "the Parquet folder of a feature table",
    "findings": "where the tables behind the charts are published",
    "folder": "the folder that holds the input files; end it in /** to include sub-folders",
    "initial": "the general payments that the first merge starts from",
    "interval": "keep running, with a batch this often, such as '1 minute'",
    "location": "where the job keeps its data",
    "max_iter": "the most iterations that training may take",
    "max_rows": "keep only this many rows, the first by record id",
    "model": "where the model is saved",
    "payments": "the location of a load or a merge, or a Parquet folder",
    "quoted": "the payments come from a plain comma split and still have their quotes",
    "reg_param": "the strength of the L2 penalty",
    "requests": "a Parquet folder of scoring requests",
    "resolve_quotes": "parse quoted fields properly instead of cutting at every comma",
    "retain": "how many of the newest versions must stay readable",
    "rows": "how many physicians to list",
    "runs": "the Parquet folder in which runs are recorded",
    "sample_fraction": "look at this share of the records only",
    "seed": "decides which records are held out",
    "table": "a table in the catalog, as database.table",
}


def query(spark: SparkSession, name: Literal[*_QUERIES], data_dir: str) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    return _QUERIES[name](spark, data_dir)


def sql(
    spark: SparkSession, folder: str, statement: str, *, resolve_quotes: bool = False
) -> DataFrame:
    """Run SQL on source files, exposed as the views general, research and ownership."""
    warehouse.register_views(spark, folder, plain_split=not resolve_quotes)
    return spark.sql(statement)


def validate(spark: SparkSession, folder: str, faulty_lines: str) -> DataFrame:
    """Count valid and invalid lines per source file, and quarantine the invalid ones."""
    return quarantine.validate_delivery(read_lines(spark, folder), faulty_lines)


def load(
    spark: SparkSession,
    kind: Literal[*_LAYOUTS],
    folder: str,
    location: str,
    *,
    table: str | None = None,
) -> DataFrame:
    """Load one kind of source file into a typed Parquet table, and report counts per file."""
    return loading.load_files(spark, folder, _LAYOUTS[kind], location, table).counts


def refresh(
    spark: SparkSession,
    folder: str,
    database: str,
    *,
    location: str | None = None,
    resolve_quotes: bool = False,
) -> DataFrame:
    """Rebuild a database's three payment tables and its feature table from source files."""
    return warehouse.refresh_warehouse(
        spark, folder, database, location, not resolve_quotes
    )


def run_reports(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Create persistent tables over source files, and save their features and all reports."""
    return reporting.build_warehouse_reports(spark, folder, database)


def analyze(spark: SparkSession, database: str) -> DataFrame:
    """Compute a database's table and column statistics for query planning."""
    return warehouse.analyze_warehouse(spark, database)


def changes(spark: SparkSession, folder: str, payments: str) -> DataFrame:
    """Preview the record-level changes in a publication's files without merging them."""
    version = Snapshots(spark, payments).latest()
    buckets = version.note.get("buckets") if version else None
    existing_df = (publication.stored_records if buckets else read_result)(
        spark, payments
    )
    return publication.diff_publication(spark, folder, existing_df, buckets)


def merge(
    spark: SparkSession,
    folder: str,
    location: str,
    *,
    initial: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert a publication's files into the table of latest general payments."""
    initial_df = read_result(spark, initial) if initial else None
    return publication.merge_publication(
        spark, folder, location, initial_df, buckets
    ).records


def superseded(spark: SparkSession, location: str, *, retain: int = 2) -> DataFrame:
    """List a job's old snapshot folders that are safe to delete, without deleting them."""
    stores = (
        Snapshots(spark, location + suffix)
        for suffix in ("", "/table", "/publications")
    )
    folders = [(folder,) for store in stores for folder in store.superseded(retain)]
    return create_local_dataframe(spark, folders, "folder string")


def report(
    spark: SparkSession,
    name: Literal[*_REPORTS],
    database: str,
    *,
    rows: int = reports.REPORT_ROWS,
) -> DataFrame:
    """Rank the physicians in a database populated by refresh or run-reports."""
    build_report, sources = _REPORTS[name]
    return build_report(
        *(spark.table(f"{database}.{table}") for table in sources), rows
    )


def features(
    spark: SparkSession,
    payments: str,
    table: str,
    *,
    encoding: Literal[*_ENCODINGS] = "hash32",
    location: str | None = None,
    file_format: Literal["parquet", "orc"] = "parquet",
    max_rows: int | None = None,
    quoted: bool = False,
) -> DataFrame:
    """Encode general payments as a feature table, and report the label validation results."""
    return feature_tables.build_validated_features(
        read_result(spark, payments),
        table,
        _ENCODINGS[encoding],
        location=location,
        file_format=file_format,
        max_rows=max_rows,
        quoted=quoted,
    ).check


def explore(
    spark: SparkSession,
    table: str,
    findings: str,
    *,
    location: str | None = None,
    sample_fraction: float | None = None,
) -> DataFrame:
    """Profile a feature table and fit two trial models. Use --location to register it first."""
    if location and not spark.catalog.tableExists(table):
        create_external_table(spark, table, location)
    return exploration.explore_and_fit(
        spark, table, findings, sample_fraction=sample_fraction
    )


def experiment(
    spark: SparkSession,
    feature_folder: str,
    runs: str,
    model: str,
    *,
    max_iter: int = DEFAULT_SETTINGS.max_iter,
    reg_param: float = DEFAULT_SETTINGS.reg_param,
    seed: int = SEED,
) -> DataFrame:
    """Train one model, evaluate it on a holdout set, log the run and save the model."""
    return experiments.run_experiment(
        spark, feature_folder, runs, model, max_iter, reg_param, seed
    )


def sweep(
    spark: SparkSession,
    name: str,
    feature_folder: str,
    runs: str,
    model: str,
    *,
    seed: int = SEED,
    concurrent_fits: int = experiments.CONCURRENT_FITS,
) -> DataFrame:
    """Run or resume a named grid search, and save the best model."""
    return experiments.sweep(
        spark,
        feature_folder,
        runs,
        model,
        name,
        seed=seed,
        concurrent_fits=concurrent_fits,
    )


def score(spark: SparkSession, model: str, requests: str, answers: str) -> DataFrame:
    """Score a Parquet folder of requests with a saved model."""
    return predictions.score_and_publish_requests(spark, model, requests, answers)


def predict(
    spark: SparkSession, folder: str, requests: str, location: str
) -> DataFrame:
    """Load source files, train a model on them and score the requests."""
    return predictions.run_prediction_pipeline(spark, folder, requests, location)


def stream_files(
    spark: SparkSession, folder: str, location: str, *, interval: str | None = None
) -> None:
    """Load text files into the three typed tables as they arrive in a folder."""
    streams = [
        tables.start_loading(
            stream_lines(spark, folder, layout), layout, location, interval
        )
        for layout in LAYOUTS
    ]
    await_all(streams)


def stream_payments(
    spark: SparkSession,
    result: Literal[*_PAYMENT_STREAMS],
    folder: str,
    location: str,
    *,
    interval: str | None = None,
) -> None:
    """Update a table or report as Parquet files of general payments arrive in a folder."""
    payments = stream_parquet(spark, folder, GENERAL.schema)
    _PAYMENT_STREAMS[result](payments, location, interval).awaitTermination()


def stream_requests(
    spark: SparkSession,
    model: str,
    folder: str,
    location: str,
    *,
    interval: str | None = None,
) -> None:
    """Score Parquet files of requests with a saved model as they arrive in a folder."""
    requests = stream_parquet(spark, folder, TABLE_SCHEMAS["scoring_requests"])
    scorer = load_scorer(spark, model)
    tables.start_request_scoring(
        requests, scorer, location, interval
    ).awaitTermination()


_JOBS = (
    query,
    sql,
    validate,
    load,
    refresh,
    run_reports,
    analyze,
    changes,
    merge,
    superseded,
    report,
    features,
    explore,
    experiment,
    sweep,
    score,
    predict,
    stream_files,
    stream_payments,
    stream_requests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or write its result."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paylens").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"paylens-{job.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        result = job(spark, **options)
        if output:
            result.write.parquet(output)
        elif result is not None:
            result.show(_PREVIEW_ROWS, truncate=False)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"paylens: {error}") from error
    finally:
        drop_scratch_databases(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "paylens", description="Spark jobs for physician payments."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in _JOBS:
        name = job.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    for parameter in list(signature.parameters.values())[1:]:
        annotation = parameter.annotation
        type_args = typing.get_args(parameter.annotation)
        if annotation is bool:
            kwargs = {"action": "store_true"}
        elif typing.get_origin(annotation) is Literal:
            kwargs = {"choices": type_args}
        else:
            kwargs = {"type": type_args[0] if type_args else annotation}
        kwargs["help"] = _ARGUMENT_HELP.get(parameter.name)
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(flag, default=parameter.default, **kwargs)
        else:
            parser.add_argument(parameter.name, **kwargs)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
    parser.set_defaults(job=job)
