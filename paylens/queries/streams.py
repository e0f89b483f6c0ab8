"""Queries that run a streaming job over an entire table and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from paylens.model.scoring import Scorer
from paylens.operators.versions import summarize_versions
from paylens.queries.deliveries import (
    IS_RECORD_SQL,
    PARSED_FIELDS_SQL,
    WELL_QUOTED_SQL,
    amount_sql,
)
from paylens.queries.features import LABEL_SQL
from paylens.queries.models import IMPORTED_LOG_ODDS_SQL, IMPORTED_MODEL
from paylens.schemas import (
    AMOUNT,
    DISPUTE_STATUS,
    GENERAL,
    LAYOUTS,
    MODEL_INPUTS,
    PAYMENT_DATE,
    PHYSICIAN_ID,
    PUBLICATION_DATE,
    RECORD_ID,
)
from paylens.sources.delivery import from_numbered_lines
from paylens.streaming import latest, reports, tables
from paylens.streaming.io import await_all, stream_table
from paylens.workspace import create_scratch_folder


def _date_sql(column: str) -> str:
    parsed_date = f"try_strptime({column}, '%m/%d/%Y')"
    is_valid = (
        f"strftime({parsed_date}, '%m/%d/%Y') = {column} AND year({parsed_date}) > 0"
    )
    return f"CASE WHEN {is_valid} THEN {parsed_date}::DATE END"


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines into the three typed tables and return a per-file load report."""
    lines_df = from_numbered_lines(stream_table(spark, data_dir, "payment_file_lines"))
    location = create_scratch_folder(spark, "stream")
    await_all([tables.start_loading(lines_df, layout, location) for layout in LAYOUTS])
    return tables.build_load_report(spark, location)


LOADED_FILES_SQL = " UNION ALL ".join(f"""
    SELECT '{layout.name}' AS table_name, file_name,
           count(*) FILTER (sound) AS loaded, count(*) FILTER (NOT sound) AS rejected,
           (sum({amount_sql("fields", layout)}) FILTER (sound))::DECIMAL(38, 3) AS amount_total
    FROM (SELECT file_name, {WELL_QUOTED_SQL} AS sound, {PARSED_FIELDS_SQL} AS fields
          FROM payment_file_lines
          WHERE file_name GLOB '{layout.file_pattern}' AND {IS_RECORD_SQL})
    GROUP BY ALL""" for layout in LAYOUTS)


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table by encoding and appending payments as they arrive."""
    payments_df = stream_table(spark, data_dir, GENERAL.table)
    location = create_scratch_folder(spark, "stream")
    tables.start_encoding(payments_df, location).awaitTermination()
    return tables.read_features(spark, location)


def stream_top_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 physicians from incrementally updated payment totals."""
    payments_df = stream_table(spark, data_dir, GENERAL.table)
    location = create_scratch_folder(spark, "stream")
    reports.start_top_physicians(payments_df, location).awaitTermination()
    return reports.read_top_physicians(spark, location)


def stream_monthly_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance by payment month, including late-arriving records."""
    payments_df = stream_table(spark, data_dir, GENERAL.table)
    location = create_scratch_folder(spark, "stream")
    reports.start_monthly_disputes(payments_df, location).awaitTermination()
    return reports.read_monthly_disputes(spark, location)


MONTHLY_DISPUTES_SQL = f"""
    SELECT date_trunc('month', {_date_sql(PAYMENT_DATE)})::DATE AS month_start,
           count(*) AS payments, sum({LABEL_SQL})::BIGINT AS disputed,
           sum({AMOUNT})::DECIMAL(20, 2) AS amount_total
    FROM general_payments
    GROUP BY ALL"""


def stream_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payments as they arrive and return the latest published version of each."""
    payments_df = stream_table(spark, data_dir, GENERAL.table).select(
        RECORD_ID, PUBLICATION_DATE, AMOUNT, DISPUTE_STATUS, PHYSICIAN_ID
    )
    location = create_scratch_folder(spark, "stream")
    latest.start_latest_records(payments_df, location).awaitTermination()
    return summarize_versions(
        latest.read_latest_records(spark, location), latest.ROWS_SEEN
    )


PUBLISHED_SQL = _date_sql(PUBLICATION_DATE)
LATEST_RECORDS_SQL = f"""
    SELECT record_id, {PUBLISHED_SQL} AS published, {AMOUNT} AS amount,
           dispute_status_for_publication AS status, physician_profile_id,
           count(*) OVER (PARTITION BY record_id) AS rows_seen
    FROM general_payments
    WHERE record_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY record_id
        ORDER BY published DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST,
                 physician_profile_id DESC NULLS LAST) = 1"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request with the imported model and return the predictions."""
    requests_df = stream_table(spark, data_dir, "scoring_requests")
    location = create_scratch_folder(spark, "stream")
    tables.start_request_scoring(
        requests_df, Scorer.from_terms(IMPORTED_MODEL), location
    ).awaitTermination()
    return tables.read_predictions(spark, location).drop("scorable")


SCORED_REQUESTS_SQL = f"""
    SELECT idx, 1 / (1 + exp(-z)) AS probability, (z > 0)::INTEGER AS result
    FROM (SELECT idx, CASE WHEN {" AND ".join(f"isfinite({name})" for name in MODEL_INPUTS)}
                           THEN {IMPORTED_LOG_ODDS_SQL} END AS z
          FROM scoring_requests)"""
