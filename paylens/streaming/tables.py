"""Stateless append-only streams for file ingestion, feature encoding and request scoring."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paylens.model.scoring import Scorer
from paylens.operators.features import HASH32, Encoding, encode
from paylens.operators.parsing import (
    OUTCOME,
    count_outcomes_by_file,
    outcome_schema,
    parse_with_rejects,
)
from paylens.schemas import LAYOUTS, FileLayout
from paylens.streaming.io import start_append_stream, read_appended

_PREDICTION_SCHEMA = "idx string, scorable boolean, probability double, result int"


def start_loading(
    lines: DataFrame, layout: FileLayout, location: str, interval: str | None = None
) -> StreamingQuery:
    """Parse incoming lines of one layout and append them to its typed table, skipping other lines.

    Rejected lines go to a separate partition and are committed together with the valid rows.
    The three layouts can share a ``location``.
    """
    outcomes = parse_with_rejects(lines, layout)
    return start_append_stream(
        outcomes, f"{location}/{layout.name}", interval, partition_by=OUTCOME
    )


def read_outcomes(spark: SparkSession, location: str, layout: FileLayout) -> DataFrame:
    """Read the loaded rows and rejected lines that :func:`start_loading` wrote for one layout."""
    return read_appended(spark, f"{location}/{layout.name}", outcome_schema(layout))


def build_load_report(spark: SparkSession, location: str) -> DataFrame:
    """Report the loaded row count, rejected line count and total amount per table and file."""
    reports = (
        count_outcomes_by_file(read_outcomes(spark, location, layout), layout)
        for layout in LAYOUTS
    )
    return reduce(DataFrame.union, reports)


def start_encoding(
    payments: DataFrame,
    location: str,
    interval: str | None = None,
    encoding: Encoding = HASH32,
) -> StreamingQuery:
    """Encode incoming payments and append them to a feature table."""
    return start_append_stream(encode(payments, encoding), location, interval)


def read_features(
    spark: SparkSession, location: str, encoding: Encoding = HASH32
) -> DataFrame:
    """Read the feature table written by :func:`start_encoding`."""
    return read_appended(spark, location, encoding.schema)


def start_request_scoring(
    requests: DataFrame, scorer: Scorer, location: str, interval: str | None = None
) -> StreamingQuery:
    """Score incoming requests. Requests that cannot be scored get null predictions."""
    return start_append_stream(scorer.answer(requests), location, interval)


def read_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Read the predictions written by :func:`start_request_scoring`."""
    return read_appended(spark, location, _PREDICTION_SCHEMA)
