"""Deduplicate a stream of payments and corrections, keeping each latest published version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.operators.versions import has_record_id, get_latest_versions
from paylens.streaming.upserts import read_upserted, start_upserts

ROWS_SEEN = "rows_seen"


def start_latest_records(
    payments: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into a table with the stream's columns. Rows without an id are ignored.

    State grows with the full payment history, so it is kept only in the target table.
    """
    with_counts = payments.filter(has_record_id()).withColumn(ROWS_SEEN, F.lit(1))
    return start_upserts(with_counts, _merge_latest_records, location, interval)


def read_latest_records(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per record id, with its ``rows_seen`` count, as of the last completed batch."""
    return read_upserted(spark, _merge_latest_records, location)


def _merge_latest_records(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions, summed=[ROWS_SEEN])
