"""Reports that are updated incrementally from a stream of payments.

Payments are published years late and corrections are negative, so no total is ever final. There
is no watermark: late rows are always included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.functions.fields import dispute_label, parse_date
from paylens.operators.reports import REPORT_ROWS, rank_physicians
from paylens.schemas import AMOUNT, LABEL, PAYMENT_DATE, PHYSICIAN_ID
from paylens.streaming.upserts import read_upserted, start_upserts


def start_top_physicians(
    payments: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running totals per physician. State grows with the data, so it is kept in a table."""
    counts = payments.filter(F.col(AMOUNT).isNotNull()).select(
        PHYSICIAN_ID, F.col(AMOUNT).alias("general_total"), F.lit(1).alias("payments")
    )
    return start_upserts(counts, _aggregate_by_physician, location, interval)


def read_top_physicians(
    spark: SparkSession, location: str, k: int = REPORT_ROWS
) -> DataFrame:
    """Read the top ``k`` physicians as of the last completed batch."""
    return rank_physicians(read_upserted(spark, _aggregate_by_physician, location), k)


def start_monthly_disputes(
    payments: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the class balance per payment month. Unparseable dates are grouped under null.

    The monthly aggregates are small but still upserted: Spark's state store would require a
    commit in every shuffle partition for every batch.
    """
    counts = payments.select(
        F.trunc(parse_date(PAYMENT_DATE), "month").alias("month_start"),
        F.lit(1).alias("payments"),
        dispute_label().alias(LABEL),
        F.col(AMOUNT).alias("amount_total"),
    )
    return start_upserts(counts, _aggregate_by_month, location, interval)


def read_monthly_disputes(spark: SparkSession, location: str) -> DataFrame:
    """Read the monthly dispute aggregates as of the last completed batch."""
    return read_upserted(spark, _aggregate_by_month, location)


def _aggregate_by_physician(counts: DataFrame) -> DataFrame:
    return counts.groupBy(PHYSICIAN_ID).agg(
        F.sum("general_total").cast("decimal(20,2)").alias("general_total"),
        F.sum("payments").alias("payments"),
    )


def _aggregate_by_month(counts: DataFrame) -> DataFrame:
    return counts.groupBy("month_start").agg(
        F.sum("payments").alias("payments"),
        F.sum(LABEL).alias(LABEL),
        F.sum("amount_total").cast("decimal(20,2)").alias("amount_total"),
    )
