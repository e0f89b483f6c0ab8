"""Physician payment reports. The reference SQL incurs join fan-out that the Spark jobs avoid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.fields import is_disputed
from paylens.operators import attribution, reports
from paylens.operators.features import HASH32
from paylens.queries.features import FEATURES_FULL_SQL
from paylens.schemas import (
    AMOUNT,
    DISPUTE_STATUS,
    INVESTED,
    OWNERSHIP,
    PAYMENT_DATE,
    PHYSICIAN_ID,
    RECORD_ID,
    RESEARCH,
)
from paylens.sources.tables import read_general, read_payment_tables, read_table

_BY_GENERAL_TOTAL = "ORDER BY general_total DESC, physician_profile_id NULLS LAST"


def _top_sql(subquery: str, window_spec: str = _BY_GENERAL_TOTAL) -> str:
    return f"""
    SELECT (row_number() OVER ({window_spec}))::INTEGER AS rank_no, *
    FROM ({subquery})
    QUALIFY rank_no <= {reports.REPORT_ROWS}"""


def _general_totals_sql(group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, sum({AMOUNT})::DECIMAL(20, 2) AS general_total, count(*) AS payments
    FROM general_payments
    WHERE {AMOUNT} IS NOT NULL
    GROUP BY ALL"""


def _joined_totals_sql(condition: str) -> str:
    return _top_sql(f"""
    SELECT g.physician_profile_id, sum(g.{AMOUNT}) AS general_total,
           sum(r.{AMOUNT}) AS research_total, sum(o.{INVESTED}) AS invested_total
    FROM general_payments g
    LEFT JOIN research_payments r USING (physician_profile_id)
    LEFT JOIN ownership_interests o USING (physician_profile_id)
    WHERE {condition}
    GROUP BY ALL""")


def top_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 physicians by total general payment amount."""
    return reports.top_physicians(read_general(spark, data_dir))


TOP_PHYSICIANS_SQL = _top_sql(_general_totals_sql(PHYSICIAN_ID))


def top_physicians_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 physicians for each program year."""
    return reports.top_physicians(read_general(spark, data_dir), by=["program_year"])


_YEARLY_TOTALS_SQL = _general_totals_sql(f"program_year, {PHYSICIAN_ID}")
TOP_PHYSICIANS_PER_YEAR_SQL = f"""
    SELECT program_year, * EXCLUDE (program_year)
    FROM ({_top_sql(_YEARLY_TOTALS_SQL, f"PARTITION BY program_year {_BY_GENERAL_TOTAL}")})"""


def top_encoded_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 physicians by whole-dollar total, hashed as in the feature table."""
    by_physician = read_general(spark, data_dir).groupBy(PHYSICIAN_ID)
    totals = by_physician.agg(F.sum(HASH32.amount()).alias("amount"))
    return reports.top_encoded_payees(
        totals.withColumn("physician", HASH32.code(totals[0]))
    )


def top_encoded_payees_sql(features_query: str) -> str:
    totals_sql = f"SELECT physician, sum(amount)::BIGINT AS total FROM ({features_query}) GROUP BY ALL"
    return _top_sql(totals_sql, "ORDER BY total DESC NULLS LAST, physician")


TOP_ENCODED_PAYEES_SQL = top_encoded_payees_sql(FEATURES_FULL_SQL)


def totals_by_physician(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum general payments for each physician."""
    return reports.totals_by_physician(read_general(spark, data_dir))


TOTALS_BY_PHYSICIAN_SQL = f"""
    SELECT physician_profile_id, count(*) AS row_count,
           sum({AMOUNT})::DECIMAL(20, 2) AS amount_total,
           sum(number_of_payments_included)::BIGINT AS payments_included
    FROM general_payments
    GROUP BY ALL"""


def physician_totals_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals over the row-level three-table join for the top 50 physicians.

    Join fan-out inflates these totals.
    """
    return reports.totals_joined(*read_payment_tables(spark, data_dir).values())


JOINED_TOTALS_SQL = _joined_totals_sql(
    f"g.physician_profile_id <> '' AND g.{AMOUNT} IS NOT NULL"
)


def physician_totals_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return general, research and invested totals for the top 50 physicians, without fan-out."""
    return reports.totals_per_source(*read_payment_tables(spark, data_dir).values())


TOTALS_PER_SOURCE_SQL = _top_sql(f"""
    SELECT g.physician_profile_id, sum(g.{AMOUNT}) AS general_total,
           (SELECT sum(r.{AMOUNT}) FROM research_payments r
            WHERE r.physician_profile_id = g.physician_profile_id) AS research_total,
           (SELECT sum(o.{INVESTED}) FROM ownership_interests o
            WHERE o.physician_profile_id = g.physician_profile_id) AS invested_total
    FROM general_payments g
    WHERE g.physician_profile_id <> '' AND g.{AMOUNT} IS NOT NULL
    GROUP BY g.physician_profile_id""")


def research_exceeds_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 50 physicians over joined rows where research exceeds the general amount."""
    return reports.research_exceeds_general(
        *read_payment_tables(spark, data_dir).values()
    )


RESEARCH_EXCEEDS_GENERAL_SQL = _joined_totals_sql(f"r.{AMOUNT} > g.{AMOUNT}")


def larger_research_per_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each general payment, count and sum the same physician's larger research payments."""
    research = read_table(spark, data_dir, RESEARCH.table)
    return reports.larger_research_per_payment(read_general(spark, data_dir), research)


LARGER_RESEARCH_SQL = f"""
    SELECT g.record_id, g.physician_profile_id, g.amount,
           count(*) AS larger_count, sum(r.{AMOUNT}) AS larger_total
    FROM (SELECT row_number() OVER () AS row_no, record_id, physician_profile_id, {AMOUNT} AS amount
          FROM general_payments) g
    JOIN research_payments r USING (physician_profile_id)
    WHERE r.{AMOUNT} > g.amount
    GROUP BY g.row_no, g.record_id, g.physician_profile_id, g.amount"""


def payments_with_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join general payments to ownership interests on physician ID."""
    ownership = read_table(spark, data_dir, OWNERSHIP.table)
    return reports.payments_with_ownership(read_general(spark, data_dir), ownership)


PAYMENTS_WITH_OWNERSHIP_SQL = f"""
    SELECT g.record_id, g.physician_profile_id, g.{AMOUNT} AS amount,
           o.record_id AS ownership_record_id, o.{INVESTED} AS invested, o.value_of_interest
    FROM general_payments g
    LEFT JOIN ownership_interests o USING (physician_profile_id)"""


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for physicians whose rows fan out in the three-table join."""
    return reports.join_fanout(*read_payment_tables(spark, data_dir).values())


JOIN_FANOUT_SQL = """
    WITH g AS (SELECT physician_profile_id, row_number() OVER () AS n FROM general_payments),
         r AS (SELECT physician_profile_id, row_number() OVER () AS n FROM research_payments),
         o AS (SELECT physician_profile_id, row_number() OVER () AS n FROM ownership_interests)
    SELECT g.physician_profile_id, count(DISTINCT g.n) AS general_rows,
           count(DISTINCT r.n) AS research_rows, count(DISTINCT o.n) AS ownership_rows,
           count(*) AS joined_rows
    FROM g LEFT JOIN r USING (physician_profile_id) LEFT JOIN o USING (physician_profile_id)
    WHERE g.physician_profile_id IS NOT NULL
    GROUP BY ALL
    HAVING joined_rows > general_rows"""


def disputed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments the model treats as disputed, with shortened column names."""
    disputed = read_general(spark, data_dir).filter(is_disputed())
    return disputed.select(
        RECORD_ID,
        PHYSICIAN_ID,
        PAYMENT_DATE,
        F.col("payer_name").alias("payer"),
        F.col(AMOUNT).alias("amount"),
        F.col(DISPUTE_STATUS).alias("status"),
    )


DISPUTED_PAYMENTS_SQL = f"""
    SELECT record_id, physician_profile_id, date_of_payment, payer_name AS payer,
           {AMOUNT} AS amount, dispute_status_for_publication AS status
    FROM general_payments
    WHERE dispute_status_for_publication IS DISTINCT FROM 'No'"""


def research_by_investigator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute research payments to recipient physicians and principal investigators."""
    return attribution.research_by_investigator(
        read_table(spark, data_dir, RESEARCH.table)
    )


_INVESTIGATOR_IDS_SQL = ", ".join(
    [PHYSICIAN_ID, *(f"pi_{slot}_profile_id" for slot in range(1, 6))]
)
RESEARCH_BY_INVESTIGATOR_SQL = f"""
    WITH ids AS (SELECT DISTINCT unnest([{_INVESTIGATOR_IDS_SQL}]) AS id FROM research_payments),
    credits AS (
        SELECT id, id IS NOT DISTINCT FROM physician_profile_id AS direct, {AMOUNT} AS amount
        FROM ids JOIN research_payments ON id IN ({_INVESTIGATOR_IDS_SQL})
        WHERE id <> '')
    SELECT id AS physician_profile_id,
           count(*) FILTER (direct) AS direct_payments, sum(amount) FILTER (direct) AS direct_total,
           count(*) FILTER (NOT direct) AS led_payments,
           sum(amount) FILTER (NOT direct) AS led_total
    FROM credits
    GROUP BY id"""


def conflicts_of_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to physicians from companies in which they hold an ownership interest."""
    return attribution.conflicts_of_interest(
        *read_payment_tables(spark, data_dir).values()
    )


_PHYSICIAN_JOIN_SQL = "physician_profile_id = o.physician_profile_id"
_PHYSICIAN_PAYER_JOIN_SQL = f"{_PHYSICIAN_JOIN_SQL} AND payer_id = o.payer_id"
CONFLICTS_OF_INTEREST_SQL = f"""
    WITH stakes AS (
        SELECT physician_profile_id, payer_id, count(*) AS stakes, sum({INVESTED}) AS invested
        FROM ownership_interests
        WHERE physician_profile_id <> '' AND payer_id <> ''
        GROUP BY ALL),
    pairs AS (
        SELECT physician_profile_id, payer_id, stakes AS ownership_rows,
            (SELECT count(*) FROM general_payments WHERE {_PHYSICIAN_PAYER_JOIN_SQL}) AS general_rows,
            (SELECT count(*) FROM research_payments WHERE {_PHYSICIAN_PAYER_JOIN_SQL}) AS research_rows,
            invested AS invested_total,
            (SELECT sum({AMOUNT}) FROM general_payments WHERE {_PHYSICIAN_PAYER_JOIN_SQL}) AS general_total,
            (SELECT sum({AMOUNT}) FROM research_payments WHERE {_PHYSICIAN_PAYER_JOIN_SQL}) AS research_total,
            (SELECT sum({AMOUNT}) FROM general_payments WHERE {_PHYSICIAN_JOIN_SQL}) AS received
        FROM stakes o)
    SELECT * EXCLUDE (received), general_total::DOUBLE / nullif(received, 0) AS general_share
    FROM pairs
    WHERE general_rows + research_rows > 0"""
