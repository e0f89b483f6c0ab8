"""Reports on the highest-paid physicians, from one payment table or across all three.

Physician ids are not normalized and rows are not deduplicated. The tables join many-to-many on
the id, so cross-table reports pre-aggregate sums and counts per id instead of materializing the
joined rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.joins import balanced_join, shuffle_join, flag_possible_matches
from paylens.operators.ranking import top_k
from paylens.operators.running import RANGE_BUCKET, with_running_totals
from paylens.schemas import AMOUNT, INVESTED, PHYSICIAN_ID, RECORD_ID
from paylens.workspace import checkpoint, is_cached

REPORT_ROWS = 50

# Amounts are decimal(10,2), so there are at most 100,000 distinct amounts per bucket and
# 200,000 buckets per physician, regardless of the number of payments.
_DOLLARS_PER_BUCKET = 1000


def totals_by_physician(general: DataFrame) -> DataFrame:
    """Return the row count and sums per physician id. Empty and null ids are separate groups."""
    return general.groupBy(PHYSICIAN_ID).agg(
        F.count("*").alias("row_count"),
        F.sum(AMOUNT).alias("amount_total"),
        F.sum("number_of_payments_included").alias("payments_included"),
    )


def aggregate_general_totals(general: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum and count the non-null payment amounts per physician id. Supports streaming input."""
    return (
        general.filter(F.col(AMOUNT).isNotNull())
        .groupBy(*by, PHYSICIAN_ID)
        .agg(F.sum(AMOUNT).alias("general_total"), F.count("*").alias("payments"))
    )


def rank_physicians(
    totals_df: DataFrame, k: int = REPORT_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` physicians by ``general_total``, breaking ties by id with nulls last."""
    return top_k(
        totals_df, [F.desc("general_total"), F.asc_nulls_last(PHYSICIAN_ID)], k, by
    )


def top_physicians(
    general: DataFrame, k: int = REPORT_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top physicians by total general payments, overall or per group."""
    return rank_physicians(aggregate_general_totals(general, by), k, by)


def top_encoded_payees(features: DataFrame, k: int = REPORT_ROWS) -> DataFrame:
    """Return the top hashed physician ids in a feature table by total amount."""
    totals_df = features.groupBy("physician").agg(F.sum("amount").alias("total"))
    return top_k(
        totals_df, [F.desc_nulls_last("total"), F.asc_nulls_last("physician")], k
    )


def totals_per_source(
    general: DataFrame, research: DataFrame, ownership: DataFrame, k: int = REPORT_ROWS
) -> DataFrame:
    """Return the top physicians' general, research and invested totals, without join fan-out.

    A total is null if its source has no amount for the id. Empty and null ids are excluded.
    """
    sums_df = _aggregate_by_source(
        _filter_physician_payments(general), research, ownership
    )
    return _build_ranked_report(
        sums_df, F.col("general_sum"), F.col("research_sum"), F.col("ownership_sum"), k
    )


def totals_joined(
    general: DataFrame, research: DataFrame, ownership: DataFrame, k: int = REPORT_ROWS
) -> DataFrame:
    """Return the top physicians' totals over general payments left-joined to both other tables.

    The join fans out each row once per combination of matches, so each total is multiplied by
    the other tables' row counts. Use :func:`totals_per_source` for the amounts actually paid.
    """
    sums_df = _aggregate_by_source(
        _filter_physician_payments(general), research, ownership
    )
    return _build_ranked_report(
        sums_df,
        F.col("general_sum")
        * _left_join_multiplier("research_rows")
        * _left_join_multiplier("ownership_rows"),
        F.col("research_sum")
        * F.col("general_rows")
        * _left_join_multiplier("ownership_rows"),
        F.col("ownership_sum")
        * F.col("general_rows")
        * _left_join_multiplier("research_rows"),
        k,
    )


def join_fanout(
    general: DataFrame, research: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return the ids whose general payments fan out when left-joined to both other tables.

    ``joined_rows`` is null if it overflows a 64-bit integer.
    """
    counts_df = _aggregate_by_source(general, research, ownership)
    fanout_factor = F.try_multiply(
        _left_join_multiplier("research_rows"), _left_join_multiplier("ownership_rows")
    )
    return counts_df.filter(
        (F.col("research_rows") > 1) | (F.col("ownership_rows") > 1)
    ).select(
        PHYSICIAN_ID,
        "general_rows",
        "research_rows",
        "ownership_rows",
        F.try_multiply("general_rows", fanout_factor).alias("joined_rows"),
    )


def payments_with_ownership(general: DataFrame, ownership: DataFrame) -> DataFrame:
    """Left-join general payments to ownership interests on physician id."""
    interests_df = ownership.filter(F.col(PHYSICIAN_ID).isNotNull()).select(
        PHYSICIAN_ID,
        F.col(RECORD_ID).alias("ownership_record_id"),
        F.col(INVESTED).alias("invested"),
        "value_of_interest",
    )
    payments_df = general.select(RECORD_ID, PHYSICIAN_ID, F.col(AMOUNT).alias("amount"))
    joined_df = balanced_join(payments_df, interests_df, [PHYSICIAN_ID], "left")
    return joined_df.select(*payments_df.columns, *interests_df.columns[1:])


def larger_research_per_payment(general: DataFrame, research: DataFrame) -> DataFrame:
    """For each general payment, count and sum the same physician's larger research payments.

    General payments with no larger research payment are excluded.
    """
    join_keys = [PHYSICIAN_ID, "amount"]
    payments_df = _prefilter_by_research_physicians(
        general.select(RECORD_ID, PHYSICIAN_ID, AMOUNT), research
    )
    larger_research_df = checkpoint(
        _aggregate_larger_research(payments_df, research).drop("payments")
    )
    return balanced_join(payments_df, larger_research_df, join_keys).select(
        RECORD_ID,
        *join_keys,
        "larger_count",
        F.col("larger_total").cast("decimal(38,2)"),
    )


def research_exceeds_general(
    general: DataFrame,
    research: DataFrame,
    ownership: DataFrame,
    k: int = REPORT_ROWS,
    drop_blank: bool = False,
) -> DataFrame:
    """Compute :func:`totals_joined` over rows whose research amount exceeds the general amount.

    Empty ids, which represent hospitals and organisations, match each other unless
    ``drop_blank`` is set.
    """
    has_cached_input = is_cached(general) or is_cached(research)
    if drop_blank:
        general = _filter_physician_payments(general)
    payments_df = _prefilter_by_research_physicians(
        general.select(PHYSICIAN_ID, AMOUNT), research
    )
    pair_count = F.col("payments").cast("decimal(18,0)") * F.col("larger_count")
    sums_df = (
        _aggregate_larger_research(payments_df, research, has_cached_input)
        .groupBy(PHYSICIAN_ID)
        .agg(
            F.sum(pair_count).alias("pairs"),
            F.sum(pair_count * F.col("amount")).alias("general_sum"),
            F.sum(F.col("payments") * F.col("larger_total")).alias("research_sum"),
        )
    )
    ownership_totals_df = _sum_and_count(ownership, INVESTED, "ownership")
    return _build_ranked_report(
        shuffle_join(sums_df, ownership_totals_df, [PHYSICIAN_ID], "left"),
        F.col("general_sum") * _left_join_multiplier("ownership_rows"),
        F.col("research_sum") * _left_join_multiplier("ownership_rows"),
        F.col("ownership_sum") * F.col("pairs"),
        k,
    )


def _filter_physician_payments(general: DataFrame) -> DataFrame:
    return general.filter(F.col(AMOUNT).isNotNull() & (F.col(PHYSICIAN_ID) != ""))


def _filter_comparable_payments(payments_df: DataFrame) -> DataFrame:
    non_null_df = payments_df.filter(
        F.col(PHYSICIAN_ID).isNotNull() & F.col(AMOUNT).isNotNull()
    )
    return non_null_df.withColumnRenamed(AMOUNT, "amount")


def _prefilter_by_research_physicians(
    general: DataFrame, research: DataFrame
) -> DataFrame:
    """Keep comparable general payments whose physician is in ``research``, allowing false positives."""
    research_ids_df = research.select(PHYSICIAN_ID)
    flagged_df = flag_possible_matches(
        _filter_comparable_payments(general),
        F.col(PHYSICIAN_ID),
        research_ids_df,
        "wanted",
    )
    return flagged_df.filter("wanted").drop("wanted")


def _left_join_multiplier(match_count_col: str) -> Column:
    """Return the number of rows a left join emits for a row with the given match count."""
    return F.greatest(match_count_col, F.lit(1))


def _sum_and_count(df: DataFrame, amount_col: str, prefix: str) -> DataFrame:
    return df.groupBy(PHYSICIAN_ID).agg(
        F.sum(amount_col).alias(f"{prefix}_sum"), F.count("*").alias(f"{prefix}_rows")
    )


def _aggregate_by_source(
    general: DataFrame, research: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return each table's sum and row count for every non-null physician id in ``general``.

    Each table is pre-aggregated to one row per id, and the joins reuse that partitioning.
    """
    sums_df = _sum_and_count(
        general.filter(F.col(PHYSICIAN_ID).isNotNull()), AMOUNT, "general"
    )
    for source in ((research, AMOUNT, "research"), (ownership, INVESTED, "ownership")):
        sums_df = shuffle_join(sums_df, _sum_and_count(*source), [PHYSICIAN_ID], "left")
    return sums_df.fillna(0, ["research_rows", "ownership_rows"])


def _aggregate_larger_research(
    payments_df: DataFrame, research: DataFrame, has_cached_input: bool = False
) -> DataFrame:
    """Per id and general amount, count ``payments`` and aggregate the larger research payments.

    The tables are unioned and ordered by descending amount per physician. The running count
    (``grants``) and sum (``granted``) of research payments then give the totals above each
    amount. ``has_cached_input`` indicates that either table is read from Spark's cache.
    """
    group_keys = [PHYSICIAN_ID, "amount"]
    combined_df = payments_df.select(*group_keys, F.lit(1).alias("general"))
    combined_df = combined_df.union(
        _filter_comparable_payments(research).select(*group_keys, F.lit(0))
    )
    bucket = F.floor(F.col("amount").cast("bigint") / _DOLLARS_PER_BUCKET)
    # This result is read twice. Both consumers need both aggregates, so Spark reuses the shuffle.
    per_amount_df = (
        combined_df.groupBy(*group_keys)
        .agg(
            (F.count("*") - F.sum("general")).alias("grants"),
            F.sum("general").alias("payments"),
        )
        .withColumns(
            {"granted": F.col("amount") * F.col("grants"), RANGE_BUCKET: bucket}
        )
    )
    if has_cached_input:
        # AQE does not reuse shuffles downstream of a cache, so each consumer would run its own.
        per_amount_df = checkpoint(per_amount_df)
    measure_cols = ["grants", "granted"]
    running_df = with_running_totals(
        per_amount_df, [PHYSICIAN_ID], "amount", measure_cols, descending=True
    )
    larger_research_df = running_df.select(
        *group_keys,
        "payments",
        (F.col("running_grants") - F.col("grants")).alias("larger_count"),
        (F.col("running_granted") - F.col("granted")).alias("larger_total"),
    )
    return larger_research_df.filter(
        (F.col("payments") > 0) & (F.col("larger_count") > 0)
    )


def _build_ranked_report(
    sums_df: DataFrame, general: Column, research: Column, invested: Column, k: int
) -> DataFrame:
    totals_df = sums_df.select(
        PHYSICIAN_ID,
        general.cast("decimal(38,2)").alias("general_total"),
        research.cast("decimal(38,2)").alias("research_total"),
        invested.cast("decimal(38,3)").alias("invested_total"),
    )
    return rank_physicians(totals_df, k)
