"""Find physician-payer relationships that per-recipient reports do not show.

Null and empty ids are ignored. Other ids are not normalized, and rows are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.joins import shuffle_join
from paylens.schemas import AMOUNT, INVESTED, PHYSICIAN_ID

_INVESTIGATOR_COLUMNS = tuple(f"pi_{slot}_profile_id" for slot in range(1, 6))
_PHYSICIAN_PAYER_KEY = [PHYSICIAN_ID, "payer_id"]


def research_by_investigator(research: DataFrame) -> DataFrame:
    """Aggregate research payments per physician and role.

    A payment is ``direct`` for its recipient and ``led`` for its other principal investigators.
    Each investigator is credited the full amount, so summing ``led_total`` across physicians
    double counts. A total is null if it has no non-null amounts.
    """
    credited_id = F.explode(
        F.array_distinct(F.array(PHYSICIAN_ID, *_INVESTIGATOR_COLUMNS))
    )
    attributions = research.select(
        credited_id.alias("named"), PHYSICIAN_ID, AMOUNT
    ).filter("named <> ''")
    is_recipient = F.col("named").eqNullSafe(F.col(PHYSICIAN_ID))
    agg_exprs = []
    for role, condition in (("direct", is_recipient), ("led", ~is_recipient)):
        total = F.sum(F.when(condition, F.col(AMOUNT))).cast("decimal(38,2)")
        agg_exprs += [
            F.count_if(condition).alias(f"{role}_payments"),
            total.alias(f"{role}_total"),
        ]
    return attributions.groupBy(F.col("named").alias(PHYSICIAN_ID)).agg(*agg_exprs)


def conflicts_of_interest(
    general: DataFrame, research: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Return physician-payer pairs where the physician has a stake in and is paid by the payer.

    ``general_share`` is the payer's share of the physician's total general payments. Each table
    is aggregated to one row per pair first, so join fan-out cannot inflate the totals.
    """

    def aggregate_by_pair(
        df: DataFrame, amount_col: str, count_alias: str, total_alias: str
    ) -> DataFrame:
        valid_df = df.filter(
            " AND ".join(f"{name} <> ''" for name in _PHYSICIAN_PAYER_KEY)
        )
        return valid_df.groupBy(*_PHYSICIAN_PAYER_KEY).agg(
            F.count("*").alias(count_alias), F.sum(amount_col).alias(total_alias)
        )

    pairs = aggregate_by_pair(ownership, INVESTED, "ownership_rows", "invested_total")
    for source, payments in (("general", general), ("research", research)):
        payment_totals = aggregate_by_pair(
            payments, AMOUNT, f"{source}_rows", f"{source}_total"
        )
        pairs = shuffle_join(pairs, payment_totals, _PHYSICIAN_PAYER_KEY, "left")
    count_cols = ["general_rows", "research_rows"]
    pairs = pairs.dropna("all", subset=count_cols).fillna(0, count_cols)
    physician_totals = general.groupBy(PHYSICIAN_ID).agg(
        F.sum(AMOUNT).cast("double").alias("received")
    )
    return shuffle_join(pairs, physician_totals, [PHYSICIAN_ID], "left").select(
        *_PHYSICIAN_PAYER_KEY,
        "ownership_rows",
        *count_cols,
        F.col("invested_total").cast("decimal(38,3)"),
        F.col("general_total").cast("decimal(38,2)"),
        F.col("research_total").cast("decimal(38,2)"),
        F.try_divide(F.col("general_total").cast("double"), "received").alias(
            "general_share"
        ),
    )
