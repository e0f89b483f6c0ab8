"""Data quality profiles: class balance, dispute statuses, missing values and correlations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from paylens.functions.fields import dispute_label
from paylens.operators import profiling
from paylens.operators.categories import ranked_status_counts
from paylens.operators.features import encode_complete
from paylens.queries.features import FEATURES_FULL_SQL, LABEL_SQL
from paylens.schemas import FEATURES, LABEL, LAYOUTS, FileLayout
from paylens.sources.tables import read_general, read_payment_tables


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, undisputed and disputed payments."""
    labels = read_general(spark, data_dir).select(dispute_label().alias(LABEL))
    return profiling.class_balance(labels)


CLASS_BALANCE_SQL = f"""
    SELECT count(*) AS total,
           count(*) FILTER ({LABEL_SQL} = 0) AS undisputed,
           count(*) FILTER ({LABEL_SQL} = 1) AS disputed
    FROM general_payments"""


def dispute_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw dispute statuses by descending frequency, with the label each maps to."""
    return ranked_status_counts(read_general(spark, data_dir))


STATUS_COUNTS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY payments DESC, status NULLS LAST))::INTEGER AS rank_no, *
    FROM (SELECT dispute_status_for_publication AS status, {LABEL_SQL} AS disputed,
                 count(*) AS payments
          FROM general_payments
          GROUP BY ALL)"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values in every column of the three payment tables."""
    tables = read_payment_tables(spark, data_dir)
    profiles = profiling.profile_tables(tables, profiling.column_profile)
    return profiles.select("table_name", "column_name", "nulls", "non_nulls", "empties")


def _null_counts_sql(layout: FileLayout) -> str:
    column_stats_sql = ", ".join(
        f"""struct_pack(column_name := '{name}', nulls := count(*) - count({name}),
            non_nulls := count({name}), empties := count(*) FILTER ({name}::VARCHAR = ''))"""
        for name in layout.columns
    )
    return f"""
    SELECT '{layout.table}' AS table_name, unnest([{column_stats_sql}], recursive := true)
    FROM {layout.table}"""


NULL_PROFILE_SQL = " UNION ALL ".join(_null_counts_sql(layout) for layout in LAYOUTS)


def approx_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, max string length and approximate distinct count per payment table column."""
    tables = read_payment_tables(spark, data_dir)
    return profiling.profile_tables(tables, profiling.column_statistics)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between features, including the label."""
    return profiling.compute_correlations(
        encode_complete(read_general(spark, data_dir)), FEATURES
    )


FEATURE_CORRELATIONS_SQL = (
    f"WITH complete AS (SELECT * FROM ({FEATURES_FULL_SQL}) WHERE amount IS NOT NULL) "
    + " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS row_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM complete""" for a, b in combinations(FEATURES, 2))
)
