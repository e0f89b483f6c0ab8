"""Payment amount distribution queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.fields import dispute_label, truncate_to_dollars
from paylens.operators import distributions
from paylens.operators.features import HASH32
from paylens.operators.sampling import sample_by_class
from paylens.plans.exploration import SMALL_AMOUNT
from paylens.queries.features import FEATURES_FULL_SQL, LABEL_SQL, WHOLE_DOLLARS_SQL
from paylens.schemas import AMOUNT, LABEL
from paylens.sources.tables import read_general

# Fixed-bin histogram settings: upper bound in dollars, bin count, and sampling options.
_HISTOGRAM_BOUND = 100
_HISTOGRAM_BINS = 100
_HISTOGRAM_SAMPLE = {"fraction": 0.1, "seed": 30}


def _read_payments_below(
    spark: SparkSession, data_dir: str, upper_bound: int
) -> DataFrame:
    """Read general payments below ``upper_bound`` dollars.

    Filtering on the raw amount allows predicate pushdown. For a positive bound, it is
    equivalent to filtering on the amount truncated to whole dollars.
    """
    return read_general(spark, data_dir).filter(F.col(AMOUNT) < upper_bound)


def _read_amounts_below(
    spark: SparkSession, data_dir: str, upper_bound: int
) -> DataFrame:
    payments = _read_payments_below(spark, data_dir, upper_bound)
    return payments.select(
        dispute_label().alias(LABEL), truncate_to_dollars().alias("amount")
    )


def _amounts_below_sql(upper_bound: int) -> str:
    return f"""
    SELECT {LABEL_SQL} AS disputed, {WHOLE_DOLLARS_SQL} AS v
    FROM general_payments
    WHERE v < {upper_bound}"""


def _histogram_sql(upper_bound: int, bin_count_sql: str) -> str:
    return f"""
    WITH amounts AS ({_amounts_below_sql(upper_bound)}),
    spread AS (
        SELECT min(v)::BIGINT AS lo, max(v)::BIGINT AS hi, count(*) AS n,
               quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
        FROM amounts HAVING n > 0),
    bins AS (SELECT lo, hi, k, unnest(range(k)) AS bin
             FROM (SELECT lo, hi, if(lo = hi, 1, {bin_count_sql})::BIGINT AS k FROM spread))
    SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / k AS low,
           lo + (bin + 1) * (hi - lo) / k AS high, count(v) AS payments
    FROM bins LEFT JOIN amounts ON bin = if(v = hi, k - 1, (v - lo) * k // (hi - lo))
    GROUP BY ALL"""


def histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of whole-dollar amounts below $100 with 100 equal-width bins."""
    amounts = _read_amounts_below(spark, data_dir, _HISTOGRAM_BOUND)
    return distributions.histogram(amounts, "amount", _HISTOGRAM_BINS)


FIXED_HISTOGRAM_SQL = _histogram_sql(_HISTOGRAM_BOUND, str(_HISTOGRAM_BINS))


def sampled_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts below $100 from a 10% Bernoulli sample."""
    sample = _read_amounts_below(spark, data_dir, _HISTOGRAM_BOUND).sample(
        **_HISTOGRAM_SAMPLE
    )
    histogram = distributions.histogram(sample, "amount", _HISTOGRAM_BINS)
    return histogram.withColumnRenamed("payments", "sampled")


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of whole-dollar amounts below $50 with automatic binning.

    The bin count is derived from the spread of the amounts and the row count.
    """
    amounts = _read_amounts_below(spark, data_dir, SMALL_AMOUNT)
    return distributions.histogram(amounts, "amount", bins=None)


AUTOMATIC_HISTOGRAM_SQL = _histogram_sql(
    SMALL_AMOUNT,
    "least(50, if(iqr = 0, floor(sqrt(n)), ceil((hi - lo) * cbrt(n) / (2 * iqr))))",
)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot statistics for whole-dollar amounts below $50."""
    amounts = _read_amounts_below(spark, data_dir, SMALL_AMOUNT)
    return distributions.box_stats(amounts, "amount", [LABEL])


BOX_STATS_SQL = f"""
    WITH amounts AS ({_amounts_below_sql(SMALL_AMOUNT)}),
    boxes AS (
        SELECT disputed, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3
        FROM amounts GROUP BY ALL),
    fenced AS (
        SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM amounts JOIN boxes USING (disputed))
    SELECT disputed, count(*) AS payments, q1, median, q3,
           min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outliers
    FROM fenced
    GROUP BY ALL"""


def _read_small_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_payments_below(spark, data_dir, SMALL_AMOUNT).withColumn(
        LABEL, dispute_label()
    )


def count_by_state_and_amount(payments: DataFrame) -> DataFrame:
    """Count payments by label, state and whole-dollar amount, hashing states after aggregation."""
    group_cols = (
        LABEL,
        HASH32.texts()["state"].alias("state"),
        HASH32.amount().alias("amount"),
    )
    return (
        payments.groupBy(*group_cols)
        .count()
        .withColumn("state", HASH32.code(F.col("state")))
    )


def density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 2D kernel density of hashed state and amount for each class.

    Uses payments below $50 and evaluates the density on a 100 by 100 grid.
    """
    points = count_by_state_and_amount(_read_small_payments(spark, data_dir))
    return distributions.density_2d(points, "state", "amount", [LABEL], weight="count")


DENSITY_SQL = f"""
    WITH points AS (
        SELECT disputed, state, amount FROM ({FEATURES_FULL_SQL}) WHERE amount < {SMALL_AMOUNT}),
    axes AS (
        SELECT disputed, count(*) AS n,
               stddev_samp(state) * n ** (-1 / 6) AS hx, stddev_samp(amount) * n ** (-1 / 6) AS hy,
               min(state) - 3 * hx AS x0, max(state) + 3 * hx AS x1,
               min(amount) - 3 * hy AS y0, max(amount) + 3 * hy AS y1
        FROM points
        GROUP BY disputed
        HAVING min(state) < max(state) AND min(amount) < max(amount)),
    cells AS (
        SELECT disputed, n, hx, hy, (cell // 100)::INTEGER AS ix, (cell - 100 * ix)::INTEGER AS iy,
               x0 + ix * ((x1 - x0) / 99) AS x, y0 + iy * ((y1 - y0) / 99) AS y
        FROM (SELECT *, unnest(range(10000)) AS cell FROM axes)),
    means AS (
        SELECT disputed, ix, iy, x, y, hx, hy,
               sum(copies * exp(-(((x - state) / hx) ** 2 + ((y - amount) / hy) ** 2) / 2) / n) AS m
        FROM cells JOIN (SELECT *, count(*) AS copies FROM points GROUP BY ALL) USING (disputed)
        GROUP BY ALL)
    SELECT disputed, ix, iy, x, y, if(m < 1e-30, 0, m / (2 * pi() * hx * hy)) AS density
    FROM means"""


def balanced_density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`density_2d` with undisputed rows downsampled to 10%.

    Downsampling gives the two classes comparable kernel bandwidths.
    """
    points = count_by_state_and_amount(
        sample_by_class(_read_small_payments(spark, data_dir))
    )
    return distributions.density_2d(points, "state", "amount", [LABEL], weight="count")


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class quartiles of all amounts in one pass, within a rank error of 0.001."""
    amounts = read_general(spark, data_dir).select(dispute_label().alias(LABEL), AMOUNT)
    return distributions.approximate_quartiles(amounts, AMOUNT, [LABEL])
