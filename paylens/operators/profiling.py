"""Table-level data quality metrics. Each function scans the columns it needs only once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.quoting import identifier, string_literal
from paylens.schemas import LABEL
from paylens.sources.tables import create_local_dataframe
from paylens.workspace import limit_fan_in

# Whole-stage codegen is limited to 100 fields, so wide tables are profiled in column batches.
_COLUMNS_PER_SCAN = 32

# The HyperLogLog sketch uses 2^14 buckets, which gives a standard error below 1%.
_SKETCH_BITS = 14


def class_balance(rows: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return a single row with the total, undisputed and disputed row counts."""
    return rows.agg(
        F.count("*").alias("total"),
        F.count_if(F.col(label_col) == 0).alias("undisputed"),
        F.count_if(F.col(label_col) == 1).alias("disputed"),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type, and null, non-null and empty-string counts."""

    def build_metrics_sql(position: int, name: str, dtype: str) -> str:
        column = identifier(name)
        return _struct_sql(
            column_no=str(position),
            column_name=string_literal(name),
            data_type=string_literal(dtype),
            row_count="count(*)",
            nulls=f"count(*) - count({column})",
            non_nulls=f"count({column})",
            empties=(
                f"count(CASE WHEN {column} = '' THEN 1 END)"
                if dtype == "string"
                else "0L"
            ),
        )

    metric_exprs = [
        build_metrics_sql(position, *field)
        for position, field in enumerate(rows.dtypes, start=1)
    ]
    return reduce(
        DataFrame.union,
        (_aggregate_to_rows(rows, batch) for batch in _batch_columns(metric_exprs)),
    )


def column_statistics(rows: DataFrame) -> DataFrame:
    """Return each column's non-null count, maximum string length and approximate distinct count."""

    def compute_batch_stats(names: Sequence[str]) -> DataFrame:
        strings_df = rows.selectExpr(
            *(f"string({name}) AS {name}" for name in map(identifier, names))
        )
        # Hash the values first, because the sketch ignores empty strings.
        values_df = (
            strings_df.unpivot([], None, "column_name", "value")
            .filter("value IS NOT NULL")
            .selectExpr(
                "column_name", "length(value) AS length", "xxhash64(value) AS hash"
            )
        )
        sketch = F.hll_sketch_agg("hash", _SKETCH_BITS)
        return (
            limit_fan_in(values_df)
            .groupBy("column_name")
            .agg(
                F.count("*").alias("n"),
                F.max("length").alias("longest"),
                sketch.alias("sketch"),
            )
        )

    stats_df = reduce(
        DataFrame.union, map(compute_batch_stats, _batch_columns(rows.columns))
    )
    dtypes_df = create_local_dataframe(
        rows.sparkSession, rows.dtypes, "column_name string, kind string"
    )
    return dtypes_df.join(stats_df, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n, 0) AS non_nulls",
        "CASE WHEN kind = 'string' THEN longest END AS max_length",
        "coalesce(hll_sketch_estimate(sketch), 0) AS distinct_values",
    )


def profile_tables(
    tables: Mapping[str, DataFrame], profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile several tables in one job, prepending a ``table_name`` column to the results."""
    profiles = (
        profiler(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def compute_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations for ``columns``, which must not contain nulls.

    The correlation is null if either column is constant. Spark updates the moments around running
    means, so they are numerically stable regardless of scale or row order.
    """

    def build_correlation_sql(col_a: str, col_b: str) -> str:
        a, b = identifier(col_a), identifier(col_b)
        return _struct_sql(
            feature_a=string_literal(col_a),
            feature_b=string_literal(col_b),
            row_count="count(*)",
            correlation=f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))",
        )

    return _aggregate_to_rows(
        rows, [build_correlation_sql(*pair) for pair in combinations(columns, 2)]
    )


def _batch_columns(columns: Sequence[str]) -> Iterator[Sequence[str]]:
    for start in range(0, len(columns), _COLUMNS_PER_SCAN):
        yield columns[start : start + _COLUMNS_PER_SCAN]


def _struct_sql(**fields: str) -> str:
    return (
        "struct("
        + ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
        + ")"
    )


def _aggregate_to_rows(rows: DataFrame, struct_exprs: Sequence[str]) -> DataFrame:
    """Aggregate the table in a single pass and return one row per struct of aggregates."""
    return rows.selectExpr(f"array({', '.join(struct_exprs)}) AS figures").select(
        F.inline("figures")
    )
