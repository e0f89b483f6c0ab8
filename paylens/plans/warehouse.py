"""Expose the three payment tables to Spark SQL, as views over files or as database tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.parsing import (
    parse_records,
    plain_columns_sql,
    split_plain_lines,
)
from paylens.operators.profiling import profile_tables
from paylens.plans.feature_tables import write_feature_table
from paylens.schemas import GENERAL, LAYOUTS, PHYSICIAN_ID, FileLayout
from paylens.sources.catalog import (
    create_external_table,
    create_or_replace_view,
    drop_table,
    ensure_database,
    record_statistics,
    read_catalog_statistics,
    replace_table,
    quote_table_name,
    list_stored_tables,
)
from paylens.sources.delivery import get_file_sets, read_lines
from paylens.workspace import run_together

FEATURE_TABLE = "features"


def read_files(
    spark: SparkSession, folder: str, layout: FileLayout, plain_split: bool = True
) -> DataFrame:
    """Read the folder's files for one layout as typed rows, without writing data.

    By default, every line is split on every comma and becomes a row. ``plain_split=False`` parses
    quoted fields and drops headers and malformed lines.
    """
    lines = read_lines(spark, folder, layout.file_pattern)
    return (
        split_plain_lines(lines, layout)
        if plain_split
        else parse_records(lines, layout)
    )


def register_views(spark: SparkSession, folder: str, plain_split: bool = True) -> None:
    """Register ``general``, ``research`` and ``ownership`` as temporary views over the files."""
    for layout in LAYOUTS:
        read_files(spark, folder, layout, plain_split).createOrReplaceTempView(
            layout.name
        )


def create_external_tables(spark: SparkSession, folder: str, database: str) -> None:
    """Add ``general``, ``research`` and ``ownership`` to the catalog, using a plain comma split.

    No data is copied, and any session sharing the catalog can query them. Each is a typed view
    over a text table, because Spark's CSV tables cannot distinguish empty from missing fields.
    """
    ensure_database(spark, database)
    for layout in LAYOUTS:
        view = f"{database}.{layout.name}"
        file_sets = get_file_sets(spark, folder, layout.file_pattern)
        text_tables = (f"{view}_text", f"{view}_hidden_text")
        selects = []
        drop_table(spark, text_tables[1])
        for table, file_set in zip(text_tables, file_sets):
            create_external_table(
                spark, table, file_set.location, file_format="text", **file_set.options
            )
            source = f"{quote_table_name(table)} WHERE {file_set.wanted_sql}"
            selects.append(f"SELECT split(value, ',') AS fields FROM {source}")
        columns = ", ".join(plain_columns_sql(layout))
        create_or_replace_view(
            spark, view, f"SELECT {columns} FROM ({' UNION ALL '.join(selects)})"
        )


def rebuild_table(
    spark: SparkSession,
    folder: str,
    layout: FileLayout,
    table: str,
    plain_split: bool = True,
) -> DataFrame:
    """Overwrite a catalog table from :func:`read_files`. A missing folder leaves it unchanged."""
    return replace_table(
        read_files(spark, folder, layout, plain_split), table, layout.schema
    )


def refresh_warehouse(
    spark: SparkSession,
    folder: str,
    database: str,
    location: str | None = None,
    plain_split: bool = True,
) -> DataFrame:
    """Rebuild the tables ``general``, ``research``, ``ownership`` and ``features`` from files.

    This is a full refresh, so an interrupted run can safely be retried. Returns the row count
    and total amount of each table. See :func:`read_files` for ``plain_split``.
    """
    ensure_database(spark, database, location)

    def rebuild(layout: FileLayout) -> None:
        table_df = rebuild_table(
            spark, folder, layout, f"{database}.{layout.name}", plain_split
        )
        if layout is GENERAL:
            write_feature_table(
                table_df, f"{database}.{FEATURE_TABLE}", quoted=plain_split
            )

    run_together(spark, [partial(rebuild, layout) for layout in LAYOUTS])

    amount_columns = {layout.name: layout.amount for layout in LAYOUTS} | {
        FEATURE_TABLE: "amount"
    }
    return profile_tables(
        _read_tables_with_amount(spark, database, amount_columns),
        lambda df: df.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("amount").isNull()).alias("null_amounts"),
            _amount_total(),
        ),
    )


def convert_to_parquet(
    spark: SparkSession, sources: Mapping[str, DataFrame], database: str
) -> DataFrame:
    """Copy the three payment tables into a database as Parquet and compute optimizer statistics.

    Returns control totals for reconciling each copy with its source.
    """
    ensure_database(spark, database)

    def copy_table(name: str) -> None:
        replace_table(sources[name], f"{database}.{name}")
        record_statistics(spark, f"{database}.{name}")

    run_together(spark, [partial(copy_table, layout.table) for layout in LAYOUTS])

    return profile_tables(
        _read_tables_with_amount(
            spark, database, {layout.table: layout.amount for layout in LAYOUTS}
        ),
        lambda df: df.agg(
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(PHYSICIAN_ID).isNull()).alias("null_ids"),
            F.count_if(F.col(PHYSICIAN_ID) == "").alias("empty_ids"),
            _amount_total(),
        ),
    )


def analyze_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """Compute table and column statistics for every stored table in a database.

    The optimizer uses them to plan later reports. Returns the updated catalog statistics.
    """
    tables = list_stored_tables(spark, database)
    run_together(
        spark,
        [partial(record_statistics, spark, name, columns=True) for name in tables],
    )
    return read_catalog_statistics(spark, *tables)


def _read_tables_with_amount(
    spark: SparkSession, database: str, amounts: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read each table with its amount column renamed to ``amount``."""
    return {
        name: spark.table(f"{database}.{name}").withColumnRenamed(
            amount_column, "amount"
        )
        for name, amount_column in amounts.items()
    }


def _amount_total() -> Column:
    return F.sum("amount").cast("decimal(38,3)").alias("amount_total")
