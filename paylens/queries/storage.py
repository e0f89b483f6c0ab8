"""Queries that load existing Parquet data into the catalog or decode its binary columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paylens.plans import warehouse
from paylens.plans.feature_tables import write_feature_table
from paylens.schemas import GENERAL, LAYOUTS
from paylens.sources.catalog import (
    create_external_table,
    describe,
    replace_table,
    create_scratch_database,
)
from paylens.sources.tables import read_parquet, read_payment_tables, table_path
from paylens.workspace import run_together


def convert_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the three payment tables into the catalog and return control totals for the copies."""
    sources = read_payment_tables(spark, data_dir)
    return warehouse.convert_to_parquet(spark, sources, create_scratch_database(spark))


CONTROL_TOTALS_SQL = " UNION ALL ".join(f"""
    SELECT '{layout.table}' AS table_name,
           (SELECT count(*) FROM (DESCRIBE {layout.table}))::INTEGER AS column_count,
           count(*) AS row_count,
           count(*) FILTER (physician_profile_id IS NULL) AS null_ids,
           count(*) FILTER (physician_profile_id = '') AS empty_ids,
           sum({layout.amount})::DECIMAL(38, 3) AS amount_total
    FROM {layout.table}""" for layout in LAYOUTS)


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three payment tables as external tables and list their columns and types."""
    database = create_scratch_database(spark)
    for layout in LAYOUTS:
        create_external_table(
            spark, f"{database}.{layout.table}", table_path(data_dir, layout.table)
        )
    return describe(spark, *(f"{database}.{layout.table}" for layout in LAYOUTS))


TABLE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{layout.table}' AS table_name, (cid + 1)::INTEGER AS column_no,
           lower(name) AS column_name,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END
               AS data_type
    FROM pragma_table_info('{layout.table}')""" for layout in LAYOUTS)


def analyze_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment and feature tables to a database and compute their statistics."""
    sources = read_payment_tables(spark, data_dir)
    database = create_scratch_database(spark)
    write_tasks = [
        partial(replace_table, df, f"{database}.{name}") for name, df in sources.items()
    ]
    feature_table = f"{database}.{warehouse.FEATURE_TABLE}"
    run_together(
        spark,
        [
            *write_tasks,
            partial(write_feature_table, sources[GENERAL.table], feature_table),
        ],
    )
    return warehouse.analyze_warehouse(spark, database)


def scan_binary_as_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived payments, decoding binary columns to valid UTF-8 strings."""
    return read_parquet(spark, table_path(data_dir, "archived_payments"))
