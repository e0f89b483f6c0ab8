"""Manage databases and tables in the session catalog. Table names are ``database.table``."""

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from paylens.functions.quoting import identifier, string_literal
from paylens.sources.folders import Folder
from paylens.sources.tables import create_local_dataframe
from paylens.workspace import create_scratch_folder

log = logging.getLogger(__name__)

# Prefixes of the file names that Spark writes for an unpartitioned table.
_TABLE_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".spark-staging")
_FORMATS = ("parquet", "orc")
_STAGING_SUFFIX = "__draft"

_scratch_databases: list[str] = []


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, by default in the session's warehouse directory."""
    location_clause = (
        f" LOCATION {string_literal(_resolve_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}{location_clause}")


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in scratch space and return its name."""
    database = f"paylens_scratch_{uuid.uuid4().hex}"
    ensure_database(spark, database, create_scratch_folder(spark, "database"))
    _scratch_databases.append(database)
    return database


def drop_scratch_databases(spark: SparkSession) -> None:
    """Drop this process's scratch databases so they do not remain in a persistent metastore."""
    while _scratch_databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_scratch_databases.pop()} CASCADE")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table or view if it exists. An external table's files are not deleted."""
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType == "VIEW":
        spark.sql(f"DROP VIEW {quote_table_name(table)}")
    else:
        spark.sql(f"DROP TABLE {quote_table_name(table)} PURGE")


def drop_and_report(spark: SparkSession, *tables: str) -> DataFrame:
    """Drop each table and report the row count of its files before and after the drop."""

    def drop_and_count(table: str) -> tuple:
        count_stored_rows = _make_file_row_counter(spark, table)
        rows_before = count_stored_rows()
        drop_table(spark, table)
        still_exists = spark.catalog.tableExists(table)
        return table.rpartition(".")[2], rows_before, still_exists, count_stored_rows()

    return create_local_dataframe(
        spark,
        [drop_and_count(table) for table in tables],
        "table_name string, rows_before bigint, listed_after boolean, rows_left bigint",
    )


def create_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Create an external table over existing files, replacing any table with the same name."""
    drop_table(spark, table)
    path = location if "://" in location else _resolve_path(spark, location)
    return spark.catalog.createTable(table, path, file_format, schema, **options)


def create_or_replace_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a catalog view, replacing any table or view with the same name."""
    drop_table(spark, view)
    spark.sql(f"CREATE VIEW {quote_table_name(view)} AS {query}")


def replace_table(
    rows: DataFrame,
    table: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Create or replace a typed table, insert ``rows`` by column position, and read it back.

    Rows are written to a staging table first, so a failed write leaves the existing table intact
    and the call is safe to retry. Without a ``location`` the table is managed, and its files are
    deleted when it is dropped or replaced. A table folder orphaned by a previous session's
    in-memory catalog is preserved as ``<name>.forgotten-...``.

    Raises ``FileExistsError`` if the target folder contains non-table files, or if an explicit
    ``location`` contains a table with different columns.
    """
    spark = rows.sparkSession
    schema = schema or rows.schema
    staging_table = f"{table}_{uuid.uuid4().hex}{_STAGING_SUFFIX}"
    if location is None:
        table_folder = Folder(spark, _get_default_location(spark, table))
        _list_table_files(spark, table_folder.path)
        _write_staging_table(rows, staging_table, schema, file_format)
        drop_table(spark, table)
        if table_folder.exists():
            backup_folder = table_folder.rename(
                f"{table_folder.path}.forgotten-{uuid.uuid4().hex}"
            )
            log.warning(
                "Kept files that the catalog does not know as %s", backup_folder.path
            )
        spark.sql(
            f"ALTER TABLE {quote_table_name(staging_table)} RENAME TO {quote_table_name(table)}"
        )
    else:
        if _has_existing_table_data(spark, location, schema, file_format):
            rows = _write_staging_table(rows, staging_table, schema, file_format)
        Folder(spark, location).make()
        create_external_table(spark, table, location, schema, file_format)
        _populate_table(table, rows)
        drop_table(spark, staging_table)
    log.info("Replaced table %s", table)
    return spark.table(table)


def write_bucketed(rows: DataFrame, location: str, key: str, buckets: int) -> None:
    """Write a new Parquet folder, bucketed and sorted by ``key``.

    Each task writes one file per bucket it has rows for, so repartition by the key first.
    """
    spark = rows.sparkSession
    writer = rows.write.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(
        f"{create_scratch_database(spark)}.rows", path=_resolve_path(spark, location)
    )


def read_bucketed(
    spark: SparkSession, location: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read the output of :func:`write_bucketed`.

    The folder is registered as a table because Spark only gets bucketing metadata from the catalog.
    """
    table = f"{create_scratch_database(spark)}.rows"
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS "
        f"LOCATION {string_literal(_resolve_path(spark, location))}"
    )
    return spark.table(table)


def record_statistics(spark: SparkSession, table: str, columns: bool = False) -> None:
    """Compute table size and row count, and optionally column statistics, for the optimizer."""
    columns_clause = " FOR ALL COLUMNS" if columns else ""
    spark.sql(
        f"ANALYZE TABLE {quote_table_name(table)} COMPUTE STATISTICS{columns_clause}"
    )


def read_catalog_statistics(spark: SparkSession, *tables: str) -> DataFrame:
    """Return the catalog statistics for each column of each table, without scanning any data."""

    def iter_column_stats(table: str) -> Iterator[tuple]:
        quoted_name = quote_table_name(table)
        table_stats = _get_table_metadata(spark, table).get("statistics", {})
        for field in spark.table(table).schema:
            info_rows = spark.sql(
                f"DESCRIBE EXTENDED {quoted_name} {identifier(field.name)}"
            ).collect()
            column_stats = {stat: value for stat, value in info_rows if value != "NULL"}
            is_numeric = isinstance(field.dataType, NumericType)
            stat_types = {
                "num_nulls": int,
                "min": float,
                "max": float,
                "distinct_count": int,
            }
            stat_values = (
                (
                    stat_type(column_stats[stat])
                    if stat in column_stats and (is_numeric or stat_type is int)
                    else None
                )
                for stat, stat_type in stat_types.items()
            )
            yield table.rpartition(".")[2], field.name, table_stats.get(
                "num_rows"
            ), *stat_values

    return create_local_dataframe(
        spark,
        [row for table in tables for row in iter_column_stats(table)],
        "table_name string, column_name string, row_count bigint, nulls bigint, "
        "min_value double, max_value double, distinct_values bigint",
    )


def list_stored_tables(spark: SparkSession, database: str) -> list[str]:
    """List a database's typed tables, excluding views, raw text tables and staging tables."""
    table_rows = (
        spark.sql(f"SHOW TABLES IN {identifier(database)}")
        .filter("NOT isTemporary")
        .collect()
    )
    tables = (f"{database}.{row.tableName}" for row in table_rows)
    return [
        table
        for table in tables
        if _get_table_metadata(spark, table).get("provider", "text") != "text"
        and not table.endswith(_STAGING_SUFFIX)
    ]


def create_cached_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Register a table as a cached temporary view. The first query populates the cache."""
    spark.table(table).createOrReplaceTempView(view)
    spark.catalog.cacheTable(view)
    return spark.table(view)


def describe(spark: SparkSession, *tables: str) -> DataFrame:
    """Return one row per column of each table, with its position and data type."""
    return create_local_dataframe(
        spark,
        [
            (table.rpartition(".")[2], position, name.lower(), dtype)
            for table in tables
            for position, (name, dtype) in enumerate(spark.table(table).dtypes, start=1)
        ],
        "table_name string, column_no int, column_name string, data_type string",
    )


def quote_table_name(table: str) -> str:
    """Quote each part of a table name for use in SQL."""
    return ".".join(identifier(part) for part in table.split("."))


def _resolve_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path.

    Unlike file readers, the catalog resolves relative paths against its own directory.
    """
    return Folder(spark, location).full_path()


def _make_file_row_counter(spark: SparkSession, table: str) -> Callable[[], int | None]:
    """Build a function that counts the rows in a table's files, or returns None if no table exists."""
    if not spark.catalog.tableExists(table):
        return lambda: None
    metadata = _get_table_metadata(spark, table)
    reader = spark.read.format(metadata["provider"]).schema(spark.table(table).schema)
    folder = Folder(spark, metadata["location"])
    return lambda: reader.load(folder.path).count() if folder.names() else 0


def _get_table_metadata(spark: SparkSession, table: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_table_name(table)} AS JSON").first()[0]
    )


def _write_staging_table(
    rows: DataFrame, staging_table: str, schema: StructType, file_format: str
) -> DataFrame:
    spark = rows.sparkSession
    spark.catalog.createTable(staging_table, source=file_format, schema=schema)
    _populate_table(staging_table, rows)
    return spark.table(staging_table)


def _populate_table(table: str, rows: DataFrame) -> None:
    """Insert rows into a new table, dropping it on failure to avoid leaving an empty table."""
    try:
        rows.write.insertInto(table, overwrite=True)
    except BaseException:
        drop_table(rows.sparkSession, table)
        raise


def _get_default_location(spark: SparkSession, table: str) -> str:
    database, _, name = table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{unquote(database_uri)}/{name.lower()}"


def _list_table_files(spark: SparkSession, location: str) -> list[str]:
    """List the data files in a table's folder. Raise if it contains non-table files."""
    names = Folder(spark, location).names()
    for name in names:
        if not name.startswith(_TABLE_FILE_PREFIXES):
            raise FileExistsError(
                f"{location} is not a table's folder: it holds {name}."
            )
    return [name for name in names if name.startswith("part-")]


def _has_existing_table_data(
    spark: SparkSession, location: str, schema: StructType, file_format: str
) -> bool:
    """Return whether a folder has table data in any format. Raise if its columns do not match."""
    files = _list_table_files(spark, location)
    if files:
        suffix = files[0].rpartition(".")[2]
        existing_columns = spark.read.load(
            location, suffix if suffix in _FORMATS else file_format
        ).columns
        if existing_columns != schema.names:
            raise FileExistsError(
                f"{location} holds another table, with columns {existing_columns}."
            )
    return bool(files)
