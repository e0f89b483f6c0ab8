"""Read Parquet tables by path and create small DataFrames from local rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylens.schemas import GENERAL, LAYOUTS, TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in a data directory: a single Parquet file or a folder of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_general(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GENERAL.table)


def read_payment_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the general, research and ownership tables in that order, keyed by table name."""
    return {
        layout.table: read_table(spark, data_dir, layout.table) for layout in LAYOUTS
    }


def read_parquet(
    spark: SparkSession, location: str, binary_as_string: bool = True
) -> DataFrame:
    """Read Parquet files by path, URI or glob pattern, using their embedded schema.

    Older engines store strings as unannotated binary. Unless ``binary_as_string`` is False, binary
    columns are decoded as UTF-8, with each invalid byte sequence replaced by U+FFFD.
    """
    df = spark.read.parquet(location)
    if not binary_as_string:
        return df
    binary_columns = [name for name, dtype in df.dtypes if dtype == "binary"]
    return df.withColumns(
        {name: F.make_valid_utf8(df[name].cast("string")) for name in binary_columns}
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and needs no tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
