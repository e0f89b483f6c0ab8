import duckdb
import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def data_folder(tmp_path):
    """Return a function that writes tables to a temporary data folder and returns its path."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


@pytest.fixture
def assert_matches_sql(spark):
    """Return a function that compares a result with a single-table query, on the query's columns."""

    def compare(result: DataFrame, sql: str, folder: str, name: str) -> None:
        with duckdb.connect() as connection:
            connection.register(
                name, spark.read.parquet(f"{folder}/{name}.parquet").toArrow()
            )
            expected = connection.sql(sql)
            assert result.columns[: len(expected.columns)] == expected.columns
            actual_rows = [
                tuple(row) for row in result.select(*expected.columns).collect()
            ]
            assert sorted(actual_rows) == sorted(expected.fetchall())

    return compare
