import os
from itertools import product
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.queries.storage import scan_binary_as_string
from paylens.sources import catalog
from paylens.sources.snapshots import Snapshots
from paylens.sources.tables import read_parquet, table_path
from tests.builders import write_files, write_parquet
from tests.comparing import assert_same_rows


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their files."""
    return spark.range(0, 40, 1, 4).withColumn(
        "id", F.when(F.col("id") < 39, F.col("id")).otherwise(F.raise_error("stopped"))
    )


@pytest.fixture
def table(spark, database, tmp_path):
    catalog.ensure_database(spark, database, str(tmp_path / "it's a database"))
    return f"{database}.numbers"


def test_replace_table_maps_columns_by_position_and_is_readable_by_path(
    spark, table, tmp_path
):
    schema = StructType.fromDDL("first bigint, second double")
    location = str(tmp_path / "rows")
    for row in [(9, 9), (1, 2)]:
        df = spark.createDataFrame([row], "second int, first int")
        stored_df = catalog.replace_table(df, table, schema, location=location)
    for result_df in (stored_df, spark.read.parquet(location)):
        assert result_df.schema == schema
        assert result_df.collect() == [(1, 2.0)]


def test_relative_location_resolves_against_working_directory(spark, table, tmp_path):
    catalog.replace_table(
        spark.range(3), table, location=os.path.relpath(tmp_path / "rows")
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3


@pytest.mark.parametrize("external", [False, True])
def test_failed_write_preserves_table_and_can_be_retried(
    spark, table, tmp_path, external
):
    location = str(tmp_path / "rows") if external else None
    catalog.replace_table(spark.range(100), table, location=location)
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_table(create_failing_df(spark), table, location=location)
    assert spark.table(table).count() == 100
    stored_df = catalog.replace_table(spark.range(3), table, location=location)
    assert_same_rows(stored_df, spark.range(3))


@pytest.mark.parametrize(
    ("before", "column", "after"),
    [
        ("orc", "id", "parquet"),
        ("parquet", "id", "orc"),
        ("parquet", "other", "parquet"),
    ],
)
def test_replace_and_drop_preserve_orphaned_table_files(
    spark, table, tmp_path, before, column, after
):
    database_dir = tmp_path / "it's a database"
    spark.range(100).toDF(column).write.save(str(database_dir / "numbers"), before)
    stored_df = catalog.replace_table(spark.range(3), table, file_format=after)
    assert_same_rows(stored_df, spark.range(3))
    assert catalog.drop_and_report(spark, table).collect() == [("numbers", 3, False, 0)]
    (orphaned_dir,) = database_dir.iterdir()
    assert spark.read.load(str(orphaned_dir), before).count() == 100


def test_unrelated_files_in_default_location_are_not_deleted(spark, table, tmp_path):
    table_dir = Path(
        write_files(
            tmp_path / "it's a database" / "numbers", {"notes.txt": ["keep me"]}
        )
    )
    with pytest.raises(FileExistsError, match="not a table's folder"):
        catalog.replace_table(spark.range(3), table)
    assert (table_dir / "notes.txt").exists()


def test_external_table_can_change_file_format(spark, table, tmp_path):
    location = str(tmp_path / "rows")
    for file_format in ("orc", "parquet"):
        catalog.replace_table(
            spark.range(3), table, file_format=file_format, location=location
        )
        assert spark.read.load(location, file_format).count() == 3


def test_replace_table_rejects_location_with_unrelated_files(spark, table, tmp_path):
    (tmp_path / "delivery.csv").write_text("keep me")
    with pytest.raises(FileExistsError, match="not a table's folder"):
        catalog.replace_table(spark.range(3), table, location=str(tmp_path))
    assert (tmp_path / "delivery.csv").read_text() == "keep me"


def test_replace_table_rejects_location_of_another_table(spark, table, tmp_path):
    location = str(tmp_path / "other")
    spark.range(5).toDF("amount").write.parquet(location)
    with pytest.raises(FileExistsError, match="holds another table"):
        catalog.replace_table(spark.range(3), table, location=location)
    assert spark.read.parquet(location).count() == 5


def test_drop_deletes_managed_files_and_keeps_external_files(
    spark, table, database, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "raw files"))
    catalog.create_external_table(spark, f"{database}.raw", str(tmp_path / "raw files"))
    catalog.replace_table(spark.range(3), table, file_format="orc")

    report_df = catalog.drop_and_report(
        spark, f"{database}.raw", table, f"{database}.absent"
    )

    assert report_df.collect() == [
        ("raw", 5, False, 5),
        ("numbers", 3, False, 0),
        ("absent", None, False, None),
    ]
    assert not (tmp_path / "it's a database" / "numbers").exists()


@pytest.mark.parametrize("spelling", [str, Path.as_uri])
def test_read_parquet_expands_directory_glob(spark, tmp_path, spelling):
    for name in ("part-a", "part-b", "other"):
        write_parquet(tmp_path / name / "rows.parquet", pa.table({"name": [name]}))
    df = read_parquet(spark, f"{spelling(tmp_path)}/part-*")
    assert_same_rows(df, [("part-a",), ("part-b",)])


def test_invalid_utf8_decodes_to_replacement_characters(spark, tmp_path):
    # Synthetic byte strings, most of which are deliberately invalid UTF-8.
    values = [
        bytes(seq)
        for seq in product(b"A\x80\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4", repeat=3)
    ]
    path = write_parquet(
        tmp_path / "old.parquet", pa.table({"text": [*values, b"", None]})
    )
    expected = [(value.decode(errors="replace").encode(),) for value in values] + [
        (b"",),
        (None,),
    ]
    assert_same_rows(
        read_parquet(spark, path).select(F.col("text").cast("binary")), expected
    )
    assert read_parquet(spark, path, binary_as_string=False).dtypes == [
        ("text", "binary")
    ]


def test_archived_binary_columns_are_read_as_strings(spark, data_dir):
    raw_pdf = pd.read_parquet(table_path(data_dir, "archived_payments"))
    expected = raw_pdf.map(
        lambda v: v.decode(errors="replace") if isinstance(v, bytes) else v
    )
    archive_df = scan_binary_as_string(spark, data_dir)
    assert archive_df.columns == list(raw_pdf.columns)
    assert_same_rows(archive_df, expected.itertuples(index=False))


def test_failed_publish_keeps_previous_snapshot_current(spark, tmp_path):
    Snapshots(spark, str(tmp_path)).publish(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        Snapshots(spark, str(tmp_path)).publish(create_failing_df(spark))

    reopened_store = Snapshots(spark, str(tmp_path))
    assert reopened_store.read().count() == 2
    reopened_store.publish(spark.range(3))
    assert reopened_store.read().count() == 3


def test_publish_once_is_idempotent_for_same_source(spark, tmp_path):
    store = Snapshots(spark, str(tmp_path))
    for row_count, source, expected in [(1, ("a",), 1), (2, ("a",), 1), (3, ("b",), 3)]:
        store.publish_once(spark.range(row_count), source=source)
        assert store.read().count() == expected


def test_writer_discards_only_its_own_snapshots(spark, tmp_path):
    Snapshots(spark, str(tmp_path)).publish(spark.range(1))
    writer = Snapshots(spark, str(tmp_path))
    writer.publish(spark.range(2))
    writer.discard_own(keep={writer.publish(spark.range(3)).number})
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v000001", "v000003"]


def test_superseded_versions_are_listed_but_not_removed(spark, tmp_path):
    store = Snapshots(spark, str(tmp_path))
    for base_versions in ([], [], [1], [1], [1, 4]):
        store.publish(
            lambda _: None, older_parts=[{"number": number} for number in base_versions]
        )
    (tmp_path / "v000006").mkdir()
    assert store.superseded(retain=1) == [store.path(2), store.path(3)]
    assert store.superseded(retain=3) == [store.path(2)]
    assert len(list(tmp_path.iterdir())) == 6
