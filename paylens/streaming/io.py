"""Streaming sources and sinks.

Each job stores its ``checkpoint`` and output ``table`` under one ``location``. Restarting with the
same location resumes the job with exactly-once semantics. Without a trigger ``interval`` a job
processes the available data and stops; with one, such as ``"1 minute"``, it keeps running.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from paylens.schemas import TABLE_SCHEMAS, FileLayout
from paylens.sources.delivery import list_hidden_files, get_visible_file_set
from paylens.sources.folders import Folder
from paylens.sources.snapshots import Snapshots

BYTES_PER_BATCH = 256 * 1024**3


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. A backlog is split into micro-batches."""
    return _create_stream_reader(spark, bytes_per_batch).schema(schema).parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table from a data directory. Using a glob allows the path to be a single file."""
    return stream_parquet(
        spark, f"{data_dir}/{{{table_name}.parquet}}", TABLE_SCHEMAS[table_name]
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    layout: FileLayout,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream lines from the files of one layout as they arrive in a folder.

    Streaming sources skip files whose names start with ``_`` or ``.``, so this raises
    ``ValueError`` if any such file matches the layout's pattern.
    """
    if hidden_files := list_hidden_files(spark, folder, layout.file_pattern):
        raise ValueError(
            f"No stream can read {hidden_files[0].path}. Rename it, or use a batch load."
        )
    file_set = get_visible_file_set(spark, folder, layout.file_pattern)
    return file_set.lines(_create_stream_reader(spark, bytes_per_batch))


def start(
    spark: SparkSession, writer: DataStreamWriter, location: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint under ``location``.

    Raises ``FileExistsError`` if the table exists without its checkpoint: batch IDs would restart
    at 0, and new batches would be skipped as already committed.
    """
    table, checkpoint = (
        Folder(spark, f"{location}/{name}") for name in ("table", "checkpoint")
    )
    if not checkpoint.names() and table.names():
        raise FileExistsError(
            f"{location} holds a table, but not the checkpoint of its stream."
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise."""
    try:
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def start_append_stream(
    df: DataFrame,
    location: str,
    interval: str | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log tracks the committed files."""
    writer = df.writeStream.format("parquet").option("path", f"{location}/table")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return start(df.sparkSession, writer, location, interval)


def read_appended(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read the table written by :func:`start_append_stream`, up to its last committed batch."""
    return spark.read.schema(schema).parquet(f"{location}/table")


def get_snapshot_store(spark: SparkSession, location: str) -> Snapshots:
    """Return the snapshot store for a job that replaces rows instead of appending them."""
    return Snapshots(spark, f"{location}/table")


def _create_stream_reader(
    spark: SparkSession, bytes_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age.

    By default Spark skips files more than a week older than the latest one it has seen, and copied
    or extracted files often keep their original modification time.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
