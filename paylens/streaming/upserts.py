"""Upsert a stream into a Parquet table with one row per key.

A ``merge`` function reduces rows to one per key. It must be associative and commutative, like sum
and max, so that the result does not depend on how the input is split or ordered.

Rewriting the table for each batch would take time proportional to its size. It is therefore
stored in a few *parts*, each merged from consecutive batches. A new part is compacted with the
parts that cover no more batches than it does, so after n batches there are at most about log2(n)
parts, and a row has been rewritten at most that often. The remaining parts are merged on read.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paylens.sources.snapshots import Snapshots, Version
from paylens.streaming.io import start, get_snapshot_store

MergeFunction = Callable[[DataFrame], DataFrame]


def start_upserts(
    stream_df: DataFrame,
    merge: MergeFunction,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge every batch of a stream into the table at ``location``."""
    versions = get_snapshot_store(stream_df.sparkSession, location)
    writer = stream_df.writeStream.foreachBatch(partial(upsert_batch, versions, merge))
    return start(stream_df.sparkSession, writer, location, interval)


def upsert_batch(
    versions: Snapshots, merge: MergeFunction, batch: DataFrame, batch_id: int
) -> None:
    """Upsert one batch and publish a new table version. Replaying the latest batch is a no-op."""
    current = versions.latest()
    if current is not None and batch_id == current.note["batch_id"]:
        return
    if current is not None and batch_id < current.note["batch_id"]:
        raise ValueError(
            f"The table at {current.path} is ahead of its stream's checkpoint."
        )

    previous_parts = _list_parts(current)
    retained_parts = list(previous_parts)
    batch_count = 1
    while retained_parts and retained_parts[-1]["batches"] <= batch_count:
        part_to_compact = retained_parts.pop()
        batch_count += part_to_compact["batches"]
        part_df = batch.sparkSession.read.parquet(
            versions.path(part_to_compact["number"])
        )
        batch = batch.unionByName(part_df)
    new_version = versions.publish(
        merge(batch), batch_id=batch_id, batches=batch_count, older_parts=retained_parts
    )
    versions.discard_own(
        keep={new_version.number, *(part["number"] for part in previous_parts)}
    )


def read_upserted(
    spark: SparkSession, merge: MergeFunction, location: str
) -> DataFrame:
    """Read the merged table as of the last completed batch."""
    versions = get_snapshot_store(spark, location)
    parts = _list_parts(versions.current())
    df = spark.read.parquet(*(versions.path(part["number"]) for part in parts))
    return df if len(parts) == 1 else merge(df)


def _list_parts(version: Version | None) -> list[dict]:
    """List the parts that make up a table version, oldest first."""
    if version is None:
        return []
    latest_part = {"number": version.number, "batches": version.note["batches"]}
    return [*version.note["older_parts"], latest_part]
