"""Upsert successive publications into a table of the latest version of each general payment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from paylens.operators.versions import (
    RecordIdStats,
    compute_record_id_stats,
    has_record_id,
    get_latest_versions,
    estimate_num_partitions,
    upsert_versions,
    diff_versions,
)
from paylens.plans.loading import load_files
from paylens.plans.warehouse import read_files
from paylens.schemas import GENERAL, RECORD_ID
from paylens.sources.catalog import read_bucketed, write_bucketed
from paylens.sources.snapshots import Snapshots
from paylens.workspace import materialize, run_together

_MERGED_SCHEMA = StructType([*GENERAL.schema, StructField("origin", StringType())])


@dataclass(frozen=True)
class MergedPayments:
    """``records`` has one row per record id; rows without one are kept in ``without_id``.

    A record's ``origin`` is ``file`` if the last merge upserted it, or ``table`` if it was retained.
    """

    records: DataFrame
    without_id: DataFrame


def merge_publication(
    spark: SparkSession,
    folder: str,
    location: str,
    initial: DataFrame | None = None,
    buckets: int | None = None,
) -> MergedPayments:
    """Upsert the folder's general payment files into the table at ``location``.

    The first merge is seeded with the ``initial`` payments. The latest publication date takes
    precedence, with ties going to the incoming file, so stale rows are ignored and the merge is
    idempotent. The new snapshot replaces the previous one only once it is fully written.

    The table is bucketed by record id. By default, the initial ``buckets`` count lets each bucket
    sort in memory and is at least the shuffle partition count. Later merges scan the table once
    and shuffle only the incoming rows, unless they change the bucket count.
    """
    store = Snapshots(spark, location)
    incoming_df = load_files(spark, folder, GENERAL, f"{location}/publications").rows
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    previous_snapshot = store.latest()
    current_buckets = (
        buckets
        if previous_snapshot is None
        else previous_snapshot.note.get("buckets", shuffle_partitions)
    )
    incoming_stats = compute_record_id_stats(incoming_df, current_buckets)
    incoming_without_id = _filter_missing_record_id(incoming_df, incoming_stats)
    if previous_snapshot is None:
        initial_df = (
            incoming_df.limit(0) if initial is None else initial.to(GENERAL.schema)
        )
        initial_stats = compute_record_id_stats(initial_df, current_buckets)
        id_stats = (initial_stats, incoming_stats)
        current_buckets = current_buckets or estimate_num_partitions(
            initial_df, incoming_df, at_least=shuffle_partitions, counts=id_stats
        )
        existing_df = get_latest_versions(
            initial_df.filter(has_record_id()),
            partitions=current_buckets,
            counts=initial_stats,
        )
        without_id = _filter_missing_record_id(initial_df, initial_stats).unionByName(
            incoming_without_id
        )
    else:
        existing_df = stored_records(spark, location)
        existing_without_id = read_merged(spark, location).without_id
        without_id = existing_without_id.union(
            incoming_without_id.exceptAll(existing_without_id)
        )

    buckets = buckets or current_buckets
    updates_df = get_latest_versions(
        incoming_df.filter(has_record_id()),
        partitions=current_buckets,
        counts=incoming_stats,
    )
    merged_df = _resize_partitions(
        upsert_versions(existing_df, updates_df), current_buckets, buckets
    )

    def write_snapshot(path: str) -> None:
        run_together(
            spark,
            [
                lambda: write_bucketed(
                    merged_df, f"{path}/records", RECORD_ID, buckets
                ),
                lambda: without_id.write.parquet(f"{path}/without_id"),
            ],
        )

    store.publish(write_snapshot, main="records", folder=folder, buckets=buckets)
    return read_merged(spark, location)


def diff_publication(
    spark: SparkSession, folder: str, stored: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Preview how merging the folder's general payment files would change each record.

    The files are parsed once into scratch space, and nothing else is written. A table read with
    :func:`stored_records` is not shuffled if its bucket count is passed as ``buckets``.
    """
    incoming_df = materialize(
        read_files(spark, folder, GENERAL, plain_split=False), "arrivals"
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = buckets or estimate_num_partitions(
        stored, incoming_df, at_least=parallelism
    )
    return diff_versions(stored, incoming_df, num_partitions)


def stored_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the merged records bucketed, so joining or grouping on record id avoids a shuffle."""
    snapshot = Snapshots(spark, location).current()
    if "buckets" not in snapshot.note:
        return read_merged(spark, location).records.drop("origin")
    path = f"{snapshot.path}/records"
    buckets = snapshot.note["buckets"]
    return read_bucketed(spark, path, GENERAL.schema, RECORD_ID, buckets)


def read_merged(spark: SparkSession, location: str) -> MergedPayments:
    """Read the snapshot published by the last completed merge."""
    path = Snapshots(spark, location).current().path
    return MergedPayments(
        spark.read.schema(_MERGED_SCHEMA).parquet(f"{path}/records"),
        spark.read.schema(GENERAL.schema).parquet(f"{path}/without_id"),
    )


def _filter_missing_record_id(rows: DataFrame, counts: RecordIdStats) -> DataFrame:
    """Return the rows without a record id, skipping the scan if ``counts`` reports none."""
    return rows.filter(~has_record_id()) if counts.without_id else rows.limit(0)


def _resize_partitions(
    rows: DataFrame, current_partitions: int, target_partitions: int
) -> DataFrame:
    """Repartition rows already partitioned by record id, unless the partition count is unchanged."""
    return (
        rows
        if current_partitions == target_partitions
        else rows.repartition(target_partitions, RECORD_ID)
    )
