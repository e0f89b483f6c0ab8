"""Cluster utilities for shared scratch storage, parallelism and concurrent actions.

Intermediate results go to the shared folder set by ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from paylens.sources.folders import Folder

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8
_MAX_FAN_IN = 10_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_folder = Folder(spark, tempfile.gettempdir()).make_temporary_child(
        f"paylens-{uuid.uuid4().hex}"
    )
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that lasts until the application ends."""
    parent = Folder(spark, get_shared_folder(spark))
    return parent.make_temporary_child(f"paylens-{purpose}-{uuid.uuid4().hex}").path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a reduced DataFrame so that later steps can reuse it without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later steps benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def kept_on_disk(rows: DataFrame, eager: bool = False) -> Iterator[None]:
    """Persist a DataFrame for all plans in the block that use it, and unpersist it on exit.

    The cache is columnar and on executor disks, not in memory. Lost partitions are recomputed.
    The first action populates it. Set ``eager`` if several actions start concurrently, or each
    may compute the rows.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        if eager:
            rows.write.save(format="noop", mode="overwrite")
        yield
    finally:
        rows.unpersist()


def is_cached(rows: DataFrame) -> bool:
    """Return whether this plan is cached, regardless of which DataFrame or session cached it."""
    return rows.storageLevel != StorageLevel.NONE


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks across which this session can distribute a shuffle."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    partition_counts = [int(spark.conf.get(key) or 0) for key in conf_keys]
    return max(spark.sparkContext.defaultParallelism, *partition_counts)


def limit_fan_in(rows: DataFrame) -> DataFrame:
    """Coalesce a very large input to cap its partition count without a shuffle.

    Use this when every task sends a sketch or a list to a single reducer. Each sketch is small,
    but one per file split adds up when there are a million splits.
    """
    return rows.coalesce(
        max(_MAX_FAN_IN, rows.sparkSession.sparkContext.defaultParallelism)
    )


def run_together(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks overlap with other work."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each action needs its own copy of the caller's local properties, since Spark mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
