"""Helpers for materializing intermediate DataFrames and creating broadcast variables.

DataFrames are written to shared storage so that they survive executor loss.
"""

import pickle
from collections.abc import Callable, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.workspace import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# ``monotonically_increasing_id`` puts the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    The write truncates lineage, so Spark is configured to delete the upstream shuffle files
    immediately. Peak disk usage is then that of a job's largest step, not the sum of all steps.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_ids(df: DataFrame, id_col: str, label: str) -> DataFrame:
    """Add a unique row ID and materialize the result so that retries cannot change the IDs."""
    return stored(df.withColumn(id_col, F.monotonically_increasing_id()), label)


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, zero-based row number by sorting range partitions in parallel.

    The data is read twice. The broadcast offsets table has one row per range partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize_with_ids(sorted_df, output_col, "numbered")
    with_ids = with_ids.withColumn("_range", F.shiftright(output_col, _ROW_BITS))
    partition_offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        with_ids.groupBy("_range")
        .count()
        .select("_range", partition_offset.alias("_earlier"))
    )
    row_number = F.col("_earlier") + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    joined = with_ids.join(F.broadcast(offsets), "_range")
    return joined.withColumn(output_col, row_number).drop("_range", "_earlier")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its code, which Spark omits by default."""
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, cloudpickle.dumps(value))
    )


def broadcast_lazily(
    spark: SparkSession, factory: Callable, *args: object
) -> Broadcast:
    """Create a broadcast whose value is built once per Python worker and reused across tasks."""
    return broadcast(spark, _DeferredCall(factory, *args))


class _DeferredCall:
    """Wrapper that unpickles to the result of ``func(*args)``."""

    def __init__(self, func: Callable, *args: object):
        self._call = func, args

    def __reduce__(self):
        return self._call
