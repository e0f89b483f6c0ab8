"""Index any number of WARC archives by URL key and capture time, using an external merge sort.

Each archive's captures are sorted into a *run* by the task that reads it. The runs are then
range-partitioned into bounded shards, and the run segments in each shard are merged with a loser
tree (Knuth, The Art of Computer Programming, section 5.4.1). A shard boundary can fall within the
captures of one URL, so even a heavily skewed URL is spread across many shards.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paylens.llm.arrays import column, concat_ranges, find_run_starts, collect_partition
from paylens.llm.storage import stored
from paylens.llm.warc import (
    RECORD_SCHEMA,
    iter_archive_paths,
    repartition_by_archive,
    iter_archive_records,
)

CAPTURES_PER_SHARD = 200_000

_SORT_COLUMNS = ["url_key", "captured_at", "tie_break", "archive", "offset"]
_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)\.?"
    r"(?::(?:80|443)|(?P<port>:\d+))?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?",
    re.DOTALL,
)


def url_key(url: str) -> str:
    """A URL in the form that web archives sort by, such as ``org,example)/path?a=1&b=2``.

    Case, scheme, user, ``www.``, default ports, a last slash, the order of the parameters and the
    fragment make no difference.
    """
    parts = _URL.fullmatch(url.lower()).groupdict("")
    host = ",".join(reversed(parts["host"].split(".")))
    query = "&".join(sorted(filter(None, parts["query"].split("&"))))
    return f"{host}{parts['port']}){parts['path'].rstrip('/') or '/'}{query and '?'}{query}"


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    nodes on its path to the root are re-evaluated, at one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()

    def advance(run_id: int) -> tuple:
        item = next(iterators[run_id], sentinel)
        return (True, None, run_id) if item is sentinel else (False, item, run_id)

    k = len(iterators)
    if not k:
        return
    winners = [None] * k + [advance(run_id) for run_id in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        _, item, run_id = winner
        yield item
        winner, node = advance(run_id), (k + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def build_index(
    archives: DataFrame, captures_per_shard: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Build the capture index, with one row per response or revisit record in each ``archive``.

    The output has the columns of :data:`~paylens.llm.warc.RECORD_SCHEMA`, then ``url_key``, the
    global ``position`` and the ``capture_no`` within the URL key, both zero-based.
    Captures with the same key and time are ordered by ``page_id``, nulls last.
    """
    run_schema = pa.schema(
        [*RECORD_SCHEMA, ("url_key", pa.string()), ("tie_break", pa.int64())]
    )
    indexed_schema = pa.schema([*run_schema, ("position", pa.int64())])

    def sort_archives(batches):
        for archive in iter_archive_paths(batches):
            yield from _build_sorted_run(archive, run_schema).to_batches()

    def merge_partition(batches):
        if (shard := collect_partition(batches)) is not None:
            yield from _merge_shard(shard).to_batches()

    runs = repartition_by_archive(archives).mapInArrow(
        sort_archives, from_arrow_schema(indexed_schema)
    )
    runs = stored(runs, "capture-runs")
    n_shards = max(
        math.ceil(runs.count() / captures_per_shard),
        archives.sparkSession.sparkContext.defaultParallelism,
    )
    schema = from_arrow_schema(indexed_schema).add("capture_no", "long")
    shards = runs.repartitionByRange(n_shards, *_SORT_COLUMNS).mapInArrow(
        merge_partition, schema
    )
    shards = shards.drop("tie_break").withColumn("shard", F.spark_partition_id())
    return _apply_shard_offsets(stored(shards, "capture-index"))


def _build_sorted_run(archive: str, schema: pa.Schema) -> pa.Table:
    def to_index_row(record: dict) -> dict:
        tie_break = (
            np.iinfo(np.int64).max if record["page_id"] is None else record["page_id"]
        )
        return record | {
            "payload": None,
            "url_key": url_key(record["url"]),
            "tie_break": tie_break,
        }

    run = pa.Table.from_pylist(
        [to_index_row(record) for record in iter_archive_records(archive)], schema
    )
    run = run.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
    return run.append_column("position", pa.array(np.arange(len(run))))


def _merge_shard(shard: pa.Table) -> pa.Table:
    """Rebuild the shard's sorted run segments, merge them and assign shard-local row numbers."""
    run_ids = shard["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((column(shard, "position"), run_ids))
    keys = shard.select(_SORT_COLUMNS).take(order)
    items = list(
        zip(
            *(column(keys, name).tolist() for name in _SORT_COLUMNS),
            order.tolist(),
            strict=True,
        )
    )
    runs = [
        items[start:end]
        for start, end in pairwise([*find_run_starts(run_ids[order]), len(order)])
    ]
    merged = shard.drop_columns("position").take(
        [item[-1] for item in merge_runs(runs)]
    )
    captures_per_key = np.diff(
        find_run_starts(column(merged, "url_key")), append=len(merged)
    )
    merged = merged.append_column("position", pa.array(np.arange(len(merged))))
    return merged.append_column(
        "capture_no", pa.array(concat_ranges(0, captures_per_key))
    )


def _apply_shard_offsets(shards: DataFrame) -> DataFrame:
    """Convert shard-local row numbers to global ones, broadcasting one offset row per shard."""
    last = F.max(F.struct("position", "url_key", "capture_no"))
    bounds = shards.groupBy("shard").agg(
        F.min("url_key").alias("first_key"), last.alias("last")
    )
    shard_window = Window.orderBy("shard")
    last_key_window = Window.partitionBy("last.url_key").orderBy("shard")
    bounds = bounds.withColumn(
        "history", F.sum(F.col("last.capture_no") + 1).over(last_key_window)
    )
    shard_size = F.col("last.position") + 1
    same_key = F.lag("last.url_key").over(shard_window) == F.col("first_key")
    offsets = bounds.select(
        "shard",
        "first_key",
        (F.sum(shard_size).over(shard_window) - shard_size).alias("earlier"),
        F.when(same_key, F.lag("history").over(shard_window))
        .otherwise(0)
        .alias("earlier_of_key"),
    )
    key_offset = F.when(
        F.col("url_key") == F.col("first_key"), F.col("earlier_of_key")
    ).otherwise(0)
    return shards.join(F.broadcast(offsets), "shard").select(
        *RECORD_SCHEMA.names,
        "url_key",
        (F.col("position") + F.col("earlier")).alias("position"),
        (F.col("capture_no") + key_offset).alias("capture_no"),
    )
