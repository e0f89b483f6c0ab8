"""Deduplicate, upsert and diff the published versions of payment records."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.fields import parse_date
from paylens.functions.packed_text import pack_texts, unpack_texts
from paylens.functions.quoting import identifier
from paylens.operators.joins import shuffle_join, flag_possible_matches
from paylens.schemas import (
    AMOUNT,
    DISPUTE_STATUS,
    PHYSICIAN_ID,
    PUBLICATION_DATE,
    RECORD_ID,
)
from paylens.workspace import get_shuffle_parallelism

# Sized so a task can comfortably sort in memory: about 130,000 general payments, or 160 MB.
VALUES_PER_PARTITION = 10_000_000

# Spark's default maximum number of buckets per table.
_MAX_PARTITIONS = 100_000

# A record id is treated as a hot key at roughly 10,000 versions or more.
_SKEW_SAMPLE_FRACTION = 0.001
_HOT_KEY_SAMPLE_THRESHOLD = 10
_HOT_KEYS_PER_PARTITION = 4

# Tie-breakers for versions with the same publication date, in priority order.
_TIE_BREAKERS = (AMOUNT, DISPUTE_STATUS, PHYSICIAN_ID)

# Columns that every publication overwrites, whether or not the record has changed.
_PUBLICATION_METADATA_COLUMNS = ("change_type", PUBLICATION_DATE)


@dataclass(frozen=True)
class RecordIdStats:
    """A table's total row count, missing-id count and hot key hashes, most frequent first."""

    rows: int
    without_id: int
    hot: list[int]


def has_record_id() -> Column:
    """Check that the record id is neither null nor empty, so it can be used to match versions."""
    return F.col(RECORD_ID).isNotNull() & (F.col(RECORD_ID) != "")


def compute_record_id_stats(
    versions_df: DataFrame, partitions: int | None = None
) -> RecordIdStats:
    """Compute the statistics needed to plan a merge, in a single pass over the record ids.

    Row counts are exact. Hot keys are detected by sampling and capped at the number that can skew
    a shuffle into ``partitions``, which defaults to the maximum partition count.
    """
    is_sampled = has_record_id() & (F.rand(seed=0) < _SKEW_SAMPLE_FRACTION)
    # Level 0 counts every row for the grand total. Level 1 counts the sampled rows per id.
    group_keys = F.when(is_sampled, F.array(F.lit(0), F.xxhash64(RECORD_ID))).otherwise(
        F.array(F.lit(0))
    )
    counts_df = (
        versions_df.select(
            RECORD_ID, F.posexplode(group_keys).alias("level", "id_hash")
        )
        .groupBy("level", "id_hash")
        .agg(
            F.count("*").alias("rows"), F.count_if(~has_record_id()).alias("without_id")
        )
    )
    is_total_or_hot_key = (F.col("level") == 0) | (
        F.col("rows") > _HOT_KEY_SAMPLE_THRESHOLD
    )
    sorted_df = counts_df.filter(is_total_or_hot_key).orderBy("level", F.desc("rows"))
    stats_rows = sorted_df.limit(
        1 + _HOT_KEYS_PER_PARTITION * (partitions or _MAX_PARTITIONS)
    ).collect()
    if not stats_rows:
        return RecordIdStats(rows=0, without_id=0, hot=[])
    total_row, *hot_key_rows = stats_rows
    return RecordIdStats(
        total_row.rows, total_row.without_id, [row.id_hash for row in hot_key_rows]
    )


def estimate_num_partitions(
    *dfs: DataFrame, at_least: int, counts: Sequence[RecordIdStats] = ()
) -> int:
    """Estimate from row counts how many partitions the DataFrames need to avoid spilling.

    The DataFrames are not scanned if ``counts`` provides statistics for each of them.
    """
    row_counts = [stats.rows for stats in counts] or [df.count() for df in dfs]
    num_values = sum(
        row_count * len(df.columns)
        for row_count, df in zip(row_counts, dfs, strict=True)
    )
    return max(
        at_least, min(math.ceil(num_values / VALUES_PER_PARTITION), _MAX_PARTITIONS)
    )


def get_latest_versions(
    versions_df: DataFrame,
    summed: Sequence[str] = (),
    partitions: int | None = None,
    counts: RecordIdStats | None = None,
) -> DataFrame:
    """Deduplicate by record id, keeping the full row with the latest publication date.

    Ties are broken by the greatest amount, status and physician, then by the remaining columns in
    order, with nulls lowest. The result is therefore independent of row order and can be computed
    incrementally. Columns in ``summed`` are summed across all versions instead.

    Rows are shuffled once by record id into ``partitions``, with their string columns packed.
    Deduplicating before the shuffle would sort and spill every input split to remove only a few
    duplicates, so it is done only for hot keys. These are detected by sampling, which affects only
    load balancing. Pass ``counts`` from :func:`compute_record_id_stats` to skip that scan.
    """
    column_groups = _group_adjacent_string_columns(
        versions_df.drop(RECORD_ID, *_TIE_BREAKERS, *summed)
    )
    df = _packed(versions_df, column_groups)
    if hot_key_hashes := _get_hot_key_hashes(
        versions_df,
        partitions or get_shuffle_parallelism(versions_df.sparkSession),
        counts,
    ):
        is_hot_key = F.xxhash64(RECORD_ID).isin(hot_key_hashes)
        df = df.filter(~is_hot_key).unionByName(
            _deduplicate_by_record_id(df.filter(is_hot_key), summed)
        )
    df = (
        df.repartition(partitions, RECORD_ID)
        if partitions
        else df.repartition(RECORD_ID)
    )
    return _unpack_string_columns(
        _deduplicate_by_record_id(df, summed), column_groups, versions_df.columns
    )


def upsert_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming records into the existing ones and add an ``origin`` column.

    Both inputs must have one row per record id. The incoming row (``file``) is kept unless the
    existing one (``table``) was published later. An input bucketed by record id is not shuffled.
    """
    joined_df = shuffle_join(
        _pack_row_as_struct(existing_df, "old"),
        _pack_row_as_struct(incoming_df, "new"),
        [RECORD_ID],
        "full",
    )
    keep_existing = F.col("new").isNull() | _is_stale()
    latest_row = F.when(keep_existing, F.col("old")).otherwise(F.col("new"))
    origin = F.when(keep_existing, "table").otherwise("file").alias("origin")
    # Projecting this many fields directly would generate a method too large to JIT-compile.
    merged_df = joined_df.select(RECORD_ID, F.inline(F.array(latest_row)), origin)
    return merged_df.select(*existing_df.columns, "origin")


def diff_versions(
    existing_df: DataFrame, incoming_df: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Compare the latest incoming version of each record with its latest existing version.

    ``outcome`` is ``added``, ``stale``, ``changed`` or ``same``. ``changed_columns`` lists the
    columns that differ, excluding publication metadata. Empty strings are treated as null, and
    rows without a record id are ignored.

    Existing rows that cannot match an incoming id are filtered out before the shuffle. A table
    bucketed by record id into ``partitions`` buckets is not shuffled at all.
    """
    existing_df, incoming_df = existing_df.filter(has_record_id()), incoming_df.filter(
        has_record_id()
    )
    flagged_df = flag_possible_matches(
        existing_df, F.col(RECORD_ID), incoming_df.select(RECORD_ID), "_affected"
    )
    affected_df = flagged_df.filter("_affected").drop("_affected")
    old_df, new_df = (
        _pack_row_as_struct(
            get_latest_versions(_empty_as_null(df), partitions=partitions), name
        )
        for df, name in ((affected_df, "old"), (incoming_df, "new"))
    )
    compare_cols = (
        name
        for name in incoming_df.columns
        if name not in (RECORD_ID, *_PUBLICATION_METADATA_COLUMNS)
    )
    diff_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in compare_cols
    )
    changed_columns = F.when(
        F.col("old").isNotNull(), F.expr(f"concat_ws(',', {diff_sql})")
    )
    outcome = (
        F.when(F.col("old").isNull(), "added")
        .when(_is_stale(), "stale")
        .when(F.col("changed_columns") != "", "changed")
        .otherwise("same")
    )
    joined_df = shuffle_join(new_df, old_df, [RECORD_ID], "left").withColumn(
        "changed_columns", changed_columns
    )
    return joined_df.select(
        RECORD_ID,
        outcome.alias("outcome"),
        "changed_columns",
        *(F.col(side)[AMOUNT].alias(f"{side}_amount") for side in ("old", "new")),
        *(
            F.col(side)[DISPUTE_STATUS].alias(f"{side}_status")
            for side in ("old", "new")
        ),
    )


def summarize_versions(versions_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns that distinguish a record's versions, using short aliases."""
    return versions_df.select(
        RECORD_ID,
        parse_date(PUBLICATION_DATE).alias("published"),
        F.col(AMOUNT).alias("amount"),
        F.col(DISPUTE_STATUS).alias("status"),
        PHYSICIAN_ID,
        *extra_cols,
    )


def _deduplicate_by_record_id(
    versions_df: DataFrame, summed: Sequence[str]
) -> DataFrame:
    other_cols = versions_df.drop(RECORD_ID, *_TIE_BREAKERS, *summed).columns
    sort_key = F.struct(
        parse_date(PUBLICATION_DATE).alias("_published"), *_TIE_BREAKERS, *other_cols
    )
    latest_df = versions_df.groupBy(RECORD_ID).agg(
        F.max(sort_key).alias("_winner"), *(F.sum(name).alias(name) for name in summed)
    )
    return latest_df.select(RECORD_ID, "_winner.*", *summed).select(
        *versions_df.columns
    )


def _get_hot_key_hashes(
    versions_df: DataFrame, partitions: int, counts: RecordIdStats | None
) -> list[int]:
    """Return a capped list of hot key hashes. Keys past the cap have fewer rows than an average task."""
    counts = counts or compute_record_id_stats(versions_df, partitions)
    return counts.hot[: _HOT_KEYS_PER_PARTITION * partitions]


def _group_adjacent_string_columns(df: DataFrame) -> dict[str, list[str]]:
    """Group adjacent string columns, keyed by the first. The publication date stays unpacked."""
    string_cols = {
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name != PUBLICATION_DATE
    }
    column_groups = (
        list(group)
        for is_string, group in groupby(df.columns, string_cols.__contains__)
        if is_string
    )
    return {group[0]: group for group in column_groups}


def _packed(df: DataFrame, column_groups: dict[str, list[str]]) -> DataFrame:
    packed_df = df.withColumns(
        {packed_col: pack_texts(group) for packed_col, group in column_groups.items()}
    )
    return packed_df.drop(
        *(name for group in column_groups.values() for name in group[1:])
    )


def _unpack_string_columns(
    df: DataFrame, column_groups: dict[str, list[str]], columns: Sequence[str]
) -> DataFrame:
    arrays_df = df.withColumns(
        {packed_col: unpack_texts(F.col(packed_col)) for packed_col in column_groups}
    )
    unpack_exprs = {
        name: f"get({identifier(packed_col)}, {position}) AS {identifier(name)}"
        for packed_col, group in column_groups.items()
        for position, name in enumerate(group)
    }
    return arrays_df.selectExpr(
        *(unpack_exprs.get(name, identifier(name)) for name in columns)
    )


def _pack_row_as_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Select the record id and nest all other columns in a single struct."""
    return df.select(RECORD_ID, F.struct(*df.drop(RECORD_ID).columns).alias(struct_col))


def _is_stale() -> Column:
    """Check whether row ``new`` was published before row ``old``. Null dates sort earliest."""
    old_date, new_date = (
        parse_date(f"{side}.{PUBLICATION_DATE}") for side in ("old", "new")
    )
    return F.coalesce(new_date < old_date, old_date.isNotNull())


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            (
                f"if({name} = '', NULL, {name}) AS {name}"
                if dtype == "string" and name != RECORD_ID
                else name
            )
            for name, dtype in df.dtypes
        )
    )
