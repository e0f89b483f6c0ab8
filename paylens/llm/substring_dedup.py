"""Remove duplicate passages from a corpus using a partitioned suffix tree.

A passage is repeated if it leads to an internal node of the corpus's suffix tree. The full tree is
far too large for one machine, but suffixes that share a prefix form an independent subtree.
Frequent prefixes are extended until every subtree fits in memory, and each is built by one task
(Mansour, Allam, Skiadopoulos and Kalnis, 2011). Leaves under nodes at a depth of one window mark
where repeats start, and consecutive starts are merged into maximal repeated passages.

The tree is built only to the depth of one window. Its edges span several words and are labelled
with fingerprints, so each suffix takes 37 bytes in the shuffle. Suffixes that cannot reach a deep
node are filtered out first: identical windows have the same minimiser, so a window whose minimiser
occurs only once in the corpus is unique.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.arrays import column, isin_sorted, mix64, find_run_starts, sliding_min
from paylens.llm.documents import DOC_KEY, to_keyed_rows, from_keyed_rows
from paylens.llm.storage import broadcast, stored
from paylens.llm.words import Words, text_chunks
from paylens.operators.joins import salted_join, shuffle_join
from paylens.workspace import get_shuffle_parallelism

WINDOW_WORDS = 50
SUFFIXES_PER_TREE = 1_000_000

# Maximum number of prefixes to extend, which caps the broadcast partitioner at 64 MB.
_MAX_LONG_PREFIXES = 8_000_000
_PREFIXES_PER_TREE = 4
_SAMPLED_PER_PREFIX = 32
_MIN_SUFFIXES_PER_TREE = 10_000

# Depths, in words, at which the tree can branch before reaching the full window depth.
_BRANCH_DEPTHS = (1, 3, 9)
_LEVELS = len(_BRANCH_DEPTHS) + 2
_LEAF_DTYPE = np.dtype([("id", "<i8"), ("variant", "<i4"), ("word", "<i4")])
_SUFFIX_DTYPE = np.dtype(
    [("path", "<u4", _LEVELS), ("settled", "?"), ("leaf", _LEAF_DTYPE)]
)
_PACKED_RECORDS_SCHEMA = "target bigint, parcel binary"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    suffixes_per_tree: int = SUFFIXES_PER_TREE,
) -> DataFrame:
    """Return every row of ``docs`` with the words of all repeated windows removed.

    A window is ``window`` consecutive words of one text. Every occurrence of a repeated window is
    removed, including the first. Repeats within one text or across duplicate rows also count.
    ``text`` is the remaining text with its whitespace preserved; nulls stay null. ``removed_spans``
    lists the maximal removed passages as word offsets from ``first`` to ``end`` (exclusive).
    ``n_words`` and ``n_removed`` are the original and removed word counts.

    IDs do not affect the result and may be null. Long texts are not truncated, and empty input
    gives empty output. Extra columns are preserved unless an output column has the same name.
    """
    if window < 1 or suffixes_per_tree < 1:
        raise ValueError("window and suffixes_per_tree must be positive.")
    keyed_docs = to_keyed_rows(docs)
    segments = stored(
        _find_candidate_segments(keyed_docs.select(*DOC_KEY, "text"), window),
        "stretches",
    )
    spans = stored(
        _find_repeated_spans(segments, window, suffixes_per_tree), "repeated-spans"
    )
    with_spans = shuffle_join(keyed_docs, spans, DOC_KEY, "left")
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    return from_keyed_rows(
        with_spans.withColumn("cut", _remove_spans(F.col("text"), F.col("spans"))),
        docs,
        text=F.col("cut.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("spans"),
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the text segments covering all windows whose minimiser occurs more than once."""

    def iter_minimisers(batches):
        for batch in batches:
            for row_slice, chunk in text_chunks(batch["text"]):
                yield _compute_minimisers(batch[row_slice], Words(chunk), window)

    def iter_segments(batches):
        for batch in batches:
            for row_slice, chunk in text_chunks(batch["text"]):
                yield _extract_segments(batch[row_slice], Words(chunk), window)

    schema = "minimiser bigint, copies int, id bigint, variant int, first int, end int"
    minimisers = stored(texts.mapInArrow(iter_minimisers, schema), "minimisers")
    counts = minimisers.groupBy("minimiser").agg(F.sum("copies").alias("copies"))
    repeated = stored(
        counts.filter(F.col("copies") > 1).select("minimiser"), "shared-minimisers"
    )
    candidates = salted_join(minimisers.drop("copies"), repeated, ["minimiser"])
    candidates = candidates.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("first", "end")).alias("starts")
    )
    candidate_docs = shuffle_join(texts, stored(candidates, "suspect-windows"), DOC_KEY)
    schema = "id bigint, variant int, first int, n_suffixes int, text binary"
    return candidate_docs.mapInArrow(iter_segments, schema)


def _compute_minimisers(
    batch: pa.RecordBatch, words: Words, window: int
) -> pa.RecordBatch:
    """Return the runs of consecutive windows that share a minimiser.

    A window's minimiser is its n-gram with the lowest hash, where n is a third of the window size.
    ``copies`` is the number of positions in the run at which the minimiser was selected.
    """
    width = math.ceil(window / 3)
    positions = np.arange(max(len(words) - width + 1, 0))
    hashes = words.fingerprints(positions, width)
    position_mask = np.uint64(0xFFFFFFFF)
    window_starts = words.window_starts(window)
    minima = sliding_min(
        hashes & ~position_mask | positions.view(np.uint64), window - width + 1
    )
    min_positions = (minima[window_starts] & position_mask).view(np.int64)

    position_runs = find_run_starts(min_positions)
    hash_runs = find_run_starts(
        hashes[min_positions[position_runs]],
        words.text_of[min_positions[position_runs]],
    )
    run_starts = position_runs[hash_runs]
    text_idx = words.text_of[window_starts[run_starts]]
    first = window_starts[run_starts] - words.bounds[text_idx]
    return pa.record_batch(
        {
            "minimiser": hashes[min_positions[run_starts]].view(np.int64),
            "copies": np.diff(hash_runs, append=len(position_runs)).astype(np.int32),
            **{name: column(batch, name)[text_idx] for name in DOC_KEY},
            "first": first.astype(np.int32),
            "end": (first + np.diff(run_starts, append=len(window_starts))).astype(
                np.int32
            ),
        }
    )


def _extract_segments(
    batch: pa.RecordBatch, words: Words, window: int
) -> pa.RecordBatch:
    _, first, end = _flatten_word_ranges(batch["starts"], words)
    first, end = np.sort(first), np.sort(end)
    is_boundary = first[1:] != end[:-1]
    is_boundary |= words.text_of[first[1:]] != words.text_of[first[:-1]]
    first = first[np.append(True, is_boundary)]
    end = end[np.append(is_boundary, True)]
    text_idx = words.text_of[first]
    byte_ranges = zip(
        words.starts[first].tolist(), words.ends[end + window - 2].tolist(), strict=True
    )
    return pa.record_batch(
        {
            **{name: column(batch, name)[text_idx] for name in DOC_KEY},
            "first": (first - words.bounds[text_idx]).astype(np.int32),
            "n_suffixes": (end - first).astype(np.int32),
            "text": pa.array(
                [words.raw[start:stop] for start, stop in byte_ranges], pa.binary()
            ),
        }
    )


def _flatten_word_ranges(
    ranges: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text ``(first, end)`` lists into text indices and offsets into ``words``."""
    text_idx = np.repeat(
        np.arange(len(ranges)), pc.list_value_length(ranges).to_numpy()
    )
    first, end = (
        values.to_numpy() + words.bounds[text_idx]
        for values in ranges.flatten().flatten()
    )
    return text_idx, first, end


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield the segments' suffixes, each encoded as its path from the root and start position."""
    for batch in batches:
        for row_slice, chunk in text_chunks(batch["text"], max_bytes=2 << 20):
            segments, words = batch[row_slice], Words(chunk)
            window_starts = words.window_starts(window)
            text_idx = words.text_of[window_starts]
            suffixes = np.zeros(len(window_starts), _SUFFIX_DTYPE)
            for level, depth in enumerate(_BRANCH_DEPTHS):
                suffixes["path"][:, level] = words.fingerprints(
                    window_starts, min(depth, window)
                )
            suffixes["path"][:, -2:] = (
                words.fingerprints(window_starts, window).view("<u4").reshape(-1, 2)
            )
            leaves = suffixes["leaf"]
            for name in DOC_KEY:
                leaves[name] = column(segments, name)[text_idx]
            leaves["word"] = (
                window_starts
                - words.bounds[text_idx]
                + column(segments, "first")[text_idx]
            )
            yield suffixes


def _iter_prefix_keys(suffixes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash key of each suffix's prefix, one tree level at a time."""
    keys = np.zeros(len(suffixes), np.uint64)
    for labels in suffixes["path"].T:
        keys = mix64(keys + labels + np.uint64(1))
        yield keys


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns each suffix to a subtree by its shortest prefix not in ``crowded`` (the hot keys)."""

    n_trees: int
    crowded: np.ndarray

    def route(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the subtree ID of each suffix.

        A hot prefix that spans a full window cannot be split further, but is known to repeat. Its
        suffixes are marked ``settled`` in place and salted across all subtrees.
        """
        keys = np.zeros(len(suffixes), np.uint64)
        pending_idx = np.arange(len(suffixes))
        for prefixes in _iter_prefix_keys(suffixes):
            keys[pending_idx] = prefixes[pending_idx]
            pending_idx = pending_idx[isin_sorted(keys[pending_idx], self.crowded)]
        suffixes["settled"][pending_idx] = True
        keys[pending_idx] = mix64(keys[pending_idx] + pending_idx.view(np.uint64))
        return (keys % np.uint64(self.n_trees)).view(np.int64)


def _build_partitioner(
    segments: DataFrame, window: int, suffixes_per_tree: int
) -> _SuffixPartitioner:
    """Build a partitioner by sampling for hot prefixes. The sample affects only subtree sizes."""
    n_suffixes = segments.agg(F.sum("n_suffixes")).first()[0] or 0
    parallelism = min(
        get_shuffle_parallelism(segments.sparkSession),
        n_suffixes // _MIN_SUFFIXES_PER_TREE,
    )
    n_trees = max(1, parallelism, math.ceil(n_suffixes / suffixes_per_tree))
    hot_threshold = max(1, n_suffixes // (n_trees * _PREFIXES_PER_TREE))
    sample_fraction = min(1.0, _SAMPLED_PER_PREFIX / hot_threshold)

    def sample_prefixes(batches):
        rng = np.random.default_rng(0)
        for suffixes in _iter_suffixes(batches, window):
            sampled = suffixes[rng.random(len(suffixes)) < sample_fraction]
            yield pa.record_batch(
                {"prefix": np.concatenate([*_iter_prefix_keys(sampled)]).view(np.int64)}
            )

    counts = (
        segments.mapInArrow(sample_prefixes, "prefix bigint").groupBy("prefix").count()
    )
    hot_prefixes = stored(
        counts.filter(F.col("count") > max(1, hot_threshold * sample_fraction)),
        "crowded-prefixes",
    )
    if hot_prefixes.count() > _MAX_LONG_PREFIXES:
        hot_prefixes = hot_prefixes.orderBy(F.desc("count")).limit(_MAX_LONG_PREFIXES)
    hot_keys = column(hot_prefixes.select("prefix").toArrow(), "prefix")
    return _SuffixPartitioner(n_trees, np.sort(hot_keys.view(np.uint64)))


def _find_repeated_spans(
    segments: DataFrame, window: int, suffixes_per_tree: int
) -> DataFrame:
    """Return the repeated ``spans`` of each document that contains a repeated window."""
    partitioner = _build_partitioner(segments, window, suffixes_per_tree)
    n_trees = partitioner.n_trees
    partitioner_bc = broadcast(segments.sparkSession, partitioner)

    def partition_suffixes(batches):
        for suffixes in _iter_suffixes(batches, window):
            tree_ids = partitioner_bc.value.route(suffixes)
            yield _pack_records(suffixes, tree_ids)

    def partition_repeats_by_doc(packed: pa.Table) -> pa.Table:
        leaves = _find_repeated_leaves(_unpack_records(packed, _SUFFIX_DTYPE))
        doc_hashes = mix64(
            leaves["id"].astype(np.uint64) + leaves["variant"].astype(np.uint64)
        )
        return pa.table(
            _pack_records(leaves, (doc_hashes % np.uint64(n_trees)).view(np.int64))
        )

    def build_spans(packed: pa.Table) -> pa.Table:
        return _merge_windows(_unpack_records(packed, _LEAF_DTYPE), window)

    suffixes = segments.mapInArrow(partition_suffixes, _PACKED_RECORDS_SCHEMA)
    leaves = suffixes.groupBy("target").applyInArrow(
        partition_repeats_by_doc, _PACKED_RECORDS_SCHEMA
    )
    schema = "id bigint, variant int, spans array<struct<first: int, end: int>>"
    return leaves.groupBy("target").applyInArrow(build_spans, schema)


def _find_repeated_leaves(suffixes: np.ndarray) -> np.ndarray:
    """Build subtrees top-down and return the distinct leaves whose window is repeated.

    At each level, a node's suffixes are grouped by their next edge. An edge with a single suffix
    ends in a leaf and is pruned. The other groups become the internal nodes of the next level.
    """
    active_idx = np.flatnonzero(~suffixes["settled"])
    node_ids = np.zeros(len(active_idx), np.uint64)
    for labels in suffixes["path"].T:
        edges = node_ids << np.uint64(32) | labels[active_idx]
        order = np.argsort(edges)
        sizes = np.diff(find_run_starts(edges[order]), append=len(order))
        active_idx = active_idx[order[np.repeat(sizes > 1, sizes)]]
        node_ids = np.repeat(
            np.arange(np.count_nonzero(sizes > 1), dtype=np.uint64), sizes[sizes > 1]
        )
    leaves = _sort_leaves(
        suffixes["leaf"][np.append(active_idx, np.flatnonzero(suffixes["settled"]))]
    )
    return leaves[find_run_starts(*(leaves[name] for name in _LEAF_DTYPE.names))]


def _merge_windows(leaves: np.ndarray, window: int) -> pa.Table:
    """Merge each document's adjacent or overlapping repeated windows into spans."""
    leaves = _sort_leaves(leaves)
    doc_starts = find_run_starts(leaves["id"], leaves["variant"])
    is_span_start = np.diff(leaves["word"], prepend=0) > window
    is_span_start[doc_starts] = True
    first_idx = np.flatnonzero(is_span_start)
    last_idx = np.append(first_idx[1:], len(leaves)) - 1
    spans = pa.StructArray.from_arrays(
        [leaves["word"][first_idx], leaves["word"][last_idx] + np.int32(window)],
        ["first", "end"],
    )
    offsets = np.append(np.searchsorted(first_idx, doc_starts), len(first_idx)).astype(
        np.int32
    )
    doc_keys = {name: leaves[name][doc_starts] for name in DOC_KEY}
    return pa.table({**doc_keys, "spans": pa.ListArray.from_arrays(offsets, spans)})


def _sort_leaves(leaves: np.ndarray) -> np.ndarray:
    secondary_key = leaves["variant"].astype(np.int64) << 32 | leaves["word"]
    leaves = leaves[np.argsort(secondary_key)]
    return leaves[np.argsort(leaves["id"], kind="stable")]


def _pack_records(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Pack each partition's records into one binary value, which shuffles far faster than rows."""
    order = np.argsort(partition_ids, kind="stable")
    records, starts = records[order], find_run_starts(partition_ids[order])
    payloads = [
        records[start:end].tobytes() for start, end in pairwise([*starts, len(records)])
    ]
    return pa.record_batch(
        {
            "target": partition_ids[order[starts]],
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed["parcel"].to_pylist()), dtype)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove word spans, along with their trailing whitespace, from the text."""

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts, n_words, n_removed = [], [], []
        for row_slice, chunk in text_chunks(texts):
            words = Words(chunk)
            text_idx, first, end = _flatten_word_ranges(span_lists[row_slice], words)
            next_word_starts = np.append(words.starts, len(words.raw))[end]
            byte_ranges = (
                np.stack([words.starts[first], next_word_starts])
                - words.text_starts[text_idx]
            )
            split_offsets = [[0] for _ in chunk]
            for row_idx, span in zip(
                text_idx.tolist(), byte_ranges.T.tolist(), strict=True
            ):
                split_offsets[row_idx] += span
            for raw_text, offsets in zip(chunk, split_offsets, strict=True):
                keep_ranges = zip(
                    offsets[0::2], [*offsets[1::2], len(raw_text)], strict=True
                )
                cleaned_texts.append(
                    b"".join(raw_text[start:stop] for start, stop in keep_ranges)
                )
            n_words.append(words.counts)
            n_removed.append(
                np.bincount(text_idx, end - first, len(chunk)).astype(np.int64)
            )
        null_mask = texts.is_null().to_numpy(zero_copy_only=False)
        cleaned_texts = pa.array(cleaned_texts, pa.binary(), mask=null_mask).view(
            pa.string()
        )
        return pa.StructArray.from_arrays(
            [cleaned_texts, np.concatenate(n_words), np.concatenate(n_removed)],
            ["text", "n_words", "n_removed"],
        )

    return remove_spans_udf(text, spans)
