"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, using word bigrams as terms. Every passage of every document
is used as a query. Items that score above their threshold are retrieved as candidates, and their
question and answer are verified separately against the full document. Matching ignores case and
punctuation.

The index is broadcast, so the search does not shuffle documents. A benchmark too large for one
index is split into shards. Shards share global statistics, so sharding does not affect results.

A null text, question or answer is treated as empty. An item is detectable if its question has at
least two words or its answer has at least ``piece_words``. Items are deduplicated. Duplicate
document rows all get the same result, and documents with a null id get a result too. Texts are
never truncated. An empty benchmark produces no leaks, and empty input produces no rows. Extra
columns are preserved unless an output column has the same name.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylens.llm.arrays import (
    column,
    window_coverage_mask,
    isin_sorted,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
)
from paylens.llm.bm25 import InvertedIndex, bm25_weights
from paylens.llm.documents import DOC_KEY, to_keyed_rows, from_keyed_rows
from paylens.llm.storage import broadcast, stored
from paylens.llm.words import Words, text_chunks
from paylens.operators.joins import balanced_join, shuffle_join

SHARD_BYTES = 16 << 20

_TERM_WORDS = 2
_BYTES_PER_ITEM = 16
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_SEPARATORS = bytes(byte for byte in range(128) if byte not in _ALPHANUMERIC)
_SEPARATORS_BEYOND_ASCII = r"[^\x00-\x7F\pL\pN\pM]"
_ANSWER_LABEL = r"(?im)\bAnswer\s*:|^A:|^####"
_LEAK_SCHEMA = (
    "id bigint, variant int, doc_id bigint, item_id bigint, "
    "score double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Settings for candidate retrieval and leak verification.

    Passages are ``passage_words`` words long and overlap by 50%. An item's retrieval threshold is
    the minimum score of any *piece* (``piece_words`` consecutive words), so a document that quotes
    a full piece is guaranteed to retrieve it. The *overlap* of a question or answer is the fraction
    of its words covered by n-grams of length ``match_words`` that also occur in the document. A
    candidate is a leak if its question overlap is at least ``min_overlap``, or if the document
    contains ``run_words`` consecutive words of the question or answer. If the question is shorter
    than a piece, its answer, when present, must also reach ``min_overlap``.
    """

    passage_words: int = 128
    piece_words: int = 8
    match_words: int = 4
    run_words: int = 13
    min_overlap: float = 0.5

    def __post_init__(self):
        if (
            not _TERM_WORDS
            <= self.piece_words
            <= min(self.run_words, self.passage_words // 2)
        ):
            raise ValueError(
                "A piece has at least two words, and fits a run and half a passage."
            )


def split_answers(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer`` at a label such as ``Answer:``, if any."""
    parts = F.split("text", _ANSWER_LABEL, 2)
    return benchmark.select(
        "item_id", F.get(parts, 0).alias("question"), F.get(parts, 1).alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. The output has ``doc_id``,
    ``item_id``, the highest passage BM25 ``score``, ``question_overlap`` and ``answer_overlap``.
    An overlap is null if that part of the item is missing.
    """
    return (
        _find_keyed_leaks(to_keyed_rows(docs), items, criteria, shard_bytes)
        .distinct()
        .drop(*DOC_KEY)
    )


def flag_documents(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add ``contaminated``, ``n_leaked_items``, and the maximum question and answer overlaps."""
    joined_df = _join_leak_stats(to_keyed_rows(docs), items, criteria)
    return from_keyed_rows(
        joined_df,
        docs,
        contaminated=F.col("n_items").isNotNull(),
        n_leaked_items=F.coalesce("n_items", F.lit(0)),
        question_overlap=F.coalesce("question_overlap", F.lit(0.0)),
        answer_overlap=F.coalesce("answer_overlap", F.lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no leaked benchmark items."""
    joined_df = _join_leak_stats(to_keyed_rows(docs), items, criteria)
    return from_keyed_rows(joined_df.where(F.col("n_items").isNull()), docs)


def _join_leak_stats(
    keyed_df: DataFrame, items: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    leaks = _find_keyed_leaks(keyed_df, items, criteria, SHARD_BYTES).distinct()
    max_overlaps = (
        F.max(name).alias(name) for name in ("question_overlap", "answer_overlap")
    )
    leak_stats = leaks.groupBy(*DOC_KEY).agg(
        F.count("*").alias("n_items"), *max_overlaps
    )
    return balanced_join(
        keyed_df, stored(leak_stats, "leaking-documents"), DOC_KEY, "left"
    )


def _find_keyed_leaks(
    keyed_df: DataFrame, items: DataFrame, criteria: LeakCriteria, shard_bytes: int
) -> DataFrame:
    def sanitize(name: str) -> Column:
        return F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)

    items = items.select(
        F.col("item_id").cast("bigint"), sanitize("question"), sanitize("answer")
    )
    items = stored(
        items.distinct().withColumn("terms", _terms_column()), "benchmark-items"
    )
    n_items, n_terms, n_bytes = items.agg(
        F.count("*"),
        F.sum(F.size("terms")),
        F.sum(F.octet_length(F.concat("question", "answer"))),
    ).first()
    n_shards = max(
        1, math.ceil(((n_bytes or 0) + _BYTES_PER_ITEM * n_items) / shard_bytes)
    )
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "question", "answer"), n_shards)
    )
    postings = items.select("shard", F.explode(F.array_distinct("terms")).alias("term"))
    doc_freqs = postings.groupBy("term").count()
    texts = keyed_df.select(
        *DOC_KEY, F.col("row.doc_id").cast("bigint").alias("doc_id"), sanitize("text")
    )

    shard_results = []
    for shard_id in range(n_shards):
        in_shard = F.col("shard") == shard_id
        terms = postings.where(in_shard).select("term").distinct()
        shard = _Shard(
            items.where(in_shard).select("item_id", "question", "answer").toArrow(),
            shuffle_join(doc_freqs, terms, ["term"]).toArrow(),
            n_items,
            (n_terms or 1) / max(n_items, 1),
            criteria,
        )
        shard_results.append(_search_shard(texts, shard))
    return reduce(DataFrame.union, shard_results)


def _search_shard(texts: DataFrame, shard: "_Shard") -> DataFrame:
    broadcast_shard = broadcast(texts.sparkSession, shard)
    schema = to_arrow_schema(StructType.fromDDL(_LEAK_SCHEMA))

    def search_partition(batches):
        for batch in batches:
            for row_slice, chunk in text_chunks(_normalise_texts(batch["text"])):
                leaks = list(broadcast_shard.value.leaks_in(Words(chunk, _SEPARATORS)))
                if leaks:
                    text_indices, *leak_columns = zip(*leaks, strict=True)
                    id_columns = (
                        batch[row_slice]
                        .select([*DOC_KEY, "doc_id"])
                        .take(list(text_indices))
                        .columns
                    )
                    yield pa.record_batch([*id_columns, *leak_columns], schema=schema)

    leaks = stored(texts.mapInArrow(search_partition, _LEAK_SCHEMA), "leaks")
    broadcast_shard.destroy()
    return leaks


def _normalise_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), _SEPARATORS_BEYOND_ASCII, " "
    )


def _tokenize_items(questions: pa.Array, answers: pa.Array) -> Words:
    """Tokenize items, with item ``i``'s question at index ``2 * i`` and answer at ``2 * i + 1``."""
    parts = (
        _normalise_texts(part).cast(pa.large_binary()).to_pylist()
        for part in (questions, answers)
    )
    return Words(
        [part for item in zip(*parts, strict=True) for part in item], _SEPARATORS
    )


def _terms_column() -> Column:
    @F.arrow_udf("array<bigint>")
    def extract_terms(questions: pa.Array, answers: pa.Array) -> pa.Array:
        words = _tokenize_items(questions, answers)
        starts = words.window_starts(_TERM_WORDS)
        offsets = np.searchsorted(starts, words.bounds[::2]).astype(np.int32)
        fingerprints = words.fingerprints(starts, _TERM_WORDS)
        return pa.ListArray.from_arrays(offsets, fingerprints.view(np.int64))

    return extract_terms("question", "answer")


class _Shard:
    """A subset of the benchmark items, with their tokens and BM25 index."""

    def __init__(
        self,
        items: pa.Table,
        doc_freqs: pa.Table,
        n_items: int,
        avg_item_length: float,
        criteria: LeakCriteria,
    ):
        self._criteria = criteria
        self._item_ids = items["item_id"].to_pylist()
        self._words = words = _tokenize_items(items["question"], items["answer"])
        starts = words.window_starts(_TERM_WORDS)
        terms = words.fingerprints(starts, _TERM_WORDS)
        item_idx = words.text_of[starts] // 2

        order = np.lexsort((terms, item_idx))
        run_starts = find_run_starts(item_idx[order], terms[order])
        posting_idx = order[run_starts]
        term_freqs = np.diff(run_starts, append=len(order))
        doc_freqs = doc_freqs.sort_by("term")
        term_idx = np.searchsorted(
            column(doc_freqs, "term"), terms[posting_idx].view(np.int64)
        )
        relative_lengths = (
            np.bincount(item_idx)[item_idx[posting_idx]] / avg_item_length
        )
        weights = bm25_weights(
            term_freqs, column(doc_freqs, "count")[term_idx], relative_lengths, n_items
        )

        # Split each term's weight across its occurrences to avoid double counting within a piece.
        occurrence_weights = np.empty(len(order))
        occurrence_weights[order] = np.repeat(weights / term_freqs, term_freqs)
        self._thresholds = self._weakest_pieces(occurrence_weights)
        self._index = InvertedIndex(
            terms[posting_idx],
            item_idx[posting_idx],
            weights / self._thresholds[item_idx[posting_idx]],
        )

    def _weakest_pieces(self, weights: np.ndarray) -> np.ndarray:
        """Return the minimum piece score per item. A short question counts as a single piece."""
        n_terms = np.maximum(self._words.counts - _TERM_WORDS + 1, 0)
        widths = np.full(len(n_terms), self._criteria.piece_words - _TERM_WORDS + 1)
        widths[::2] = np.clip(n_terms[::2], 1, widths[::2])
        n_pieces = np.maximum(n_terms - widths + 1, 0)
        part_idx = np.repeat(np.arange(len(n_terms)), n_pieces)
        starts = concat_ranges(counts_to_offsets(n_terms)[:-1], n_pieces)
        prefix_sums = np.concatenate(([0.0], np.cumsum(weights)))
        min_scores = np.full(len(self._item_ids), np.inf)
        np.minimum.at(
            min_scores,
            part_idx // 2,
            prefix_sums[starts + widths[part_idx]] - prefix_sums[starts],
        )
        return min_scores

    def leaks_in(self, words: Words) -> Iterator[tuple]:
        """Yield ``(text_idx, item_id, score, question_overlap, answer_overlap)`` per verified leak."""
        criteria = self._criteria
        for text_idx, scores in self._retrieve(words).items():
            document = _Document(words, text_idx)
            for item_idx, score in scores.items():
                question_idx, answer_idx = parts = (2 * item_idx, 2 * item_idx + 1)
                overlaps = [self._overlap(part, document) for part in parts]
                meets_min_overlap = [
                    (overlap or 0) >= criteria.min_overlap for overlap in overlaps
                ]
                answer_optional = (
                    self._words.counts[question_idx] >= criteria.piece_words
                    or not self._words.counts[answer_idx]
                )
                if (
                    meets_min_overlap[0] and (answer_optional or meets_min_overlap[1])
                ) or any(
                    document.has(self._words, part, criteria.run_words).any()
                    for part in parts
                ):
                    yield text_idx, self._item_ids[item_idx], score, *overlaps

    def _retrieve(self, words: Words) -> dict[int, dict[int, float]]:
        """Map each text to its candidate items and their highest scores across its passages."""
        stride = self._criteria.passage_words // 2
        passage_offsets = counts_to_offsets(words.counts // stride + 1)
        starts = words.window_starts(_TERM_WORDS)
        matched, term_idx = self._index.look_up(words.fingerprints(starts, _TERM_WORDS))
        text_idx = words.text_of[starts[matched]]
        stride_idx = (starts[matched] - words.bounds[text_idx]) // stride
        query_ids = np.concatenate([stride_idx, (stride_idx - 1).clip(0)]) + np.tile(
            passage_offsets[text_idx], 2
        )
        passage_idx, item_idx, scores = self._index.search(
            query_ids, np.tile(term_idx, 2), threshold=1.0
        )

        best_scores: dict[int, dict[int, float]] = {}
        text_idx = np.searchsorted(passage_offsets, passage_idx, "right") - 1
        for hit in np.argsort(scores):
            best_scores.setdefault(text_idx[hit], {})[item_idx[hit]] = (
                scores[hit] * self._thresholds[item_idx[hit]]
            )
        return best_scores

    def _overlap(self, part_idx: int, document: "_Document") -> float | None:
        n_words = self._words.counts[part_idx]
        if not n_words:
            return None
        width = min(self._criteria.match_words, n_words)
        matches = np.flatnonzero(document.has(self._words, part_idx, width))
        return window_coverage_mask(matches, width, n_words).mean()


class _Document:
    """N-gram lookup for a single text, caching the sorted n-grams for each requested width."""

    def __init__(self, words: Words, text: int):
        self._words = words
        self._text = text
        self._windows = {}

    def has(self, other_words: Words, text: int, width: int) -> np.ndarray:
        """Return a mask of the other text's n-grams that also occur in this document."""
        if width not in self._windows:
            self._windows[width] = np.sort(self._words.windows_of(self._text, width))
        return isin_sorted(other_words.windows_of(text, width), self._windows[width])
