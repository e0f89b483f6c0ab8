"""An inverted index with BM25 weights, searched by block-max WAND (Ding and Suel, 2011).

The search is vectorized across all queries in a batch, using arrays of cursors.
"""

import numpy as np

from paylens.llm.arrays import isin_sorted, concat_ranges, find_run_starts

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 16

_ROUNDING_TOLERANCE = 1e-6

# A prefilter with at least 2^3 slots per indexed term rejects most absent terms.
_EXTRA_FILTER_BITS = 3


def bm25_weights(
    term_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    relative_lengths: np.ndarray,
    n_items: int,
) -> np.ndarray:
    """Compute BM25 term weights. Item lengths are relative to the mean over all items."""
    idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (
        idf * term_freqs * (K1 + 1) / (term_freqs + K1 * (1 - B + B * relative_lengths))
    )


class InvertedIndex:
    """An index of ``(term, item, weight)`` postings, with the maximum weight per term and block.

    Terms are 64-bit fingerprints, item ids start at 0, and ``(term, item)`` pairs must be unique.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ):
        order = np.lexsort((items, terms))
        terms = terms[order]
        self._items = items[order]
        self._weights = weights[order]
        self._starts = find_run_starts(terms)
        sizes = np.diff(self._starts, append=len(terms))
        self._terms, self._ends = terms[self._starts], self._starts + sizes
        self._no_item = int(items.max(initial=0)) + 1
        self._keys = self._key(np.repeat(np.arange(len(sizes)), sizes), self._items)
        self._term_max = np.maximum.reduceat(self._weights, self._starts)

        is_block_start = concat_ranges(0, sizes) % block_size == 0
        self._block_of = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(
            self._weights, np.flatnonzero(is_block_start)
        )
        self._block_last = np.maximum.reduceat(
            self._items, np.flatnonzero(is_block_start)
        )

        bits = len(self._terms).bit_length() + _EXTRA_FILTER_BITS
        self._filter = np.zeros(1 << bits, bool)
        self._shift = np.uint64(64 - bits)
        self._filter[self._terms >> self._shift] = True

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the fingerprints found in the index."""
        matches = np.flatnonzero(self._filter[terms >> self._shift])
        matches = matches[isin_sorted(terms[matches], self._terms)]
        return matches, np.searchsorted(self._terms, terms[matches])

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every ``(query, item, score)`` whose score meets a positive threshold.

        ``query`` and ``term`` are parallel arrays of query ids and term ids.
        Duplicate terms within a query count once.
        """
        threshold -= _ROUNDING_TOLERANCE
        pairs = np.sort(query * len(self._terms) + term)
        query, term = np.divmod(pairs[find_run_starts(pairs)], max(len(self._terms), 1))
        cursor = self._starts[term]
        hits = [(query[:0], query[:0], np.empty(0))]
        while len(query):
            order = np.argsort(self._key(query, self._items[cursor]))
            query = query[order]
            term = term[order]
            cursor = cursor[order]
            pivot = self._pivots(query, term, cursor, threshold)
            active = pivot < self._no_item
            query = query[active]
            term = term[active]
            cursor = cursor[active]
            pivot = pivot[active]
            new_hits, target = self._try_pivots(query, term, cursor, pivot, threshold)
            hits.append(new_hits)
            to_advance = np.flatnonzero(self._items[cursor] < target)
            cursor[to_advance] = self._seek(term[to_advance], target[to_advance])
            in_bounds = cursor < self._ends[term]
            query = query[in_bounds]
            term = term[in_bounds]
            cursor = cursor[in_bounds]
        return tuple(np.concatenate(part) for part in zip(*hits, strict=True))

    def _pivots(self, query, term, cursor, threshold: float) -> np.ndarray:
        """Return, per cursor, its query's first item whose upper bound meets the threshold."""
        starts = find_run_starts(query)
        sizes = np.diff(starts, append=len(query))
        upper_bounds = np.cumsum(self._term_max[term])
        upper_bounds -= np.repeat(
            upper_bounds[starts] - self._term_max[term[starts]], sizes
        )
        candidates = np.where(
            upper_bounds >= threshold, self._items[cursor], self._no_item
        )
        return np.repeat(np.minimum.reduceat(candidates, starts), sizes)

    def _try_pivots(
        self, query, term, cursor, pivot, threshold: float
    ) -> tuple[tuple, np.ndarray]:
        """Score pivots that pass the block-max check. Return hits and each cursor's next target.

        If the block maxima sum to less than the threshold, no item can qualify until a block ends
        or another term contributes, so the cursors skip ahead to that point.
        """
        starts = find_run_starts(query)
        sizes = np.diff(starts, append=len(query))
        past_pivot = self._items[cursor] > pivot
        posting = self._seek(term, pivot)
        contributes = ~past_pivot & (posting < self._ends[term])
        posting = np.where(contributes, posting, cursor)
        block = self._block_of[posting]

        is_candidate = (
            np.add.reduceat(self._block_max[block] * contributes, starts) >= threshold
        )
        to_score = np.flatnonzero(
            np.repeat(is_candidate, sizes) & (self._items[posting] == pivot)
        )
        query_index = np.searchsorted(starts, to_score, "right") - 1
        scores = np.bincount(query_index, self._weights[posting[to_score]], len(starts))
        hit = scores >= threshold

        boundaries = np.where(past_pivot, self._items[cursor], self._no_item)
        boundaries = np.where(contributes, self._block_last[block] + 1, boundaries)
        target = np.where(
            is_candidate, pivot[starts] + 1, np.minimum.reduceat(boundaries, starts)
        )
        return (query[starts][hit], pivot[starts][hit], scores[hit]), np.repeat(
            target, sizes
        )

    def _seek(self, term: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Find each term's first posting at or after ``item``, or the end of its posting list."""
        return np.searchsorted(self._keys, self._key(term, item))

    def _key(self, major: np.ndarray, item: np.ndarray) -> np.ndarray:
        return major * (self._no_item + 1) + item
