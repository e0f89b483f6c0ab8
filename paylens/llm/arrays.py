"""Small NumPy and Arrow idioms for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Where each of several stretches starts if they are laid end to end, and where all end."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(firsts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(first, first + count)`` for each pair, end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(firsts - offsets[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them in any column, the first row included."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def window_coverage_mask(firsts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of that width that starts at one of ``firsts``."""
    reach = np.zeros(size, np.int64)
    reach[firsts] = firsts + width
    return np.maximum.accumulate(reach) > np.arange(size)


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def column(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return rows[name].to_numpy(zero_copy_only=False)


def collect_partition(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition whose size the caller has bounded; None if it has no row."""
    filled = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(filled) if filled else None
