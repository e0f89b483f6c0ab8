"""Compute a bin-packing plan from a histogram of chunk lengths, using linear grouping.

Implements the scheme of Fernandez de la Vega and Lueker (1981). The input has one entry per
possible length, and identical sequences share a layout in the output. Time and memory therefore
depend on the sequence capacity, not on the size of the corpus.
"""

import bisect
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 40
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Layout:
    """A layout shared by ``count`` sequences, with its chunks as ``(length, copies)`` pairs."""

    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def tokens(self) -> int:
        return sum(length * copies for length, copies in self.contents)


def plan_layouts(
    histogram: np.ndarray, groups: int, small_share: float
) -> list[Layout]:
    """Return layouts with exactly ``histogram[n]`` slots of length ``n`` in total.

    The last index of the histogram is the sequence capacity.

    1. Sort lengths above ``small_share`` of the capacity and split them into ``groups`` groups with
       equal chunk counts. Round each length up to the maximum of its group.
    2. Solve a linear programme for how often to use each configuration of the rounded sizes.
    3. Replace the rounded sizes with the actual lengths, which are guaranteed to fit.
    4. Use best fit to add the small chunks and those left over from rounding the solution down.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    large_lengths = np.arange(capacity - 1, int(capacity * small_share), -1)
    large_lengths = large_lengths[remaining[large_lengths] > 0]
    layouts = []
    if len(large_lengths):
        cum_counts = np.cumsum(remaining[large_lengths])
        sizes, starts = _round_up_lengths(large_lengths, cum_counts, groups)
        demand = np.diff(starts, append=cum_counts[-1])
        configurations, usage = optimise_configurations(sizes, demand, capacity)
        layouts = _assign_actual_lengths(
            configurations, usage, starts, large_lengths, cum_counts
        )
    for layout in layouts:
        for length, copies in layout.contents:
            remaining[length] -= layout.count * copies
    return _pack_best_fit(layouts, remaining)


def _round_up_lengths(
    lengths: np.ndarray, cum_counts: np.ndarray, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the chunks by descending length and return each rounded size and its start index."""
    total = int(cum_counts[-1])
    starts = np.arange(0, total, -(-total // groups))
    sizes = lengths[np.searchsorted(cum_counts, starts, "right")]
    is_new_size = np.diff(sizes, prepend=-1) != 0
    return sizes[is_new_size], starts[is_new_size]


def optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the cutting-stock LP relaxation to meet the demand with few sequences.

    Returns the configurations (rows of chunk counts per size) and their fractional usage counts.
    Uses the simplex method with column generation (Gilmore and Gomory, 1961). The solution stays
    feasible after every pivot, so hitting the pivot limit can only result in extra sequences.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / (capacity // sizes))
    # Equal demands create ties that can make the simplex cycle. A small perturbation breaks them.
    usage = inverse @ (
        demand / demand.sum() * (1 + 1e-7 * np.random.default_rng(0).random(n))
    )
    pivots = 0
    while pivots < _PIVOTS_PER_SIZE * n:
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        gains = candidates @ dual_prices - 1
        if gains.max() < _CONVERGENCE_TOLERANCE:
            break
        min_gain = gains.max() / 4
        while gains.max() >= min_gain and pivots < _PIVOTS_PER_SIZE * n:
            entering = candidates[gains.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = inverse[:, nonzero] @ entering[nonzero]
            ratios = np.where(
                direction > _TOLERANCE, usage / direction.clip(_TOLERANCE), np.inf
            )
            leaving = ratios.argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            step = ratios[leaving]
            inverse -= np.outer(direction, pivot_row)
            usage = (usage - step * direction).clip(0)
            inverse[leaving], usage[leaving], basis[leaving] = pivot_row, step, entering
            gains -= gains.max() * (candidates @ pivot_row)
            pivots += 1
    return basis, (inverse @ demand).clip(0)


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residual = capacities[:, None] - sizes
        values = np.where(
            residual >= 0, best_value[residual.clip(0)] + dual_prices, 0.0
        )
        best_value[capacities] = values.max(axis=1).clip(0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        item = last_item[free_space[unfilled]]
        configurations[unfilled, item] += 1
        free_space[unfilled] -= sizes[item]
    return configurations


def _assign_actual_lengths(
    configurations: np.ndarray,
    usage: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    cum_counts: np.ndarray,
) -> list[Layout]:
    """Round usage down and fill each configuration with the next actual lengths of its groups."""
    cursors = starts.copy()
    ends = np.append(starts[1:], cum_counts[-1])
    layouts = []
    for configuration, n_uses in zip(configurations, usage, strict=True):
        used = np.flatnonzero(configuration)
        count = min(
            int(n_uses + 1e-6),
            int(((ends - cursors)[used] // configuration[used]).min()),
        )
        slot_starts = []
        for group in np.repeat(used, configuration[used]):
            slot_starts.append(cursors[group])
            cursors[group] += count
        slot_starts = np.array(slot_starts)
        # Consecutive sequences share a layout until one of their slots advances to the next length.
        changes = (cum_counts[:, None] - slot_starts).ravel()
        boundaries = np.unique([0, count, *changes[(changes > 0) & (changes < count)]])
        for start, end in pairwise(boundaries.tolist()):
            assigned = lengths[
                np.searchsorted(cum_counts, slot_starts + start, "right")
            ]
            layouts.append(
                Layout(end - start, tuple((length, 1) for length in assigned.tolist()))
            )
    return layouts


def _pack_best_fit(layouts: list[Layout], histogram: np.ndarray) -> list[Layout]:
    """Add each chunk, longest first, to the fullest sequence it fits in (best-fit decreasing)."""
    capacity = len(histogram) - 1
    layouts_by_free_space: dict[int, list[Layout]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_layout(layout: Layout) -> None:
        if layout.count and layout.contents:
            free_space = capacity - layout.tokens()
            if not layouts_by_free_space[free_space]:
                bisect.insort(free_spaces, free_space)
            layouts_by_free_space[free_space].append(layout)

    def pop_best_fit(length: int, n_chunks: int) -> Layout:
        idx = bisect.bisect_left(free_spaces, length)
        if idx == len(free_spaces):
            return Layout(n_chunks)
        candidates = layouts_by_free_space[free_spaces[idx]]
        if len(candidates) == 1:
            del free_spaces[idx]
        return candidates.pop()

    for layout in layouts:
        add_layout(layout)
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            layout = pop_best_fit(length, remaining)
            copies = min((capacity - layout.tokens()) // length, remaining)
            count = min(layout.count, remaining // copies)
            add_layout(Layout(count, (*layout.contents, (length, copies))))
            add_layout(Layout(layout.count - count, layout.contents))
            remaining -= count * copies
    return [
        layout
        for free_space in free_spaces
        for layout in layouts_by_free_space[free_space]
    ]
