"""Bin packing for a histogram of lengths, using the configuration linear program (LP).

A configuration is a way to fill one bin. The LP chooses how often to use each, so that all items are covered
with the fewest bins. It is solved by multiplicative weights: every size has a price, a knapsack solver finds the
highest-value configuration, and the prices of the sizes it covers are reduced. The fractional solution is then
rounded to integer bin counts. Time and memory depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

# The item lengths in one bin, in descending order.
Configuration = tuple[int, ...]

_LEARNING_RATE = 0.05
_RATIO_TOLERANCE = 1 + 1e-9


def pack_histogram(
    histogram: Mapping[int, int],
    capacity: int,
    n_classes: int = 512,
    max_steps: int = 3000,
    tolerance: float = 0.005,
) -> dict[Configuration, int]:
    """Return the number of bins per configuration, packing every item in ``histogram`` exactly once.

    For the LP, adjacent lengths are grouped into at most ``n_classes`` classes, each sized by its longest member.
    The solver stops within ``tolerance`` of the optimum, or after ``max_steps`` iterations.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and the capacity of {capacity}")
    size_classes = defaultdict(list)
    for length in sorted(set(histogram) - {capacity}):
        size_classes[(length - 1) * n_classes // capacity].append(length)
    sizes = np.array([lengths[-1] for lengths in size_classes.values()])
    demands = np.array(
        [
            sum(histogram[length] for length in lengths)
            for lengths in size_classes.values()
        ],
        float,
    )
    solution = (
        solve(sizes, demands, capacity, max_steps, tolerance) if size_classes else {}
    )
    return round_to_bins(solution, histogram, capacity)


def solve(
    sizes: np.ndarray,
    demands: np.ndarray,
    capacity: int,
    max_steps: int,
    tolerance: float,
) -> dict[Configuration, float]:
    """Solve the LP for fractional bin counts that cover ``demands``. ``sizes`` must be in ascending order."""
    solution: dict[Configuration, float] = defaultdict(float)
    coverage = np.zeros(len(sizes))
    n_bins = lower_bound = 0.0
    for _ in range(max_steps):
        prices = sizes * np.exp(-_LEARNING_RATE * (coverage - coverage.min()))
        item_counts = solve_knapsack(sizes, prices, capacity)
        # The prices are a feasible dual solution once scaled so that no bin's value exceeds 1.
        lower_bound = max(lower_bound, prices @ demands / (prices @ item_counts))
        step = 1 / np.max(item_counts / demands)
        solution[tuple(np.repeat(sizes, item_counts)[::-1].tolist())] += step
        coverage += step * item_counts / demands
        n_bins += step
        if n_bins <= (1 + tolerance) * lower_bound * coverage.min():
            break
    return {
        configuration: count / max(coverage.min(), 1)
        for configuration, count in solution.items()
    }


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the item count per size. ``sizes`` must be ascending."""
    best_values = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        # Binary splitting (1, 2, 4, ... copies) covers every count. Skip items dominated by smaller ones.
        while size <= capacity and price > best_values[size] * _RATIO_TOLERANCE:
            np.maximum(
                best_values[size:], best_values[:-size] + price, out=best_values[size:]
            )
            size, price = 2 * size, 2 * price
    item_counts = np.zeros(len(sizes), int)
    free = capacity
    while n_candidates := np.searchsorted(sizes, free, "right"):
        index = np.argmax(
            prices[:n_candidates] + best_values[free - sizes[:n_candidates]]
        )
        item_counts[index] += 1
        free -= sizes[index]
    return item_counts


def round_to_bins(
    solution: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Round a fractional solution over size classes to integer bin counts over actual lengths.

    Configurations are processed longest first, carrying the rounding error forward. Each slot in a bin is
    filled by best fit. The few items remaining after rounding are packed by best fit alone.
    """
    remaining = _RemainingItems(histogram)
    bin_counts = Counter()
    carry = 0.0
    for configuration in sorted(solution, reverse=True):
        carry += solution[configuration]
        while carry > 0.5 and remaining.lengths:
            lengths = remaining.best_fit(configuration, capacity)
            n_bins = remaining.take(lengths, round(carry))
            bin_counts[lengths] += n_bins
            carry -= n_bins
    while remaining.lengths:
        lengths = remaining.best_fit((), capacity)
        bin_counts[lengths] += remaining.take(lengths, remaining.counts[lengths[0]])
    return dict(bin_counts)


class _RemainingItems:
    """Items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def best_fit(self, slots: Configuration, capacity: int) -> Configuration:
        """Fill each slot with the longest item that leaves space for later slots, then fill the rest greedily.

        The second-to-last slot, unless it is the first, prefers an item that lets another fill the bin exactly.
        """
        selected, free, reserved = Counter(), capacity, sum(slots)
        for slot_size in slots:
            reserved -= slot_size
            length = next(self._fitting(free - reserved, selected), 0)
            if selected and reserved == slots[-1]:
                candidates = self._fitting(length, selected)
                length = next(
                    (
                        x
                        for x in candidates
                        if self._spare(free - x, selected) > (2 * x == free)
                    ),
                    length,
                )
            if length:
                selected[length] += 1
                free -= length
        while length := next(self._fitting(free, selected), 0):
            selected[length] += 1
            free -= length
        return tuple(sorted(selected.elements(), reverse=True))

    def take(self, lengths: Configuration, max_bins: int) -> int:
        """Remove the items for up to ``max_bins`` bins of this configuration and return the number of bins filled."""
        required = Counter(lengths)
        n_bins = min(
            max_bins,
            *(self.counts[length] // count for length, count in required.items()),
        )
        for length, count in required.items():
            self.counts[length] -= n_bins * count
            if not self.counts[length]:
                self.lengths.remove(length)
        return n_bins

    def _fitting(self, max_length: int, selected: Counter) -> Iterator[int]:
        """Iterate over the available lengths up to ``max_length``, in descending order."""
        lengths = (
            self.lengths[index]
            for index in reversed(range(bisect_right(self.lengths, max_length)))
        )
        return (length for length in lengths if self._spare(length, selected))

    def _spare(self, length: int, selected: Counter) -> int:
        return self.counts[length] - selected[length]
