"""Best-fit decreasing bin packing on a length histogram, using a segment tree of free capacities.

Follows Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024. Items of equal length
are interchangeable, as are adjacent bins with equal free capacity. Each tree query therefore
assigns a whole run of items, with the same result as assigning them individually, so the running
time depends on the bin capacity but not on the number of items.
"""

from collections.abc import Mapping
from typing import NamedTuple


class Run(NamedTuple):
    """Equal-length items ``[first, end)`` assigned to consecutive bins, ``per_bin`` items each."""

    length: int
    first: int
    end: int
    first_bin: int
    per_bin: int
    used: int


class OpenBins:
    """Ranges of open bins, indexed by free capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._rows: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_capacity: int, bins: range) -> None:
        """Add a range of bins to the index, ignoring empty ranges and full bins."""
        if free_capacity and bins:
            self._rows[free_capacity].append(bins)
            self._refresh(free_capacity)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a bin range with the smallest free capacity that fits ``length``."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_capacity = node - self._leaves
        bins = self._rows[free_capacity].pop()
        self._refresh(free_capacity)
        return free_capacity, bins

    def _refresh(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._most_room[node] = free_capacity if self._rows[free_capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Assign ``counts[length]`` items of each length to their best-fit bins, longest first."""
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    open_bins, runs = OpenBins(capacity), []
    open_bins.add(capacity, range(sum(counts.values())))
    for length in sorted(counts, reverse=True):
        n_assigned = 0
        while n_remaining := counts[length] - n_assigned:
            free_capacity, bins = open_bins.take_tightest(length)
            # Once a bin receives an item, it remains the best fit until no more items fit.
            per_bin = min(free_capacity // length, n_remaining)
            assigned_bins = bins[: n_remaining // per_bin]
            end = n_assigned + per_bin * len(assigned_bins)
            runs.append(
                Run(
                    length,
                    n_assigned,
                    end,
                    assigned_bins[0],
                    per_bin,
                    capacity - free_capacity,
                )
            )
            open_bins.add(free_capacity, bins[len(assigned_bins) :])
            open_bins.add(free_capacity - per_bin * length, assigned_bins)
            n_assigned = end
    return runs
