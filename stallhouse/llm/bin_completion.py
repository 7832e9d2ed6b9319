"""Bin packing by bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing"), run within a single task."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, islice

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that has enough free space."""
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        free_space, items = capacity, []
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        items.append(size)
        bins_by_free_space[free_space - size].append(items)
        free_space_mask |= 1 << free_space - size
    return [tuple(items) for bins in bins_by_free_space.values() for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste.

    Waste is the free space next to large items that small items could not fill even if they could be split.
    """
    supply = [0] * (capacity + 1)
    demand = [0] * (capacity + 1)
    for size in sizes:
        if 2 * size > capacity:
            demand[capacity - size] += capacity - size
        else:
            supply[size] += size
    waste = shortfall = 0
    for available, required in zip(supply, demand):
        shortfall += required - available
        waste = max(waste, shortfall)
    return -(-(sum(sizes) + waste) // capacity)


def complete_bins(
    sizes: Sequence[int], capacity: int, effort: int = 2_000
) -> list[Bin]:
    """Pack items of size 1 to ``capacity``, minimising the bin count with a budgeted branch-and-bound search.

    The search fills one bin at a time, starting with the largest remaining item, and branches on its undominated
    completions. A branch is pruned once it wastes too much space to beat the incumbent, initially the best-fit
    decreasing solution. Each search may examine ``len(sizes) + effort`` completions; if it finishes under that budget,
    the result is optimal.

    Trying the fullest completions first can exhaust the small items too early, so a search that runs out of budget
    restarts with a higher waste tolerance for completions that use large items.
    """
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    for tolerance in sorted({0, capacity // 128, capacity // 32, capacity // 8}):
        remaining = _RemainingItems(sizes, capacity, len(sizes) + effort, tolerance)
        best = _branch_and_bound(best, lower_bound, remaining, capacity)
        if len(best) == lower_bound or remaining.fillings_left > 0:
            break
    return best


def _branch_and_bound(
    best: list[Bin], lower_bound: int, remaining: _RemainingItems, capacity: int
) -> list[Bin]:
    path: list[tuple[Bin, int]] = []
    total_size = sum(map(sum, best))
    waste = 0
    branch = 0
    while len(best) > lower_bound and remaining.fillings_left > 0:
        completion = None
        slack = (len(best) - 1) * capacity - total_size - waste
        if not remaining.present:
            best = [items for items, _ in path]
        elif slack >= 0:
            largest = remaining.present.bit_length() - 1
            remaining.add([largest], -1)
            completion = next(
                islice(
                    remaining.undominated_fillings(capacity - largest, slack),
                    branch,
                    None,
                ),
                None,
            )
            remaining.add([largest])
        if completion is not None:
            items = (largest, *completion)
            path.append((items, branch))
            remaining.add(items, -1)
            waste, branch = waste + capacity - sum(items), 0
        elif path:
            items, branch = path.pop()
            remaining.add(items)
            waste = waste - capacity + sum(items)
            branch = branch + 1
        else:
            break
    return best


class _RemainingItems:
    """Multiset of the items not yet packed. Sets of sizes and subset sums are stored as integer bitsets."""

    def __init__(
        self, sizes: Sequence[int], capacity: int, budget: int, tolerance: int
    ):
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.fillings_left = budget
        self._tolerance = tolerance
        self.add(sizes)

    def add(self, sizes: Sequence[int], delta: int = 1) -> None:
        for size in sizes:
            self.counts[size] += delta
            self.present = (
                self.present | 1 << size
                if self.counts[size]
                else self.present & ~(1 << size)
            )

    def undominated_fillings(self, free_space: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions within the waste tolerance, largest items first, then the rest by waste."""
        if self.counts[free_space]:
            self.fillings_left -= 1
            yield (free_space,)
            return
        sizes = [
            size
            for size in range(1, min(free_space + 1, self.present.bit_length()))
            if self.counts[size]
        ]
        subset_sums = [1]
        capacity_mask = (2 << free_space) - 1
        for size in sizes:
            reachable = subset_sums[-1]
            copies_left = min(self.counts[size], free_space // size)
            step = 1
            while copies_left:
                step = min(step, copies_left)
                reachable |= reachable << step * size & capacity_mask
                copies_left, step = copies_left - step, 2 * step
            subset_sums.append(reachable)

        def iter_subsets(min_sum: int, max_sum: int, num_sizes: int) -> Iterator[Bin]:
            if not (subset_sums[num_sizes] & (2 << max_sum) - 1) >> max(min_sum, 0):
                return
            for index in reversed(range(bisect_right(sizes, max_sum, hi=num_sizes))):
                size = sizes[index]
                for copies in range(min(self.counts[size], max_sum // size), 0, -1):
                    for rest in iter_subsets(
                        min_sum - copies * size, max_sum - copies * size, index
                    ):
                        yield (size,) * copies + rest
            if min_sum <= 0:
                yield ()

        min_load = max(free_space - max_waste, 0)
        cutoff = max(free_space - self._tolerance, min_load)
        for low, high in chain(
            [(cutoff, free_space)],
            ((load, load) for load in reversed(range(min_load, cutoff))),
        ):
            for completion in iter_subsets(low, high, len(sizes)):
                self.fillings_left -= 1
                if self.fillings_left < 0:
                    return
                if not self._dominated(completion, free_space - sum(completion)):
                    yield completion

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Check if an excluded item could be added, or replace a smaller item or several totalling at most its size."""
        subset_sums, multi_item_sums = 1, 0
        for size in completion:
            multi_item_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        improving_sizes = subset_sums << 1 if waste else 0
        span = 1
        while span < waste:
            improving_sizes |= improving_sizes << min(span, waste - span)
            span *= 2
        self.add(completion, -1)
        excluded_sizes = self.present
        self.add(completion)
        return bool(excluded_sizes & (multi_item_sums | improving_sizes))
