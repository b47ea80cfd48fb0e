"""Bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003) for the items assigned to one task.

Best-fit decreasing gives the incumbent. The search then fills one bin at a time around the largest remaining item,
and branches only over undominated completions. Beating the incumbent puts an upper bound on the total wasted
capacity; a branch that exceeds it is pruned.

Completions are generated lazily in order of increasing waste, and a bitset of reachable subset sums keeps the
enumeration out of dead ends. So none has to be skipped, and the first descent is already a good packing.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import chain, islice

STEPS_PER_ITEM = 500
MIN_STEPS = 2_000_000
# Checking a completion takes about as long as adding this many sizes to the bitset, at one step each.
STEPS_PER_COMPLETION = 20
# Maximum number of live generators, each holding its bitsets. Evicted ones are restarted on backtracking.
OPEN_BRANCHES = 32

Bins = list[list[int]]


def pack(
    sizes: Sequence[int], capacity: int, steps_per_item: int | None = STEPS_PER_ITEM
) -> Bins:
    """Pack the sizes into as few bins as the search finds, never more than best-fit decreasing needs.

    With ``steps_per_item=None`` the result is optimal, but the problem is NP-hard and that may take very long.
    Otherwise the search stops when its step budget is exhausted, and best-fit decreasing packs the remaining items.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Every size must be between 1 and {capacity}")
    max_steps = (
        math.inf
        if steps_per_item is None
        else max(MIN_STEPS, steps_per_item * len(sizes))
    )
    return _BinCompletionSearch(sizes, capacity, max_steps).improve(
        best_fit_decreasing(sizes, capacity), lower_bound(sizes, capacity)
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    bins: Bins = []
    residuals: list[int] = []
    bins_by_residual = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        if index == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[index]
            target_bin = bins_by_residual[residuals[index]].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        target_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(target_bin)
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus the unavoidable waste beside large items."""
    sorted_sizes = sorted(sizes)
    waste = carryover = next_small = 0
    for large_size in reversed(
        sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]
    ):
        residual = capacity - large_size
        while sorted_sizes[next_small] <= residual:
            carryover += sorted_sizes[next_small]
            next_small += 1
        waste += max(residual - carryover, 0)
        carryover = max(carryover - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search over the unpacked items, stored as a count per size."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.steps = max_steps
        self.total = sum(sizes)
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)

    def improve(self, best: Bins, min_bins: int) -> Bins:
        initial_counts, bins, deepest_partial, waste = self.counts.copy(), [], [], 0
        resume_offsets = [0]
        branches = deque(maxlen=OPEN_BRANCHES)

        def get_waste_budget() -> int:
            return (len(best) - 1) * self.capacity - self.total - waste

        while len(best) > min_bins:
            if not branches:
                branches.append(
                    islice(self._fillings(get_waste_budget()), resume_offsets[-1], None)
                )
            completion = next(branches[-1], None)
            if self.steps <= 0:
                return min(
                    best,
                    self._finished(bins, initial_counts),
                    self._finished(deepest_partial, initial_counts),
                    key=len,
                )
            if completion and self.capacity - sum(completion) <= get_waste_budget():
                bins.append(completion)
                waste += self.capacity - sum(completion)
                self._change(completion, -1)
                if not self.sizes:
                    best, deepest_partial = list(bins), []
                resume_offsets[-1:] = resume_offsets[-1] + 1, 0
                branches.append(self._fillings(get_waste_budget()))
            elif bins:
                if len(bins) > len(deepest_partial) and get_waste_budget() >= 0:
                    deepest_partial = list(bins)
                del resume_offsets[-1], branches[-1]
                waste -= self.capacity - sum(bins[-1])
                self._change(bins.pop(), 1)
            else:
                break
        return best

    def _finished(self, bins: Bins, initial_counts: Counter) -> Bins:
        remaining_counts = initial_counts - Counter(chain.from_iterable(bins))
        return bins + best_fit_decreasing(
            list(remaining_counts.elements()), self.capacity
        )

    def _fillings(self, waste_budget: int) -> Iterator[list[int]]:
        """Yield the undominated completions of the largest item's bin within the waste budget, least waste first."""
        if not self.sizes or waste_budget < 0:
            return
        largest = self.sizes[-1]
        residual = self.capacity - largest
        if residual == 0 or self.counts[residual] > (residual == largest):
            yield [largest, residual] if residual else [largest]
            return
        candidate_sizes = self.sizes[: bisect_right(self.sizes, residual)]
        available_counts = [
            self.counts[size] - (size == largest) for size in candidate_sizes
        ]
        reachable = _subset_sums(candidate_sizes, available_counts, residual)
        self.steps -= len(candidate_sizes)

        def iter_subsets_with_sum(total: int, end: int) -> Iterator[list[int]]:
            if total == 0:
                yield []
            for index in reversed(range(bisect_right(candidate_sizes, total, hi=end))):
                self.steps -= 1
                if not reachable[index + 1] >> total & 1:
                    break
                size = candidate_sizes[index]
                for copies in range(min(available_counts[index], total // size), 0, -1):
                    if reachable[index] >> (total - size * copies) & 1:
                        yield from (
                            [size] * copies + rest
                            for rest in iter_subsets_with_sum(
                                total - size * copies, index
                            )
                        )

        totals = reachable[-1]
        while totals and residual - (total := totals.bit_length() - 1) <= waste_budget:
            totals ^= 1 << total
            for subset in iter_subsets_with_sum(total, len(candidate_sizes)):
                self.steps -= STEPS_PER_COMPLETION
                if self.steps <= 0:
                    return
                if not self._is_dominated([largest, *subset], residual - total):
                    yield [largest, *subset]

    def _is_dominated(self, completion: list[int], slack: int) -> bool:
        """Check whether an excluded item could be added, or replace a smaller item or a subset with no larger sum."""
        item_sizes: set[int] = set()
        sums: set[int] = set()
        for size in completion[1:]:
            sums |= {size + other for other in item_sizes | sums}
            item_sizes.add(size)
        ranges = [(size + 1, size + slack) for size in (0, *item_sizes)] + [
            (total, total + slack) for total in sums
        ]
        return any(
            self.counts[self.sizes[index]] > completion.count(self.sizes[index])
            for low, high in ranges
            for index in range(
                bisect_left(self.sizes, low), bisect_right(self.sizes, high)
            )
        )

    def _change(self, completion: list[int], delta: int) -> None:
        for size in completion:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += delta
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]


def _subset_sums(
    sizes: Sequence[int], counts: Sequence[int], max_sum: int
) -> list[int]:
    """Return a bitset of the reachable subset sums up to ``max_sum`` for each prefix of ``sizes``."""
    mask, reachable = (2 << max_sum) - 1, [1]
    for size, count in zip(sizes, counts):
        sums = reachable[-1]
        for _ in range(count):
            sums, previous_sums = (sums | sums << size) & mask, sums
            if sums == previous_sums:
                break
        reachable.append(sums)
    return reachable
