"""Bin packing for a bounded group of items, using bin completion (branch and bound over bins).

Based on Korf, "A new algorithm for optimal bin packing", 2002.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

Bin = list[int]


def pack(lengths: Sequence[int], capacity: int, effort: int) -> list[Bin]:
    """Pack items into as few bins as possible. Lengths must be positive and at most `capacity`.

    The result is never worse than best-fit decreasing. It is optimal unless the search exhausts
    its budget of `effort` candidate completions.
    """
    return _BinCompletionSearch(lengths, capacity, effort).run()


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, into the fullest bin that can fit it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def waste_lower_bound(sorted_lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on wasted space.

    Counts the space that smaller items cannot fill in bins holding an item over half the capacity.
    """
    waste = surplus = num_used = 0
    for length in reversed(
        sorted_lengths[bisect_right(sorted_lengths, capacity // 2) :]
    ):
        num_fitting = bisect_right(sorted_lengths, capacity - length)
        surplus += sum(sorted_lengths[num_used:num_fitting]) - (capacity - length)
        num_used = num_fitting
        if surplus < 0:
            waste, surplus = waste - surplus, 0
    return waste


class _BinCompletionSearch:
    """Depth-first search in which each level completes the bin of the longest remaining item."""

    def __init__(self, lengths: Sequence[int], capacity: int, effort: int):
        self._capacity = capacity
        self._effort = effort
        self._total = sum(lengths)
        self._left = sorted(lengths)
        self._bins: list[Bin] = []
        self._waste = 0
        self._incumbent = best_fit_decreasing(lengths, capacity)

    def run(self) -> list[Bin]:
        min_waste = waste_lower_bound(self._left, self._capacity)
        stack = [self._branches()]
        while stack and self._effort > 0 and self._allowed_waste() >= min_waste:
            if not next(stack[-1], False):
                stack.pop()
            elif self._left:
                stack.append(self._branches())
            else:
                self._incumbent = list(self._bins)
        return self._incumbent

    def _allowed_waste(self) -> int:
        """Return the maximum waste a packing can have and still improve on the incumbent."""
        return (len(self._incumbent) - 1) * self._capacity - self._total

    def _branches(self) -> Iterator[bool]:
        """Apply each unpruned completion of the next bin, yield to the search, then backtrack."""
        longest = self._left.pop()
        for completion, waste in self._fillings(self._capacity - longest):
            self._effort -= 1
            for length in completion:
                del self._left[bisect_left(self._left, length)]
            self._bins.append([longest, *completion])
            self._waste += waste
            if not self._is_dominated(completion, waste) and not (
                waste and self._is_hopeless()
            ):
                yield True
            self._waste -= waste
            self._bins.pop()
            for length in completion:
                insort(self._left, length)
            if self._effort <= 0:
                break
        self._left.append(longest)

    def _is_hopeless(self) -> bool:
        return (
            self._waste + waste_lower_bound(self._left, self._capacity)
            > self._allowed_waste()
        )

    def _fillings(self, free_space: int) -> Iterator[tuple[Bin, int]]:
        """Yield (completion, waste) pairs within the allowed waste, lowest waste first."""
        candidates = self._left[: bisect_right(self._left, free_space)]
        if candidates[-1:] == [free_space]:
            # A perfect fit dominates every other completion.
            candidates = [free_space]
        # Subset-sum bitsets: bit s of sums[n] is set if a subset of the n shortest items sums to s.
        sums, mask = [1], (2 << free_space) - 1
        for length in candidates:
            reachable = (sums[-1] | sums[-1] << length) & mask
            sums.append(sums[-1] if reachable == sums[-1] else reachable)
        totals = sums[-1]
        while totals:
            total = totals.bit_length() - 1
            totals ^= 1 << total
            for completion in _subsets_with_sum(candidates, sums, total):
                if self._waste + free_space - total > self._allowed_waste():
                    return
                yield completion, free_space - total

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item could extend the completion or replace a subset of it."""
        single_sums: set[int] = set()
        multi_sums: set[int] = set()
        for length in completion:
            multi_sums |= {total + length for total in single_sums | multi_sums}
            single_sums.add(length)
        bounds = [(total, total + waste) for total in multi_sums]
        bounds += [(length + 1, length + waste) for length in (0, *single_sums)]
        remaining = self._left
        return any(
            bisect_left(remaining, lo) < bisect_right(remaining, hi)
            for lo, hi in bounds
        )


def _subsets_with_sum(
    sorted_lengths: list[int], sums: list[int], target: int
) -> Iterator[Bin]:
    """Yield each distinct subset of lengths that sums to `target`, trying longer items first."""
    stack = [([], target, len(sorted_lengths))]
    while stack:
        subset, remainder, num_available = stack.pop()
        num_available = bisect_right(sorted_lengths, remainder, hi=num_available)
        if not remainder:
            yield subset
        elif sums[num_available] >> remainder & 1:
            length = sorted_lengths[num_available - 1]
            stack.append((subset, remainder, bisect_left(sorted_lengths, length)))
            stack.append(([*subset, length], remainder - length, num_available - 1))
