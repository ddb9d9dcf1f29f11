"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", AAAI 2002).

Best-fit decreasing provides the initial incumbent. A depth-first search then fills one bin at a
time, starting from the largest remaining item. It tries only undominated completions and prunes a
branch once its wasted capacity rules out a packing with fewer bins than the incumbent.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]

# Partially filled bins are buffered and ranked in batches of about this many enumeration steps.
_RANKING_STEPS = 200


class _RemainingItems:
    """Multiset of unpacked items. Bit ``s`` of ``sizes`` is set if any item has size ``s``."""

    def __init__(self, items: Sequence[int], steps: int) -> None:
        self.counts: defaultdict[int, int] = defaultdict(int)
        self.sizes = 0
        self.steps_left = steps
        self.put(items)

    def put(self, items: Sequence[int]) -> None:
        for item in items:
            self.counts[item] += 1
            self.sizes |= 1 << item

    def take(self, items: Sequence[int]) -> None:
        for item in items:
            self.counts[item] -= 1
            if not self.counts[item]:
                self.sizes ^= 1 << item


def pack(items: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found in ``steps`` search steps.

    The result contains every item and is never worse than best-fit decreasing. It is optimal if the
    search finishes within the step budget. Otherwise, best fit completes the current partial
    solution, and the better of that packing and the incumbent is returned.
    """
    best = best_fit_decreasing(items, capacity)
    min_bins = lower_bound(items, capacity)
    total_size = sum(items)
    remaining = _RemainingItems(items, steps)
    branches = [_iter_bin_completions(remaining, capacity)]
    path = []
    waste = 0
    while branches and len(best) > min_bins and remaining.steps_left > 0:
        completion = next(branches[-1], None)
        if completion is None:
            branches.pop()
            if path and remaining.steps_left > 0:
                waste -= capacity - sum(path[-1])
                remaining.put(path.pop())
        elif (
            waste + capacity - sum(completion)
            <= (len(best) - 1) * capacity - total_size
        ):
            waste += capacity - sum(completion)
            remaining.take(completion)
            path.append(completion)
            branches.append(_iter_bin_completions(remaining, capacity))
            if not remaining.sizes:
                best = list(path)
    if path and remaining.sizes:
        unpacked = [
            size for size, count in remaining.counts.items() for _ in range(count)
        ]
        best = min(best, path + best_fit_decreasing(unpacked, capacity), key=len)
    return best


def best_fit_decreasing(items: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin it fits in."""
    bins_by_free_space: defaultdict[int, list[Bin]] = defaultdict(list)
    free_space_bits = 0
    for item in sorted(items, reverse=True):
        free_space, bin_items = capacity, ()
        if feasible_bits := free_space_bits >> item:
            free_space = item + (feasible_bits & -feasible_bits).bit_length() - 1
            bin_items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bits ^= 1 << free_space
        bins_by_free_space[free_space - item].append((*bin_items, item))
        free_space_bits |= 1 << (free_space - item)
    return [bin_items for bins in bins_by_free_space.values() for bin_items in bins]


def lower_bound(items: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total item size plus unavoidable waste.

    Each item larger than half the capacity needs its own bin. Those bins are scanned in ascending
    order of free space; any space the smaller items cannot fill, even fractionally, is waste.
    """
    supplies = [(item, -item) for item in items if 2 * item <= capacity]
    demands = [(capacity - item,) * 2 for item in items if 2 * item > capacity]
    unfilled = waste = 0
    for _, delta in sorted(supplies + demands):
        unfilled += delta
        waste = max(waste, unfilled)
    return -(-(sum(items) + waste) // capacity)


def _iter_bin_completions(remaining: _RemainingItems, capacity: int) -> Iterator[Bin]:
    """Yield undominated bins with the largest item: full ones immediately, others fullest first."""
    partial_bins: list[Bin] = []
    for step, completion in enumerate(_enumerate_undominated(remaining, capacity), 1):
        remaining.steps_left -= 1
        if remaining.steps_left <= 0:
            return
        if completion and sum(completion) == capacity:
            yield completion
        elif completion:
            partial_bins.append(completion)
        if step % _RANKING_STEPS == 0:
            yield from sorted(partial_bins, key=sum, reverse=True)
            partial_bins = []
    yield from sorted(partial_bins, key=sum, reverse=True)


def _enumerate_undominated(
    remaining: _RemainingItems, capacity: int
) -> Iterator[Bin | None]:
    """Enumerate feasible sets containing the largest item; yield each if undominated, else None.

    A set is dominated if a subset can be swapped for a single excluded item that is at least as
    large and still fits. ``size_bits`` is a bitset of the sizes of the added items, and
    ``sum_bits`` is a bitset of the subset sums of two or more of them.
    """
    if not remaining.sizes:
        return
    largest = remaining.sizes.bit_length() - 1
    stack = [((), largest, capacity, remaining.sizes, 0, 0)]
    while stack:
        selected, item, free_space, excluded, size_bits, sum_bits = stack.pop()
        if selected:
            if smaller := _largest_up_to(excluded, item - 1):
                stack.append(
                    (selected, smaller, free_space, excluded, size_bits, sum_bits)
                )
            size_bits, sum_bits = (
                size_bits | 1 << item,
                sum_bits | (sum_bits | size_bits) << item,
            )
        selected = (*selected, item)
        free_space = free_space - item
        if selected.count(item) == remaining.counts[item]:
            excluded ^= 1 << item
        if sum_bits & excluded:
            yield None
        elif next_item := _largest_up_to(excluded, min(item, free_space)):
            stack.append(
                (selected, next_item, free_space, excluded, size_bits, sum_bits)
            )
            yield None
        else:
            yield (
                None
                if _expand_totals(1 | size_bits | sum_bits, free_space) & excluded
                else selected
            )


def _largest_up_to(size_bits: int, limit: int) -> int:
    return ((size_bits & ((2 << limit) - 1)) >> 1).bit_length()


def _expand_totals(totals: int, free_space: int) -> int:
    """Return the bitset of ``t + k`` for each ``t`` in ``totals`` and ``1 <= k <= free_space``."""
    result = totals << 1 if free_space else 0
    covered = 1
    while covered < free_space:
        shift = min(covered, free_space - covered)
        result |= result << shift
        covered += shift
    return result
