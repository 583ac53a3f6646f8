"""Compute a bin packing plan from a histogram of item lengths.

A *pattern* is a multiset of lengths that fits in one bin. The configuration linear program (LP) of
Gilmore and Gomory determines how often to use each pattern to meet the demand for every length
with the fewest bins. Its size depends only on the bin capacity, not on the number of items.

Throughout, ``demand[length]`` is the number of items of that length, and the last index of
``demand`` is the bin capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

from billfold.llm.arrays import changes, parent_indices, find_runs

Pattern = tuple[int, ...]
Plan = Counter[Pattern]

# Step sizes applied to a length's shortfall: the weight's learning rate and the price's lookahead.
_WEIGHT_RATE, _PRICE_LEAD = 0.001, 0.03
# A new pattern's initial usage, as a fraction of the lowest demand among its lengths, and a floor
# on usage so that any pattern can recover.
_TRIAL_SHARE, _LEAST_USE = 0.001, 1e-7
# The solver is approximate, so a bin count this close to the next integer is rounded up.
_TOLERANCE = 0.1


class Relaxation(NamedTuple):
    """An LP solution: fractional bin counts per pattern, and a lower bound on the total bin count."""

    uses: dict[Pattern, float]
    lower_bound: float


def plan_bins(demand: np.ndarray, max_rounds: int = 3) -> Plan:
    """Return bin counts per pattern that meet the demand exactly.

    Each round solves the LP for the remaining items and fixes the integer part of its solution.
    Best-fit decreasing packs the remainder, and the plan with the fewest bins over all rounds is
    returned.
    """
    remaining = np.array(demand, np.int64)
    fixed_plan = Counter()
    best_plan = best_fit_decreasing(remaining)
    for _ in range(max_rounds):
        if not remaining.any():
            break
        relaxation = solve_relaxation(remaining)
        lower_bound = fixed_plan.total() + relaxation.lower_bound
        fixed_plan += _take_whole_bins(relaxation.uses, remaining)
        best_plan = min(
            fixed_plan + best_fit_decreasing(remaining), best_plan, key=Counter.total
        )
        if best_plan.total() < lower_bound * 1.0001 + 1:
            break
    return best_plan


def solve_relaxation(
    demand: np.ndarray, pricing_rounds: int = 25, steps_per_round: int = 60
) -> Relaxation:
    """Solve the LP relaxation by multiplicative weights, with knapsack-based column generation.

    A length's weight (its dual price, in bins) increases while its coverage is below demand and
    decreases while it is above. A pattern's usage increases while the total price of its items
    exceeds the cost of one bin.
    """
    size = len(demand)
    weights = np.arange(size) / (size - 1) * (demand > 0)
    prices, lower_bound = weights.copy(), 0.0
    usage = {
        pattern: float(n_bins)
        for pattern, n_bins in best_fit_decreasing(demand).items()
    }
    for _ in range(pricing_rounds):
        patterns, best_value = price_patterns(prices)
        lower_bound = max(lower_bound, prices @ demand / best_value)
        for pattern in patterns:
            if pattern not in usage:
                usage[pattern] = (
                    _TRIAL_SHARE * demand.take(pattern).min() / len(pattern)
                )
        bin_counts = np.array(list(usage.values()))
        lengths = np.concatenate(list(usage))
        pattern_ids = parent_indices([len(pattern) for pattern in usage])
        run_starts, item_counts = find_runs(changes(lengths, pattern_ids))
        lengths = lengths[run_starts]
        pattern_ids = pattern_ids[run_starts]
        for _ in range(steps_per_round):
            coverage = np.bincount(
                lengths, bin_counts[pattern_ids] * item_counts, size
            ) / np.maximum(demand, 1)
            shortfall = np.maximum(1 - coverage, -1)
            weights *= np.exp(_WEIGHT_RATE * shortfall)
            prices = weights * np.exp(_PRICE_LEAD * shortfall)
            profit = np.bincount(pattern_ids, prices[lengths] * item_counts) - 1
            bin_counts = np.maximum(
                bin_counts * np.exp(np.clip(profit / _PRICE_LEAD, -1, 1)), _LEAST_USE
            )
        usage = dict(zip(usage, bin_counts.tolist(), strict=True))
    return Relaxation(
        usage, max(lower_bound, weights @ demand / price_patterns(weights)[1])
    )


def price_patterns(prices: np.ndarray) -> tuple[list[Pattern], float]:
    """Return the highest-value pattern containing each priced length, and the overall best value.

    A single unbounded knapsack table gives the optimal packing for every remaining capacity.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_patterns = [()]
    for space in range(1, capacity + 1):
        candidate_values = prices[space:0:-1] + best_values[:space]
        remainder = int(candidate_values.argmax())
        best_values[space] = candidate_values[remainder]
        best_patterns.append(
            best_patterns[remainder]
            + ((space - remainder,) if prices[space - remainder] else ())
        )
    patterns = (
        (length, *best_patterns[capacity - length])
        for length in np.flatnonzero(prices).tolist()
    )
    return [tuple(sorted(pattern, reverse=True)) for pattern in patterns], best_values[
        capacity
    ]


def _take_whole_bins(usage: dict[Pattern, float], remaining: np.ndarray) -> Plan:
    """Round usage down to whole bins, capped by ``remaining``, which is decremented in place."""
    plan = Counter()
    for pattern in sorted(usage, key=usage.get, reverse=True):
        item_counts = Counter(pattern)
        max_bins = min(
            int(remaining[length]) // count for length, count in item_counts.items()
        )
        plan[pattern] = min(int(usage[pattern] + _TOLERANCE), max_bins)
        for length, count in item_counts.items():
            remaining[length] -= plan[pattern] * count
    return +plan


def best_fit_decreasing(demand: np.ndarray) -> Plan:
    """Pack items by best-fit decreasing, filling all bins with identical contents in one step."""
    capacity = len(demand) - 1
    open_bins: list[tuple[int, Pattern, int]] = []
    for length in np.flatnonzero(demand)[::-1].tolist():
        n_items = int(demand[length])
        while n_items:
            index = bisect_left(open_bins, (length,))
            empty_bins = capacity, (), n_items
            free_space, pattern, n_bins = (
                open_bins.pop(index) if index < len(open_bins) else empty_bins
            )
            items_per_bin = min(free_space // length, n_items)
            bins_used = min(n_bins, n_items // items_per_bin)
            insort(
                open_bins,
                (
                    free_space - items_per_bin * length,
                    pattern + (length,) * items_per_bin,
                    bins_used,
                ),
            )
            if pattern and bins_used < n_bins:
                insort(open_bins, (free_space, pattern, n_bins - bins_used))
            n_items -= bins_used * items_per_bin
    plan = Counter()
    for _, pattern, n_bins in open_bins:
        plan[pattern] += n_bins
    return plan
