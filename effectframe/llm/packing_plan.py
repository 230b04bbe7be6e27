"""Plan how many sequences to fill with each combination of lengths, using only the length histogram.

The configuration linear program (Gilmore and Gomory, 1961) has one variable per pattern, a multiset of lengths that
fits in a sequence, and minimizes the number of sequences needed to cover the histogram. It is solved by multiplicative
weights: under-covered lengths get higher dual prices, and patterns priced above the cost of one sequence are used more.
New patterns come from column generation with a knapsack dynamic program. Runtime depends on capacity, not corpus size.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain

import numpy as np

Pattern = tuple[int, ...]

# Rate of the multiplicative updates, and the number of updates after each pricing round.
PRICE_UPDATE_RATE = 10.0
NUM_PRICE_UPDATES = 25

# Number of pricing rounds before the first rounding step, and between later steps.
FIRST_PRICINGS, LATER_PRICINGS = 24, 4

# Each rounding step fixes at least this fraction of the sequences that the LP still needs.
FIXED_FRACTION = 0.3
NUM_ROUNDING_STEPS = 16


def plan_packing(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return pattern counts that cover the histogram exactly. Each pattern lists its lengths in descending order.

    Uses iterative rounding: fix the most used patterns, re-solve for the remaining demand, and repeat. After each step
    the plan is completed with best fit, and the best complete plan is kept. The LP is warm-started from the
    best-fit-decreasing packing, so the result never uses more sequences than that baseline.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    fixed: Counter[Pattern] = +Counter({(capacity,): int(demand[capacity])})
    demand[capacity] = 0

    best_plan = pack_best_fit(fixed, demand)
    program = ConfigurationProgram(best_plan - fixed, capacity)
    for step in range(NUM_ROUNDING_STEPS):
        if not demand.any():
            break
        fixed += _round_pattern_usage(
            program.solve(demand, LATER_PRICINGS if step else FIRST_PRICINGS), demand
        )
        best_plan = min(pack_best_fit(fixed, demand), best_plan, key=Counter.total)
    return best_plan


class ConfigurationProgram:
    """Configuration LP state: the fractional usage of each generated pattern and the dual price of each length."""

    def __init__(self, start: Counter[Pattern], capacity: int):
        self.use: dict[Pattern, float] = dict(start)
        self.prices = np.arange(capacity + 1) / capacity

    def solve(self, demand: np.ndarray, n_pricing_rounds: int) -> dict[Pattern, float]:
        """Return pattern usage for a near-optimal fractional cover of ``demand``, warm-started from the last call."""
        remaining = demand.tolist()
        self.use = {
            pattern: usage
            for pattern, usage in self.use.items()
            if _clip_pattern_to_demand(pattern, remaining) == pattern
        }
        for _ in range(n_pricing_rounds):
            for pattern in _find_highest_price_patterns(self.prices, demand):
                pattern = _clip_pattern_to_demand(pattern, remaining)
                self.use[pattern] = max(
                    self.use.get(pattern, 0),
                    0.01 * min(remaining[length] for length in pattern),
                )
            self._update(demand)
        return self.use

    def _update(self, demand: np.ndarray) -> None:
        patterns, usage = list(self.use), np.array(list(self.use.values()), float)
        sizes = np.fromiter(map(len, patterns), np.int64)
        lengths = np.fromiter(chain.from_iterable(patterns), np.int64)
        offsets = np.cumsum(sizes) - sizes
        has_demand = demand > 0
        prices = self.prices
        max_usage = np.minimum.reduceat(demand[lengths], offsets)
        capacity_fraction = np.arange(len(demand)) / (len(demand) - 1)
        for _ in range(NUM_PRICE_UPDATES):
            coverage = np.bincount(lengths, np.repeat(usage, sizes), len(demand))
            demand_ratio = np.where(
                has_demand, demand / np.maximum(coverage, 1e-9), 1
            ).clip(0.1, 10)
            prev_prices = prices
            prices = (prices * demand_ratio ** (1 / PRICE_UPDATE_RATE)).clip(
                0.01 * capacity_fraction, 2
            )
            # Extrapolate prices one step ahead so that prices and usage do not oscillate around the optimum.
            pattern_prices = np.add.reduceat(
                (2 * prices - prev_prices)[lengths], offsets
            )
            usage = np.minimum(
                usage * np.exp((PRICE_UPDATE_RATE * (pattern_prices - 1)).clip(-1, 1)),
                2 * max_usage,
            )
        self.use = {
            patterns[i]: usage[i] for i in np.flatnonzero(usage > 1e-4 * max_usage)
        }
        self.prices = prices


def _find_highest_price_patterns(
    prices: np.ndarray, demand: np.ndarray
) -> list[Pattern]:
    """Return the highest-priced pattern containing each length with demand, using one unbounded knapsack table."""
    capacity = len(demand) - 1
    values = np.where(demand > 0, prices, 0)
    best_values = np.zeros(capacity + 1)
    best_patterns: list[Pattern] = [()]
    for size in range(1, capacity + 1):
        candidates = values[1 : size + 1] + best_values[size - 1 :: -1]
        length = int(candidates.argmax()) + 1
        best_values[size] = candidates[length - 1]
        best_patterns.append(
            best_patterns[size - length] + ((length,) if demand[length] else ())
        )
    active_lengths = np.flatnonzero(demand).tolist()
    return [
        tuple(sorted((length, *best_patterns[capacity - length]), reverse=True))
        for length in active_lengths
    ]


def _clip_pattern_to_demand(pattern: Pattern, remaining: list[int]) -> Pattern:
    """Drop the pieces of ``pattern`` that exceed the remaining demand for their length."""
    return tuple(
        length
        for i, length in enumerate(pattern)
        if i - pattern.index(length) < remaining[length]
    )


def _round_pattern_usage(
    usage: dict[Pattern, float], demand: np.ndarray
) -> Counter[Pattern]:
    """Round every usage down, then round up the largest remainders. Decrements ``demand`` in place."""
    allocated: Counter[Pattern] = Counter()

    def allocate(pattern: Pattern, count: int) -> int:
        count = min(
            count,
            *(int(demand[length]) // pattern.count(length) for length in set(pattern)),
        )
        if count:
            np.subtract.at(demand, list(pattern), count)
            allocated[pattern] += count
        return count

    n_needed = math.ceil(FIXED_FRACTION * sum(usage.values()))
    n_needed -= sum(
        allocate(pattern, int(count)) for pattern, count in usage.items() if count >= 1
    )
    for pattern in sorted(usage, key=lambda pattern: -(usage[pattern] % 1)):
        if n_needed <= 0:
            break
        n_needed -= allocate(pattern, 1)
    return allocated


def pack_best_fit(
    partial_plan: Counter[Pattern], demand: np.ndarray
) -> Counter[Pattern]:
    """Pack ``demand`` into ``partial_plan`` using best-fit decreasing, adding new sequences as needed.

    Identical sequences are filled in bulk, so the runtime does not depend on the counts.
    """
    capacity = len(demand) - 1
    bins_by_gap: list[list[tuple[Pattern, int]]] = [[] for _ in demand]
    for pattern, count in [*partial_plan.items(), ((), int(demand.sum()))]:
        bins_by_gap[capacity - sum(pattern)].append((pattern, count))
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            gap = next(gap for gap in range(length, capacity + 1) if bins_by_gap[gap])
            pattern, count = bins_by_gap[gap].pop()
            per_sequence = min(gap // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            bins_by_gap[gap - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            if n_filled < count:
                bins_by_gap[gap].append((pattern, count - n_filled))
            remaining -= n_filled * per_sequence
    plan: Counter[Pattern] = Counter()
    for pattern, count in chain.from_iterable(bins_by_gap[:capacity]):
        plan[tuple(sorted(pattern, reverse=True))] += count
    return plan
