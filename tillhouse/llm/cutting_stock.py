"""Solve the cutting-stock problem for a histogram of sizes using column generation (Gilmore and Gomory, 1961).

A *pattern* gives the number of items of each size in one bin. Array index i corresponds to size i + 1, and the
bin capacity equals the largest size. Running time depends on that capacity, not on the number of items.
"""

import numpy as np

PackingPlan = list[tuple[np.ndarray, int]]

_TOLERANCE = 1e-9
_CONVERGENCE_TOLERANCE = 1e-4
_PIVOTS_PER_SIZE = 20


def plan_bins(demand: np.ndarray) -> PackingPlan:
    """Return (pattern, bin count) pairs that pack exactly ``demand[i]`` items of each size.

    The solution of the LP relaxation is rounded down, and the few remaining items are packed largest first.
    """
    remaining = demand.astype(np.int64)
    plan = []

    def apply_pattern(pattern: np.ndarray, max_bins: float) -> None:
        in_pattern = pattern > 0
        n_bins = int(
            min(max_bins, (remaining[in_pattern] // pattern[in_pattern]).min())
        )
        if n_bins:
            plan.append((pattern, n_bins))
            remaining[:] -= n_bins * pattern

    for pattern, n_bins in zip(*solve_relaxation(demand)):
        apply_pattern(pattern, n_bins + _CONVERGENCE_TOLERANCE)
    while remaining.any():
        apply_pattern(_build_greedy_pattern(remaining), np.inf)
    return plan


def plan_splits(plan: PackingPlan, max_waste: float) -> dict[int, int]:
    """Return ``{size: head size}`` for the items to split in two to keep the unused fraction within ``max_waste``.

    No pattern packs well if, for example, most items are just over half a bin. A size is *efficient* if it meets the
    waste limit on its own, like a half or a third of a bin. In each pattern over the limit, the largest inefficient size
    is split into the largest efficient head and a remainder, which may be split again. One bin of waste is always allowed.
    """
    splits: dict[int, int] = {}
    while plan:
        patterns, bin_counts = map(np.array, zip(*plan))
        capacity = patterns.shape[1]
        demand = bin_counts @ patterns
        sizes = np.arange(1, capacity + 1)
        efficient_sizes, waste = (
            sizes[capacity % sizes <= max_waste * capacity],
            1 - patterns @ sizes / capacity,
        )
        sizes_to_split = np.where(
            patterns[waste > max_waste] > 0, sizes * ~np.isin(sizes, efficient_sizes), 0
        ).max(axis=1)
        if (
            waste @ bin_counts <= max_waste * bin_counts.sum() + 1
            or not sizes_to_split.any()
        ):
            break
        splits |= {
            size: int(efficient_sizes[efficient_sizes < size][-1])
            for size in sizes_to_split.tolist()
            if size
        }
        for size, head_size in sorted(splits.items(), reverse=True):
            np.add.at(demand, [head_size - 1, size - head_size - 1], demand[size - 1])
            demand[size - 1] = 0
        plan = plan_bins(demand)
    return splits


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional bin counts that meet the demand with the fewest bins.

    Uses the revised simplex method. The duals price each size, and a knapsack subproblem selects the pattern
    that enters the basis, until the bin count is provably within 0.01% of the optimum. Every basis is feasible,
    so reaching the pivot limit can only add padding.
    """
    capacity = len(demand)
    demand_indices = np.flatnonzero(demand)
    basis = np.eye(capacity, dtype=np.int64)[demand_indices]
    basis_inverse = np.eye(len(demand_indices))
    bin_counts = demand[demand_indices].astype(np.float64)

    def pivot(pattern: np.ndarray) -> int:
        """Pivot a pattern into the basis and return the row index of the leaving pattern."""
        nonzero_indices = np.flatnonzero(pattern[demand_indices])
        direction = (
            basis_inverse[:, nonzero_indices] * pattern[demand_indices[nonzero_indices]]
        ).sum(axis=1)
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        changed_rows = np.flatnonzero(direction)
        leaving = candidate_rows[
            np.argmin(
                (bin_counts[candidate_rows] + _TOLERANCE) / direction[candidate_rows]
            )
        ]
        entering_count = bin_counts[leaving] / direction[leaving]
        entering_row = basis_inverse[leaving] / direction[leaving]
        bin_counts[:] = np.maximum(bin_counts - entering_count * direction, 0)
        basis_inverse[changed_rows] -= np.outer(direction[changed_rows], entering_row)
        basis[leaving], bin_counts[leaving], basis_inverse[leaving] = (
            pattern,
            entering_count,
            entering_row,
        )
        return leaving

    # The initial basis uses one bin per item. Greedy patterns, each exhausting one size, give a much better warm start.
    available = np.where(demand > 0, capacity, 0)
    for _ in demand_indices:
        available[demand_indices[pivot(_build_greedy_pattern(available))]] = 0

    lower_bound = (demand * np.arange(1.0, capacity + 1)).sum() / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(demand_indices)):
        prices = np.zeros(capacity)
        prices[demand_indices] = basis_inverse.sum(axis=0)
        pattern = find_best_pattern(prices)
        if (
            min((prices * pattern).sum(), bin_counts.sum() / lower_bound)
            <= 1 + _CONVERGENCE_TOLERANCE
        ):
            break
        pivot(pattern)
    return basis, bin_counts


def find_best_pattern(prices: np.ndarray) -> np.ndarray:
    """Return the pattern with the highest total price, solving an unbounded knapsack by dynamic programming."""
    capacity = len(prices)
    item_values = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        totals = item_values[:free_space] + best_value[free_space - 1 :: -1]
        last_item[free_space] = item = totals.argmax()
        best_value[free_space] = totals[item]

    pattern = np.zeros(capacity, np.int64)
    free_space = capacity
    while free_space:
        pattern[last_item[free_space]] += 1
        free_space -= last_item[free_space] + 1
    return pattern * (item_values > 0)


def _build_greedy_pattern(remaining: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_space = len(remaining)
    for item in np.flatnonzero(remaining)[::-1]:
        pattern[item] = min(remaining[item], free_space // (item + 1))
        free_space -= pattern[item] * (item + 1)
    return pattern
