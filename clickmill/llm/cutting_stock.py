"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

The problem size depends only on the sequence capacity, not on the number of pieces in the histogram.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

# Relative optimality gap: stop within this fraction of the proven lower bound, or within half a sequence.
_GAP = 1e-4
_EPSILON = 1e-9
_INITIAL_TRUST_RADIUS = 1 / 64


class Plan(NamedTuple):
    """A packing plan: pattern ``p`` fills ``uses[p]`` sequences, each with ``patterns[p, c]`` pieces of class ``c``.

    A piece belongs to the first length class whose entry in ``widths`` it does not exceed.
    """

    widths: np.ndarray
    patterns: np.ndarray
    uses: np.ndarray


def plan_sequences(histogram: np.ndarray, max_classes: int = 256) -> Plan:
    """Build a packing plan for ``histogram[n]`` pieces of each length ``n``; the last index is the capacity."""
    capacity = len(histogram) - 1
    widths, demand = length_classes(histogram, max_classes)
    pattern_counts = Counter()
    remaining = demand.copy()
    for pattern, amount in zip(*solve_lp_relaxation(widths, demand, capacity)):
        uses = min(
            int(amount + 1e-4), (remaining[pattern > 0] // pattern[pattern > 0]).min()
        )
        pattern_counts[tuple(pattern)] += uses
        remaining -= uses * pattern
    # Rounding down leaves less than one sequence per pattern. Pack the remainder with first-fit decreasing.
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = capacity
        for item in np.flatnonzero(remaining)[::-1]:
            pattern[item] = min(remaining[item], free_space // widths[item])
            free_space -= pattern[item] * widths[item]
        pattern_counts[tuple(pattern)] += 1
        remaining -= pattern
    used_patterns = +pattern_counts
    patterns = np.array(list(used_patterns), np.int64).reshape(
        len(used_patterns), len(widths)
    )
    return Plan(widths, patterns, np.array(list(used_patterns.values()), np.int64))


def length_classes(
    histogram: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_classes`` widths and their counts, rounding up the lengths that add the least padding."""
    widths = np.flatnonzero(histogram)
    counts = histogram[widths]
    while len(widths) > max_classes:
        merge_idx = np.argmin(counts[:-1] * np.diff(widths))
        counts[merge_idx + 1] += counts[merge_idx]
        widths = np.delete(widths, merge_idx)
        counts = np.delete(counts, merge_idx)
    return widths, counts


def solve_lp_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional use counts that meet the demand with the fewest sequences.

    Uses the revised simplex method, starting from single-class patterns. The dual values price the
    classes, and a pattern valued above one sequence (negative reduced cost) enters the basis. Because
    the duals oscillate, pricing smooths them with length-proportional prices for as long as that finds
    improving patterns (Wentges, 1997).
    """
    basis = np.diag(capacity // widths)
    basis_inv = np.diag(1 / np.diag(basis))
    # Perturb the demand slightly to break the degenerate ties that could make the simplex method cycle.
    demand = demand + np.random.default_rng(0).uniform(1e-7, 1e-6, len(widths))
    amounts = demand / np.diag(basis)
    lower_bound = demand @ widths / capacity
    dual_weight = _INITIAL_TRUST_RADIUS
    while amounts.sum() - lower_bound > max(_GAP * lower_bound, 0.5):
        prices = (
            dual_weight * basis_inv.sum(axis=0) + (1 - dual_weight) * widths / capacity
        )
        candidates = solve_pricing_problem(widths, prices, capacity)
        lower_bound = max(
            lower_bound, demand @ prices / _matvec(candidates, prices).max()
        )
        n_pivots = 0
        while (
            pattern_values := _matvec(candidates, basis_inv.sum(axis=0))
        ).max() > 1 + _GAP / 10:
            entering = candidates[pattern_values.argmax()]
            n_pivots = n_pivots + 1
            direction = _matvec(basis_inv, entering)
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                np.argmin(amounts[eligible_rows] / direction[eligible_rows])
            ]
            step = amounts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            amounts = np.maximum(amounts - step * direction, 0)
            basis_inv -= direction[:, None] * pivot_row
            amounts[leaving], basis_inv[leaving], basis[leaving] = (
                step,
                pivot_row,
                entering,
            )
        if not n_pivots and dual_weight == 1:
            break
        dual_weight = dual_weight if n_pivots else min(2 * dual_weight, 1)
    return basis, amounts


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector without BLAS, whose threading slows many small products on a busy machine."""
    return np.einsum("ij,j->i", matrix, vector)


def solve_pricing_problem(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return, for each class, the highest-value pattern containing it, using one unbounded knapsack table."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > _EPSILON):
        width, price = widths[item], prices[item]
        while width <= capacity and price > best_values[width] + _EPSILON:
            new_values = best_values[:-width] + price
            improved = new_values > best_values[width:] + _EPSILON
            best_values[width:][improved], last_added[width:][improved] = (
                new_values[improved],
                item,
            )
            width, price = 2 * width, 2 * price

    patterns = np.eye(len(widths))
    rows = np.arange(len(widths))
    free_space = capacity - widths
    while (is_active := last_added[free_space] >= 0).any():
        rows = rows[is_active]
        free_space = free_space[is_active]
        patterns[rows, last_added[free_space]] += 1
        free_space = free_space - widths[last_added[free_space]]
    return patterns
