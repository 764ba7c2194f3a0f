"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating only through each dish's table count, so the sampler tracks those
counts and marginalises out the table assignments (Chen, Du and Buntine, 2011). One auxiliary Gamma variable
per restaurant makes its dishes conditionally independent, so all dishes can be sampled in parallel.
"""

from typing import NamedTuple

import numpy as np

from clickmill.llm.common.arrays import find_runs

# Dishes with up to this many customers are sampled exactly; larger ones use a saddle-point approximation.
MAX_EXACT_CUSTOMERS = 256


class Prior(NamedTuple):
    """Pitman-Yor parameters for one level of the hierarchy: ``0 < discount < 1`` and ``strength > 0``."""

    discount: float
    strength: float

    def probability(self, dish_customers, dish_tables, customers, tables, parent_prob):
        """Return a dish's predictive probability, given its probability under the parent distribution."""
        discounted_count = dish_customers - self.discount * dish_tables
        return (
            discounted_count + (self.strength + self.discount * tables) * parent_prob
        ) / (self.strength + customers)

    def draw_appetite(self, tables, rng: np.random.Generator):
        """Sample each restaurant's auxiliary Gamma variable (the weight of a new table) given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. Its weight is the auxiliary variable times its parent probability."""
        tables = np.minimum(customers, 1)
        log_weights = np.log(np.maximum(weights, np.finfo(float).tiny))
        exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
        exact_idx = exact_idx[
            np.argsort(customers[exact_idx].astype(np.int16), kind="stable")
        ]
        log_stirling_numbers = log_stirling(
            self.discount, customers[exact_idx].max(initial=1)
        )
        for start, size in zip(*find_runs(customers[exact_idx])):
            dish_idx = exact_idx[start : start + size]
            support = np.arange(1, customers[dish_idx[0]] + 1)
            logits = (
                log_stirling_numbers[len(support), support, None]
                + support[:, None] * log_weights[dish_idx]
            )
            cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[dish_idx] += (cum_weights < rng.random(size) * cum_weights[-1]).sum(
                axis=0
            )
        use_approx = customers > MAX_EXACT_CUSTOMERS
        tables[use_approx] += _draw_additional_tables(
            self.discount, customers[use_approx], np.exp(log_weights[use_approx]), rng
        )
        return tables


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Return log generalised Stirling numbers, indexed by ``[c, t]`` for ``c`` customers at ``t`` tables."""
    result = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(result, 0.0)
    for customers in range(1, max_customers):
        tables = np.arange(1, customers + 1)
        log_join_weights = result[customers, tables] + np.log(
            customers - discount * tables
        )
        result[customers + 1, tables] = np.logaddexp(
            log_join_weights, result[customers, tables - 1]
        )
    return result


def _draw_additional_tables(
    discount: float,
    customers: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first, matching the saddle-point mean and variance.

    The seatings have the generating function ``exp(weight * (1 - (1 - x) ** discount) / discount)``.
    """
    low, high = np.full((2, len(customers)), [[-80.0], [80.0]])
    for _ in range(50):
        mid = (low + high) / 2
        odds = np.exp(mid)
        mean_customers = weights * odds * (1 + odds) ** -discount
        below_target = 1 + (1 - discount) * odds + mean_customers < customers
        low = np.where(below_target, mid, low)
        high = np.where(below_target, high, mid)
    mean_tables = -weights * np.expm1(-discount * np.log1p(odds)) / discount
    customer_variance = mean_customers * (1 + (1 - discount) * odds) + (
        1 - discount
    ) * odds * (1 + odds)
    trials = np.clip(
        np.ceil((mean_tables / mean_customers) ** 2 * customer_variance), 1, 1e15
    )
    new_tables = rng.binomial(
        trials.astype(np.int64), np.minimum(mean_tables / trials, 1)
    )
    # When most customers open a new table, sample the few who join an existing one instead.
    mean_joined = np.maximum(customers - 1 - mean_tables, 1e-12)
    overdispersion = np.maximum(
        (mean_tables - mean_customers**2 / customer_variance) / mean_joined - 1, 1e-9
    )
    n_joined = rng.poisson(rng.gamma(mean_joined / overdispersion, overdispersion))
    return np.clip(
        np.where(mean_joined < mean_tables, customers - 1 - n_joined, new_tables),
        0,
        customers - 1,
    )
