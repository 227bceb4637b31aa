"""Gibbs sampling steps for a Pitman-Yor Chinese restaurant franchise (Teh, 2006).

Each context is a restaurant, each token occurrence that follows it is a customer, and the token's
type is its dish. Every table contributes one customer to the shared parent restaurant.

Predictions depend on the seating arrangement only through the table count per dish, so those counts
are the sampler state. They are conditionally independent given the parent's dish weights and one
auxiliary gamma variable per restaurant (its scale), so any task can sample any of them.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import lgamma

import numpy as np

# Candidate values for the grid search over the concentration parameter.
CONCENTRATION_GRID = 2.0 ** np.arange(-3, 25, 0.5)

# Number of consecutive table counts considered in one sampling step.
_WINDOW = 16
# Stirling numbers are exact up to this many customers. Above it, their ratios use a saddle-point
# approximation with an error of at most 1.6%, falling to 0.6% at 1,000 customers and 0.2% at 4,000.
_MAX_EXACT_CUSTOMERS = 256
_log_gamma = np.vectorize(lgamma, otypes=[float])


@dataclass(frozen=True)
class PitmanYorLevel:
    """Parameters and sampling steps for one level. Arrays hold one value per (restaurant, dish)."""

    discount: float
    concentration: float

    def new_table_weights(self, total_tables: np.ndarray | int) -> np.ndarray:
        """Return the unnormalised probability of a new table, given each restaurant's table count."""
        return self.concentration + self.discount * total_tables

    def predict(
        self,
        discounted_counts: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Return each dish's probability from its discounted count and its parent probability."""
        weights = (
            discounted_counts + self.new_table_weights(total_tables) * parent_probs
        )
        return weights / (self.concentration + total_customers)

    def draw_scales(
        self, total_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's scale, which converts a dish's weight into its table rate."""
        return self.discount * rng.gamma(
            self.new_table_weights(total_tables) / self.discount
        )

    def likeliest_tables(
        self, customers: np.ndarray, rates: np.ndarray | float
    ) -> np.ndarray:
        """Return the most likely table counts, which ``draw_tables`` needs many steps to reach."""
        return _get_stirling_table(self.discount).mode(customers, rates)

    def draw_tables(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        rates: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample ``t`` tables for ``c`` customers in proportion to ``S(c, t) * rate ** t``.

        For large customer counts, sample from a randomly placed window around the current value.
        """
        samples = np.minimum(tables, customers)
        # A single customer always occupies exactly one table, so there is nothing to sample.
        active_idx = np.flatnonzero(customers > 1)
        rates = np.broadcast_to(rates, len(samples))[active_idx]
        customers = customers[active_idx]
        lower = samples[active_idx] - rng.integers(_WINDOW, size=len(active_idx))
        lower[customers <= _WINDOW] = 1
        tables = np.maximum(lower, 1)
        upper = np.minimum(lower + _WINDOW - 1, customers)
        samples[active_idx] = tables
        # Weighted reservoir sampling: in ascending order, each candidate replaces the sample with
        # probability equal to its share of the cumulative weight.
        accept_prob = np.ones(len(active_idx))
        while len(pending := np.flatnonzero(tables < upper)):
            active_idx = active_idx[pending]
            rates = rates[pending]
            customers = customers[pending]
            tables, upper = tables[pending], upper[pending]
            weight = (
                accept_prob[pending]
                * rates
                * _get_stirling_table(self.discount).ratio(customers, tables)
            )
            accept_prob = weight / (1 + weight)
            tables = tables + 1
            is_accepted = rng.random(len(accept_prob)) < accept_prob
            samples[active_idx[is_accepted]] = tables[is_accepted]
        return samples


def concentration_log_likelihoods(
    total_customers: np.ndarray | int, total_tables: np.ndarray | int, discount: float
) -> np.ndarray:
    """Return the log likelihood of each ``CONCENTRATION_GRID`` value, additive over restaurants."""

    def sum_log_rising_factorials(
        bases: np.ndarray, exponents: np.ndarray | int
    ) -> np.ndarray:
        distinct, counts = np.unique(exponents, return_counts=True)
        return (
            _log_gamma(bases[:, None] + distinct) - _log_gamma(bases[:, None])
        ) @ counts

    log_numerator = sum_log_rising_factorials(
        CONCENTRATION_GRID / discount, total_tables
    )
    return log_numerator - sum_log_rising_factorials(
        CONCENTRATION_GRID, total_customers
    )


def estimate_concentration(log_likelihoods: np.ndarray) -> float:
    """Return the MAP estimate over ``CONCENTRATION_GRID``, with a wide normal prior on its log."""
    return float(
        CONCENTRATION_GRID[
            np.argmax(log_likelihoods - np.log(CONCENTRATION_GRID) ** 2 / 18)
        ]
    )


class _StirlingTable:
    """Lookup table for ratios of generalised Stirling numbers.

    ``S(c, t)`` is the total weight of all seating arrangements of c customers at t tables.
    """

    def __init__(self, discount: float):
        log_stirling = np.full(
            (_MAX_EXACT_CUSTOMERS + 1, _MAX_EXACT_CUSTOMERS + 1), -np.inf
        )
        log_stirling[1, 1] = 0
        self._exact = np.zeros_like(log_stirling)
        for n in range(1, _MAX_EXACT_CUSTOMERS):
            tables = np.arange(1, n + 1)
            log_join_weights = log_stirling[n, tables] + np.log(n - discount * tables)
            log_stirling[n + 1, tables] = np.logaddexp(
                log_stirling[n, tables - 1], log_join_weights
            )
            log_stirling[n + 1, n + 1] = 0
            self._exact[n + 1, tables] = np.exp(np.diff(log_stirling[n + 1, 1 : n + 2]))

        # Let f(x) = (1 - (1 - x) ** d) / d. At the saddle point, where x f'(x) / f(x) = c / t,
        # S(c, t + 1) / S(c, t) is approximately f(x) / t.
        one_minus_x = 1 / (1 + np.exp(np.linspace(-12, 80, 4000)))
        self._f = (1 - one_minus_x**discount) / discount
        self._slope = (1 - one_minus_x) * one_minus_x ** (discount - 1)

    def ratio(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return ``S(c, t + 1) / S(c, t)``."""
        ratios = self._exact.take(customers * len(self._exact) + tables, mode="clip")
        if len(approx_idx := np.flatnonzero(customers > _MAX_EXACT_CUSTOMERS)):
            per_table = customers[approx_idx] / tables[approx_idx]
            ratios[approx_idx] = (
                np.interp(per_table, self._slope / self._f, self._f)
                / tables[approx_idx]
            )
        return ratios

    def mode(self, customers: np.ndarray, rates: np.ndarray) -> np.ndarray:
        """Approximate the ``t`` that maximises ``S(c, t) * rate ** t``."""
        tables = rates * np.interp(customers / rates, self._slope, self._f)
        return np.clip(np.ceil(tables), 1, customers).astype(np.int64)


_get_stirling_table = lru_cache(maxsize=4)(_StirlingTable)
