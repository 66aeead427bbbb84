"""Conditional distributions for the Pitman-Yor Chinese restaurant process.

A seating arrangement is stored as per-dish customer and table counts, which are sufficient for
prediction. The arrangements of c customers at t tables have total weight S(c, t), a generalised
Stirling number (Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006), so a Gibbs
step can resample all customers of a dish at once.
"""

from typing import NamedTuple

import numpy as np

# Hyperparameter grid for each level, with a uniform prior over the grid points.
DISCOUNTS = np.linspace(0.05, 0.95, 19)
STRENGTHS = np.geomspace(0.1, 1e5, 19)

# Precompute Stirling numbers up to this customer count; use a saddle-point approximation above it.
STIRLING_TABLE_SIZE = 64


class Prior(NamedTuple):
    """Grid indices of the discount and strength shared by all restaurants in a level."""

    row: int
    column: int

    @property
    def discount(self) -> float:
        """The mass subtracted from a dish per table and reallocated to new tables."""
        return DISCOUNTS[self.row]

    @property
    def strength(self) -> float:
        """The concentration parameter: the weight of a new table in an empty restaurant."""
        return STRENGTHS[self.column]


INITIAL_PRIOR = Prior(row=12, column=6)


def build_log_stirling_table() -> np.ndarray:
    """Build a lookup table of log S(c, t), indexed by discount, c and t."""
    log_s = np.full(
        (len(DISCOUNTS), STIRLING_TABLE_SIZE + 1, STIRLING_TABLE_SIZE + 1), -np.inf
    )
    log_s[:, 0, 0] = log_s[:, 1, 1] = 0
    for c in range(1, STIRLING_TABLE_SIZE):
        existing_table_term = log_s[:, c, 1 : c + 1] + np.log(
            c - DISCOUNTS[:, None] * np.arange(1, c + 1)
        )
        log_s[:, c + 1, 1 : c + 1] = np.logaddexp(log_s[:, c, :c], existing_table_term)
        log_s[:, c + 1, c + 1] = 0
    return log_s


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series, evaluated at x + 3 for accuracy."""
    z = x + 3.0
    series = (z - 0.5) * np.log(z) - z + (1 / 12 - 1 / (360 * z * z)) / z
    return series + 0.5 * np.log(2 * np.pi) - np.log(x * (x + 1.0) * (x + 2.0))


def _tables_per_customer(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate the mean of t / c at the saddle point z, where weight * z * (1 - z)^(d - 1) = c."""
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    target = np.log(customers) - np.log(weights)
    for _ in range(40):
        log_gap = (low + high) / 2
        is_above = np.log(-np.expm1(log_gap)) + (discount - 1) * log_gap > target
        low = np.where(is_above, log_gap, low)
        high = np.where(is_above, high, log_gap)
    return np.minimum(-np.expm1(discount * log_gap) / discount * weights / customers, 1)


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    prior: Prior,
    log_stirling: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count t with probability proportional to S(c, t) * weight^t."""
    tables = np.empty_like(customers)
    weights = np.maximum(weights, 1e-300)
    for c in np.unique(customers[customers <= STIRLING_TABLE_SIZE]):
        dishes = np.flatnonzero(customers == c)
        logits = np.outer(np.arange(1, c + 1), np.log(weights[dishes]))
        logits += log_stirling[prior.row, c, 1 : c + 1, None]
        cum_weights = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
        tables[dishes] = 1 + (
            cum_weights < rng.random(len(dishes)) * cum_weights[-1]
        ).sum(axis=0)
    is_large = customers > STIRLING_TABLE_SIZE
    new_table_prob = _tables_per_customer(
        customers[is_large], weights[is_large], prior.discount
    )
    tables[is_large] = 1 + rng.binomial(customers[is_large] - 1, new_table_prob)
    return tables


def _sum_log_rising_factorials(base: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Sum log((base + 1) * ... * (base + n - 1)) over all n in ``totals``."""
    values, counts = np.unique(totals[totals > 1], return_counts=True)
    return (
        _log_gamma(base[..., None] + values) @ counts
        - _log_gamma(base + 1) * counts.sum()
    )


def compute_log_likelihoods(
    customers: np.ndarray,
    tables: np.ndarray,
    total_customers: np.ndarray,
    total_tables: np.ndarray,
    log_stirling: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood contribution of the given dishes and restaurants for each prior."""
    size = STIRLING_TABLE_SIZE + 1
    discounts = DISCOUNTS[:, None]
    tables = tables[customers > 1]
    customers = customers[customers > 1]
    is_small = customers < size
    flat_indices, counts = np.unique(
        customers[is_small] * size + tables[is_small], return_counts=True
    )
    dish_terms = log_stirling.reshape(len(DISCOUNTS), -1)[:, flat_indices] @ counts

    log_gaps = -np.geomspace(1e-3, 40, 48)
    customer_terms = np.outer(customers[~is_small], np.log(-np.expm1(log_gaps)))
    for row, per_table in enumerate(
        np.log(-np.expm1(discounts * log_gaps) / discounts)
    ):
        dish_terms[row] += (
            (np.outer(tables[~is_small], per_table) - customer_terms).min(axis=1).sum()
        )

    extra_tables = total_tables.sum() - np.count_nonzero(total_tables)
    table_terms = extra_tables * np.log(discounts) + _sum_log_rising_factorials(
        STRENGTHS / discounts, total_tables
    )
    return (
        dish_terms[:, None]
        + table_terms
        - _sum_log_rising_factorials(STRENGTHS, total_customers)
    )


def sample_hyperparameters(log_liks: np.ndarray, rng: np.random.Generator) -> Prior:
    """Sample a level's hyperparameters from their posterior, given the summed log likelihoods."""
    flat_index = int(np.argmax(log_liks.ravel() + rng.gumbel(size=log_liks.size)))
    return Prior(*divmod(flat_index, len(STRENGTHS)))
