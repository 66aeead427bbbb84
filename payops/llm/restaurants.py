"""One shard of a hierarchical Pitman-Yor model, represented as a Chinese restaurant process.

Level m has a restaurant for each m-word context, and its dishes are the words that follow it.
Each table adds a customer to the same dish in the parent restaurant, whose context is one word
shorter. A dish or restaurant that occurs in several shards is *shared*: after each Gibbs sweep the
shards report their partial counts and receive the global totals. One shard *owns* it: only that
shard resamples the dish, using the customers contributed by all shards in the previous sweep.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd

from payops.llm.arrays import GOLDEN_GAMMA, factorize_rows, mix64
from payops.llm.seating import (
    DISCOUNTS,
    INITIAL_PRIOR,
    STRENGTHS,
    Prior,
    sample_hyperparameters,
    sample_table_counts,
    compute_log_likelihoods,
)

# Fixed-point scale for summing log likelihoods as integers.
_LIKELIHOOD_SCALE = 1024
_NUM_PRIORS = len(DISCOUNTS) * len(STRENGTHS)


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, groups, values)
    return sums


def _factorize_words(words: np.ndarray) -> np.ndarray:
    """Return each word's dense rank. A small hash table improves CPU cache locality."""
    return pd.factorize(words, sort=True, size_hint=1 << 16)[0]


def _build_global_keys(
    namespace: int, size: int, columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Hash a namespace and columns of words into keys that are consistent across shards."""
    keys = np.full(size, namespace, np.uint64)
    for column in columns:
        keys = mix64(keys * GOLDEN_GAMMA + column.view(np.uint64))
    return keys.view(np.int64)


class Level(NamedTuple):
    """Maps each dish to its restaurant (sorted ascending) and to its dish in the parent level.

    The first ``shared_dishes`` dishes and the first ``shared_restaurants`` restaurants are shared.
    """

    restaurant: np.ndarray
    parent: np.ndarray
    shared_dishes: int
    shared_restaurants: int

    def totals(self, values: np.ndarray, num_restaurants: int) -> np.ndarray:
        """Sum per-dish values by restaurant, for the first ``num_restaurants`` restaurants."""
        num_dishes = np.searchsorted(self.restaurant, num_restaurants)
        return _sum_by_group(
            self.restaurant[:num_dishes], values[:num_dishes], num_restaurants
        )


class SeatingCounts(NamedTuple):
    """A level's customer and table counts across all shards, per dish and per restaurant.

    ``arrivals`` and ``owns_dish`` are per shared dish; ``owns_restaurant`` is per shared restaurant.
    """

    customers: np.ndarray
    tables: np.ndarray
    all_customers: np.ndarray
    all_tables: np.ndarray
    arrivals: np.ndarray
    owns_dish: np.ndarray
    owns_restaurant: np.ndarray
    prior: Prior

    def likelihoods(self, log_stirling: np.ndarray) -> np.ndarray:
        """Compute log likelihoods for the entries this shard owns. Singletons contribute nothing."""
        dishes = self.customers > 1
        restaurants = self.all_customers > 1
        dishes[: len(self.owns_dish)] &= self.owns_dish
        restaurants[: len(self.owns_restaurant)] &= self.owns_restaurant
        dishes = np.flatnonzero(dishes)
        restaurants = np.flatnonzero(restaurants)
        owned_counts = map(
            np.take, self[:4], (dishes, dishes, restaurants, restaurants)
        )
        return compute_log_likelihoods(*owned_counts, log_stirling)


class ShardReport(NamedTuple):
    """A shard's local state for the next sweep (``keeps``) and three ``columns`` to sum by key."""

    keeps: list[np.ndarray]
    columns: np.ndarray


@dataclass(frozen=True)
class Shard:
    """A shard's levels (root first), keys of shared entries and top-level training counts."""

    levels: list[Level]
    keys: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of(
        cls, ngrams: Sequence[np.ndarray], counts: np.ndarray, split_below: int
    ) -> tuple["Shard", np.ndarray]:
        """Build a shard and return it with the top-level dish index of each n-gram.

        ``ngrams`` holds the target word column, then the context columns, nearest word first.
        Contexts whose nearest word is below ``split_below`` are split across several shards.
        """
        word = _factorize_words(ngrams[0])
        restaurant = dish = np.zeros(len(word), np.int64)
        levels = []
        keys = []
        restaurant_rows = np.zeros(1, np.int64)
        for depth in range(len(ngrams)):
            if depth:
                restaurant_rows, restaurant = factorize_rows(
                    restaurant, _factorize_words(ngrams[depth])
                )
            parent, (dish_rows, dish) = dish, factorize_rows(restaurant, word)
            is_shared = ngrams[1] < split_below if depth else np.ones(len(word), bool)
            dishes = dish_rows[is_shared[dish_rows] & (depth < len(ngrams) - 1)]
            restaurants, key_cols = (
                restaurant_rows[is_shared[restaurant_rows]],
                ngrams[: depth + 1],
            )
            levels.append(
                Level(
                    restaurant[dish_rows],
                    parent[dish_rows],
                    len(dishes),
                    len(restaurants),
                )
            )
            keys += [
                _build_global_keys(
                    1, len(dishes), [column[dishes] for column in key_cols]
                ),
                _build_global_keys(
                    2,
                    len(restaurants),
                    [column[restaurants] for column in key_cols[1:]],
                ),
                _build_global_keys(
                    3, _NUM_PRIORS, [np.arange(_NUM_PRIORS) + depth * _NUM_PRIORS]
                ),
            ]
        return (
            cls(
                levels,
                np.concatenate(keys),
                _sum_by_group(dish, counts, len(dish_rows)),
            ),
            dish,
        )

    def arrays(self) -> Iterator[np.ndarray]:
        """Serialise the shard to arrays, delta-encoding restaurant indices for compression."""
        yield from (self.keys, self.occurrences)
        for level in self.levels:
            yield from (
                np.diff(level.restaurant, prepend=0),
                level.parent,
                np.array(level[2:]),
            )

    @classmethod
    def from_arrays(cls, arrays: Iterator[np.ndarray], order: int) -> "Shard":
        """Deserialise a shard from the iterator, leaving any remaining arrays unconsumed."""
        keys = next(arrays)
        occurrences = next(arrays)
        levels = []
        for _ in range(order):
            deltas, parent, shared_sizes = islice(arrays, 3)
            levels.append(
                Level(
                    np.cumsum(deltas, dtype=np.int32),
                    parent.astype(np.int32),
                    *shared_sizes
                )
            )
        return cls(levels, keys, occurrences)

    def _sent_down(self, depth: int, tables: np.ndarray) -> np.ndarray:
        """Aggregate a level's table counts into customer counts for its parent level."""
        size = len(self.levels[depth - 1].parent) if depth else 1
        return _sum_by_group(self.levels[depth].parent, tables, size)

    def _report(self, level_stats: Sequence[tuple[np.ndarray, ...]]) -> ShardReport:
        """Build a report from each level's arrivals, customers, tables and log likelihoods."""
        local_state, partials = [], []
        for level, (arrivals, customers, tables, log_liks) in zip(
            self.levels, level_stats, strict=True
        ):
            totals = [
                level.totals(counts, level.shared_restaurants)
                for counts in (customers, tables)
            ]
            scaled_log_liks = np.rint(log_liks.ravel() * _LIKELIHOOD_SCALE).astype(
                np.int64
            )
            # Most tables have one customer, so store the difference. Top-level customers are constant.
            local_state += [customers - tables] + [customers] * (
                level is not self.levels[-1]
            )
            partials += [
                np.array(
                    [
                        counts[: level.shared_dishes]
                        for counts in (arrivals, customers, tables)
                    ]
                ),
                np.array([0 * totals[0], *totals]),
                np.array([scaled_log_liks, 0 * scaled_log_liks, 0 * scaled_log_liks]),
            ]
        return ShardReport(local_state, np.hstack(partials))

    def first_seating(self) -> ShardReport:
        """Initialise with one table per customer, so that all counts are raw frequencies."""
        level_stats, counts = [], self.occurrences
        for depth in reversed(range(len(self.levels))):
            level_stats.insert(0, (counts, counts, counts, np.zeros(_NUM_PRIORS)))
            counts = self._sent_down(depth, counts)
        return self._report(level_stats)

    def counts(
        self,
        local_state: Iterator[np.ndarray],
        totals: np.ndarray,
        rng: np.random.Generator,
    ) -> list[SeatingCounts]:
        """Rebuild the counts from a report's local state, summed columns and ownership flags.

        All shards must pass generators in the same state, so that they sample the same priors.
        """
        sizes = [n for level in self.levels for n in (*level[2:], _NUM_PRIORS)]
        parts = iter(np.split(totals, np.cumsum(sizes), axis=1))
        level_counts = []
        for level in self.levels:
            (dishes, restaurants, priors), deltas = islice(parts, 3), next(local_state)
            customers = next(local_state, self.occurrences)
            per_dish = [customers, np.subtract(customers, deltas, out=deltas)]
            per_restaurant = [
                level.totals(counts, level.restaurant[-1] + 1) for counts in per_dish
            ]
            for column in range(2):
                per_dish[column][: level.shared_dishes] = dishes[column + 1]
                per_restaurant[column][: level.shared_restaurants] = restaurants[
                    column + 1
                ]
            sampled_prior = sample_hyperparameters(priors[0] / _LIKELIHOOD_SCALE, rng)
            prior = sampled_prior if priors[0].any() else INITIAL_PRIOR
            ownership = dishes[3] > 0, restaurants[3] > 0
            level_counts.append(
                SeatingCounts(*per_dish, *per_restaurant, dishes[0], *ownership, prior)
            )
        return level_counts

    def predictive(
        self, level_counts: Sequence[SeatingCounts], base_prob: float
    ) -> list[np.ndarray]:
        """Return each dish's predictive probability for the given levels, root first."""
        level_probs = [np.array([base_prob])]
        for level, counts in zip(self.levels, level_counts, strict=False):
            discount = counts.prior.discount
            strength = counts.prior.strength
            mass = (strength + discount * counts.all_tables)[level.restaurant]
            mass *= level_probs[-1][level.parent]
            mass += counts.customers - discount * counts.tables
            mass /= (strength + counts.all_customers)[level.restaurant]
            level_probs.append(mass)
        return level_probs[1:]

    def _reseated(
        self,
        prev_counts: Sequence[SeatingCounts],
        base_prob: float,
        log_stirling: np.ndarray,
        rng: np.random.Generator,
    ) -> list[tuple[np.ndarray, ...]]:
        """Return each level's arrivals, customer counts and resampled table counts.

        The new-table weight is also sampled: the restaurant's new-table mass from a gamma
        distribution, and the dish's parent probability from a beta centred on its predictive value.
        """
        parent_probs = self.predictive(prev_counts[:-1], base_prob)
        resampled, arrivals = [], self.occurrences
        for depth in reversed(range(len(self.levels))):
            level = self.levels[depth]
            counts = prev_counts[depth]
            customers = arrivals.copy() if level.shared_dishes else arrivals
            customers[: level.shared_dishes] = counts.arrivals * counts.owns_dish
            dishes = np.flatnonzero(customers > 1)
            discount = counts.prior.discount
            total_tables = counts.all_tables[level.restaurant[dishes]]
            weights = discount * rng.gamma(
                counts.prior.strength / discount + total_tables
            )
            if depth:
                parent = level.parent[dishes]
                parent_counts = prev_counts[depth - 1]
                restaurant = self.levels[depth - 1].restaurant[parent]
                mass = (
                    parent_counts.prior.strength
                    + parent_counts.all_customers[restaurant]
                )
                prob = parent_probs[depth - 1][parent]
                weights *= rng.beta(mass * prob, np.maximum(mass * (1 - prob), 1e-9))
            else:
                weights *= base_prob
            tables = customers.copy()
            tables[dishes] = sample_table_counts(
                customers[dishes], weights, counts.prior, log_stirling, rng
            )
            resampled.insert(0, (arrivals, customers, tables))
            arrivals = self._sent_down(depth, tables)
        return resampled

    def sweep(
        self,
        prev_counts: Sequence[SeatingCounts],
        base_prob: float,
        score_priors: bool,
        log_stirling: np.ndarray,
        rng: np.random.Generator,
    ) -> ShardReport:
        """Run one Gibbs sweep over dishes with multiple customers, longest contexts first."""
        log_liks = [
            counts.likelihoods(log_stirling) if score_priors else np.zeros(_NUM_PRIORS)
            for counts in prev_counts
        ]
        resampled = self._reseated(prev_counts, base_prob, log_stirling, rng)
        return self._report(
            [
                (*counts, log_lik)
                for counts, log_lik in zip(resampled, log_liks, strict=True)
            ]
        )
