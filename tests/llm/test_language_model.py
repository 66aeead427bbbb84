"""Test the Pitman-Yor sampler against enumeration and document scores against their formulas."""

import math
import random
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from payops.llm import seating
from payops.llm.language_model import score_documents
from payops.llm.restaurants import Shard
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

PRIOR = seating.INITIAL_PRIOR
STIRLING = seating.build_log_stirling_table()


@cache
def log_seatings(customers: int, discount: float = PRIOR.discount) -> np.ndarray:
    """Compute the log of the total seating weight per table count, one customer at a time."""
    log_weights = np.array([-np.inf, 0.0])
    for n_seated in range(1, customers):
        log_existing_table = log_weights + np.log(
            n_seated - discount * np.arange(n_seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_weights)
        )
    return log_weights


def log_restaurant(
    dishes: list[tuple[int, int]], prior: seating.Prior = PRIOR
) -> float:
    customers, tables = np.sum(dishes, axis=0)
    log_numerator = sum(
        math.log(prior.strength + prior.discount * i) for i in range(1, tables)
    )
    log_denominator = sum(math.log(prior.strength + i) for i in range(1, customers))
    return (
        log_numerator
        - log_denominator
        + sum(log_seatings(c, prior.discount)[t] for c, t in dishes)
    )


@pytest.mark.parametrize("customers", [2, 9, 64, 65, 2000])
@pytest.mark.parametrize("weight", [0.02, 3.0, 400.0])
def test_sampled_table_counts_follow_conditional_distribution(customers, weight):
    log_weights = log_seatings(customers) + np.arange(customers + 1) * math.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    inputs = np.full(20_000, customers), np.full(20_000, weight)
    samples = seating.sample_table_counts(
        *inputs, PRIOR, STIRLING, np.random.default_rng(0)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(probs @ np.arange(customers + 1), rel=0.12)
    if customers <= seating.STIRLING_TABLE_SIZE:
        frequencies = np.bincount(samples, minlength=customers + 1) / len(samples)
        assert frequencies == pytest.approx(probs, abs=0.015)


def test_prior_likelihoods_match_chinese_restaurant_process():
    restaurants = [[(5, 2), (1, 1), (30, 7)], [(1, 1)], [(3, 3), (2, 1)]]
    dishes = np.array(sum(restaurants, []))
    totals = [np.sum(restaurant, axis=0) for restaurant in restaurants]
    actual = seating.compute_log_likelihoods(*dishes.T, *np.array(totals).T, STIRLING)
    for prior in (seating.Prior(0, 0), seating.Prior(9, 4), seating.Prior(18, 18)):
        expected = sum(log_restaurant(restaurant, prior) for restaurant in restaurants)
        assert actual[prior] == pytest.approx(expected, abs=1e-4)


def test_mean_predictions_converge_to_exact_posterior():
    counts = {(1, 1): 4, (1, 2): 1, (2, 1): 2, (2, 2): 3}
    discount = PRIOR.discount
    strength = PRIOR.strength
    base_prob = 1 / 3

    def predict(dishes, word, parent_prob):
        (customers, tables), (c, t) = np.sum(dishes, axis=0), dishes[word - 1]
        return (c - discount * t + (strength + discount * tables) * parent_prob) / (
            strength + customers
        )

    weights, predictions = [], []
    for tables in product(*(range(1, count + 1) for count in counts.values())):
        state = list(zip(counts.values(), tables, strict=True))
        contexts, root_customers = {1: state[:2], 2: state[2:]}, np.reshape(
            tables, (2, 2)
        ).sum(axis=0)
        for root_tables in product(*(range(1, count + 1) for count in root_customers)):
            root = list(zip(root_customers, root_tables, strict=True))
            weights.append(
                math.exp(sum(map(log_restaurant, [root, *contexts.values()])))
            )
            predictions.append(
                [
                    predict(contexts[u], w, predict(root, w, base_prob))
                    for u, w in counts
                ]
            )

    contexts, words = np.array(list(counts)).T.copy()
    shard, dishes = Shard.of(
        [words, contexts], np.array(list(counts.values())), split_below=0
    )
    report = shard.first_seating()
    rng = np.random.default_rng(0)
    samples = []
    for _ in range(600):
        totals = np.vstack([report.columns, np.ones_like(shard.keys)])
        state = shard.counts(iter(report.keeps), totals, rng)
        samples.append(shard.predictive(state, base_prob)[-1][dishes])
        report = shard.sweep(state, base_prob, False, STIRLING, rng)
    expected = np.average(predictions, axis=0, weights=weights)
    assert np.mean(samples[20:], axis=0) == pytest.approx(expected, abs=0.02)


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def test_counts_and_base_scores_are_exact_and_model_beats_baseline_on_held_out_text(
    spark,
):
    rng = random.Random(0)
    phrases = [" ".join(generate_words(rng, 4)) for _ in range(150)]
    texts = [
        " ".join(rng.choices(phrases, k=12) + generate_words(rng, 3))
        for _ in range(200)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "so long " * 15_000]),
        (3, texts[3]),
        (None, "ba de"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored_rows = score_documents(
        docs, F.col("doc_id") % 5 != 1, samples=2, shard_tokens=8000
    ).collect()

    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 5 != 1
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        token_counts = [counts[token] for token in tokens(dict(rows)[row.doc_id])]
        assert row.held_out == (row.doc_id is None or row.doc_id % 5 == 1)
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        assert row.score < 0
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in range(200)]
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )


def test_text_probabilities_sum_to_one_when_contexts_span_shards(spark):
    rng = random.Random(1)
    train_texts = [rng.choices("ab", [3, 1], k=rng.randrange(5)) for _ in range(600)]
    short_texts = [
        "".join(words) for size in range(4) for words in product("ab?", repeat=size)
    ]
    docs = documents(spark, enumerate(map(" ".join, train_texts + short_texts)))
    scored_df = score_documents(
        docs, F.col("doc_id") < 600, burn_in=1, samples=2, shard_tokens=600
    )
    probs = {
        short_texts[row.doc_id - 600]: 10**row.score
        for row in scored_df.filter("held_out").collect()
    }

    # Appending a word scales a text's probability by a factor conditioned on its last two words.
    bigrams = [text for text in short_texts if len(text) == 2]
    transitions = [
        [(x[1] == y[0]) * probs[x + y[1]] / probs[x] for y in bigrams] for x in bigrams
    ]
    multiword_probs = [probs[bigram] for bigram in bigrams] @ np.linalg.inv(
        np.eye(9) - transitions
    )
    assert sum(
        probs[text] for text in ["", *"ab?"]
    ) + multiword_probs.sum() == pytest.approx(1, abs=1e-5)


def test_handles_empty_input_and_empty_training_set(spark):
    fast_options = {"burn_in": 0, "samples": 1}
    assert score_documents(documents(spark, []), F.lit(True), **fast_options).isEmpty()
    row = score_documents(
        documents(spark, [(1, "a b")]), F.lit(False), order=2, **fast_options
    ).first()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
