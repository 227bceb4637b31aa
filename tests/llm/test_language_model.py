from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from math import isfinite, log10
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import table, reference_split_words
from wordweir.llm.bigrams import Bigrams
from wordweir.llm.franchise import Sampler
from wordweir.llm.language_model import score_documents
from wordweir.llm.parts import deserialize_arrays
from wordweir.llm.queries import language_model_scores
from wordweir.llm.seating import (
    PitmanYorLevel,
    concentration_log_likelihoods,
    estimate_concentration,
)

HELD_OUT = "coalesce(doc_id % 3 = 2, true)"
FAST_SAMPLER = Sampler(burn_in=2, n_samples=2)


def exact_table_count_distribution(customers, discount, concentration, dish_weight):
    """Return the probability of each table count in a single-dish Pitman-Yor restaurant."""

    @cache
    def log_stirling(size):
        if size == 1:
            return np.zeros(1)
        previous = log_stirling(size - 1)
        join_terms = previous + np.log(size - 1 - discount * np.arange(1, size))
        return np.logaddexp([-np.inf, *previous], [*join_terms, -np.inf])

    new_table_terms = np.cumsum(
        np.log((concentration + discount * np.arange(customers)) * dish_weight)
    )
    log_weights = [log_stirling(size) for size in range(1, customers + 1)][
        -1
    ] + new_table_terms
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize("customers", [2, 9, 60, 900])
def test_gibbs_sweeps_converge_to_exact_table_count_posterior(customers):
    rng, n_chains = np.random.default_rng(0), 1500
    level = PitmanYorLevel(0.75, 10.0)
    customer_counts = np.full(n_chains, customers)
    tables = level.likeliest_tables(
        customer_counts, 0.6 * level.new_table_weights(customer_counts)
    )
    for _ in range(400 if customers > 100 else 40):
        rates = 0.6 * level.draw_scales(tables, rng)
        tables = level.draw_tables(customer_counts, tables, rates, rng)
    expected = exact_table_count_distribution(customers, 0.75, level.concentration, 0.6)
    actual = np.bincount(tables, minlength=customers + 1)[1:] / n_chains
    assert np.abs(np.cumsum(actual - expected)).max() < 0.06


def test_predicted_probabilities_sum_to_one_in_every_context():
    counts = np.random.default_rng(0).poisson([9, 3, 0.5, 0.2, 0, 0], size=(7, 6))
    counts[-1] = 0
    level = PitmanYorLevel(0.75, 10.0)
    tables = (counts + 1) // 2
    parent_counts = tables.sum(0)
    parent_tables = np.sign(tables.sum(0))
    parent_probs = level.predict(
        parent_counts - 0.75 * parent_tables,
        parent_counts.sum(),
        parent_tables.sum(),
        1 / 6,
    )
    totals = (values.sum(1, keepdims=True) for values in (counts, tables))
    probs = level.predict(counts - 0.75 * tables, *totals, parent_probs)
    assert probs.sum(axis=1) == pytest.approx(np.ones(7))
    # A context with no observations backs off to the shared parent distribution.
    assert (
        probs[-1] == pytest.approx(parent_probs)
        and parent_probs[0] > parent_probs[2] > parent_probs[5] > 0
    )


@pytest.mark.parametrize("concentration", [2, 64])
def test_recovers_concentration_from_simulated_data(concentration):
    rng, tables = np.random.default_rng(0), np.zeros(2000, np.int64)
    for n_customers in range(100):
        tables += rng.random(2000) < (concentration + 0.75 * tables) / (
            concentration + n_customers
        )
    log_likelihoods = (
        concentration_log_likelihoods(np.full(1000, 100), x, 0.75)
        for x in np.split(tables, 2)
    )
    assert estimate_concentration(sum(log_likelihoods)) == concentration


class ReferenceRestaurant:
    """Reference Chinese restaurant process that adds and removes one customer at a time."""

    def __init__(self, parent, base, discount=0.75, concentration=10.0):
        self.parent = parent
        self.base = base
        self.tables = defaultdict(list)
        self.discount = discount
        self.concentration = concentration

    def chances(self, dish):
        """Return the probability of each table serving the dish, followed by that of a new table."""
        sizes = [size for dish_tables in self.tables.values() for size in dish_tables]
        parent_prob = sum(self.parent.chances(dish)) if self.parent else self.base
        weights = [size - self.discount for size in self.tables[dish]]
        weights.append((self.concentration + self.discount * len(sizes)) * parent_prob)
        return [weight / (self.concentration + sum(sizes)) for weight in weights]

    def seat(self, dish, rng):
        sizes = self.tables[dish]
        (table_idx,) = rng.choices(range(len(sizes) + 1), self.chances(dish))
        if table_idx == len(sizes):
            sizes.append(0)
            if self.parent:
                self.parent.seat(dish, rng)
        sizes[table_idx] += 1

    def unseat(self, dish, rng):
        sizes = self.tables[dish]
        (table_idx,) = rng.choices(range(len(sizes)), sizes)
        sizes[table_idx] -= 1
        if not sizes[table_idx]:
            del sizes[table_idx]
            if self.parent:
                self.parent.unseat(dish, rng)


def extract_bigrams(text):
    return list(pairwise([None, *text.split(), None]))


def reference_scores(train_texts, eval_texts, n_sweeps=300):
    train_bigrams = [pair for text in train_texts for pair in extract_bigrams(text)]
    rng = Random(0)
    parent = ReferenceRestaurant(None, 1 / (len(dict(train_bigrams)) + 1))
    restaurants = defaultdict(lambda: ReferenceRestaurant(parent, None))
    samples = defaultdict(list)
    for sweep in range(n_sweeps):
        for context, word in train_bigrams:
            if sweep:
                restaurants[context].unseat(word, rng)
            restaurants[context].seat(word, rng)
        for context, word in {
            pair for text in eval_texts for pair in extract_bigrams(text)
        }:
            samples[context, word].append(sum(restaurants[context].chances(word)))
    return [
        sum(log10(np.mean(samples[pair][20:])) for pair in extract_bigrams(x))
        for x in eval_texts
    ]


def test_distributed_scores_match_reference_sampler(crowded_spark):
    rng = Random(1)
    words = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(rng.choices(words, 1 / np.arange(1, 41) ** 1.5, k=12))
        for _ in range(40)
    ]
    texts += ["unheard of", "w0 w0 unheard w1"]
    sampler = Sampler(burn_in=2, n_samples=25, concentration=10.0)
    docs = table(crowded_spark, list(enumerate(texts)))
    rows = sorted(
        score_documents(docs, "doc_id >= 30", sampler, tokens_per_task=25).collect()
    )
    actual = [row.score for row in rows]
    expected = reference_scores(texts[:30], texts)
    assert actual == pytest.approx(expected, rel=0.02)
    assert sum(actual) == pytest.approx(sum(expected), rel=0.005)


def test_counts_and_base_scores_match_brute_force_on_edge_cases(docs, documents):
    tokens = defaultdict(list)
    for doc_id, text in documents:
        tokens[doc_id] += [*reference_split_words(text, lower=True), None]
    is_held_out = {
        doc_id: doc_id is None or doc_id > 0 and doc_id % 3 == 2 for doc_id in tokens
    }
    counts = Counter(
        x
        for doc_id, doc_tokens in tokens.items()
        if not is_held_out[doc_id]
        for x in doc_tokens
    )
    total = counts.total() + len(counts) + 1

    rows = score_documents(docs, HELD_OUT, FAST_SAMPLER).collect()
    assert Counter(row.doc_id for row in rows) == Counter(list(tokens))
    for row in rows:
        doc_tokens = tokens[row.doc_id]
        n_known = sum(token in counts for token in doc_tokens)
        assert row[1:5] == (
            is_held_out[row.doc_id],
            len(doc_tokens),
            n_known,
            counts.total(),
        )
        base_score = sum(log10((counts[token] + 1) / total) for token in doc_tokens)
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert isfinite(row.score) and row.score < 0
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(doc_tokens)))


def test_task_count_affects_scores_only_within_sampling_noise(spark, docs):
    baseline = {
        row.doc_id: row
        for row in score_documents(docs, HELD_OUT, FAST_SAMPLER).collect()
    }
    n_tokens = sum(row.n_tokens for row in baseline.values())
    repartitioned = score_documents(
        docs.repartition(5), HELD_OUT, FAST_SAMPLER, n_tokens // 20
    ).collect()
    assert Counter(row[:5] for row in repartitioned) == Counter(
        row[:5] for row in baseline.values()
    )
    assert all(
        row.base_score == pytest.approx(baseline[row.doc_id].base_score)
        for row in repartitioned
    )
    total = sum(row.score for row in baseline.values())
    assert sum(row.score for row in repartitioned) == pytest.approx(total, rel=0.002)


def test_hot_word_in_held_out_texts_does_not_skew_tiles(spark):
    texts = spark.range(3000, numPartitions=2).selectExpr(
        "id AS doc_id",
        "id = 0 AS is_training",
        "if(id = 0, 'tea', 'hot hot w' || id) AS text",
    )
    tiles = Bigrams.count(texts, tokens_per_task=1000).tiles.collect()
    sizes = [len(deserialize_arrays(bytes(tile.times_seen))[1]) for tile in tiles]
    assert len(sizes) == 12 and max(sizes) < 1.2 * np.mean(sizes) < 1000


def test_learns_word_order_from_training_rows_only(spark):
    # In this synthetic language each word has three successors; some words are frequent, most rare.
    rng = Random(0)
    words = [f"w{i}" for i in range(300)]
    successors = {
        word: rng.sample(words[:5], 1) + rng.sample(words, 2) for word in words
    }

    def generate_sentence():
        tokens = [rng.choice(words)]
        while len(tokens) < 60:
            tokens.append(rng.choice(successors[tokens[-1]]))
        return tokens

    training = [(i, " ".join(generate_sentence())) for i in range(300)]
    fluent = generate_sentence()
    held_out = [(-1, " ".join(fluent)), (-2, " ".join(rng.sample(fluent, len(fluent))))]
    scores = score_documents(
        table(spark, training + held_out), "doc_id < 0", FAST_SAMPLER
    )
    rows = {row.doc_id: row for row in scores.collect()}
    assert rows[-1].base_score == pytest.approx(rows[-2].base_score)
    assert rows[-1].score > rows[-1].base_score > rows[-2].score
    assert 3 < rows[-1].perplexity < 5

    training_only = score_documents(
        table(spark, training[::-1]).repartition(2), sampler=FAST_SAMPLER
    ).collect()
    assert all(
        row.score == pytest.approx(rows[row.doc_id].score) for row in training_only
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    scores = language_model_scores(spark, small_dir).filter("held_out")
    score, base_score = scores.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base_score


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    row = score_documents(table(spark, [(1, "a b")]), held_out="true").first()
    assert row[1:6] == (True, 3, 0, 0, 0.0) and row.score < 0
    assert score_documents(no_docs).collect() == []
