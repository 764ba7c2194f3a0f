"""Test Pitman-Yor sampling and scoring against exact enumeration, closed forms and held-out text."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm.language_model import score_documents
from clickmill.llm.pitman_yor.gibbs import Sampler
from clickmill.llm.pitman_yor.restaurants import Prior, log_stirling
from tests.llm.corpora import (
    collect_by_id,
    documents,
    lower,
    generate_overlapping_texts,
    split,
)

END = " "


def tokenize(text):
    return [*split(lower(text)), END]


def extract_bigrams(text):
    return list(itertools.pairwise([END, *tokenize(text)]))


def enumerate_set_partition_sizes(n_customers):
    """Yield the table sizes for every seating arrangement (set partition) of ``n_customers`` customers."""
    if not n_customers:
        yield []
        return
    for sizes in enumerate_set_partition_sizes(n_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:n], sizes[n] + 1, *sizes[n + 1 :]] for n in range(len(sizes))
        )


def test_stirling_numbers_match_weighted_sum_over_set_partitions():
    totals = Counter()
    for sizes in enumerate_set_partition_sizes(7):
        totals[len(sizes)] += math.prod(
            n - 0.8 for size in sizes for n in range(1, size)
        )
    assert np.exp(log_stirling(0.8, 7)[7, 1:]) == pytest.approx(
        [totals[t] for t in range(1, 8)]
    )


@pytest.mark.parametrize("customers", [2, 40, 300, 2_000])
@pytest.mark.parametrize("weight", [0.01, 3.0, 200.0, 10_000.0])
def test_sampled_table_counts_match_conditional_distribution(customers, weight):
    support = np.arange(1, customers + 1)
    log_weights = log_stirling(0.8, customers)[customers, 1:] + support * math.log(
        weight
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ support
    std = math.sqrt(probs @ (support - mean) ** 2)
    samples = Prior(0.8, 1).draw_tables(
        np.full(20_000, customers), np.full(20_000, weight), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=len(samples) ** -0.5)


def test_single_restaurant_gibbs_chain_converges_to_exact_posterior():
    prior = Prior(0.7, 0.5)
    customers = np.array([4, 3])
    parent_probs = np.array([0.6, 0.1])
    exact_weights = Counter()
    for sizes_a, sizes_b in itertools.product(
        enumerate_set_partition_sizes(4), enumerate_set_partition_sizes(3)
    ):
        new_table_term = math.prod(
            prior.strength + prior.discount * n for n in range(len(sizes_a + sizes_b))
        )
        seating_term = math.prod(
            n - prior.discount for size in sizes_a + sizes_b for n in range(1, size)
        )
        exact_weights[len(sizes_a), len(sizes_b)] += (
            new_table_term
            * seating_term
            * parent_probs[0] ** len(sizes_a)
            * parent_probs[1] ** len(sizes_b)
        )
    rng = np.random.default_rng(1)
    tables = np.array([1, 1])
    state_counts = Counter()
    for _ in range(8_000):
        tables = prior.draw_tables(
            customers, prior.draw_appetite(tables.sum(), rng) * parent_probs, rng
        )
        state_counts[tuple(tables)] += 1
    assert all(
        abs(state_counts[state] / 8_000 - weight / exact_weights.total()) < 0.025
        for state, weight in exact_weights.items()
    )


def test_counts_and_scores_match_closed_form_across_groups(spark, many_groups):
    """Near-zero root concentration and near-infinite context concentration force a single seating arrangement."""
    texts = generate_overlapping_texts(9)
    rows = [*enumerate(texts), (None, "one"), (None, "one")]
    sampler = Sampler(Prior(0.5, 1e15), Prior(1e-12, 1e-9), burn_in=0, samples=2)
    scored_rows = score_documents(
        documents(spark, rows), F.col("doc_id") % 4 != 0, sampler
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )

    counts = Counter(
        token
        for doc_id, text in enumerate(texts)
        if doc_id % 4
        for token in tokenize(text)
    )
    total = counts.total()
    pseudocount = (1e-9 + 1e-12 * len(counts)) / (len(counts) + 1)
    for row in scored_rows:
        token_counts = [counts[token] for token in tokenize(dict(rows)[row.doc_id])]
        assert row[1:5] == (
            bool((row.doc_id or 0) % 4),
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        smoothed_probs = (
            (count + 0.1) / (total + 0.1 * (len(counts) + 1)) for count in token_counts
        )
        assert row.unigram_score == pytest.approx(sum(map(math.log10, smoothed_probs)))
        assert row.score == pytest.approx(
            sum(math.log10((c + pseudocount) / total) for c in token_counts), rel=1e-5
        )


def test_scores_approximate_exact_posterior_mean(spark):
    train_texts = ["a b a b a", "a b", "b a"]
    test_texts = ["a b", "b b", "a z", ""]
    sampler = Sampler(Prior(0.6, 1.0), Prior(0.4, 1.0), burn_in=1, samples=24)
    bigram_counts = Counter(
        bigram for text in train_texts for bigram in extract_bigrams(text)
    )
    vocabulary = sorted({word for _, word in bigram_counts})

    def log_weight(prior, customers, tables):
        new_table_term = sum(
            math.log(prior.strength + prior.discount * n) for n in range(sum(tables))
        )
        seating_term = sum(
            log_stirling(prior.discount, c)[c, t] for c, t in zip(customers, tables)
        )
        return (
            new_table_term
            + seating_term
            - sum(math.log(prior.strength + n) for n in range(sum(customers)))
        )

    weighted_probs, evidence = Counter(), 0.0
    for assignment in itertools.product(
        *(range(1, count + 1) for count in bigram_counts.values())
    ):
        tables = Counter(dict(zip(bigram_counts, assignment)))
        context_counts = {
            u: [
                [counts[u, w] for w in vocabulary] for counts in (bigram_counts, tables)
            ]
            for u in [*vocabulary, "z"]
        }
        root_customers = Counter(
            {w: sum(tables[u, w] for u in vocabulary) for w in vocabulary}
        )
        context_log_weight = sum(
            log_weight(sampler.context, *counts) for counts in context_counts.values()
        )
        for root_tables in itertools.product(
            *(range(1, count + 1) for count in root_customers.values())
        ):
            weight = math.exp(
                context_log_weight
                + log_weight(sampler.root, root_customers.values(), root_tables)
            ) / 4 ** sum(root_tables)
            evidence += weight
            for u, w in {
                bigram for text in test_texts for bigram in extract_bigrams(text)
            }:
                word_tables = dict(zip(vocabulary, root_tables)).get(w, 0)
                parent_prob = (
                    root_customers[w]
                    - 0.4 * word_tables
                    + (1 + 0.4 * sum(root_tables)) / 4
                ) / (1 + root_customers.total())
                n_customers, n_tables = map(sum, context_counts[u])
                prob = (
                    bigram_counts[u, w]
                    - 0.6 * tables[u, w]
                    + (1 + 0.6 * n_tables) * parent_prob
                ) / (1 + n_customers)
                weighted_probs[u, w] += weight * prob

    scores_by_id = collect_by_id(
        score_documents(
            documents(spark, enumerate(train_texts + test_texts)),
            F.col("doc_id") < 3,
            sampler,
        )
    )
    for doc_id, text in enumerate(test_texts, 3):
        expected = sum(
            math.log10(weighted_probs[bigram] / evidence)
            for bigram in extract_bigrams(text)
        )
        assert scores_by_id[doc_id]["score"] == pytest.approx(expected, abs=0.08)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(10)
    transitions = [rng.sample(range(60), 3) for _ in range(60)]
    walks = [
        list(
            itertools.accumulate(
                range(100), lambda state, _: rng.choice(transitions[state])
            )
        )
        for _ in range(320)
    ]
    walks += [rng.sample(walk, len(walk)) for walk in walks[300:]]
    docs = documents(
        spark, enumerate(" ".join(f"w{word}" for word in walk) for walk in walks)
    )
    scores_by_id = collect_by_id(
        score_documents(docs, F.col("doc_id") < 300, Sampler(burn_in=1, samples=1))
    )
    for doc_id in range(300, 320):
        assert (
            scores_by_id[doc_id]["perplexity"]
            < 5
            < 30
            < scores_by_id[doc_id + 20]["perplexity"]
        )
        assert scores_by_id[doc_id]["score"] > scores_by_id[doc_id]["unigram_score"]


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scores_df = score_documents(
        documents(spark, [(1, "a b")]), F.lit(False), Sampler(burn_in=0, samples=1)
    )
    assert scores_df.first() == pytest.approx((1, False, 3, 0, 0, 0, 0, 1))
