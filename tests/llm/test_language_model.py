"""Tests comparing the sampler with exact posteriors and the scores with reference token counts."""

import random
import re
from collections import Counter
from itertools import pairwise, product
from math import log10, prod
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from carrel.llm import parcels, queries, seating
from carrel.llm.language_model import PitmanYor, score_documents
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

END_TOKEN = ""


def tokens(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), END_TOKEN]


def test_counts_and_base_scores_match_reference_across_shards(spark):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    counts = Counter(
        token for n, text in enumerate(texts) if n % 4 for token in tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = score_documents(
        documents(spark, texts),
        F.col("doc_id") % 4 != 0,
        prior=PitmanYor(burn_in=1, samples=1),
        shard_bytes=900,
    )
    actual = collect_by_id(
        scores, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    for doc_id, doc_tokens in enumerate(map(tokens, texts)):
        base_score = sum(
            log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        num_known = sum(counts[token] > 0 for token in doc_tokens)
        assert actual[doc_id][:4] == (
            len(doc_tokens),
            num_known,
            counts.total(),
            pytest.approx(base_score),
        )
        assert actual[doc_id][4] == actual[texts.index(texts[doc_id])][4] < 0


def compute_exact_predictions(
    prior: PitmanYor, bigram_counts: Counter, query_bigrams: set
) -> dict:
    """Compute posterior mean probabilities by enumerating all Chinese restaurant table counts."""
    vocabulary = sorted({token for _, token in bigram_counts})
    uniform_prob = 1 / (len(vocabulary) + 1)
    context_stirling, parent_stirling = (
        np.exp(seating.log_stirling(20, d))
        for d in (prior.discount, prior.parent_discount)
    )

    def evaluate_restaurant(
        customers: dict, tables: dict, stirling, discount: float, strength: float
    ):
        new_table_weight = prod(
            strength + discount * n for n in range(sum(tables.values()))
        )
        weight = new_table_weight / prod(
            strength + n for n in range(sum(customers.values()))
        )
        weight *= prod(stirling[customers[token], tables[token]] for token in customers)

        def predict(token: str, base_prob: float) -> float:
            discounted_count = customers.get(token, 0) - discount * tables.get(token, 0)
            backoff_mass = (strength + discount * sum(tables.values())) * base_prob
            return (discounted_count + backoff_mass) / (
                strength + sum(customers.values())
            )

        return weight, predict

    def enumerate_table_counts(customers: dict):
        ranges = (range(1, count + 1) for count in customers.values())
        return (dict(zip(customers, tables)) for tables in product(*ranges))

    def get_context_counts(context: str, counts_by_bigram: dict) -> dict:
        return {
            token: count
            for (bigram_context, token), count in counts_by_bigram.items()
            if bigram_context == context
        }

    evidence, weighted_sums = 0, Counter()
    for tables in enumerate_table_counts(bigram_counts):
        contexts = {
            c: evaluate_restaurant(
                get_context_counts(c, bigram_counts),
                get_context_counts(c, tables),
                context_stirling,
                prior.discount,
                prior.strength,
            )
            for c in {context for context, _ in query_bigrams | bigram_counts.keys()}
        }
        parent_customers = {
            t: sum(count for (_, token), count in tables.items() if token == t)
            for t in vocabulary
        }
        for parent_tables in enumerate_table_counts(parent_customers):
            weight, predict_parent = evaluate_restaurant(
                parent_customers,
                parent_tables,
                parent_stirling,
                prior.parent_discount,
                prior.parent_strength,
            )
            weight *= uniform_prob ** sum(parent_tables.values()) * prod(
                w for w, _ in contexts.values()
            )
            evidence += weight
            for context, token in query_bigrams:
                weighted_sums[context, token] += weight * contexts[context][1](
                    token, predict_parent(token, uniform_prob)
                )
    return {bigram: total / evidence for bigram, total in weighted_sums.items()}


@pytest.mark.parametrize(
    "learned, samples, tolerance",
    [("a b c", 1, 1e-6), ("a a a a a a b a b a b", 16, 0.04)],
)
def test_scores_approximate_exact_posterior(spark, learned, samples, tolerance):
    prior = PitmanYor(0.6, 1.0, 0.4, 2.0, burn_in=1, samples=samples)
    texts = [learned, "b b a", "a new b", ""]
    bigrams = [list(pairwise([END_TOKEN, *tokens(text)])) for text in texts]
    exact_probs = compute_exact_predictions(
        prior, Counter(bigrams[0]), set(sum(bigrams, []))
    )
    docs = documents(spark, texts).coalesce(1)
    actual = collect_by_id(
        score_documents(docs, F.col("doc_id") == 0, prior=prior, shard_bytes=12),
        "score",
    )
    for doc_id, doc_bigrams in enumerate(bigrams):
        expected = sum(log10(exact_probs[bigram]) for bigram in doc_bigrams)
        assert actual[doc_id] == pytest.approx(
            expected, abs=tolerance * len(doc_bigrams)
        )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium):
    actual = collect_by_id(
        queries.language_model_scores(spark, medium), "held_out", "base_score", "score"
    )
    assert all(
        row[0] == (crc32(str(n).encode()) % 10 == 0) for n, row in actual.items()
    )
    beats_baseline = [
        score > base_score
        for held_out, base_score, score in actual.values()
        if held_out
    ]
    assert sum(beats_baseline) > 0.95 * len(beats_baseline) > 50


def test_scores_are_zero_without_training_data(spark):
    prior = PitmanYor(burn_in=0, samples=1)
    scores = score_documents(documents(spark, ["a b", None]), F.lit(None), prior=prior)
    assert collect_by_id(scores, "n_known", "base_score", "score") == {
        0: (0, 0, 0),
        1: (0, 0, 0),
    }


def test_stirling_numbers_sum_over_seating_arrangements():
    # Three customers can sit at one table, at two tables (in three ways), or at three tables.
    assert np.exp(seating.log_stirling(3, 0.25)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize("customers", [2, 37, 512, 513, 2000])
@pytest.mark.parametrize("weight", [0.01, 3.0, 300.0, 30_000.0])
def test_sampled_table_counts_follow_conditional_distribution(customers, weight):
    counts = np.arange(customers + 1)
    log_weights = seating.log_stirling(customers, 0.8)[customers] + counts * np.log(
        weight
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    expected_mean = probs @ counts
    expected_std = np.sqrt(probs @ (counts - expected_mean) ** 2)
    sampled_counts = seating.draw_table_counts(
        np.full(4000, customers), np.full(4000, weight), 0.8, np.random.default_rng(0)
    )
    assert 1 <= sampled_counts.min() and sampled_counts.max() <= customers
    assert sampled_counts.mean() == pytest.approx(
        expected_mean, abs=0.15 * expected_std + 0.01
    )
    assert sampled_counts.std() == pytest.approx(expected_std, rel=0.1, abs=0.02)


def test_array_serialization_round_trips():
    arrays = {
        "small": np.arange(300),
        "signed": np.array([-(2**63), 2**63 - 1]),
        "hashes": np.array([2**64 - 1], np.uint64),
        "flags": np.array([True, False]),
        "reals": np.array([0.1, -np.inf], np.float32),
        "none": np.array([], np.int64),
    }
    actual = parcels.deserialize_arrays(parcels.serialize_arrays(arrays))
    assert list(actual) == list(arrays)
    for name, values in arrays.items():
        np.testing.assert_array_equal(actual[name], values, strict=True)
