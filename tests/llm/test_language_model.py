import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm import jobs
from tagstream.llm.language_model import SCORE_COLUMNS, maximise_likelihood, score_texts
from tests.llm.corpora import collect_by_id, documents, table

START, END = object(), object()


def trigrams(text):
    tokens = [START, START, *(text or "").encode().lower().split(), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramCounts:
    def __init__(self, texts):
        events = [
            trigram[start:]
            for text in texts
            for trigram in trigrams(text)
            for start in range(3)
        ]
        self.ngrams = Counter(events)
        self.contexts = Counter(ngram[:-1] for ngram in events)
        self.n_types = sum(len(ngram) == 1 for ngram in self.ngrams)

    def event(self, trigram, excluded=None):
        """Return a trigram's bucket and four probability estimates, subtracting ``excluded`` counts."""
        excluded = excluded or ReferenceNgramCounts([])
        estimates = [1 / (self.n_types + 1)]
        count_bins = []
        for ngram in (trigram[2:], trigram[1:], trigram):
            context_count = self.contexts[ngram[:-1]] - excluded.contexts[ngram[:-1]]
            estimates.append(
                (self.ngrams[ngram] - excluded.ngrams[ngram]) / max(context_count, 1)
            )
            count_bins.append((context_count.bit_length() + 1) // 2)
        return count_bins[1] + 16 * count_bins[2], estimates


def generate_markov_text(seed):
    """Generate synthetic text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    words = [seed % 7, seed % 5]
    while len(words) < 60:
        next_word = (3 * words[-1] + words[-2]) % 20
        words.append(next_word if rng.random() < 0.7 else int(rng.paretovariate(0.5)))
    return " ".join(f"W{word}" for word in words)


MARKOV_TEXTS = [generate_markov_text(seed) for seed in range(200)]


@pytest.fixture(scope="module")
def chains_scored(spark):
    return score_texts(
        documents(spark, MARKOV_TEXTS).repartition(5), F.col("doc_id") >= 20
    )


def test_report_has_exact_counts_and_outperforms_add_one_baseline(
    spark, corpus_dir, texts
):
    actual = collect_by_id(
        jobs.language_model_scores(spark, corpus_dir), "held_out", *SCORE_COLUMNS
    )
    held_out = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(texts))]
    tokenized_docs = [[trigram[2] for trigram in trigrams(text)] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    n_train_tokens = counts.total()
    for doc_id, tokens in enumerate(tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 1) / (n_train_tokens + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert actual[doc_id][:4] == (
            held_out[doc_id],
            len(tokens),
            n_known,
            n_train_tokens,
        )
        assert (
            actual[doc_id][4] == pytest.approx(base_score, rel=1e-9)
            and actual[doc_id][5] < 0
        )
    assert (
        sum(
            score - base_score
            for is_held_out, *_, base_score, score in actual.values()
            if is_held_out
        )
        > 0
    )


def test_scores_match_interpolated_reference_estimates(chains_scored):
    counts = ReferenceNgramCounts(MARKOV_TEXTS[20:])
    weights = chains_scored.weights
    for doc_id, (score, base_score) in collect_by_id(
        chains_scored.docs, "score", "base_score"
    ).items():
        events = map(counts.event, trigrams(MARKOV_TEXTS[doc_id]))
        assert score == pytest.approx(
            sum(math.log10(weights[bucket] @ estimates) for bucket, estimates in events)
        )
        assert score > 0.85 * base_score


def test_probabilities_sum_to_one_for_any_context(chains_scored):
    counts = ReferenceNgramCounts(MARKOV_TEXTS[20:])
    vocabulary = [b"unknown", *(ngram[0] for ngram in counts.ngrams if len(ngram) == 1)]
    for context in [(START, START), (b"w1", b"w2"), (b"new", b"w2"), (b"w1", b"new")]:
        events = (counts.event((*context, word)) for word in vocabulary)
        assert sum(
            chains_scored.weights[bucket] @ estimates for bucket, estimates in events
        ) == pytest.approx(1)


def test_learned_weights_match_em_likelihood_on_leave_one_out_counts(chains_scored):
    counts = ReferenceNgramCounts(MARKOV_TEXTS[20:])
    events = []
    for text in MARKOV_TEXTS[20:]:
        doc_counts = ReferenceNgramCounts([text])
        events += [counts.event(trigram, doc_counts) for trigram in trigrams(text)]
    buckets, estimates = map(np.array, zip(*events))
    weight_mask = (chains_scored.weights > 0).astype(float)
    em_weights = maximise_likelihood(
        buckets, estimates, np.ones(len(events)), weight_mask
    )
    uniform_loglik, em_loglik, learned_loglik = (
        np.log((weights[buckets] * estimates).sum(axis=1)).mean()
        for weights in (
            weight_mask / weight_mask.sum(axis=1, keepdims=True),
            em_weights,
            chains_scored.weights,
        )
    )
    assert learned_loglik > em_loglik - 0.005 and learned_loglik > uniform_loglik + 0.1


def test_training_counts_duplicates_and_skips_rows_with_null_condition(spark):
    docs = table(spark, "documents", [(1, "a"), (1, "a"), (None, "b")])
    scored_df = score_texts(docs, F.col("doc_id") > 0, order=2).docs
    assert collect_by_id(scored_df, "n_known", "train_tokens") == {
        1: (2, 4),
        None: (1, 4),
    }


def test_scores_are_zero_for_empty_training_set(spark):
    scored_df = score_texts(documents(spark, ["a b", None]), F.lit(False)).docs
    assert collect_by_id(scored_df, *SCORE_COLUMNS) == {
        0: (3, 0, 0, 0, 0),
        1: (1, 0, 0, 0, 0),
    }
