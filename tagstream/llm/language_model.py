"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood
estimates from contexts of each length. The weights are bucketed by context frequency and fitted by
expectation-maximisation on leave-one-out counts: each training document in turn is removed from
the counts and predicted from the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.llm.arrays import run_bounds, segment_sums
from tagstream.llm.corpus import DOC_KEY_TYPE, fields, stage, join_document_results
from tagstream.llm.ngram_counts import (
    TokenBlock,
    CountedCorpus,
    NgramCounts,
    TrainingTotals,
    count_ngrams,
)
from tagstream.llm.words import lag_within_text

SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
MAX_ORDER = 3

# A context's frequency class is 0 if it is unseen, and then grows with each factor of four.
_N_COUNT_CLASSES = 16
# For weight fitting, estimates are quantized on a log2 scale relative to the largest estimate.
# The last level represents zero.
_QUANTIZATION_LEVELS = 32
_MAX_EM_ITERATIONS = 200
_TOLERANCE = 1e-4


def _estimate_probabilities(
    block: TokenBlock,
    counts: list[np.ndarray],
    n_docs: int,
    n_tokens: np.ndarray | int,
    n_types: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and probability estimates: uniform, then by context length."""
    uniform = np.full(len(block.tokens), 1 / (n_types + 1))
    estimates = [
        uniform,
        np.where(n_tokens > 0, counts[0] / np.maximum(n_tokens, 1), uniform),
    ]
    buckets = np.zeros(len(block.tokens), np.int64)
    for i, (lower_order, higher_order) in enumerate(zip(counts, counts[1:])):
        # The context is the previous token's lower-order n-gram; each training text is left-padded.
        context_counts = lag_within_text(lower_order, block.bounds, n_docs)
        estimates.append(higher_order / np.maximum(context_counts, 1))
        buckets += (
            np.minimum((np.frexp(context_counts)[1] + 1) >> 1, _N_COUNT_CLASSES - 1)
            * _N_COUNT_CLASSES**i
        )
    return buckets, estimates


def _count_within_document(block: TokenBlock, ranks: np.ndarray) -> np.ndarray:
    """Count the occurrences of each token's n-gram within the same document."""
    packed_keys = np.sort(ranks << 32 | np.arange(len(ranks)))
    positions = packed_keys & (2**32 - 1)
    run_lengths = np.diff(run_bounds(packed_keys - positions + block.owners[positions]))
    counts = np.empty(len(ranks), np.int64)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _count_held_out_events(
    totals: TrainingTotals, block: TokenBlock, ngrams: Iterator[NgramCounts]
) -> dict:
    """Count training tokens by ``cell``, which encodes the bucket and the quantized estimates."""
    counts = [
        ngram.counts - _count_within_document(block, ngram.ranks) for ngram in ngrams
    ]
    n_tokens = totals.n_tokens - np.diff(block.bounds)[block.owners]
    buckets, estimates = _estimate_probabilities(
        block, counts, totals.n_docs - 1, n_tokens, totals.n_types
    )
    cells = buckets[block.is_training]
    estimates = [
        estimate[block.is_training].astype(np.float32) for estimate in estimates
    ]
    max_estimate = np.maximum.reduce(estimates)
    for estimate in estimates:
        neg_log_ratio = -np.log2(
            np.maximum(estimate / max_estimate, 2.0 ** (2 - _QUANTIZATION_LEVELS))
        )
        cells = (
            cells * _QUANTIZATION_LEVELS
            + np.rint(neg_log_ratio).astype(np.int64)
            + (estimate == 0)
        )
    cells.sort()
    bounds = run_bounds(cells)
    return {"cell": cells[bounds[:-1]], "n": np.diff(bounds)}


def maximise_likelihood(
    buckets: np.ndarray,
    estimates: np.ndarray,
    n_events: np.ndarray,
    component_mask: np.ndarray,
) -> np.ndarray:
    """Fit mixture weights for each bucket by EM over events that occur ``n_events`` times.

    ``component_mask`` marks the estimates that each bucket may use. Each gets a pseudocount of
    one, so no weight falls to zero and a bucket without events has uniform weights.
    """
    weights = component_mask / component_mask.sum(axis=1, keepdims=True)
    for _ in range(_MAX_EM_ITERATIONS):
        responsibilities = weights[buckets] * estimates
        responsibilities *= (n_events / responsibilities.sum(axis=1))[:, None]
        expected = np.column_stack(
            [np.bincount(buckets, r, len(component_mask)) for r in responsibilities.T]
        )
        previous_weights = weights
        expected = expected + component_mask
        weights = expected / expected.sum(axis=1, keepdims=True)
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _fit_mixture_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the mixture weights on all training tokens, aggregated into a bounded-size histogram."""
    events = corpus.map_blocks(
        partial(_count_held_out_events, corpus.totals), "cell long, n long"
    )
    histogram = (
        stage(events.groupBy("cell").agg(F.sum("n").alias("n")))
        .toArrow()
        .sort_by("cell")
    )
    cells = histogram["cell"].to_numpy()
    n_estimates = corpus.order + 1
    levels = (
        cells[:, None]
        // _QUANTIZATION_LEVELS ** np.arange(n_estimates)[::-1]
        % _QUANTIZATION_LEVELS
    )
    estimates = np.where(levels == _QUANTIZATION_LEVELS - 1, 0, 0.5**levels)
    all_buckets = np.arange(_N_COUNT_CLASSES ** (corpus.order - 1))
    is_seen = (
        all_buckets[:, None]
        // _N_COUNT_CLASSES ** np.arange(corpus.order - 1)
        % _N_COUNT_CLASSES
        > 0
    )
    component_mask = np.column_stack([np.ones((len(all_buckets), 2)), is_seen])
    buckets = cells // _QUANTIZATION_LEVELS**n_estimates
    return maximise_likelihood(
        buckets, estimates, histogram["n"].to_numpy(), component_mask
    )


def _score_block(
    totals: TrainingTotals,
    weights: np.ndarray,
    block: TokenBlock,
    ngrams: Iterator[NgramCounts],
) -> dict:
    counts = [ngram.counts for ngram in ngrams]
    buckets, estimates = _estimate_probabilities(
        block, counts, totals.n_docs, totals.n_tokens, totals.n_types
    )
    interpolated = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    add_one = (counts[0] + 1) / (totals.n_tokens + totals.n_types + 1)
    return {
        "doc": block.docs,
        "n_tokens": np.diff(block.bounds),
        "n_known": segment_sums(counts[0] > 0, block.bounds),
        "train_tokens": np.full(len(block.docs), totals.n_tokens),
        "base_score": np.add.reduceat(np.log10(add_one), block.bounds[:-1]),
        "score": np.add.reduceat(np.log10(interpolated), block.bounds[:-1]),
    }


@dataclass(frozen=True)
class ScoredCorpus:
    """Scored documents and the fitted mixture ``weights``, which have one row per bucket."""

    docs: DataFrame
    weights: np.ndarray


def score_texts(
    docs: DataFrame, is_training: Column, order: int = MAX_ORDER
) -> ScoredCorpus:
    """Train a model on the rows where ``is_training`` is true, and score every ``text``.

    Texts are split on ASCII whitespace, with ASCII letters lowercased and an end token appended.
    Adds these columns:

    - ``n_tokens``, ``n_known``: the total token count and the number seen in training.
    - ``train_tokens``: the token count across all training texts.
    - ``base_score``: the log10 probability under an add-one smoothed unigram baseline.
    - ``score``: the log10 probability under the model, which maps all out-of-vocabulary words to
      a single unknown token.

    A null or empty text contains only the end token. Rows where ``is_training`` is null are
    excluded from training, and duplicate rows are counted each time. With no training data, all
    scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    corpus = count_ngrams(docs, is_training, order)
    weights = _fit_mixture_weights(corpus)
    scores = corpus.map_blocks(
        partial(_score_block, corpus.totals, weights),
        f"doc {DOC_KEY_TYPE}, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    scored = join_document_results(
        docs, scores.dropDuplicates(["doc"]), fields(*SCORE_COLUMNS)
    )
    return ScoredCorpus(scored, weights)
