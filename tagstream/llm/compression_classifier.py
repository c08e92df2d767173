"""Text quality classifier based on dictionary compression.

One zstandard dictionary is trained on texts labelled good and one on texts labelled bad. A text's
margin is the number of bytes the good dictionary saves over the bad one, per byte of text. Logistic
regression converts the margin to a probability. Repetitive text needs neither dictionary and has a
margin near 0 regardless of content, so the compression ratio is also used as a feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.arrays import text_bytes
from tagstream.llm.corpus import (
    DOC_KEY_TYPE,
    document_key,
    limit_arrow_batches,
    stage_with_metrics,
)

# Compress in short frames, because the dictionary's effect quickly diminishes on long input.
_FRAME_BYTES = 512
_FRAME_HEADER_BYTES = 9
_COMPRESSION_LEVEL = 1
_DICTIONARY_BYTES = 110 * 1024
# Smoothing for short texts: treat every text as having this many extra bytes of ordinary prose.
_PRIOR_BYTES = 64
_N_FOLDS = 4
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 40


def _split_into_frames(text: bytes) -> list[bytes]:
    return [
        text[start : start + _FRAME_BYTES]
        for start in range(0, len(text), _FRAME_BYTES)
    ]


def _build_dictionary(sample: bytes, size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, _split_into_frames(sample), k=32, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to using the raw sample as the dictionary.
        return sample[-_DICTIONARY_BYTES:]


def _build_dictionaries(texts: np.ndarray, labels: np.ndarray) -> list[bytes]:
    """Train the bad and good dictionaries with the same target size to avoid size bias."""
    samples = [b"".join(texts[labels == label]) for label in (0, 1)]
    size = min(_DICTIONARY_BYTES, min(map(len, samples)) // 4)
    return [_build_dictionary(sample, size) for sample in samples]


def _measure(dictionaries: list[bytes], texts: list[bytes] | np.ndarray) -> np.ndarray:
    """Compute each text's features: intercept, margin and scaled log of best compression ratio."""
    compressed_sizes = []
    for dictionary in dictionaries:
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        compressed_sizes.append(
            [
                sum(
                    len(compress(f)) - _FRAME_HEADER_BYTES
                    for f in _split_into_frames(text)
                )
                for text in texts
            ]
        )
    bad_sizes, good_sizes = np.array(compressed_sizes, float)
    lengths = np.array([len(text) for text in texts], float) + _PRIOR_BYTES
    ratios = (np.minimum(bad_sizes, good_sizes) + _PRIOR_BYTES / 2) / lengths
    return np.column_stack(
        [np.ones(len(texts)), (bad_sizes - good_sizes) / lengths, np.log(ratios) / 10]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression coefficients using Newton's method with a line search."""

    def loss(coefficients: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients))
        return log_losses.sum() + _RIDGE_PENALTY * (coefficients @ coefficients) / 2

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _logistic(features @ coefficients)
        gradient = features.T @ (labels - predicted) - _RIDGE_PENALTY * coefficients
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(gradient)), gradient
        )
        coefficients = min(
            (coefficients + step / 4**exponent for exponent in range(5)), key=loss
        )
    return coefficients


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model: the bad and good dictionaries and the logistic regression coefficients."""

    dictionaries: list[bytes]
    coefficients: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is good."""
        return _logistic(_measure(self.dictionaries, texts) @ self.coefficients)

    def classify(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (probability of good) and ``predicted`` (1 if ``score >= threshold``).

        The score depends only on the full ``text``. Null is scored as empty text, which has zero
        margin and is treated as ordinary prose.
        """
        limit_arrow_batches(docs.sparkSession)

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(self.probabilities(text_bytes(texts)))

        scored = docs.withColumn("score", score.asNondeterministic()("text"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return reproducibly shuffled full texts, their labels and the pre-sampling odds of good."""
    doc_sizes = docs.select(
        "doc_id", document_key(), F.octet_length("text").alias("n_bytes")
    )
    valid_labels = labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label")
    labelled, metrics = stage_with_metrics(
        doc_sizes.filter(F.col("n_bytes").between(1, max_bytes))
        .join(valid_labels, "doc_id")
        .distinct(),
        n_good=F.count_if(F.col("label") == 1),
    )
    sampled_keys = []
    for label in (0, 1):
        shuffled = labelled.filter(F.col("label") == label).orderBy(
            F.xxhash64("doc"), "doc"
        )
        candidates = shuffled.take(max_rows)
        cumulative_bytes = accumulate(row.n_bytes for row in candidates)
        sampled_keys += [
            (row.doc, label)
            for row, total_bytes in zip(candidates, cumulative_bytes)
            if total_bytes <= max_bytes
        ]
    sample_lookup = F.broadcast(
        docs.sparkSession.createDataFrame(
            sampled_keys, f"doc {DOC_KEY_TYPE}, label int"
        )
    )
    texts = (
        docs.select(document_key(), "text")
        .join(sample_lookup, "doc")
        .select("text", "label")
        .distinct()
    )
    sample = (
        texts.withColumn("draw", F.xxhash64("text", "label")).toArrow().sort_by("draw")
    )
    prior_odds = (metrics["n_good"] + 1) / (metrics["n_rows"] - metrics["n_good"] + 1)
    return (
        np.array(text_bytes(sample["text"]), object),
        sample["label"].to_numpy(),
        prior_odds,
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_bytes: int = 8 * 2**20
) -> CompressionClassifier:
    """Train on ``docs (doc_id, text)`` and ``labels (doc_id, label)``, 1 for good and 0 for bad.

    Training uses at most ``max_rows`` full texts and ``max_bytes`` per class. The regression is
    fitted on out-of-fold features, and its intercept is then adjusted to the class prior of all
    labels. Null IDs, texts and labels are ignored, as are empty texts, and duplicates count once.
    If either class has no examples, every text is scored with the prior probability of good.
    """
    texts, sample_labels, prior_odds = _sample_training_data(
        docs, labels, max_rows, max_bytes
    )
    n_bad, n_good = np.bincount(sample_labels, minlength=2)
    if not n_bad or not n_good:
        return CompressionClassifier([b"", b""], np.array([np.log(prior_odds), 0, 0]))
    features = np.empty((len(texts), 3))
    for fold in range(_N_FOLDS):
        is_holdout = np.arange(len(texts)) % _N_FOLDS == fold
        dictionaries = _build_dictionaries(
            texts[~is_holdout], sample_labels[~is_holdout]
        )
        features[is_holdout] = _measure(dictionaries, texts[is_holdout])
    coefficients = _calibrate(features, sample_labels)
    coefficients[0] += np.log(prior_odds * (n_bad + 1) / (n_good + 1))
    return CompressionClassifier(
        _build_dictionaries(texts, sample_labels), coefficients
    )
