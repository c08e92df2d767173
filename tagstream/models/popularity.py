"""Binary classification of high-engagement posts."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import non_negative_or_null, total
from tagstream.functions.text import distinct_tags
from tagstream.functions.times import parse_time
from tagstream.sources.storage import stage

POPULARITY_THRESHOLD = 100

_N_FOLDS = 5
# Pseudo-count of posts used to smooth target encodings towards the base rate.
_SMOOTHING = 3
_DAY_SECONDS = 86_400


def is_popular(threshold: int = POPULARITY_THRESHOLD) -> Column:
    """Check whether likes plus retweets reach ``threshold``; null if either is null or negative."""
    return (
        non_negative_or_null("likes").cast("long") + non_negative_or_null("retweets")
        >= threshold
    )


def _base_features() -> dict[str, Column]:
    angle = F.unix_seconds(parse_time("created_at")) * (2 * math.pi / _DAY_SECONDS)
    features = {
        "length": F.log1p(F.length("text")),
        "n_tags": F.log1p(F.array_size(distinct_tags())),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
    }
    return {name: F.zeroifnull(value) for name, value in features.items()}


def _extract_features(posts: DataFrame, fold: Column, label: Column) -> DataFrame:
    """Add base features and explode each post into one row per ``name`` (its author and tags)."""
    names = F.concat(F.array("username"), F.coalesce(distinct_tags(), F.array()))
    features = _base_features()
    return (
        posts.withColumns(
            features | {"fold": fold.cast("int"), "label": label.cast("int")}
        )
        .select("*", F.posexplode(names).alias("at", "name"))
        .select(
            "seq",
            "fold",
            "label",
            *features,
            (F.col("at") == 0).alias("is_author"),
            "name",
        )
    )


def _fit_target_encodings(training: DataFrame, base_rate: float) -> DataFrame:
    """Compute out-of-fold target encodings for each author and tag.

    ``edges`` holds one log-odds offset from the base rate per fold, computed from the other folds
    to prevent label leakage. New posts use an extra fold, encoded from all training posts.
    """

    def encode_fold(fold: int) -> Column:
        label = F.when(F.col("fold") != fold, F.col("label"))
        rate = (total(label) + _SMOOTHING * base_rate) / (F.count(label) + _SMOOTHING)
        return F.log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))

    encodings = F.array(*(encode_fold(fold) for fold in range(_N_FOLDS + 1)))
    return training.groupBy("is_author", "name").agg(encodings.alias("edges"))


def predict_popularity(historical_posts: DataFrame, new_posts: DataFrame) -> DataFrame:
    """Predict the probability that each of ``new_posts`` will satisfy :func:`is_popular`.

    Returns ``(seq, probability)`` from a logistic regression trained on ``historical_posts``. The
    features are author and tag target encodings, text length, tag count and time of day.
    """
    labelled = historical_posts.filter(is_popular().isNotNull())
    n_posts, n_popular = labelled.agg(F.count("*"), F.count_if(is_popular())).first()
    base_rate = (n_popular + 1) / (n_posts + 2)
    if n_popular in (0, n_posts):
        return new_posts.select("seq", F.lit(base_rate).alias("probability"))

    training = _extract_features(
        labelled, F.pmod(F.xxhash64("seq"), F.lit(_N_FOLDS)), is_popular()
    )
    features = training.union(
        _extract_features(new_posts, F.lit(_N_FOLDS), F.lit(None))
    )
    encodings = stage(_fit_target_encodings(training, base_rate))
    mean_encodings = [
        F.zeroifnull(
            F.avg(
                F.when(F.col("is_author") == is_author, F.col("edges")[F.col("fold")])
            )
        )
        for is_author in (True, False)
    ]
    examples = stage(
        features.join(encodings, ["is_author", "name"], "left")
        .groupBy("seq", "fold", "label", *_base_features())
        .agg(F.array(*mean_encodings, *_base_features()).alias("inputs"))
        .drop(*_base_features())
    )
    is_new = F.col("fold") == _N_FOLDS
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
        examples.filter(~is_new).withColumn("features", array_to_vector("inputs"))
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (w * F.col("inputs")[i] for i, w in enumerate(weights)), model.intercept
    )
    return examples.filter(is_new).select(
        "seq", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )
