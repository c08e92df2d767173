"""Tag recommendations based on post text or author history.

Both models add sparse association scores to a popularity prior. A tag with no association scores
only its prior, so combining the associated tags with the most popular eligible tags gives the
exact top N without scoring every tag. Scores are fixed-point integers, which makes their sums,
and therefore the ranks, independent of partitioning.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import total
from tagstream.functions.text import distinct_tags, extract_words
from tagstream.graph.network import to_directed_edges
from tagstream.graph.pairs import (
    build_cooccurrence_edges,
    count_posts_per_tag,
    tag_sets,
)
from tagstream.operators.balance import repartition_small_scan
from tagstream.operators.engagement import count_posts_by_author_tag
from tagstream.operators.ordered import top_k
from tagstream.operators.tags import rank_by_count_and_name, top_tags
from tagstream.sources.storage import stage

# Pseudo-count that shrinks estimates based on few posts towards zero.
SMOOTHING = 10
# Minimum probability gain (word to tag) and conditional probability (tag to tag) needed to keep an
# association. A word or tag thus has at most (mean tag count of its posts / threshold) of them.
MIN_WORD_EVIDENCE = 0.05
MIN_TAG_EVIDENCE = 0.01
# Weight of the popularity prior relative to an author's own preferences.
POPULARITY_WEIGHT = 0.1


def _to_fixed_point(probability: Column) -> Column:
    return (probability * 1e12).cast("long")


def _explode_distinct_words() -> Column:
    return F.explode(F.array_distinct(extract_words("text"))).alias("word")


@dataclass(frozen=True)
class TextTagger:
    """Text-based tag recommender.

    ``evidence`` holds ``(word, hashtag, prior, points)``: how much each word increases the
    probability of each tag.
    """

    evidence: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(cls, posts: DataFrame) -> Self:
        """Fit the model on the text and tags of ``posts``."""
        base_rate = F.col("count") / max(posts.count(), 1)
        popularity = stage(
            count_posts_per_tag(tag_sets(posts)).withColumn(
                "prior", _to_fixed_point(base_rate)
            )
        )
        words = (
            repartition_small_scan(posts, "seq")
            .withColumn("tags", distinct_tags())
            .select(_explode_distinct_words(), "tags")
        )
        # Add a null sentinel tag to every post so the same aggregation also counts posts per word.
        tag_or_sentinel = F.explode(
            F.concat(F.array(F.lit(None)), F.coalesce("tags", F.array()))
        )
        counts = stage(
            words.select("word", tag_or_sentinel.alias("hashtag"))
            .groupBy("word", "hashtag")
            .agg(F.count("*").alias("n"))
            .filter("n > 1")
        )
        word_counts = counts.filter("hashtag IS NULL").select(
            "word", F.col("n").alias("n_word")
        )
        lift = (F.col("n") - F.col("n_word") * base_rate) / (
            F.col("n_word") + SMOOTHING
        )
        evidence = (
            counts.join(word_counts, "word")
            .join(popularity, "hashtag")
            .filter(lift >= MIN_WORD_EVIDENCE)
            .select("word", "hashtag", "prior", _to_fixed_point(lift).alias("points"))
        )
        return cls(stage(evidence), popularity)

    def suggest(self, posts: DataFrame, n: int = 3) -> DataFrame:
        """Return ``(seq, rank, hashtag)`` for each post's top ``n`` tags, using only its words."""
        popular_tags = top_tags(self.popularity, n).agg(
            F.collect_list(F.struct("hashtag", "prior"))
        )
        scores = (
            posts.select("seq", _explode_distinct_words())
            .join(self.evidence, "word")
            .select("seq", "hashtag", "prior", "points")
            .union(
                posts.select("seq", popular_tags.scalar().alias("favourites")).select(
                    "seq", F.inline("favourites"), F.lit(0)
                )
            )
            .groupBy("seq", "hashtag")
            .agg((F.max("prior") + F.sum("points")).alias("score"))
        )
        suggestions = top_k(scores, ["seq"], [F.desc("score"), "hashtag"], n)
        return suggestions.select("seq", "rank", "hashtag")


def _cooccurrence_probabilities(
    post_tags: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return ``(place, candidate, prior, chance)`` with the smoothed P(candidate | tag)."""
    probability = F.col("n_posts") / (F.col("count") + SMOOTHING)
    candidates = popularity.select("hashtag", "place", "prior").toDF(
        "dst", "candidate", "prior"
    )
    return (
        to_directed_edges(build_cooccurrence_edges(post_tags), "tag_a", "tag_b")
        .join(popularity.select(F.col("hashtag").alias("src"), "place", "count"), "src")
        .filter(probability >= MIN_TAG_EVIDENCE)
        .join(candidates, "dst")
        .select("place", "candidate", "prior", probability.alias("chance"))
    )


def _popular_candidates(
    preferences: DataFrame, authors: DataFrame, n: int
) -> DataFrame:
    """Return ``(username, place)`` rows covering each author's ``n`` most popular unused tags.

    Each such tag is either in the overall top ``n`` or at most ``n`` ranks below a tag that the
    author has used.
    """
    start_ranks = (
        preferences.filter(F.col("place") < F.col("n_tags") + n)
        .select("username", "place")
        .union(authors.select("username", F.lit(0)))
    )
    next_ranks = F.sequence(F.col("place") + 1, F.col("place") + n)
    return start_ranks.withColumn("place", F.explode(next_ranks))


def recommend_new_tags(posts: DataFrame, n: int = 5) -> DataFrame:
    """Recommend ``n`` unused tags per author, based on co-occurrence with the tags they use.

    Returns ``(username, rank, hashtag)``. Tags are keyed by popularity rank (``place``) until the
    final join.
    """
    post_tags = tag_sets(posts)
    prior = _to_fixed_point(POPULARITY_WEIGHT * F.col("count") / max(posts.count(), 1))
    ranked = rank_by_count_and_name(count_posts_per_tag(post_tags)).withColumnRenamed(
        "rank", "place"
    )
    popularity = stage(ranked.withColumn("prior", prior))
    # Stage sorted by author so that each author's scores are aggregated before the shuffle.
    author_tags = (
        count_posts_by_author_tag(posts)
        .join(popularity, "hashtag")
        .select("username", "place", "n")
    )
    author_tags = stage(author_tags.orderBy("username", "place"))
    authors = stage(
        author_tags.groupBy("username").agg(
            F.sum("n").alias("n_uses"), F.count("*").alias("n_tags")
        )
    )
    preferences = author_tags.join(authors, "username")

    associated_tags = preferences.join(
        stage(_cooccurrence_probabilities(post_tags, popularity)), "place"
    ).select(
        "username",
        "candidate",
        "prior",
        _to_fixed_point(F.col("chance") * F.col("n") / F.col("n_uses")),
    )
    popular_tags = _popular_candidates(preferences, authors, n).join(
        popularity, "place"
    )
    scores = (
        associated_tags.toDF("username", "place", "prior", "points")
        .unionByName(
            popular_tags.select("username", "place", "prior"), allowMissingColumns=True
        )
        .unionByName(author_tags, allowMissingColumns=True)
        .groupBy("username", "place")
        .agg(
            (F.max("prior") + total("points")).alias("score"),
            total("n").alias("own_posts"),
        )
        .filter("own_posts = 0")
    )
    suggestions = top_k(scores, ["username"], [F.desc("score"), "place"], n)
    return suggestions.join(popularity, "place").select("username", "rank", "hashtag")
