"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import finite_or_null, total
from tagstream.operators.tags import explode_distinct_tags, top_tags
from tagstream.operators.trends import DAYS_PER_WEEK, filter_dated_posts
from tagstream.sources.storage import stage

# 2 ** 14 registers or samples give a standard error of 0.8%. Sketches of rare tags stay small.
SKETCH_BITS = 14
# The relative rank error of quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Count-min overestimates by more than N * e / width with probability below e ** -depth.
COUNT_MIN_DEPTH = 5
COUNT_MIN_WIDTH = 8192


def _hashed_tag_authors(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per post and tag, hashing ``author`` because sketches skip empty strings."""
    hashed = posts.filter(F.col("username").isNotNull()).withColumn(
        "author", F.xxhash64("username")
    )
    return explode_distinct_tags(hashed, "author", *keep_cols)


def estimate_authors_per_tag(posts: DataFrame) -> DataFrame:
    """Estimate the number of distinct authors per tag using HyperLogLog."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("author", SKETCH_BITS))
    return (
        _hashed_tag_authors(posts)
        .groupBy("hashtag")
        .agg(estimate.alias("approx_users"))
    )


def daily_reach_sketches(posts: DataFrame) -> DataFrame:
    """Compute ``n_posts`` and a HyperLogLog sketch of ``authors`` per tag and day."""
    return (
        _hashed_tag_authors(filter_dated_posts(posts), "post_day")
        .groupBy("hashtag", "post_day")
        .agg(
            F.count("*").alias("n_posts"),
            F.hll_sketch_agg("author", SKETCH_BITS).alias("authors"),
        )
    )


def estimate_rolling_reach(sketches: DataFrame, days: int = DAYS_PER_WEEK) -> DataFrame:
    """Merge :func:`daily_reach_sketches` into rolling ``days``-day post and author counts."""
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("post_day", F.date_add("post_day", "age"))
        .join(
            sketches.select("hashtag", "post_day"), ["hashtag", "post_day"], "left_semi"
        )
        .groupBy("hashtag", "post_day")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_users"),
        )
    )


def estimate_audience_overlap(posts: DataFrame, k: int = 50) -> DataFrame:
    """Estimate the Jaccard similarity of the author sets for each pair of the top ``k`` tags.

    Builds one theta sketch per tag and self-joins the sketches instead of the author rows.
    """
    tag_authors = _hashed_tag_authors(posts)
    top_k_tags = top_tags(tag_authors.groupBy("hashtag").count(), k).drop("count")
    sketches = stage(
        tag_authors.join(F.broadcast(top_k_tags), "hashtag")
        .groupBy("rank", "hashtag")
        .agg(F.theta_sketch_agg("author", SKETCH_BITS).alias("authors"))
    )
    pairs = (
        sketches.filter(F.col("rank") > 1)
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("rank") - 1)))
        .join(sketches.toDF("rank", "other", "other_authors"), "rank")
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("authors", "other_authors")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("authors", "other_authors", SKETCH_BITS)
    )
    return pairs.select(
        F.least("hashtag", "other").alias("tag_a"),
        F.greatest("hashtag", "other").alias("tag_b"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("approx_jaccard"),
    )


def estimate_score_quantiles(received: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each tag's finite viral scores."""
    scores = explode_distinct_tags(
        received.filter(finite_or_null("viral_score").isNotNull()), "viral_score"
    )
    quantiles = F.percentile_approx("viral_score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return scores.groupBy("hashtag").agg(
        F.count("*").alias("n_scores"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )


def _count_min_cells(tag_col: str) -> Column:
    """Hash a tag to one ``(layer, cell)`` row per layer of a count-min sketch."""
    cells = [
        F.pmod(F.xxhash64(F.lit(layer), tag_col), F.lit(COUNT_MIN_WIDTH))
        for layer in range(COUNT_MIN_DEPTH)
    ]
    return F.posexplode(F.array(*cells)).alias("layer", "cell")


def count_min(occurrences: DataFrame) -> DataFrame:
    """Build a count-min sketch ``(layer, cell, count)`` of the non-null ``hashtag`` values."""
    tags = occurrences.filter(F.col("hashtag").isNotNull())
    return tags.select(_count_min_cells("hashtag")).groupBy("layer", "cell").count()


def estimate_counts(sketch: DataFrame, tags: DataFrame) -> DataFrame:
    """Estimate each ``hashtag`` count from a :func:`count_min` sketch. Never underestimates.

    The sketch has at most depth times width rows, so it is always small enough to broadcast.
    """
    n_total = sketch.filter(F.col("layer") == 0).agg(total("count")).scalar()
    return (
        tags.select("hashtag", _count_min_cells("hashtag"))
        .join(F.broadcast(sketch), ["layer", "cell"], "left")
        .groupBy("hashtag")
        .agg(F.min(F.zeroifnull("count")).alias("approx_count"))
        .withColumn("n_total", n_total)
    )


def frequent_items(counts: DataFrame, capacity: int) -> DataFrame:
    """Reduce ``(hashtag, count)`` rows, which may repeat a tag, to a Misra-Gries summary.

    At most ``capacity`` of its ``capacity + 1`` counts are positive. Each underestimates by at
    most ``N / (capacity + 1)``, even after repeated merging and reduction (Agarwal et al.,
    "Mergeable Summaries", 2012).
    """
    merged = counts.groupBy("hashtag").agg(F.sum("count").alias("count"))
    decrement = F.max(F.when(F.col("rank") > capacity, F.col("count")).otherwise(0))
    return top_tags(merged, capacity + 1).select(
        "hashtag",
        (F.col("count") - decrement.over(Window.partitionBy())).alias("count"),
    )
