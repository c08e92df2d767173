"""Author and engagement metrics by tag and topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import (
    finite_or_null,
    int_div,
    non_negative_or_null,
    total,
)
from tagstream.functions.times import parse_day, parse_time
from tagstream.operators.ordered import nth_value, top_k, with_cumulative_counts
from tagstream.operators.pool import TagPool
from tagstream.operators.tags import explode_distinct_tags
from tagstream.sources.storage import stage


def count_posts_by_author_tag(posts: DataFrame) -> DataFrame:
    """Count posts per non-null author and tag, returning ``(username, hashtag, n)``."""
    authored = posts.filter(F.col("username").isNotNull())
    return (
        explode_distinct_tags(authored, "username")
        .groupBy("username", "hashtag")
        .agg(F.count("*").alias("n"))
    )


def engagement_by_tag(posts: DataFrame) -> DataFrame:
    """Aggregate posts, authors, likes and retweets per tag, ignoring null and negative metrics.

    The exact median is computed from a histogram of likes rather than by collecting each tag's
    values. Totals use the same histogram, so the high-cardinality tag-author aggregation needs
    no metric columns.
    """
    post_tags = explode_distinct_tags(
        posts,
        "username",
        non_negative_or_null("likes").alias("likes"),
        non_negative_or_null("retweets").alias("retweets"),
    )
    histogram = stage(
        post_tags.groupBy("hashtag", "likes").agg(
            F.count("*").alias("n"), F.sum("retweets").alias("retweets")
        )
    )
    author_counts = post_tags.groupBy("hashtag").agg(
        F.count_distinct("username").alias("n_users")
    )
    has_likes = F.col("likes").isNotNull()
    likes = F.col("likes") * F.col("n")
    lower_median = nth_value("likes", int_div(F.col("n_group") + 1, 2)).cast("long")
    upper_median = nth_value("likes", int_div("n_group", 2) + 1)
    return (
        with_cumulative_counts(histogram.filter(has_likes), ["hashtag"], "likes")
        .unionByName(histogram.filter(~has_likes), allowMissingColumns=True)
        .unionByName(author_counts, allowMissingColumns=True)
        .groupBy("hashtag")
        .agg(
            total("n").alias("n_posts"),
            total("n_users").alias("n_users"),
            total(likes).alias("sum_likes"),
            total("retweets").alias("sum_retweets"),
            F.try_divide(F.sum(likes), F.sum(F.when(has_likes, F.col("n")))).alias(
                "mean_likes"
            ),
            ((lower_median + upper_median) / 2).alias("median_likes"),
        )
    )


def top_viral_posts(received: DataFrame, k: int = 3) -> DataFrame:
    """Return each tag's top ``k`` posts by finite viral score, deduplicating resent posts."""
    scored = received.filter(
        F.col("id").isNotNull() & finite_or_null("viral_score").isNotNull()
    )
    max_scores = (
        explode_distinct_tags(scored, "id", "viral_score")
        .groupBy("hashtag", "id")
        .agg(F.max("viral_score").alias("viral_score"))
    )
    order = [F.desc("viral_score"), F.length("id"), "id"]
    return top_k(max_scores, ["hashtag"], order, k).select(
        "hashtag", "rank", "id", "viral_score"
    )


def author_concentration(posts: DataFrame) -> DataFrame:
    """Measure how concentrated each tag's posts are among its most active authors.

    Authors with the same post count are grouped into a tier. A tag with ``N`` posts has fewer
    than ``sqrt(2 N)`` tiers, which bounds the window partition size even for hot tags.
    """
    tiers = (
        count_posts_by_author_tag(posts)
        .groupBy("hashtag", "n")
        .agg(F.sum("n").alias("tier_posts"), F.min("username").alias("username"))
    )
    window = Window.partitionBy("hashtag")
    cumulative_tiers = tiers.withColumns(
        {
            "n_posts": F.sum("tier_posts").over(window),
            "above": F.sum("tier_posts").over(window.orderBy(F.desc("n")))
            - F.col("tier_posts"),
        }
    )
    n, n_posts = F.col("n"), F.col("n_posts")
    posts_to_half = F.greatest(int_div(n_posts + 1, 2) - F.col("above"), F.lit(0))
    return cumulative_tiers.groupBy("hashtag", "n_posts").agg(
        F.max_by("username", "n").alias("top_user"),
        F.max(n / n_posts).alias("top_share"),
        F.sum((n / n_posts) * (F.col("tier_posts") / n_posts)).alias("concentration"),
        F.sum(int_div(F.least(posts_to_half, "tier_posts") + n - 1, n)).alias(
            "users_for_half"
        ),
    )


def build_author_profiles(posts: DataFrame) -> DataFrame:
    """Summarise activity, engagement and the most used tag for each non-null author."""
    activity = (
        posts.filter(F.col("username").isNotNull())
        .withColumn("posted_at", parse_time("created_at"))
        .groupBy("username")
        .agg(
            F.count("*").alias("n_posts"),
            total(non_negative_or_null("likes")).alias("sum_likes"),
            total(non_negative_or_null("retweets")).alias("sum_retweets"),
            F.min("posted_at").alias("first_post"),
            F.max("posted_at").alias("last_post"),
        )
    )
    tag_stats = (
        count_posts_by_author_tag(posts)
        .groupBy("username")
        .agg(
            F.count("*").alias("n_tags"),
            F.min(F.struct(-F.col("n"), "hashtag"))["hashtag"].alias("favourite_tag"),
        )
    )
    return activity.join(tag_stats, "username", "left").select(
        "username",
        "n_posts",
        F.zeroifnull("n_tags").alias("n_tags"),
        "favourite_tag",
        "sum_likes",
        "sum_retweets",
        "first_post",
        "last_post",
    )


def rollup_by_topic_and_day(posts: DataFrame, pool: TagPool) -> DataFrame:
    """Aggregate posts, authors and likes by topic and day, with subtotals and a grand total.

    A plain rollup would double-count posts with several topics in the subtotals. Instead, each
    post gets one extra row with a null topic, which feeds the cross-topic subtotals.
    """
    topic_keys = F.when(F.size("topics") > 0, F.concat("topics", F.array(F.lit(None))))
    by_author = (
        pool.annotate(posts)
        .withColumn("post_day", parse_day("created_at"))
        .select(F.explode(topic_keys).alias("topic"), "post_day", "username", "likes")
        .groupBy("topic", "post_day", "username")
        .agg(
            F.count("*").alias("n"), F.sum(non_negative_or_null("likes")).alias("likes")
        )
    )
    day = F.col("post_day")
    day_keys = F.when(day.isNotNull(), F.array(day, F.lit(None)))
    grain = (
        F.when(F.col("topic").isNull(), F.when(day.isNull(), "all").otherwise("day"))
        .when(day.isNull(), "topic")
        .otherwise("topic_day")
    )
    return (
        by_author.withColumn("post_day", F.explode(day_keys))
        .groupBy("topic", "post_day")
        .agg(
            F.sum("n").alias("n_posts"),
            F.count_distinct("username").alias("n_users"),
            total("likes").alias("sum_likes"),
        )
        .select(grain.alias("grain"), "*")
    )
