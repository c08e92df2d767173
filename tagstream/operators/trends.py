"""Daily tag trends. Posts are pre-aggregated, so windows process one row per tag and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import prevent_pushdown
from tagstream.functions.times import parse_day
from tagstream.operators.ordered import top_k
from tagstream.operators.tags import count_sort_order, explode_distinct_tags, tag_counts
from tagstream.session import get_shuffle_partitions
from tagstream.sources.storage import stage

DAYS_PER_WEEK = 7


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Keep the posts with a valid ``created_at`` and add its date as ``post_day``."""
    return posts.withColumn(
        "post_day", prevent_pushdown(parse_day("created_at"))
    ).dropna(subset="post_day")


def daily_post_counts(posts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`filter_dated_posts` to ``(post_day, hashtag, n_posts)``."""
    post_tags = explode_distinct_tags(posts, "post_day")
    return post_tags.groupBy("post_day", "hashtag").agg(F.count("*").alias("n_posts"))


def daily_leaders(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top tags with their share of daily volume and previous-day rank.

    To avoid ranking every tag, a top tag's previous rank is computed by counting the tags that
    sort at or before it on the previous day.
    """
    counts = stage(tag_counts(filter_dated_posts(posts), "post_day"))
    top_tags = top_k(counts, ["post_day"], count_sort_order(), top_n)
    volumes = counts.groupBy("post_day").agg(F.sum("count").alias("volume"))
    previous_sort_keys = counts.select(
        F.date_add("post_day", 1).alias("post_day"),
        F.struct("hashtag").alias("tag"),
        F.struct(-F.col("count"), "hashtag").alias("standing"),
    )
    top_tag_sort_keys = (
        top_tags.withColumn("tag", F.struct("hashtag"))
        .join(previous_sort_keys, ["post_day", "tag"])
        .select("post_day", "rank", F.col("standing").alias("own"))
    )
    # The day is a low-cardinality join key, so salt it and replicate its top tags to every salt.
    n_salts = get_shuffle_partitions(posts.sparkSession)
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    previous_ranks = (
        previous_sort_keys.withColumn("lane", F.pmod(F.hash("tag"), n_salts))
        .join(top_tag_sort_keys.withColumn("lane", all_salts), ["post_day", "lane"])
        .groupBy("post_day", "rank")
        .agg(F.count_if(F.col("standing") <= F.col("own")).alias("previous_rank"))
    )
    share = F.col("count") / F.col("volume")
    return (
        top_tags.join(volumes, "post_day")
        .join(previous_ranks, ["post_day", "rank"], "left")
        .select(
            "post_day",
            "rank",
            "hashtag",
            "count",
            share.alias("share"),
            "previous_rank",
        )
    )


def detect_spikes(posts: DataFrame, min_growth: int = 3) -> DataFrame:
    """Find the days when a tag's post count is at least ``min_growth * (prior 7-day mean + 1)``.

    A day is considered only if each of the seven preceding days has posts.
    """
    posts = filter_dated_posts(posts)
    epoch_day = F.unix_date("post_day")
    following_week = F.sequence(
        F.date_add("post_day", 1), F.date_add("post_day", DAYS_PER_WEEK)
    )
    eligible_days = (
        posts.select("post_day")
        .distinct()
        .select(F.explode(following_week).alias("post_day"))
        .groupBy("post_day")
        .count()
        .filter(F.col("count") == DAYS_PER_WEEK)
    )
    lookback_window = (
        Window.partitionBy("hashtag")
        .orderBy(epoch_day)
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    scaled_count = DAYS_PER_WEEK * F.col("n_posts")
    baseline = F.col("prior_posts") + DAYS_PER_WEEK
    return (
        daily_post_counts(posts)
        .withColumn("prior_posts", F.zeroifnull(F.sum("n_posts").over(lookback_window)))
        .filter(scaled_count >= min_growth * baseline)
        .join(eligible_days, "post_day", "left_semi")
        .withColumn("growth", scaled_count / baseline)
    )


def summarise_tag_lifecycles(posts: DataFrame) -> DataFrame:
    """Return each tag's first, last and peak day, and its longest streak of active days."""
    epoch_day = F.unix_date("post_day")
    row_number = F.row_number()
    streaks = (
        daily_post_counts(filter_dated_posts(posts))
        .withColumn(
            "streak",
            epoch_day
            - row_number.over(Window.partitionBy("hashtag").orderBy("post_day")),
        )
        .groupBy("hashtag", "streak")
        .agg(
            F.min("post_day").alias("first_day"),
            F.max("post_day").alias("last_day"),
            F.count("*").alias("days"),
            F.min(F.struct(-F.col("n_posts"), "post_day", "n_posts")).alias("peak"),
        )
    )
    return streaks.groupBy("hashtag").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("days").alias("active_days"),
        F.min("peak")["post_day"].alias("peak_day"),
        F.min("peak")["n_posts"].alias("peak_posts"),
        F.max("days").alias("longest_streak"),
    )
