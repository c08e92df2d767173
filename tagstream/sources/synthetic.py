"""Deterministic synthetic posts for load tests and demos."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions import draws
from tagstream.functions.text import compose_text, format_post_id
from tagstream.functions.times import epoch_micros, iso_label
from tagstream.operators.ordered import with_rank
from tagstream.operators.tags import rank_by_first_seen, with_tag_labels
from tagstream.operators.validation import MAX_LIKES, MAX_RETWEETS, MAX_TAGS, MIN_TAGS
from tagstream.sources.storage import stage_with_count

# Default tag pool for generated posts.
DEFAULT_TAGS = (
    "sports",
    "tech",
    "food",
    "travel",
    "music",
    "movies",
    "news",
    "fashion",
    "health",
    "finance",
)
MAX_POST_AGE = timedelta(days=30)

_POSTS_PER_TASK = 2_000_000
_FILLER_WORDS = """
    about after again always answer autumn balance begin better bridge bright build calm carry
    change circle clear corner daily early evening field follow friend garden gather happy harbour
    idea island journey keep later letter light little market meadow moment morning never notice
    open paper people quiet river season share simple slowly story summer table today together
    valley window winter wonder
""".split()


def _with_tags_from_table(ids_df: DataFrame, seed: int, pool: DataFrame) -> DataFrame:
    """Sample tags by joining random positions to the pool, which Spark broadcasts if small."""
    distinct_tags = pool.select("tag").dropna().distinct()
    ranked_tags, pool_size = stage_with_count(with_rank(distinct_tags, ["tag"]))
    positions = draws.sample_positions(
        "number", seed, pool_size, min(MAX_TAGS, pool_size)
    )
    for i, position in enumerate(positions):
        lookup_df = ranked_tags.select("rank", F.col("tag").alias(f"tag_{i}"))
        ids_df = ids_df.withColumn("rank", position + 1).join(lookup_df, "rank")
    tags = [F.col(f"tag_{i}") for i in range(len(positions))]
    return ids_df.select(
        "number",
        draws.truncate_to_random_size(tags, "number", seed, MIN_TAGS, "tags").alias(
            "hashtags"
        ),
    )


def synthetic_posts(
    spark: SparkSession,
    num_posts: int,
    seed: int,
    now: datetime,
    pool: Sequence[str] | DataFrame = DEFAULT_TAGS,
) -> DataFrame:
    """Generate ``num_posts`` random posts from the 30 days up to ``now``, with ids starting at 1.

    ``pool`` is a list of tags or a table with a ``tag`` column. Each post depends only on its id
    and the arguments, so the output is independent of partitioning.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_posts // _POSTS_PER_TASK
    )
    ids_df = spark.range(1, num_posts + 1, numPartitions=num_partitions).toDF("number")
    if isinstance(pool, DataFrame):
        tagged_df = _with_tags_from_table(ids_df, seed, pool)
    else:
        tags = draws.sample_tags("number", seed, pool, MIN_TAGS, MAX_TAGS)
        tagged_df = ids_df.withColumn("hashtags", tags)

    created_micros = draws.random_int(
        "number",
        seed,
        epoch_micros(now - MAX_POST_AGE),
        epoch_micros(now),
        "created_at",
    )
    likes = draws.random_int("number", seed, 0, MAX_LIKES, "likes")
    retweets = draws.random_int("number", seed, 0, MAX_RETWEETS, "retweets")
    return tagged_df.select(
        format_post_id("number").alias("id"),
        compose_text(
            draws.random_text("number", seed, _FILLER_WORDS), "hashtags"
        ).alias("text"),
        draws.random_username("number", seed, _FILLER_WORDS).alias("username"),
        iso_label(F.timestamp_micros(created_micros)).alias("created_at"),
        "hashtags",
        likes.cast("int").alias("likes"),
        retweets.cast("int").alias("retweets"),
    )


def rank_generated_tags(posts: DataFrame) -> DataFrame:
    """Return ``(rank, hashtag, count, label)`` for generated posts, using ids as post order."""
    sequenced_df = posts.withColumn("seq", F.col("id").cast("long"))
    return with_tag_labels(rank_by_first_seen(sequenced_df)).drop("line")
