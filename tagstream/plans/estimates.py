"""Approximate aggregation jobs that trade a small, known error for bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators import sketches
from tagstream.operators.tags import explode_tags, parse_message_tags
from tagstream.sources.storage import save, new_scratch_path
from tagstream.sources.tables import read_table


def approx_users_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per tag."""
    return sketches.estimate_authors_per_tag(
        read_table(spark, data_dir, "received_posts")
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches and estimate distinct authors per tag over a rolling seven-day window."""
    daily_sketches = sketches.daily_reach_sketches(read_table(spark, data_dir, "posts"))
    return sketches.estimate_rolling_reach(
        save(daily_sketches, new_scratch_path(spark, "daily_reach"))
    )


def approx_tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a count-min sketch of the topic's tags and estimate each curated tag's frequency."""
    occurrences = explode_tags(
        read_table(spark, data_dir, "topic_messages"), tags=parse_message_tags()
    )
    sketch = save(sketches.count_min(occurrences), new_scratch_path(spark, "count_min"))
    curated_tags = read_table(spark, data_dir, "tag_pool").select(
        F.col("tag").alias("hashtag")
    )
    return sketches.estimate_counts(sketch, curated_tags)


def approx_viral_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each tag's viral scores."""
    return sketches.estimate_score_quantiles(
        read_table(spark, data_dir, "received_posts")
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise author overlap between the top fifty tags."""
    return sketches.estimate_audience_overlap(read_table(spark, data_dir, "posts"))
