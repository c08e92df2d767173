import math
from collections import Counter
from datetime import timedelta
from statistics import correlation, fmean

import pytest

from tagstream.functions.draws import sample_tags
from tagstream.plans.datasets import DATASET_TIME, generate_post_dataset
from tagstream.sources.synthetic import (
    DEFAULT_TAGS,
    rank_generated_tags,
    synthetic_posts,
)
from tests.support import at, create_df, rows, stored


def assert_uniform(values, low, high):
    stddev = math.sqrt(((high - low + 1) ** 2 - 1) / 12)
    assert low <= min(values) and max(values) <= high
    assert abs(fmean(values) - (low + high) / 2) < 4 * stddev / math.sqrt(len(values))


def test_generated_posts_are_well_formed_and_uniform(spark, sample_dir):
    posts = generate_post_dataset(spark, sample_dir).collect()
    pool = {row["tag"] for row in stored(sample_dir, "tag_pool")}
    n_posts = len(stored(sample_dir, "posts"))
    assert sorted(post.id for post in posts) == [
        f"{n:06}" for n in range(1, n_posts + 1)
    ]
    assert {tag for post in posts for tag in post.hashtags} == pool
    for post in posts:
        sentence, *tags = post.text.split(" #")
        assert sentence and "#" not in sentence and post.username
        assert tags == post.hashtags and len(set(tags)) == len(tags)
        assert at(post.created_at).isoformat() == f"{post.created_at}+00:00"

    likes = [post.likes for post in posts]
    retweets = [post.retweets for post in posts]
    ages = [(DATASET_TIME - at(post.created_at)).total_seconds() for post in posts]
    assert_uniform(likes, 0, 500)
    assert_uniform(retweets, 0, 100)
    assert_uniform(ages, 0, timedelta(days=30).total_seconds())
    assert_uniform([len(post.hashtags) for post in posts], 1, 4)
    assert {0, 100} <= set(retweets) and abs(correlation(likes, retweets)) < 0.05


def test_empty_input_generates_empty_dataset(spark, empty_dir):
    assert generate_post_dataset(spark, empty_dir).count() == 0


def test_tag_permutations_are_uniformly_distributed(spark):
    counts = (
        spark.range(24_000)
        .groupBy(sample_tags("id", 1, "abcd", 3, 3))
        .count()
        .collect()
    )
    assert len(counts) == 24 and all(abs(row["count"] - 1000) < 130 for row in counts)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_rows(seed, n_partitions):
        ids_df = spark.range(200, numPartitions=n_partitions)
        return rows(ids_df.withColumn("tags", sample_tags("id", seed, DEFAULT_TAGS)))

    assert sample_rows(42, 1) == sample_rows(42, 7) != sample_rows(43, 7)


@pytest.mark.parametrize("pool", [["a", "b"], sorted(DEFAULT_TAGS)])
def test_tag_dataframe_and_sorted_list_generate_same_posts(spark, pool):
    pool_df = create_df(spark, [(tag,) for tag in pool], "tag string")
    posts_from_df = synthetic_posts(spark, 50, 3, DATASET_TIME, pool_df)
    assert rows(posts_from_df) == rows(
        synthetic_posts(spark, 50, 3, DATASET_TIME, pool)
    )


def test_usage_summary_counts_generated_tags(spark):
    posts = synthetic_posts(spark, 40, 42, DATASET_TIME)
    tag_counts = Counter(
        tag for post in posts.collect() for tag in post.hashtags
    ).most_common()
    assert rows(rank_generated_tags(posts)) == [
        (rank, tag, count, f"#{tag}") for rank, (tag, count) in enumerate(tag_counts, 1)
    ]
