"""Estimates stay within their error bounds relative to exact results computed in plain Python."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from pyspark.sql import functions as F

from tagstream.operators import sketches
from tagstream.plans import estimates
from tagstream.plans.streams import stream_approx_heavy_tags
from tagstream.plans.topic import TOPIC_TAG_COUNTS_SQL
from tagstream.sources.replay import replay
from tagstream.streaming.alerts import HeavyHitterTags
from tests.support import (
    parse_created_date,
    delete_last_commit,
    most_common,
    rows,
    run_sql,
    stored,
    get_distinct_tags,
)


def group_values_by_tag(records, field):
    """Group the non-null values of ``field`` by tag."""
    groups = defaultdict(list)
    for record in records:
        for tag in get_distinct_tags(record) if record[field] is not None else ():
            groups[tag].append(record[field])
    return groups


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 1)


def test_authors_per_tag(spark, data_dir):
    authors = group_values_by_tag(stored(data_dir, "received_posts"), "username")
    actual = dict(rows(estimates.approx_users_per_tag(spark, data_dir)))
    assert actual.keys() == authors.keys()
    assert all(
        n >= 1 and is_close(n, len(set(authors[tag]))) for tag, n in actual.items()
    )


def test_rolling_reach(spark, data_dir):
    daily_authors = defaultdict(list)
    for post in stored(data_dir, "posts"):
        if post["username"] is not None and parse_created_date(post):
            for tag in get_distinct_tags(post):
                daily_authors[tag, parse_created_date(post)].append(post["username"])
    actual = rows(estimates.approx_rolling_reach(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(daily_authors)
    for tag, day, n_posts, n_users in actual:
        window_authors = [
            name
            for lag in range(7)
            for name in daily_authors.get((tag, day - timedelta(lag)), ())
        ]
        assert n_posts == len(window_authors) and is_close(
            n_users, len(set(window_authors))
        )


def test_audience_overlap(spark, data_dir):
    authors = group_values_by_tag(stored(data_dir, "posts"), "username")
    top_tags = most_common(
        Counter({tag: len(names) for tag, names in authors.items()})
    )[:50]
    actual = rows(estimates.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(top_tags), 2))
    for tag_a, tag_b, estimate in actual:
        authors_a = set(authors[tag_a])
        authors_b = set(authors[tag_b])
        assert (
            abs(estimate - len(authors_a & authors_b) / len(authors_a | authors_b))
            <= 0.03
        )


def test_sketches_stay_within_error_bounds_in_estimation_mode(spark):
    tags = F.array(
        F.when(F.col("id") < 200_000, "a"), F.when(F.col("id") >= 100_000, "b")
    )
    posts = spark.range(300_000).select(
        F.col("id").cast("string").alias("username"),
        F.col("id").cast("float").alias("viral_score"),
        tags.alias("hashtags"),
    )
    assert all(
        is_close(n, 200_000) for _, n in rows(sketches.estimate_authors_per_tag(posts))
    )
    assert (
        abs(sketches.estimate_audience_overlap(posts).first().approx_jaccard - 1 / 3)
        <= 0.03
    )
    _, _, *quantiles = rows(sketches.estimate_score_quantiles(posts))[0]
    assert all(
        abs(x / 200_000 - q) <= 0.005 for x, q in zip(quantiles, (0.5, 0.9, 0.99))
    )


def test_score_quantiles(spark, data_dir):
    records = stored(data_dir, "received_posts")
    finite_records = [
        record for record in records if abs(record["viral_score"] or 0) < float("inf")
    ]
    scores = group_values_by_tag(finite_records, "viral_score")
    actual = rows(estimates.approx_viral_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (tag, len(scores[tag])) for tag in sorted(scores)
    ]
    for tag, n, *quantiles in actual:
        for value, q in zip(quantiles, (0.5, 0.9, 0.99)):
            assert value in scores[tag]
            assert sum(score < value for score in scores[tag]) / n <= q + 0.005
            assert sum(score <= value for score in scores[tag]) / n >= q - 0.005


def test_tag_frequencies(spark, data_dir):
    exact = run_sql(data_dir, TOPIC_TAG_COUNTS_SQL).to_pylist()
    counts = Counter(
        {row["hashtag"]: row["count"] for row in exact if row["hashtag"] is not None}
    )
    actual = rows(estimates.approx_tag_frequencies(spark, data_dir))
    assert [row[0] for row in actual] == sorted(
        row["tag"] for row in stored(data_dir, "tag_pool")
    )
    for tag, estimate, n_total in actual:
        assert (
            n_total == counts.total() and 0 <= estimate - counts[tag] <= 0.001 * n_total
        )


def assert_heavy_hitters(actual, exact_counts):
    n = exact_counts.total()
    assert {tag for tag in exact_counts if exact_counts[tag] >= 0.005 * n} <= {
        row[0] for row in actual
    }
    for tag, estimate, n_total in actual:
        assert n_total == n and exact_counts[tag] >= 0.004 * n
        assert abs(estimate - exact_counts[tag]) <= 0.001 * n


def test_heavy_hitter_tags(spark, data_dir):
    tag_lists = (
        record["hashtags"] or () for record in stored(data_dir, "received_posts")
    )
    counts = Counter(tag for tags in tag_lists for tag in tags if tag is not None)
    assert_heavy_hitters(rows(stream_approx_heavy_tags(spark, data_dir)), counts)


def test_heavy_hitter_state_stays_bounded_with_high_cardinality_tags(spark):
    n = F.col("id")
    tag = F.when((n > 20_000) & (n % 97 < 3), n % 97).otherwise(n + 100).cast("string")
    records = spark.range(45_000).select("id", F.array(tag).alias("hashtags"))
    consumer = HeavyHitterTags.in_scratch(spark)
    for stream in replay(records, "id", parts=3):
        consumer.drain(stream)
    delete_last_commit(consumer)
    consumer.drain(stream)

    actual = rows(consumer.result(spark))
    assert len(actual) == 3
    assert_heavy_hitters(actual, Counter(tags[0] for _, tags in rows(records)))
    state_sizes = (
        spark.read.parquet(f"{consumer.output}/state").groupBy("epoch").count()
    )
    assert rows(state_sizes) == [(epoch, consumer.capacity + 1) for epoch in range(3)]
