"""Test shuffle behavior and null handling in per-tag engagement metrics."""

import re

from tagstream.operators.engagement import engagement_by_tag
from tagstream.plans.analytics import tag_engagement
from tests.odd_tables import INT_MAX
from tests.support import create_df, get_physical_plan, rows, measure_task_shuffles


def test_tag_author_pairs_are_shuffled_without_aggregates(spark, sample_dir):
    plan = get_physical_plan(tag_engagement(spark, sample_dir))
    agg_functions = re.findall(
        r"keys=\[hashtag#\d+, username#\d+\], functions=\[(.*?)\]", plan
    )
    assert set(agg_functions) == {""}


def test_no_shuffle_is_read_twice(spark, sample_dir, tmp_path):
    task_metrics = measure_task_shuffles(
        spark, tmp_path, lambda: tag_engagement(spark, sample_dir)
    )
    assert task_metrics.rows_read.sum() == task_metrics.rows_written.sum() > 0


def test_handles_null_metrics_missing_usernames_and_duplicate_posts(spark):
    # Synthetic test data.
    posts = [
        *2 * [("ann", ["a", "a", None], INT_MAX, INT_MAX)],
        ("Ann", ["a", ""], 1, None),
        ("", ["a"], 2, -1),
        (None, ["a", "unnamed"], -1, 5),
        ("ann", ["bare"], None, None),
        ("bob", None, 7, 7),
        ("bob", [], 7, 7),
    ]
    schema = "username string, hashtags array<string>, likes int, retweets int"
    total_likes = 2 * INT_MAX + 3
    assert rows(engagement_by_tag(create_df(spark, posts, schema))) == [
        ("", 1, 1, 1, 0, 1.0, 1.0),
        ("a", 5, 3, total_likes, 2 * INT_MAX + 5, total_likes / 4, (2 + INT_MAX) / 2),
        ("bare", 1, 1, 0, 0, None, None),
        ("unnamed", 1, 0, 0, 5, None, None),
    ]
