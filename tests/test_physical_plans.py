"""Check the physical plan properties that performance at scale depends on."""

import pytest
from pyspark.sql import functions as F

from tagstream.operators.balance import skew_aware_join
from tagstream.operators.tags import parse_message_tags, tag_counts
from tagstream.plans import analytics, steps, topic
from tagstream.session import default_settings
from tagstream.sources.tables import read_table
from tests.support import get_physical_plan


def test_tag_counts_parse_json_once_and_aggregate_before_shuffle(spark, sample_dir):
    messages = read_table(spark, sample_dir, "topic_messages")
    plan = get_physical_plan(tag_counts(messages, tags=parse_message_tags()))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "viral_score" not in plan and "Python" not in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )
    assert "ReadSchema: struct<value:binary>" in plan


def test_dataset_tag_counts_prune_unused_columns(spark, sample_dir):
    plan = get_physical_plan(steps.dataset_tag_counts(spark, sample_dir))
    assert "ReadSchema: struct<hashtags:array<string>>" in plan


@pytest.mark.parametrize("job", [topic.decode_messages, analytics.text_tag_mismatches])
def test_map_only_jobs_do_not_shuffle(spark, sample_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, sample_dir))


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(analytics.top_viral_posts_per_tag(spark, sample_dir))
    assert "row_number(), 3, Partial" in plan


def test_skewed_partition_is_split_when_joining_to_aggregate(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    join_key = F.when(F.col("id") % 50 > 0, 0).otherwise(F.col("id"))
    skewed = spark.range(100_000, numPartitions=8).withColumn("key", join_key)
    with default_settings(spark, skew_conf):
        joined = skew_aware_join(skewed, skewed.groupBy("key").count(), "key", "left")
        assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined)


def test_normalisation_udf_runs_after_raw_tags_are_aggregated(spark, sample_dir):
    plan = get_physical_plan(analytics.normalized_tag_counts(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.rindex("Exchange")
