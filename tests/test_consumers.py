"""Consumer results are unaffected by micro-batch boundaries and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tagstream.operators.pool import TagPool
from tagstream.plans import streams
from tagstream.sources.replay import replay
from tagstream.sources.tables import read_table
from tagstream.streaming.alerts import (
    MilestoneAlerts,
    OverdueBatchAlerts,
    delivery_events,
)
from tagstream.streaming.archive import MessageArchive
from tagstream.streaming.sessions import UserSessions
from tagstream.streaming.tables import DedupedCounts, LatestPosts, TagTable
from tagstream.streaming.windows import (
    SlidingWindowTopTags,
    TopicEngagement,
    WindowedTagCounts,
)
from tests.support import assert_matches_sql, at, delete_last_commit, create_df, rows


def replay_shuffled(df):
    return replay(df, F.xxhash64(*df.columns), parts=3)


def run_with_crash(consumer, batches):
    """Restart the consumer for each micro-batch, simulating a crash that reruns the second one."""
    for n, stream in enumerate(batches):
        consumer.drain(stream)
        if n == 1:
            delete_last_commit(consumer)
            consumer.drain(stream)


@pytest.mark.parametrize(
    ("kind", "table", "statement"),
    [
        (TagTable, "received_posts", streams.TAG_TABLE_SQL),
        (LatestPosts, "received_posts", streams.LATEST_POSTS_SQL),
        (WindowedTagCounts, "received_posts", streams.WINDOW_COUNTS_SQL),
        (SlidingWindowTopTags, "topic_messages", streams.SLIDING_TOP_TAGS_SQL),
        (UserSessions, "posts", streams.USER_SESSIONS_SQL),
    ],
    ids=["tag table", "latest posts", "windows", "sliding windows", "sessions"],
)
def test_result_is_independent_of_arrival_order(spark, odd_dir, kind, table, statement):
    consumer = kind.in_scratch(spark)
    run_with_crash(consumer, replay_shuffled(read_table(spark, odd_dir, table)))
    assert_matches_sql(consumer.result(spark), odd_dir, statement)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (DedupedCounts, streams.DEDUPED_COUNTS_SQL),
        (MilestoneAlerts, streams.TAG_MILESTONES_SQL),
    ],
    ids=["deduplication", "milestones"],
)
def test_result_is_independent_of_batching_for_ordered_input(
    spark, odd_dir, kind, statement
):
    consumer = kind.in_scratch(spark)
    run_with_crash(
        consumer, replay(read_table(spark, odd_dir, "received_posts"), "arrival_no", 3)
    )
    assert_matches_sql(consumer.result(spark), odd_dir, statement)


@pytest.mark.parametrize("kind", [DedupedCounts, MilestoneAlerts])
def test_order_dependent_consumers_fail_on_out_of_order_input(spark, kind):
    records = [
        {"arrival_no": n, "id": "1", "hashtags": [f"tag{n}"] * 10} for n in (1, 2, 9)
    ]
    consumer = kind.in_scratch(spark)
    batches = replay(create_df(spark, records, "received_posts"), -F.col("arrival_no"))
    consumer.drain(next(batches))
    with pytest.raises(StreamingQueryException, match="out of order"):
        consumer.drain(next(batches))


def test_topic_engagement_with_joined_tag_pool(spark, odd_dir):
    pool = TagPool(read_table(spark, odd_dir, "tag_pool"), inline_tags=0)
    consumer = TopicEngagement.in_scratch(spark, pool=pool)
    run_with_crash(
        consumer, replay_shuffled(read_table(spark, odd_dir, "received_posts"))
    )
    assert_matches_sql(consumer.result(spark), odd_dir, streams.TOPIC_ENGAGEMENT_SQL)


def test_overdue_batch_alerts_are_independent_of_stream_interleaving(spark, odd_dir):
    attempts = replay_shuffled(read_table(spark, odd_dir, "send_batches"))
    received = replay_shuffled(read_table(spark, odd_dir, "received_posts"))
    consumer = OverdueBatchAlerts.in_scratch(spark)
    run_with_crash(consumer, map(delivery_events, attempts, received))
    assert_matches_sql(consumer.result(spark), odd_dir, streams.OVERDUE_BATCHES_SQL)


def test_archive_writes_exactly_once_and_preserves_quarantined_payloads(spark, odd_dir):
    messages_df = read_table(spark, odd_dir, "topic_messages")
    archive = MessageArchive.in_scratch(spark)
    run_with_crash(archive, replay_shuffled(messages_df))
    assert_matches_sql(archive.summary(spark), odd_dir, streams.ARCHIVE_SUMMARY_SQL)
    quarantined_df = (
        archive.result(spark)
        .filter("outcome = 'quarantined'")
        .select(*messages_df.columns)
    )
    assert (
        quarantined_df.count() > 0 and quarantined_df.exceptAll(messages_df).isEmpty()
    )


def test_micro_batch_writes_only_changed_tags(spark):
    tag_lists = [["a", "b"], ["b"], []]
    records = [{"arrival_no": n, "hashtags": tags} for n, tags in enumerate(tag_lists)]
    consumer = TagTable.in_scratch(spark)
    for stream in replay(create_df(spark, records, "received_posts"), "arrival_no"):
        consumer.drain(stream)
    changes_df = spark.read.parquet(f"{consumer.table.path}/epoch=1")
    assert rows(changes_df.select("hashtag", "count")) == [("b", 2)]


def test_quarantines_late_records_and_invalid_timestamps(spark):
    timestamps = ["2024-02-01T09:00:00", "2024-02-01T08:59:59.999999", "pending", None]
    records = [
        {
            "arrival_no": n,
            "received_at": at("2024-02-01T09:01:00"),
            "streaming_timestamp": ts,
        }
        for n, ts in enumerate(timestamps)
    ]
    consumer = WindowedTagCounts.in_scratch(spark)
    consumer.drain(
        next(replay(create_df(spark, records, "received_posts"), "arrival_no", parts=1))
    )
    quarantined_df = spark.read.parquet(f"{consumer.output}/set_aside").select(
        "arrival_no", "reason"
    )
    assert rows(quarantined_df) == [(1, "late"), (2, "bad_stamp"), (3, "bad_stamp")]
