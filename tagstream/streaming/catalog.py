"""Registry of named consumers that stream from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators.pool import TagPool
from tagstream.sources.tables import read_table, stream_table
from tagstream.streaming.alerts import (
    HeavyHitterTags,
    MilestoneAlerts,
    OverdueBatchAlerts,
    delivery_events,
)
from tagstream.streaming.archive import MessageArchive
from tagstream.streaming.consumer import Consumer
from tagstream.streaming.sessions import UserSessions
from tagstream.streaming.tables import DedupedCounts, LatestPosts, TagTable
from tagstream.streaming.windows import (
    SlidingWindowTopTags,
    TopicEngagement,
    WindowedTagCounts,
)

# Consumer name -> (consumer class, source table).
CONSUMERS: dict[str, tuple[type[Consumer], str]] = {
    "archive": (MessageArchive, "topic_messages"),
    "sliding-leaders": (SlidingWindowTopTags, "topic_messages"),
    "tag-table": (TagTable, "received_posts"),
    "latest-posts": (LatestPosts, "received_posts"),
    "deduped-counts": (DedupedCounts, "received_posts"),
    "window-counts": (WindowedTagCounts, "received_posts"),
    "topic-engagement": (TopicEngagement, "received_posts"),
    "milestones": (MilestoneAlerts, "received_posts"),
    "heavy-tags": (HeavyHitterTags, "received_posts"),
    "receipts": (OverdueBatchAlerts, "received_posts"),
    "sessions": (UserSessions, "posts"),
}


def open_consumer(
    spark: SparkSession, name: str, data_dir: str, output: str, checkpoint: str
) -> tuple[Consumer, DataFrame]:
    """Create the named consumer and its input stream from the tables in ``data_dir``."""
    consumer_cls, table = CONSUMERS[name]
    stream = stream_table(spark, data_dir, table)
    if consumer_cls is TopicEngagement:
        pool = TagPool(read_table(spark, data_dir, "tag_pool"))
        return TopicEngagement(output, checkpoint, pool), stream
    if consumer_cls is OverdueBatchAlerts:
        stream = delivery_events(stream_table(spark, data_dir, "send_batches"), stream)
    return consumer_cls(output, checkpoint), stream
