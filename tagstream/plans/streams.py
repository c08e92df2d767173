"""Jobs that backfill a streaming consumer from a stored table.

When ordering or recovery matters, the table is replayed in two parts with a consumer restart
between them. The other consumers are order-independent, so they stream directly from the source
table.
"""

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators.pool import TagPool
from tagstream.plans import sql_parts as sql
from tagstream.sources.replay import replay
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


def _run_with_replay(consumer: Consumer, df: DataFrame, order_col: str) -> DataFrame:
    for stream in replay(df, order_col):
        consumer.drain(stream)
    return consumer.result(df.sparkSession)


def _run_until_drained(consumer: Consumer, stream: DataFrame) -> DataFrame:
    consumer.drain(stream)
    return consumer.result(stream.sparkSession)


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive decoded topic messages to a table exactly once and summarise the output."""
    archive = MessageArchive.in_scratch(spark)
    archive.drain(stream_table(spark, data_dir, "topic_messages"))
    return archive.summary(spark)


ARCHIVE_SUMMARY_SQL = f"""
SELECT {sql.floor_time("appended_at", 3600)} AS hour_start, partition_id,
       count(doc) AS n_stored, count(*) - count(doc) AS n_quarantined,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM {sql.MESSAGES} GROUP BY ALL
"""


def stream_dedup_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked running tag counts, deduplicating resent posts by ID."""
    received = read_table(spark, data_dir, "received_posts").select(
        "arrival_no", "id", "hashtags"
    )
    return _run_with_replay(DedupedCounts.in_scratch(spark), received, "arrival_no")


DEDUPED_COUNTS_SQL = f"""
WITH firsts AS (
    SELECT DISTINCT arrival_no, hashtags FROM received_posts
    QUALIFY id IS NULL OR arrival_no = min(arrival_no) OVER (PARTITION BY id))
{sql.ranked_counts("(SELECT unnest(hashtags) AS hashtag FROM firsts)")}
"""


def _read_tag_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    received = read_table(spark, data_dir, "received_posts")
    return received.select("arrival_no", "received_at", "hashtags")


def stream_upsert_tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of running counts, upserting only the tags that changed."""
    return _run_with_replay(
        TagTable.in_scratch(spark), _read_tag_arrivals(spark, data_dir), "arrival_no"
    )


TAG_TABLE_SQL = f"""
SELECT hashtag, count(*) AS count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {sql.RECEIVED_TAGS} GROUP BY hashtag
"""


def stream_upsert_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the most recently sent version of each post into a table."""
    consumer = LatestPosts.in_scratch(spark)
    received = read_table(spark, data_dir, "received_posts").select(
        *consumer.table.columns
    )
    return _run_with_replay(consumer, received, "arrival_no")


LATEST_POSTS_SQL = f"""
SELECT id, arrival_no, streaming_timestamp, username, hashtags, total_likes, total_retweets,
       viral_score
FROM received_posts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY {sql.try_parse_timestamp("streaming_timestamp")} DESC NULLS LAST, arrival_no DESC) = 1
"""


def stream_window_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags in five-second tumbling windows of send time, excluding late messages."""
    return _run_until_drained(
        WindowedTagCounts.in_scratch(spark),
        stream_table(spark, data_dir, "received_posts"),
    )


WINDOW_COUNTS_SQL = f"""
SELECT {sql.floor_time("stamp", 5)} AS window_start, hashtag, count(*) AS count
FROM (SELECT *, {sql.try_parse_timestamp("streaming_timestamp")} AS stamp FROM {sql.RECEIVED_TAGS})
WHERE epoch_us(received_at) <= epoch_us(stamp) + 60000000 GROUP BY ALL
"""


def stream_sliding_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tags per one-minute window, sliding every fifteen seconds."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return _run_until_drained(SlidingWindowTopTags.in_scratch(spark), messages)


SLIDING_TOP_TAGS_SQL = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start {sql.ORDER_BY_COUNT}) AS rank,
       hashtag, count
FROM (SELECT {sql.floor_time("appended_at", 15)} - to_seconds(back) AS window_start,
             hashtag, count(*) AS count
      FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.MESSAGE_TAGS}) GROUP BY ALL)
QUALIFY rank <= 5
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally group each author's posts into activity sessions."""
    return _run_until_drained(
        UserSessions.in_scratch(spark), stream_table(spark, data_dir, "posts")
    )


USER_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY username ORDER BY posted_at) AS pause
    FROM {sql.DATED_POSTS} WHERE username IS NOT NULL AND posted_at IS NOT NULL)
SELECT username, min(posted_at) AS session_start, max(posted_at) AS session_end,
       count(*) AS n_posts, len(list_distinct(flatten(list(hashtags)))) AS n_tags
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                OVER (PARTITION BY username ORDER BY posted_at) AS session FROM pauses)
GROUP BY username, session
"""


def stream_topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the producer's engagement metrics by tag topic and minute."""
    tag_pool = TagPool(read_table(spark, data_dir, "tag_pool"))
    received = stream_table(spark, data_dir, "received_posts")
    return _run_until_drained(
        TopicEngagement.in_scratch(spark, pool=tag_pool), received
    )


TOPIC_ENGAGEMENT_SQL = f"""
WITH topics AS (
    SELECT DISTINCT arrival_no, topic FROM {sql.RECEIVED_TAGS} JOIN tag_pool ON tag = hashtag
    WHERE topic IS NOT NULL)
SELECT {sql.floor_time("received_at", 60)} AS minute_start, topic, count(*) AS n_messages,
       CAST(coalesce(sum(total_likes), 0) AS BIGINT) AS sum_total_likes,
       CAST(coalesce(sum(total_retweets), 0) AS BIGINT) AS sum_total_retweets,
       avg(viral_score) FILTER (isfinite(viral_score)) AS mean_viral_score
FROM received_posts LEFT JOIN topics USING (arrival_no) GROUP BY ALL
"""


def stream_tag_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a message brings a tag's running count to a power of ten."""
    return _run_with_replay(
        MilestoneAlerts.in_scratch(spark),
        _read_tag_arrivals(spark, data_dir),
        "arrival_no",
    )


TAG_MILESTONES_SQL = f"""
SELECT hashtag, row_number() OVER (PARTITION BY hashtag ORDER BY arrival_no) AS milestone,
       arrival_no, received_at
FROM {sql.RECEIVED_TAGS} QUALIFY regexp_full_match(CAST(milestone AS VARCHAR), '10+')
"""


def stream_batch_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acknowledged batches that were not fully received within one minute."""
    events = delivery_events(
        stream_table(spark, data_dir, "send_batches"),
        stream_table(spark, data_dir, "received_posts"),
    )
    return _run_until_drained(OverdueBatchAlerts.in_scratch(spark), events)


OVERDUE_BATCHES_SQL = """
SELECT attempt_id, run_id, batch_size, count(DISTINCT arrival_no) AS n_on_time,
       batch_size - n_on_time AS n_overdue
FROM send_batches sent LEFT JOIN received_posts received
  ON sent.streaming_timestamp = received.streaming_timestamp
 AND abs(epoch_us(received_at) - epoch_us(started_at)) <= 60000000
WHERE acked GROUP BY attempt_id, run_id, batch_size HAVING n_overdue > 0
"""


def stream_approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy hitters (tags with at least 0.5% of all occurrences) using bounded state."""
    return _run_until_drained(
        HeavyHitterTags.in_scratch(spark),
        stream_table(spark, data_dir, "received_posts"),
    )
