"""Producer jobs that enrich posts and publish them as messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions.times import TICK_SECONDS
from tagstream.operators.enrich import Batching, Clock, enrich
from tagstream.operators.messages import decode, encode
from tagstream.operators.ordered import with_index
from tagstream.plans import sql_parts as sql
from tagstream.plans.datasets import DATASET_TIME, unpack_post_files
from tagstream.schemas import SENT_MESSAGE_SCHEMA, only
from tagstream.sources.json_files import load_post_folder, with_file_order_index
from tagstream.sources.replay import create_scratch_topic
from tagstream.sources.storage import new_scratch_path
from tagstream.sources.tables import read_table
from tagstream.sources.topics import FolderTopic, Topic
from tagstream.streaming.end_to_end import publish_and_count
from tagstream.streaming.producer import Producer
from tagstream.streaming.snapshots import RankedCounts

CLOCK = Clock(DATASET_TIME)

# Topics that are always read in full do not need small segments.
BULK_SEGMENT_SIZE = 100_000

_ADDED_FIELDS_SQL = f"""
    {sql.format_iso_timestamp("TIMESTAMP '2024-02-01' + to_milliseconds(1250 * batch_no)")}
        AS streaming_timestamp,
    CAST(1706745600 + batch_no * 5 / 4 AS VARCHAR) || '-' || pos AS batch_id,
    CAST(likes AS BIGINT) + pos % 100 AS total_likes,
    CAST(retweets AS BIGINT) + pos % 50 AS total_retweets,
    (total_likes + total_retweets) / 1000 AS viral_score"""


def _create_bulk_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(new_scratch_path(spark, "topic"), BULK_SEGMENT_SIZE)


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign posts to send batches of increasing size and add timestamps and engagement metrics."""
    posts = with_index(read_table(spark, data_dir, "posts"), "seq")
    return enrich(posts, CLOCK, Batching.growing()).select(
        "seq",
        "id",
        "batch_no",
        "pos",
        "streaming_timestamp",
        "batch_id",
        "total_likes",
        "total_retweets",
        "viral_score",
    )


ENRICHED_POSTS_SQL = f"""
WITH RECURSIVE batches(batch_no, first, size) AS (
    SELECT CAST(0 AS BIGINT), CAST(0 AS BIGINT), 1000
    UNION ALL
    SELECT batch_no + 1, first + size, least(size * 3 // 2, 50000) FROM batches
    WHERE first + size < (SELECT count(*) FROM posts))
SELECT seq, id, batch_no, CAST(n - first AS INTEGER) AS pos, {_ADDED_FIELDS_SQL}
FROM (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS n FROM posts)
ASOF JOIN batches ON n >= first
"""


def publish_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the posts in the input files and read the messages back from the topic."""
    producer = Producer(
        _create_bulk_topic(spark), new_scratch_path(spark, "producer"), CLOCK
    )
    producer.send_files(spark, unpack_post_files(spark, data_dir))
    return decode(producer.topic.read(spark), schema=SENT_MESSAGE_SCHEMA)


PUBLISHED_MESSAGES_SQL = f"""
SELECT {", ".join(SENT_MESSAGE_SCHEMA.names)} FROM (
    SELECT *, n // 1000 AS batch_no, n % 1000 AS pos, {_ADDED_FIELDS_SQL}
    FROM (SELECT *, row_number() OVER (ORDER BY file_id, item_no) - 1 AS n FROM {sql.FILE_POSTS}))
"""


def publish_posts_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the producer halfway, resume it, and summarise each batch written to the topic."""
    source_posts = read_table(spark, data_dir, "posts")
    indexed_posts = with_index(source_posts, "seq")
    n_posts = source_posts.count()
    producer = Producer(
        _create_bulk_topic(spark), new_scratch_path(spark, "producer"), CLOCK
    )
    producer.send(indexed_posts, stop_at_batch=producer.batching.count(n_posts) // 2)
    producer.send(indexed_posts)

    fields = ("streaming_timestamp", "batch_id", "id", "total_likes", "total_retweets")
    batch_stats = (
        decode(producer.topic.read(spark), schema=only(SENT_MESSAGE_SCHEMA, *fields))
        .distinct()
        .withColumn("pos", F.substring_index("batch_id", "-", -1).cast("int"))
        .groupBy("streaming_timestamp")
        .agg(
            F.min_by("id", "pos").alias("first_id"),
            F.max_by("id", "pos").alias("last_id"),
            F.count("*").alias("n_posts"),
            F.zeroifnull(F.sum("total_likes")).alias("sum_total_likes"),
            F.zeroifnull(F.sum("total_retweets")).alias("sum_total_retweets"),
        )
    )
    ack_log = producer.acknowledged(spark).select(
        F.col("batch_no").cast("long"),
        F.col("run_id").cast("int").alias("run_no"),
        "streaming_timestamp",
    )
    return ack_log.join(batch_stats, "streaming_timestamp", "right").drop(
        "streaming_timestamp"
    )


PUBLISHED_BATCHES_SQL = """
SELECT n // 1000 AS batch_no,
       CASE WHEN batch_no < count(*) OVER () // 2 THEN 1 ELSE 2 END AS run_no,
       arg_min(id, n) AS first_id, arg_max(id, n) AS last_id, count(*) AS n_posts,
       CAST(coalesce(sum(likes + n % 100), 0) AS BIGINT) AS sum_total_likes,
       CAST(coalesce(sum(retweets + n % 50), 0) AS BIGINT) AS sum_total_retweets
FROM (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS n FROM posts) GROUP BY batch_no
"""


def publish_with_retries(posts: DataFrame, topic: Topic) -> DataFrame:
    """Publish growing batches to a new topic with retries and return progress per attempt."""
    spark = posts.sparkSession
    clock = Clock(DATASET_TIME, timedelta(seconds=TICK_SECONDS))
    producer = Producer(
        topic,
        new_scratch_path(spark, "producer"),
        clock,
        Batching.growing().paced(clock),
        retries=3,
        timed_by_clock=True,
    )
    producer.send(with_index(posts, "seq"))
    producer.statistics(spark)

    schema = only(SENT_MESSAGE_SCHEMA, "streaming_timestamp", "batch_id", "id")
    first_post_id = F.when(F.col("batch_id").endswith("-0"), F.col("id"))
    delivery_stats = (
        decode(producer.topic.read(spark), schema=schema)
        .groupBy("streaming_timestamp")
        .agg(F.count("*").alias("n_in_topic"), F.max(first_post_id).alias("first_id"))
    )
    return (
        producer.attempts(spark)
        .join(producer.progress(spark).drop("batch_size"), "attempt_id")
        .join(delivery_stats, "streaming_timestamp", "left")
        .select(
            (F.col("attempt_id") + 1).alias("attempt_no"),
            "started_at",
            F.col("batch_size").cast("long"),
            # All attempts for a batch share the same first post, even those that delivered nothing.
            F.max("first_id").over(Window.partitionBy("batch_no")).alias("first_id"),
            "acked",
            F.zeroifnull("n_in_topic").alias("n_in_topic"),
            "sent",
            "remaining",
            "percent_done",
            "rate",
        )
    )


SEND_ATTEMPTS_SQL = """
WITH RECURSIVE attempts(attempt_no, first, size, n_posts) AS (
    SELECT CAST(1 AS BIGINT), CAST(0 AS BIGINT), 1000, count(*) FROM posts
    UNION ALL
    SELECT attempt_no + 1, first + if(bit_count(attempt_no) > 1, size, 0),
           if(attempt_no % 6 = 0, least(size * 3 // 2, 50000), size), n_posts
    FROM attempts WHERE first < n_posts)
SELECT attempt_no, TIMESTAMP '2024-02-01' + to_seconds(5 * (attempt_no - 1)) AS started_at,
       least(size, n_posts - first) AS batch_size, id AS first_id,
       bit_count(attempt_no) > 1 AS acked, batch_size // if(acked, 1, 2) AS n_in_topic,
       first + if(acked, batch_size, 0) AS sent, n_posts - sent AS remaining,
       100 * sent / n_posts AS percent_done, sent / (5 * attempt_no) AS rate
FROM attempts JOIN (SELECT id, row_number() OVER (ORDER BY seq) - 1 AS first FROM posts)
USING (first)
"""


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and republish the received records, then read the messages back as strings.

    Arrival numbers are used as offsets in the new topic, so no separate copy is needed.
    """
    received = read_table(spark, data_dir, "received_posts").distinct()
    metadata = {
        "msg_offset": F.col("arrival_no"),
        "partition_id": F.spark_partition_id().cast("long"),
        "appended_at": F.current_timestamp(),
    }
    topic = _create_bulk_topic(spark)
    topic.append(
        encode(
            received.sortWithinPartitions("arrival_no").withColumns(metadata), *metadata
        )
    )
    return topic.read(spark).select(
        F.col("msg_offset").alias("arrival_no"), F.col("value").cast("string")
    )


def files_to_ranked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the input files through the producer, topic and consumer, and validate the counts."""
    output_dir = new_scratch_path(spark, "producer")
    posts = load_post_folder(
        spark, unpack_post_files(spark, data_dir), output_dir
    ).posts
    producer = Producer(create_scratch_topic(spark), output_dir, CLOCK)
    consumer = RankedCounts.in_scratch(spark, ranks=None)
    return publish_and_count(with_file_order_index(posts), producer, consumer)


FILE_TAG_COUNTS_SQL = f"""
WITH occurrences AS (SELECT unnest(hashtags) AS hashtag FROM {sql.FILE_POSTS})
SELECT *, count AS dataset_count FROM ({sql.ranked_counts("occurrences")})
"""
