"""Batch jobs over the raw topic messages and consumer offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators import offsets
from tagstream.operators.messages import decode
from tagstream.operators.tags import (
    parse_message_tags,
    rank_by_count_and_name,
    tag_counts,
)
from tagstream.plans import sql_parts as sql
from tagstream.sources.quarantine import validate_and_write_messages
from tagstream.sources.storage import new_scratch_path
from tagstream.sources.tables import read_table

# The consumer groups of the two hashtag counters.
CLUSTER_GROUP = "cluster_counter"
SINGLE_GROUP = "single_counter"


def topic_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the topic's tags in one batch. The main consumer converges to this result."""
    messages = read_table(spark, data_dir, "topic_messages")
    return rank_by_count_and_name(tag_counts(messages, tags=parse_message_tags()))


TOPIC_TAG_COUNTS_SQL = sql.ranked_counts(sql.MESSAGE_TAGS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its twelve typed fields, all null for a malformed payload."""
    return decode(
        read_table(spark, data_dir, "topic_messages"), "partition_id", "msg_offset"
    )


DECODED_MESSAGES_SQL = f"""
SELECT partition_id, msg_offset, {sql.JSON_POST},
       {sql.json_int("total_likes")}, {sql.json_int("total_retweets")},
       CASE WHEN json_type(doc, '$.viral_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(doc, '$.viral_score') AS FLOAT) END AS viral_score,
       {sql.json_text("streaming_timestamp")}, {sql.json_text("batch_id")}
FROM {sql.MESSAGES}
"""


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages, quarantine the rest, and return the rejected rows with reasons."""
    messages = read_table(spark, data_dir, "topic_messages")
    return validate_and_write_messages(
        messages, new_scratch_path(spark, "screened")
    ).rejected.drop("value")


REJECTED_MESSAGES_SQL = f"""
WITH checked AS (
    SELECT partition_id, msg_offset, value, json, doc,
           list_filter(
               [('hashtags', hashtags IS NULL), ('likes', likes IS NULL),
                ('retweets', retweets IS NULL), ('total_likes', total_likes IS NULL),
                ('total_retweets', total_retweets IS NULL), ('viral_score', viral_score IS NULL)],
               lambda field: field[2] AND json_type(doc, '$.' || field[1]) <> 'NULL'
           )[1][1] AS bad_field
    FROM {sql.MESSAGES} JOIN ({DECODED_MESSAGES_SQL}) USING (partition_id, msg_offset))
SELECT partition_id, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN json IS NULL THEN 'not_json'
            WHEN doc IS NULL THEN 'not_object'
            WHEN bad_field IS NOT NULL THEN 'bad_type' END AS reason,
       bad_field
FROM checked WHERE reason IS NOT NULL
"""


def compare_consumer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tag counts of the two consumer groups at their committed offsets."""
    counts = offsets.counts_by_group(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "offset_commits"),
        cluster_count=CLUSTER_GROUP,
        single_count=SINGLE_GROUP,
    )
    return counts.withColumn(
        "difference", F.col("cluster_count") - F.col("single_count")
    )


CONSUMER_COUNTS_SQL = f"""
SELECT hashtag, count(*) FILTER (group_id = '{CLUSTER_GROUP}') AS cluster_count,
       count(*) FILTER (group_id = '{SINGLE_GROUP}') AS single_count,
       cluster_count - single_count AS difference
FROM {sql.MESSAGE_TAGS} JOIN {sql.COMMITTED_OFFSETS} USING (partition_id)
WHERE msg_offset < next_offset AND group_id IN ('{CLUSTER_GROUP}', '{SINGLE_GROUP}')
GROUP BY hashtag
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag at each commit and flag offset rewinds."""
    return offsets.compute_commit_lag(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "topic_messages"),
    )


CONSUMER_LAG_SQL = """
SELECT group_id, partition_id, committed_at, next_offset, end_offset,
       end_offset - least(next_offset, end_offset) AS offset_lag,
       coalesce(next_offset < lag(next_offset) OVER (
           PARTITION BY group_id, partition_id ORDER BY committed_at, next_offset
       ), false) AS rewound
FROM (SELECT DISTINCT c.*, (
          SELECT max(msg_offset) + 1 FROM topic_messages m
          WHERE m.partition_id = c.partition_id AND appended_at <= committed_at) AS end_offset
      FROM offset_commits c)
"""


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the topic, which indicate data loss that consumers silently skip."""
    return offsets.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


OFFSET_GAPS_SQL = """
SELECT partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS n_missing,
       lag(appended_at) OVER log AS time_before, appended_at AS time_after
FROM topic_messages
WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per partition and tick to detect skew that slows consumers."""
    return offsets.compute_partition_loads(
        read_table(spark, data_dir, "topic_messages")
    )


PARTITION_LOADS_SQL = f"""
WITH loads AS (
    SELECT {sql.next_tick("appended_at")} AS tick, partition_id, count(*) AS n_messages,
           CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS n_bytes
    FROM topic_messages GROUP BY ALL),
topic AS (SELECT count(DISTINCT partition_id) FROM topic_messages)
SELECT *, (FROM topic) * n_messages / sum(n_messages) OVER (PARTITION BY tick) AS message_skew,
       (FROM topic) * n_bytes / nullif(sum(n_bytes) OVER (PARTITION BY tick), 0) AS byte_skew
FROM loads
"""
