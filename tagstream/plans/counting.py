"""Jobs that run the streaming hashtag counters over the stored topic."""

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tagstream.functions.times import instant
from tagstream.operators.offsets import end_offsets, get_committed_offsets
from tagstream.operators.tags import REPORT_LIMIT, with_tag_labels
from tagstream.plans import sql_parts as sql
from tagstream.plans.topic import SINGLE_GROUP
from tagstream.sources.commit_log import CommitLog
from tagstream.sources.replay import split_by_range, create_scratch_topic
from tagstream.sources.storage import new_scratch_path, stage
from tagstream.sources.tables import read_table
from tagstream.sources.topics import FolderTopic
from tagstream.streaming.positions import GroupReport, OffsetTrackingCounts
from tagstream.streaming.snapshots import RankedCounts, with_heartbeat

# Time at which the counter restarts and the late subscriber joins.
CUTOVER_TIME = datetime(2024, 2, 2, tzinfo=timezone.utc)
# Cutoff for the messages available in the topic when a consumer group first resumes.
FIRST_RESUME_TIME = datetime(2024, 2, 2, 0, 4, tzinfo=timezone.utc)
# Consumer group whose backlog is processed.
AUDIT_GROUP = "audit_reader"

_BEFORE_CUTOVER = f"appended_at < TIMESTAMPTZ '{CUTOVER_TIME.isoformat()}'"


def _create_populated_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = create_scratch_topic(spark)
    topic.append(read_table(spark, data_dir, "topic_messages"))
    return topic


def _create_populated_commit_log(spark: SparkSession, data_dir: str) -> CommitLog:
    commits = CommitLog(new_scratch_path(spark, "commits"))
    commits.append(read_table(spark, data_dir, "offset_commits"))
    return commits


def _run_counter_from_earliest(spark: SparkSession, data_dir: str) -> RankedCounts:
    counter = RankedCounts.in_scratch(spark)
    counter.drain(
        counter.subscribe(spark, _create_populated_topic(spark, data_dir), "earliest")
    )
    return counter


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main consumer from the earliest offsets and return its final snapshot."""
    return _run_counter_from_earliest(spark, data_dir).result(spark)


LAST_SNAPSHOT_SQL = (
    f"{sql.ranked_counts(sql.MESSAGE_TAGS)} QUALIFY rank <= {REPORT_LIMIT}"
)


def stream_snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main consumer over the topic and return the status of each snapshot."""
    return _run_counter_from_earliest(spark, data_dir).statuses(spark)


def stream_counts_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the consumer at the cutover and return each tag's pre-restart and final counts."""
    messages = read_table(spark, data_dir, "topic_messages")
    topic = create_scratch_topic(spark)
    counter = RankedCounts.in_scratch(spark, ranks=None)

    def append_and_consume(new_messages: DataFrame) -> DataFrame:
        topic.append(new_messages)
        counter.drain(counter.subscribe(spark, topic, "earliest"))
        return counter.result(spark).drop("rank")

    is_before_cutover = F.col("appended_at") < instant(CUTOVER_TIME)
    counts_at_stop = append_and_consume(messages.filter(is_before_cutover)).toDF(
        "tag", "count_at_stop"
    )
    final_counts = append_and_consume(messages.filter(~is_before_cutover))
    return final_counts.join(
        counts_at_stop, F.col("hashtag").eqNullSafe(F.col("tag")), "left"
    ).select("hashtag", F.zeroifnull("count_at_stop").alias("count_at_stop"), "count")


COUNTS_AT_CUTOVER_SQL = f"""
SELECT hashtag, count(*) FILTER ({_BEFORE_CUTOVER}) AS count_at_stop, count(*) AS count
FROM {sql.MESSAGE_TAGS} GROUP BY hashtag
"""


def stream_counts_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe from the topic's end offsets as of the cutover and count only later messages."""
    counter = RankedCounts.in_scratch(spark, ranks=None)
    counter.drain(
        counter.subscribe(spark, _create_populated_topic(spark, data_dir), CUTOVER_TIME)
    )
    return counter.result(spark)


COUNTS_AFTER_CUTOVER_SQL = f"""
WITH missed AS (
    SELECT partition_id, max(msg_offset) AS last_missed FROM topic_messages
    WHERE {_BEFORE_CUTOVER} GROUP BY partition_id),
occurrences AS (
    SELECT hashtag FROM {sql.MESSAGE_TAGS} LEFT JOIN missed USING (partition_id)
    WHERE last_missed IS NULL OR msg_offset > last_missed)
{sql.ranked_counts("occurrences")}
"""


def stream_report_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a group's committed offsets with empty state and report one line per tag."""
    commits = _create_populated_commit_log(spark, data_dir)
    counter = GroupReport.in_scratch(spark, group=SINGLE_GROUP, commits=commits)
    counter.drain(counter.resume(spark, _create_populated_topic(spark, data_dir)))
    return with_tag_labels(counter.result(spark)).drop("label")


REPORT_FROM_COMMITS_SQL = f"""
WITH occurrences AS (
    SELECT hashtag FROM {sql.MESSAGE_TAGS} JOIN {sql.COMMITTED_OFFSETS} USING (partition_id)
    WHERE group_id = '{SINGLE_GROUP}' AND msg_offset >= next_offset)
SELECT *, '#' || hashtag || ': ' || count AS line FROM ({sql.ranked_counts("occurrences")})
"""


def stream_group_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a consumer group from its commits three times; return offsets per run and partition.

    The first two runs read the topic as of ``FIRST_RESUME_TIME``; the third has the full topic.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    messages_with_cutoff = messages.join(
        stage(end_offsets(messages, before=FIRST_RESUME_TIME)), "partition_id"
    )
    topic = create_scratch_topic(spark)
    commits = _create_populated_commit_log(spark, data_dir)

    def run_consumer(run_no: int) -> DataFrame:
        counter = GroupReport.in_scratch(spark, group=SINGLE_GROUP, commits=commits)
        counter.drain(counter.resume(spark, topic))
        return counter.positions(spark).select(F.lit(run_no).alias("run_no"), "*")

    topic.append(messages_with_cutoff.filter("msg_offset < next_offset"))
    initial_runs = [run_consumer(1), run_consumer(2)]
    topic.append(messages_with_cutoff.filter("msg_offset >= next_offset"))
    return reduce(DataFrame.union, [*initial_runs, run_consumer(3)])


GROUP_RUNS_SQL = f"""
WITH ends AS (
    SELECT partition_id, max(msg_offset) + 1 AS last_end,
           max(msg_offset) FILTER (appended_at < '{FIRST_RESUME_TIME.isoformat()}') + 1 AS early_end
    FROM topic_messages GROUP BY partition_id),
stops AS (
    SELECT partition_id, coalesce(next_offset, early_end) AS opening,
           greatest(opening, early_end) AS middle, greatest(middle, last_end) AS closing
    FROM ends FULL JOIN (FROM {sql.COMMITTED_OFFSETS} WHERE group_id = '{SINGLE_GROUP}')
    USING (partition_id)),
runs(run_no, part, start_offset, next_offset) AS (
    SELECT 1, partition_id, opening, middle FROM stops
    UNION ALL SELECT 2, partition_id, middle, middle FROM stops
    UNION ALL SELECT 3, partition_id, coalesce(middle, closing), closing FROM stops)
SELECT run_no, part AS partition_id, start_offset, count(msg_offset) AS n_messages,
       CAST(coalesce(sum(len({sql.JSON_TAGS})), 0) AS BIGINT) AS n_tag_uses, next_offset
FROM runs LEFT JOIN {sql.MESSAGES}
ON partition_id = part AND msg_offset >= start_offset AND msg_offset < next_offset
WHERE start_offset IS NOT NULL GROUP BY run_no, part, start_offset, next_offset
"""


def stream_intake_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a group's backlog and report the message count per partition and micro-batch."""
    committed_offsets = get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), AUDIT_GROUP
    )
    starting_offsets = (
        read_table(spark, data_dir, "topic_messages")
        .groupBy("partition_id")
        .agg(F.min("msg_offset").alias("lowest"))
        .join(committed_offsets, "partition_id", "left")
        .withColumn("next_offset", F.coalesce("next_offset", "lowest"))
    )
    counter = OffsetTrackingCounts.in_scratch(spark)
    counter.drain(
        counter.subscribe(
            spark, _create_populated_topic(spark, data_dir), starting_offsets
        )
    )
    counts_by_epoch = F.sort_array(F.collect_list(F.struct("epoch", "n_messages")))
    batch_counts = (
        counter.intake_log(spark)
        .groupBy("partition_id")
        .agg(counts_by_epoch.alias("taken"))
    )
    return (
        counter.positions(spark)
        .join(batch_counts, "partition_id", "left")
        .withColumn("batch_counts", F.coalesce("taken.n_messages", F.array()))
        .drop("n_tag_uses", "taken")
    )


BACKLOG_POSITIONS_SQL = f"""
WITH starts AS (
    SELECT partition_id, coalesce(max(next_offset), min(msg_offset)) AS start_offset
    FROM topic_messages LEFT JOIN (FROM {sql.COMMITTED_OFFSETS} WHERE group_id = '{AUDIT_GROUP}')
    USING (partition_id) GROUP BY partition_id)
SELECT partition_id, start_offset, count(*) FILTER (msg_offset >= start_offset) AS n_messages,
       greatest(start_offset, max(msg_offset) + 1) AS next_offset
FROM starts JOIN topic_messages USING (partition_id) GROUP BY partition_id, start_offset
"""


def _await_batch(
    query: StreamingQuery, predicate: Callable[[StreamingQueryProgress], bool]
) -> None:
    """Wait for a micro-batch matching ``predicate`` to complete; raise if the query fails."""
    while not query.awaitTermination(0.1):
        batch = query.lastProgress
        if batch and "addBatch" in batch.durationMs and predicate(batch):
            return


def _is_caught_up_after(moment: datetime, batch: StreamingQueryProgress) -> bool:
    """Return whether ``batch`` started after ``moment`` and read no rows from its first source."""
    return (
        datetime.fromisoformat(batch.timestamp) > moment
        and not batch.sources[0].numInputRows
    )


def live_tick_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer in wall-clock time as messages arrive and return all its reports.

    The consumer stops at the first tick at which it has caught up with the last message.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    topic = create_scratch_topic(spark)
    counter = RankedCounts.in_scratch(spark)
    first_chunk, *remaining_chunks = split_by_range(
        messages, F.unix_micros("appended_at"), parts=2
    )
    topic.append(first_chunk)
    query = counter.start(with_heartbeat(counter.subscribe(spark, topic, "earliest")))
    try:
        _await_batch(query, lambda batch: True)
        for chunk in remaining_chunks:
            topic.append(chunk)
        _await_batch(query, partial(_is_caught_up_after, datetime.now(timezone.utc)))
    finally:
        query.stop()
    return counter.reports(spark)
