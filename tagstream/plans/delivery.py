"""Jobs that compute delivery metrics and audit a delivery against the dataset and send log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators import audits, metrics, ticks
from tagstream.operators.tags import compare_counts, rank_by_count_and_name, tag_counts
from tagstream.plans import sql_parts as sql
from tagstream.sources.replay import create_scratch_topic
from tagstream.sources.storage import new_scratch_path, stage
from tagstream.sources.tables import read_table
from tagstream.streaming.producer import Producer
from tagstream.streaming.repair import open_count_table, repair_counts

_TIMESTAMPED_ARRIVALS = f"""(
    SELECT DISTINCT arrival_no, received_at, {sql.try_parse_timestamp("streaming_timestamp")} AS stamp
    FROM received_posts WHERE stamp IS NOT NULL)"""
_BATCHES = f"(SELECT stamp, count(*) AS n FROM {_TIMESTAMPED_ARRIVALS} GROUP BY stamp)"
_TICK = sql.next_tick("received_at")


def ranked_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all ranked tag counts from stored records, e.g. after losing streaming state."""
    return rank_by_count_and_name(
        tag_counts(read_table(spark, data_dir, "received_posts"))
    )


RANKED_TAG_COUNTS_SQL = sql.ranked_counts(sql.RECEIVED_TAGS)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message count, runtime, average rate and last batch size from received messages."""
    received = read_table(spark, data_dir, "received_posts")
    return metrics.summarise_ingestion(metrics.infer_send_batches(received))


INGEST_SUMMARY_SQL = f"""
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_messages, count(*) AS n_batches,
       coalesce((epoch_us(max(stamp)) - epoch_us(min(stamp))) / 1e6, 0) AS runtime_seconds,
       coalesce(n_messages / nullif(runtime_seconds, 0), 0) AS rate,
       coalesce(arg_max(n, stamp), 0) AS last_batch_size
FROM {_BATCHES}
"""


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion progress against the dataset size at each five-second tick."""
    batches = stage(
        metrics.infer_send_batches(read_table(spark, data_dir, "received_posts"))
    )
    return metrics.ingest_progress(
        batches, read_table(spark, data_dir, "posts").count()
    )


INGEST_PROGRESS_SQL = f"""
SELECT tick, CAST(sum(n) OVER (ORDER BY tick) AS BIGINT) AS sent, goal - sent AS remaining,
       100 * sent / nullif(goal, 0) AS percent_done,
       sent / ((epoch_us(tick) - epoch_us(min(began) OVER ())) / 1e6) AS rate, batch_size
FROM (SELECT {sql.next_tick("stamp")} AS tick, sum(n) AS n, min(stamp) AS began,
             arg_max(n, stamp) AS batch_size, (SELECT count(*) FROM posts) AS goal
      FROM {_BATCHES} GROUP BY tick)
"""


def tick_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags by running count at each five-second tick."""
    return ticks.tick_leaderboards(read_table(spark, data_dir, "received_posts"))


_SNAPSHOTS = f"""
WITH added AS (
    SELECT {_TICK} AS since, hashtag, count(*) AS n FROM {sql.RECEIVED_TAGS} GROUP BY ALL),
running AS (
    SELECT tick, hashtag, CAST(sum(n) AS BIGINT) AS count
    FROM (SELECT DISTINCT {_TICK} AS tick FROM received_posts) JOIN added ON since <= tick
    GROUP BY ALL)
SELECT tick, row_number() OVER (PARTITION BY tick {sql.ORDER_BY_COUNT}) AS rank, hashtag, count
FROM running
"""
TICK_LEADERBOARDS_SQL = f"{_SNAPSHOTS} QUALIFY rank <= 10"


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags whose rank changed at each tick, so readers can update incrementally."""
    return ticks.rank_changes(read_table(spark, data_dir, "received_posts"))


RANK_CHANGES_SQL = f"""
SELECT *, lag(rank) OVER earlier AS previous_rank, lag(count, 1, 0) OVER earlier AS previous_count
FROM ({_SNAPSHOTS}) WINDOW earlier AS (PARTITION BY hashtag ORDER BY tick)
QUALIFY rank IS DISTINCT FROM previous_rank
"""


def tick_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count table's size and whether it is empty at each five-second tick."""
    return ticks.tick_status(read_table(spark, data_dir, "received_posts"))


TICK_STATUS_SQL = f"""
WITH debuts AS (SELECT min({_TICK}) AS debut FROM {sql.RECEIVED_TAGS} GROUP BY hashtag)
SELECT *, n_tags = 0 AS is_empty FROM (
    SELECT *, (SELECT count(*) FROM debuts WHERE debut = tick) AS n_new_tags,
           (SELECT count(*) FROM debuts WHERE debut <= tick) AS n_tags
    FROM (SELECT {_TICK} AS tick, count(*) AS n_messages FROM received_posts GROUP BY tick))
"""


def reconcile_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a consumer's tag counts with the exact counts from the source dataset."""
    counts = compare_counts(
        expected=read_table(spark, data_dir, "posts"),
        received=read_table(spark, data_dir, "received_posts"),
    )
    return counts.withColumn("difference", F.col("received") - F.col("expected"))


RECONCILED_COUNTS_SQL = """
SELECT hashtag, count(*) FILTER (is_stored) AS expected,
       count(*) FILTER (NOT is_stored) AS received,
       received - expected AS difference
FROM (SELECT unnest(hashtags) AS hashtag, true AS is_stored FROM posts
      UNION ALL SELECT unnest(hashtags), false FROM received_posts)
GROUP BY hashtag
"""


def post_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unknown, changed and duplicated posts in a delivery."""
    return audits.find_delivery_errors(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "received_posts"),
    )


DELIVERY_ERRORS_SQL = f"""
WITH changed AS (
    SELECT {sql.POST_COLUMNS} FROM received_posts EXCEPT SELECT {sql.POST_COLUMNS} FROM posts),
arrivals AS (
    SELECT id, count(DISTINCT arrival_no) AS n FROM received_posts WHERE id IS NOT NULL GROUP BY id)
SELECT * FROM (
    SELECT id, CASE WHEN n IS NULL THEN 'missing' WHEN seq IS NULL THEN 'unknown'
                    WHEN id IN (SELECT id FROM changed) THEN 'changed'
                    WHEN n > 1 THEN 'duplicated' END AS status,
           coalesce(n, 0) AS n_received
    FROM posts FULL JOIN arrivals USING (id))
WHERE status IS NOT NULL
"""


def send_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each send attempt with the received messages to detect lost and leaked batches."""
    return audits.classify_send_attempts(
        read_table(spark, data_dir, "send_batches"),
        read_table(spark, data_dir, "received_posts"),
    )


ATTEMPT_OUTCOMES_SQL = """
SELECT attempt_id, run_id, batch_size, count(DISTINCT arrival_no) AS n_received,
       CASE WHEN acked AND n_received >= batch_size THEN 'complete' WHEN acked THEN 'lost'
            WHEN n_received > 0 THEN 'leaked' ELSE 'failed' END AS status
FROM send_batches LEFT JOIN received_posts USING (streaming_timestamp)
GROUP BY attempt_id, run_id, batch_size, acked
"""


def send_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final statistics for each producer run from the send log."""
    return metrics.summarise_runs(read_table(spark, data_dir, "send_batches"))


RUN_SUMMARIES_SQL = """
SELECT run_id, CAST(coalesce(sum(batch_size) FILTER (acked), 0) AS BIGINT) AS sent,
       max(run_total) - sent AS remaining, count(*) FILTER (NOT acked) AS n_failed,
       (epoch_us(max(greatest(started_at, finished_at))) - epoch_us(min(started_at))) / 1e6
           AS runtime_seconds,
       coalesce(sent / nullif(runtime_seconds, 0), 0) AS rate,
       last(batch_size ORDER BY started_at, attempt_id) AS last_batch_size
FROM send_batches GROUP BY run_id
"""


def enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find received records whose engagement metrics do not match the producer's formulas."""
    return audits.find_enrichment_errors(read_table(spark, data_dir, "received_posts"))


ENRICHMENT_ERRORS_SQL = """
SELECT DISTINCT arrival_no, id,
       CASE WHEN pos IS NULL THEN 'batch_id'
            WHEN total_likes IS DISTINCT FROM likes + pos % 100 THEN 'total_likes'
            WHEN total_retweets IS DISTINCT FROM retweets + pos % 50 THEN 'total_retweets'
            WHEN (viral_score IS NULL) <> (score IS NULL) OR NOT isfinite(viral_score)
                 OR abs(viral_score - score) > 1e-6 * abs(score) THEN 'viral_score' END AS reason
FROM (SELECT *, (CAST(total_likes AS BIGINT) + total_retweets) / 1000 AS score,
             TRY_CAST(regexp_extract(batch_id, '^[0-9]+[.][0-9]+-([0-9]{1,9})$', 1) AS BIGINT)
                 AS pos
      FROM received_posts)
WHERE reason IS NOT NULL
"""


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute producer-to-consumer latency statistics per minute of send time."""
    return metrics.latency_by_minute(read_table(spark, data_dir, "received_posts"))


DELIVERY_LATENCY_SQL = f"""
SELECT minute_start, len(delays) AS n_messages,
       len(list_filter(delays, lambda d: d < 0)) AS n_early,
       delays[(n_messages * 50 + 99) // 100] AS p50_us,
       delays[(n_messages * 95 + 99) // 100] AS p95_us,
       delays[(n_messages * 99 + 99) // 100] AS p99_us, delays[-1] AS max_us
FROM (SELECT {sql.floor_time("stamp", 60)} AS minute_start,
             list_sort(list(epoch_us(received_at) - epoch_us(stamp))) AS delays
      FROM {_TIMESTAMPED_ARRIVALS} GROUP BY minute_start)
"""


def repair_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored counts by resending lost posts and retracting surplus records."""
    received = read_table(spark, data_dir, "received_posts")
    count_table = open_count_table(new_scratch_path(spark, "counts"))
    count_table.write(tag_counts(received), epoch=0)
    producer = Producer(create_scratch_topic(spark), new_scratch_path(spark, "repair"))
    return repair_counts(
        read_table(spark, data_dir, "posts"), received, count_table, producer
    )


REPAIRED_COUNTS_SQL = """
WITH sources AS (
    SELECT 'received' AS kind, hashtags FROM received_posts
    UNION ALL
    SELECT if(EXISTS (FROM received_posts r WHERE r.id = p.id
                      AND r.hashtags IS NOT DISTINCT FROM p.hashtags), 'paired', 'lost'), hashtags
    FROM posts p)
SELECT hashtag, count(*) FILTER (kind = 'received') AS count_before,
       count_before - count(*) FILTER (kind = 'paired') AS retracted,
       count(*) FILTER (kind = 'lost') AS added, count(*) FILTER (kind <> 'received') AS count_after
FROM (SELECT kind, unnest(hashtags) AS hashtag FROM sources) GROUP BY hashtag
"""
