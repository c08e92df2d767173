"""Consumers that aggregate over time windows.

A watermark would drop late rows that these jobs must count, and without one Spark would keep every
window in state indefinitely. Instead, each micro-batch writes partial aggregates to the output
table, so results are exact however late a row arrives and no streaming state accumulates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.columns import finite_or_null, total
from tagstream.functions.times import TICK_SECONDS, align_tick, parse_time, plus_seconds
from tagstream.operators.ordered import top_k
from tagstream.operators.pool import TagPool
from tagstream.operators.tags import count_sort_order, parse_message_tags, tag_counts
from tagstream.sources import storage
from tagstream.streaming.tables import TableConsumer


def _sum_window_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("window_start", "hashtag").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class WindowedTagCounts(TableConsumer):
    """Counts tags of received records in tumbling windows of ``seconds``, based on send time.

    Records that arrive more than ``max_delay`` seconds after being sent, or that have no valid
    timestamp, are quarantined in ``set_aside/epoch=n`` with a ``reason``.
    """

    schema = "window_start timestamp, hashtag string, count long"

    seconds: int = TICK_SECONDS
    max_delay: int = 60

    def prepare(self, stream: DataFrame) -> DataFrame:
        sent_at = F.col("stamp")
        is_late = F.col("received_at") > plus_seconds(sent_at, self.max_delay)
        reason = F.when(sent_at.isNull(), "bad_stamp").when(is_late, "late")
        return stream.withColumn(
            "stamp", parse_time("streaming_timestamp")
        ).withColumns(
            {"window_start": align_tick(sent_at, self.seconds), "reason": reason}
        )

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        is_valid = F.col("reason").isNull()
        quarantined = batch.filter(~is_valid).drop("stamp", "window_start")
        storage.save(quarantined, f"{self.output}/set_aside/epoch={epoch}")
        self.table.write(tag_counts(batch.filter(is_valid), "window_start"), epoch)

    def merge(self, df: DataFrame) -> DataFrame:
        return _sum_window_counts(df)


@dataclass(frozen=True)
class SlidingWindowTopTags(TableConsumer):
    """Ranks the top tags of raw messages in windows of ``seconds``, sliding by ``slide`` seconds.

    Messages are counted once per slide interval; overlapping windows are summed from those counts.
    """

    schema = "window_start timestamp, hashtag string, count long"

    seconds: int = 60
    slide: int = 15
    places: int = 5

    def __post_init__(self) -> None:
        if self.seconds % self.slide:
            raise ValueError("a window must be a whole number of slides")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            align_tick("appended_at", self.slide).alias("window_start"), "value"
        )

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        self.table.write(
            tag_counts(batch, "window_start", tags=parse_message_tags()), epoch
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return _sum_window_counts(df)

    def result(self, spark: SparkSession) -> DataFrame:
        """Return ``(window_start, rank, hashtag, count)`` for every window with tags."""
        window = F.window(
            "window_start", f"{self.seconds} seconds", f"{self.slide} seconds"
        )
        counts = (
            self.table.unmerged(spark)
            .groupBy(window["start"].alias("window_start"), "hashtag")
            .agg(F.sum("count").alias("count"))
        )
        top_tags = top_k(counts, ["window_start"], count_sort_order(), self.places)
        return top_tags.select("window_start", "rank", "hashtag", "count")


@dataclass(frozen=True)
class TopicEngagement(TableConsumer):
    """Aggregates engagement of received records by minute and topic (null if none matches)."""

    schema = (
        "minute_start timestamp, topic string, n_messages long, sum_total_likes long, "
        "sum_total_retweets long, n_scores long, sum_scores double"
    )

    pool: TagPool

    def prepare(self, stream: DataFrame) -> DataFrame:
        score = finite_or_null("viral_score")
        return stream.select(
            align_tick("received_at", 60).alias("minute_start"),
            "hashtags",
            F.lit(1).alias("n_messages"),
            F.col("total_likes").alias("sum_total_likes"),
            F.col("total_retweets").alias("sum_total_retweets"),
            score.isNotNull().cast("int").alias("n_scores"),
            score.alias("sum_scores"),
        )

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        by_topic = self.pool.annotate(batch).withColumn(
            "topic", F.explode_outer("topics")
        )
        self.table.write(self.merge(by_topic), epoch)

    def merge(self, df: DataFrame) -> DataFrame:
        minute_col, topic_col, *metric_cols = self.table.columns
        return df.groupBy(minute_col, topic_col).agg(
            *(total(c).alias(c) for c in metric_cols)
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Return message, like and retweet totals and the mean finite score by minute and topic."""
        mean_score = F.try_divide("sum_scores", "n_scores")
        totals = self.table.read(spark).withColumn("mean_viral_score", mean_score)
        return totals.drop("n_scores", "sum_scores")
