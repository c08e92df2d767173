"""Sessionization of posts by user."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import prevent_pushdown
from tagstream.functions.text import distinct_tags
from tagstream.functions.times import align_tick, parse_time, plus_seconds
from tagstream.operators.balance import split_hot
from tagstream.session import get_shuffle_partitions
from tagstream.streaming.tables import TableConsumer


@dataclass(frozen=True)
class UserSessions(TableConsumer):
    """Groups a stream of posts into sessions that end after more than ``gap`` idle seconds.

    Time is bucketed into slots of ``gap`` seconds, so a user's posts in one slot always belong to
    the same session. Micro-batches write per-slot aggregates, which are merged into sessions on
    read. A late post can therefore merge two sessions without special handling, and the number
    of slots per user is bounded by the time range, regardless of post volume.
    """

    schema = (
        "username string, slot timestamp, hashtag string, "
        "first_post timestamp, last_post timestamp, n_posts long"
    )

    gap: int = 30 * 60

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = stream.select(
            "username",
            prevent_pushdown(parse_time("created_at")).alias("at"),
            "hashtags",
        )
        return posts.dropna(subset=["username", "at"])

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        # Explode to one row per tag (a null tag if none), counting each post only on its first row.
        exploded = batch.select(
            "*", F.posexplode_outer(distinct_tags()).alias("nth", "hashtag")
        )
        slot_tags = exploded.withColumns(
            {
                "slot": align_tick("at", self.gap),
                "first_post": F.col("at"),
                "last_post": F.col("at"),
                "n_posts": F.when(F.col("nth") > 0, 0).otherwise(1),
            }
        )
        self.table.write(self.merge(slot_tags), epoch)

    def merge(self, df: DataFrame) -> DataFrame:
        return _merge_session_bounds(df, "username", "slot", "hashtag")

    def result(self, spark: SparkSession) -> DataFrame:
        """Return all sessions, including open ones, with their post and distinct tag counts."""
        skewed, non_skewed = split_hot(self.table.unmerged(spark), "username")
        return self._gathered_sessions(non_skewed).unionByName(
            self._spread_sessions(skewed)
        )

    def _with_session_start(self, spans: DataFrame) -> DataFrame:
        """Add ``session_start`` to time spans, which each lie within one slot and may overlap."""
        user_window = Window.partitionBy("username").orderBy("first_post")
        preceding_frame = user_window.rowsBetween(Window.unboundedPreceding, -1)
        session_expiry = plus_seconds(
            F.max("last_post").over(preceding_frame), self.gap
        )
        new_session_start = F.when(
            F.col("first_post") <= session_expiry, None
        ).otherwise(F.col("first_post"))
        marked_spans = spans.withColumn("opening", new_session_start)
        return marked_spans.withColumn(
            "session_start", F.max("opening").over(user_window)
        )

    def _gathered_sessions(self, slot_tags: DataFrame) -> DataFrame:
        """Compute sessions with a single shuffle that sends all of a user's rows to one task."""
        by_user = slot_tags.repartition(
            get_shuffle_partitions(slot_tags.sparkSession), "username"
        )
        # An extra sort uses less memory than the hash tables of a distinct count in the same task.
        session_window = Window.partitionBy("username", "session_start")
        tag_window = session_window.orderBy(F.asc_nulls_last("hashtag"))
        full_frame = tag_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_tag_count = F.dense_rank().over(tag_window) - F.col(
            "hashtag"
        ).isNull().cast("long")
        totals = self._with_session_start(by_user).select(
            "username",
            "session_start",
            F.max("last_post").over(full_frame).alias("session_end"),
            F.sum("n_posts").over(full_frame).alias("n_posts"),
            running_tag_count.alias("n_tags"),
            F.lead("username").over(tag_window).isNull().alias("is_last"),
        )
        return totals.filter("is_last").drop("is_last")

    def _spread_sessions(self, slot_tags: DataFrame) -> DataFrame:
        """Compute sessions for skewed users, windowing only over slots to keep tags distributed."""
        slots = self._with_session_start(
            _merge_session_bounds(slot_tags, "username", "slot")
        )
        return (
            slot_tags.join(
                slots.select("username", "slot", "session_start"), ["username", "slot"]
            )
            .groupBy("username", "session_start")
            .agg(
                F.max("last_post").alias("session_end"),
                F.sum("n_posts").alias("n_posts"),
                F.count_distinct("hashtag").alias("n_tags"),
            )
        )


def _merge_session_bounds(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("first_post").alias("first_post"),
        F.max("last_post").alias("last_post"),
        F.sum("n_posts").alias("n_posts"),
    )
