"""Consumers that maintain a keyed table incrementally, writing only each micro-batch's changes."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagstream.functions.times import parse_time
from tagstream.operators.ordered import first_per_key
from tagstream.operators.tags import explode_tags, rank_by_count_and_name, tag_counts
from tagstream.sources.epoch_table import EpochTable
from tagstream.streaming.consumer import Consumer


class TableConsumer(Consumer):
    """A consumer that writes an :class:`EpochTable` of ``schema``, merged with :meth:`merge`."""

    schema: ClassVar[str]

    @property
    def table(self) -> EpochTable:
        """The output table."""
        return EpochTable(f"{self.output}/table", self.schema, self.merge)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        """Write one micro-batch of the :meth:`prepare` output to the table."""
        self.table.write(batch, epoch)

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple micro-batches into one row per key."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.upsert)
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


class TagTable(TableConsumer):
    """Running tag counts of received records, for cardinalities too high for complete mode."""

    schema = "hashtag string, count long, first_seen timestamp, last_seen timestamp"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            explode_tags(stream, "received_at")
            .groupBy("hashtag")
            .agg(
                F.count("*").alias("count"),
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        # Running counts increase monotonically, so the maximum is a tag's latest count.
        return df.groupBy("hashtag").agg(
            F.max("count").alias("count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )


class LatestPosts(TableConsumer):
    """Keeps the most recently sent version of each post, regardless of arrival order."""

    schema = (
        "id string, arrival_no long, streaming_timestamp string, username string, "
        "hashtags array<string>, total_likes int, total_retweets int, viral_score float"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("id").isNotNull()).select(*self.table.columns)

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        self.table.write(self.merge(batch), epoch)

    def merge(self, df: DataFrame) -> DataFrame:
        latest_first = [
            parse_time("streaming_timestamp").desc_nulls_last(),
            F.desc("arrival_no"),
        ]
        return first_per_key(df, ["id"], latest_first)


class DedupedCounts(TableConsumer):
    """Counts tags in each post's first arrival. Micro-batches must be in ``arrival_no`` order.

    ``dropDuplicates`` would keep an arbitrary row of a micro-batch and send every duplicate of a
    hot id to one task. An aggregation picks the earliest arrival and also deduplicates before the
    shuffle. Its state retains each id indefinitely, since a resend may arrive at any time. If a
    post's first arrival appears after a later one was counted, the query fails to avoid a miscount.
    """

    schema = "hashtag string, count long"

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a stream, ``current_timestamp`` identifies the micro-batch and is stable on replay.
        counted_arrival = F.min(F.struct("batch_time", "arrival_no"))
        posts = (
            stream.withColumn("batch_time", F.current_timestamp())
            .groupBy(
                "id", F.when(F.col("id").isNull(), F.col("arrival_no")).alias("no_id")
            )
            .agg(
                F.min_by("hashtags", "arrival_no").alias("hashtags"),
                (counted_arrival["batch_time"] == F.max("batch_time")).alias("is_new"),
                (counted_arrival["arrival_no"] > F.min("arrival_no")).alias(
                    "is_overtaken"
                ),
            )
        )
        error_message = F.concat(F.lit("arrivals are out of order for post "), "id")
        is_new = F.when(F.col("is_overtaken"), F.raise_error(error_message)).otherwise(
            F.col("is_new")
        )
        return posts.filter(is_new).select("hashtags")

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        self.table.write(tag_counts(batch), epoch)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hashtag").agg(F.sum("count").alias("count"))

    def result(self, spark: SparkSession) -> DataFrame:
        """Return ``(rank, hashtag, count)`` for every tag."""
        return rank_by_count_and_name(self.table.read(spark))
