"""Tag-counting consumers that also track their offset in each topic partition."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagstream.functions.columns import total
from tagstream.operators.tags import parse_message_tags, with_tag_labels
from tagstream.sources import storage
from tagstream.sources.commit_log import CommitLog
from tagstream.sources.topics import (
    MAX_OFFSETS_PER_TRIGGER,
    Topic,
    init_start_offsets,
    read_start_offsets,
)
from tagstream.streaming.consumer import cached
from tagstream.streaming.snapshots import RankedCounts

_OFFSET_SCHEMA = "partition_id long, start_offset long, n_messages long, n_tag_uses long, next_offset long"


@dataclass(frozen=True)
class OffsetTrackingCounts(RankedCounts):
    """Counts tags and writes its offsets to ``positions/epoch=n`` after each snapshot."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Compute per-tag and per-partition rows in one aggregation to keep them consistent.
        def make_group_key(partition: Column, tag: Column) -> Column:
            return F.struct(partition.alias("partition_id"), tag.alias("hashtag"))

        group_keys = F.concat(
            F.array(make_group_key(F.col("partition_id"), F.lit(None).cast("string"))),
            F.transform(
                "tags", lambda tag: make_group_key(F.lit(None).cast("long"), tag)
            ),
        )
        counts = (
            stream.filter(F.col("partition_id").isNotNull())
            .withColumn(
                "tags",
                F.coalesce(parse_message_tags(), F.array().cast("array<string>")),
            )
            .select("msg_offset", F.size("tags").alias("n_tags"), F.inline(group_keys))
            .groupBy("partition_id", "hashtag")
            .agg(
                F.count("*").alias("count"),
                F.sum("n_tags").alias("n_tag_uses"),
                (F.max("msg_offset") + 1).alias("next_offset"),
            )
        )
        write_batch = self._batch_writer(stream.sparkSession)
        return counts.writeStream.outputMode("complete").foreachBatch(write_batch)

    def positions(self, spark: SparkSession) -> DataFrame:
        """Return the start offset, message and tag counts, and next offset for each partition."""
        return self._with_start(
            self._latest(spark, "positions", _OFFSET_SCHEMA, "positions")
        )

    def intake_log(self, spark: SparkSession) -> DataFrame:
        """Return each micro-batch's input as ``(epoch, partition_id, n_messages, next_offset)``."""
        previous_count = F.lag("n_messages", default=0).over(
            Window.partitionBy("partition_id").orderBy("epoch")
        )
        message_delta = (F.col("n_messages") - previous_count).alias("n_messages")
        history = self._all(spark, "positions", _OFFSET_SCHEMA)
        return history.select("epoch", "partition_id", message_delta, "next_offset")

    def finish_batch(
        self, snapshot: DataFrame, positions: DataFrame, epoch: int
    ) -> None:
        """Hook for extra writes after a micro-batch's snapshot and :meth:`positions` are saved."""

    def _with_start(self, progress_df: DataFrame) -> DataFrame:
        """Merge the start offsets into ``progress_df``, including partitions not yet read."""
        start_offsets = read_start_offsets(progress_df.sparkSession, self.checkpoint)
        combined_df = start_offsets.withColumn(
            "start_offset", F.col("next_offset")
        ).unionByName(progress_df, True)
        return combined_df.groupBy("partition_id").agg(
            F.max("start_offset").alias("start_offset"),
            total("n_messages").alias("n_messages"),
            total("n_tag_uses").alias("n_tag_uses"),
            F.max("next_offset").alias("next_offset"),
        )

    def _batch_writer(self, spark: SparkSession) -> Callable[[DataFrame, int], object]:
        """Return the ``foreachBatch`` callback for one run."""
        return self._write

    def _write(self, counts: DataFrame, epoch: int) -> DataFrame:
        """Write a micro-batch and return the updated positions."""
        is_tag = F.col("partition_id").isNull()
        with cached(self._in_few_tasks(counts)) as counts:
            snapshot = self.publish(
                counts.filter(is_tag).select("hashtag", "count"), epoch
            )
            progress_df = counts.filter(~is_tag).withColumnRenamed(
                "count", "n_messages"
            )
            positions = storage.save(
                self._with_start(progress_df), self._path("positions", epoch)
            )
        self.finish_batch(snapshot, positions, epoch)
        return positions


@dataclass(frozen=True, kw_only=True)
class GroupReport(OffsetTrackingCounts):
    """Reads on behalf of a consumer ``group`` and commits its offsets to ``commits``.

    After each snapshot it writes ``#tag: count`` lines to ``report/epoch=n``, then commits offsets
    for all partitions, including unread ones, as the final step. With a new checkpoint, counts
    restart at zero and reading resumes from the committed offsets alone.
    """

    group: str
    commits: CommitLog
    ranks: int | None = None

    def resume(
        self,
        spark: SparkSession,
        topic: Topic,
        limit: int | None = MAX_OFFSETS_PER_TRIGGER,
    ) -> DataFrame:
        """Stream ``topic`` from the group's latest committed offsets.

        A partition with no committed offset starts at its end offset. That offset is committed
        immediately, so it is retained even if this run receives no messages.
        """
        committed_offsets = self.commits.positions(spark, self.group)
        new_offsets = init_start_offsets(
            spark, topic, self.checkpoint, committed_offsets
        ).join(committed_offsets, "partition_id", "anti")
        self.commits.commit(self.group, new_offsets)
        return self.subscribe(spark, topic, committed_offsets, limit)

    def finish_batch(
        self, snapshot: DataFrame, positions: DataFrame, epoch: int
    ) -> None:
        lines = with_tag_labels(snapshot).orderBy("rank").select("line").dropna()
        report_path = self._path("report", epoch)
        storage.safe_overwrite_writer(lines, report_path).text(report_path)

    def _batch_writer(self, spark: SparkSession) -> Callable[[DataFrame, int], object]:
        commit = self.commits.committer(spark, self.group)
        return lambda counts, epoch: commit(self._write(counts, epoch))
