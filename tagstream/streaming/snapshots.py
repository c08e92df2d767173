"""Running hashtag counts, published as one ranked snapshot per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagstream.functions.times import align_tick, instant, report_label
from tagstream.operators.tags import (
    REPORT_LIMIT,
    parse_message_tags,
    tag_counts,
    top_tags,
)
from tagstream.session import get_shuffle_partitions
from tagstream.sources import storage
from tagstream.sources.topics import MAX_OFFSETS_PER_TRIGGER, StartPosition, Topic
from tagstream.streaming.consumer import Consumer, cached

_SNAPSHOT_SCHEMA = "rank long, hashtag string, count long, time_label string"
_STATUS_SCHEMA = "tick timestamp, n_tags long, is_empty boolean"
# A cluster that is still starting reports fewer cores than it will have.
_MIN_CORES = 8
# The rate limit caps the micro-batch size, so on a larger cluster more tasks only add overhead.
_MAX_CORES = 16


def running_tag_counts(messages: DataFrame) -> DataFrame:
    """Return cumulative tag counts for a stream of raw messages. State never expires."""
    return tag_counts(messages, tags=parse_message_tags())


def with_heartbeat(messages: DataFrame) -> DataFrame:
    """Add null-valued heartbeat messages so that an idle topic is still reported at every tick.

    Heartbeats are a second source, so runs with and without them cannot share a checkpoint.
    """
    rate_stream = (
        messages.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
    )
    heartbeats = rate_stream.select(F.col("timestamp").alias("appended_at"))
    return messages.unionByName(heartbeats, allowMissingColumns=True)


def snapshot_status(spark: SparkSession, tick: Column, n_tags: int) -> DataFrame:
    """Build a snapshot's status row. Counts never expire, so empty means no tag was seen yet."""
    return storage.create_single_row_df(
        spark, tick=tick, n_tags=n_tags, is_empty=n_tags == 0
    )


@dataclass(frozen=True)
class RankedCounts(Consumer):
    """The main consumer: counts tags and writes the top ``ranks`` of them, or all if None.

    Micro-batch ``n`` writes ``snapshots/epoch=n`` and then ``status/epoch=n``, which commits the
    snapshot. ``on_snapshot`` is then called with the snapshot and its status row.

    ``partitions`` is the number of state partitions, by default about one per core and at most 16.
    """

    ranks: int | None = REPORT_LIMIT
    on_snapshot: Callable[[DataFrame, DataFrame], None] | None = None
    partitions: int | None = None

    def width(self, spark: SparkSession) -> int:
        """Return the number of state partitions, sized by default for a single wave of tasks.

        Micro-batches are small regardless of table or cluster size. Every task that reads the
        counts reports a metric per partition, so the metrics sent to the driver grow quadratically
        with this number.
        """
        cores = min(max(spark.sparkContext.defaultParallelism, _MIN_CORES), _MAX_CORES)
        return self.partitions or min(get_shuffle_partitions(spark), cores)

    def subscribe(
        self,
        spark: SparkSession,
        topic: Topic,
        start_position: StartPosition = "latest",
        limit: int | None = MAX_OFFSETS_PER_TRIGGER,
    ) -> DataFrame:
        """Stream ``topic`` from ``start_position``, with at most ``limit`` messages per trigger."""
        return topic.stream(spark, self.checkpoint, start_position, limit)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def write_batch(counts: DataFrame, epoch: int) -> None:
            with cached(self._in_few_tasks(counts)) as counts:
                self.publish(counts, epoch)

        return (
            running_tag_counts(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(write_batch)
        )

    def publish(self, counts: DataFrame, epoch: int) -> DataFrame:
        """Rank the complete counts, then save and return them as the snapshot for ``epoch``."""
        n_tags = counts.count()
        top_n = n_tags if self.ranks is None else min(n_tags, self.ranks)
        ranked = top_tags(counts, top_n, size=n_tags)
        tick = align_tick(instant(datetime.now(timezone.utc)))
        snapshot = storage.save(
            ranked.withColumn("time_label", report_label(tick)),
            self._path("snapshots", epoch),
        )
        status = storage.save(
            snapshot_status(counts.sparkSession, tick, n_tags),
            self._path("status", epoch),
        )
        if self.on_snapshot:
            self.on_snapshot(snapshot, status)
        return snapshot

    def result(self, spark: SparkSession) -> DataFrame:
        """Return the latest snapshot: ``(rank, hashtag, count)``."""
        return self._latest(spark, "snapshots", _SNAPSHOT_SCHEMA, "status").drop(
            "time_label"
        )

    def statuses(self, spark: SparkSession) -> DataFrame:
        """Return one status row per snapshot: ``(tick, n_tags, is_empty, epoch)``."""
        return self._all(spark, "status", _STATUS_SCHEMA)

    def reports(self, spark: SparkSession) -> DataFrame:
        """Return the latest snapshot for each tick: ``(tick, epoch, rank, hashtag, count)``."""
        latest_epochs = (
            self.statuses(spark).groupBy("tick").agg(F.max("epoch").alias("epoch"))
        )
        snapshots = self._all(spark, "snapshots", _SNAPSHOT_SCHEMA)
        return snapshots.join(latest_epochs, "epoch").select(
            "tick", "epoch", "rank", "hashtag", "count"
        )

    def _in_few_tasks(self, counts: DataFrame) -> DataFrame:
        """Coalesce the counts if the checkpoint has more partitions than the current limit.

        Otherwise return them unchanged, since coalesced partitions lose executor locality.
        """
        max_partitions = self.partitions or _MAX_CORES
        return (
            counts.coalesce(max_partitions)
            if counts.rdd.getNumPartitions() > max_partitions
            else counts
        )

    def _path(self, table_name: str, epoch: int) -> str:
        return f"{self.output}/{table_name}/epoch={epoch}"

    def _all(self, spark: SparkSession, table_name: str, schema: str) -> DataFrame:
        return storage.read_or_empty(
            spark, f"{self.output}/{table_name}", f"{schema}, epoch long"
        )

    def _latest(
        self, spark: SparkSession, table_name: str, schema: str, marker_table: str
    ) -> DataFrame:
        epoch = storage.latest_complete_partition(
            spark, f"{self.output}/{marker_table}", "epoch"
        )
        if epoch is None:
            return storage.create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(self._path(table_name, epoch))
