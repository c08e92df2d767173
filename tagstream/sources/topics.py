"""Message topics backed by Kafka or by a directory.

Both return rows of ``(msg_offset, partition_id, appended_at, value)`` and accept keyless values,
so every producer and consumer works with either backend.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagstream.functions.times import epoch_micros
from tagstream.operators.offsets import end_offsets
from tagstream.operators.ordered import ROW_BITS
from tagstream.schemas import COMMIT_SCHEMA, TOPIC_SCHEMA, only
from tagstream.sources import storage
from tagstream.sources.epoch_table import EpochTable

# Where a new consumer starts: earliest, latest, a timestamp or (partition_id, next_offset) rows.
# A restarted consumer always resumes from its checkpoint.
StartPosition = Literal["earliest", "latest"] | datetime | DataFrame

MAX_OFFSETS_PER_TRIGGER = 100_000
SEGMENT_SIZE = 12_500

# Kafka client settings: consumer fetch sizes, and producer batching and timeouts.
CONSUMER_OPTIONS = {
    "failOnDataLoss": "false",
    "kafka.max.partition.fetch.bytes": "10485760",
    "kafka.fetch.max.bytes": "52428800",
}
PRODUCER_OPTIONS = {
    "kafka.batch.size": "10485760",
    "kafka.linger.ms": "500",
    "kafka.compression.type": "gzip",
    "kafka.buffer.memory": "268435456",
    "kafka.max.request.size": "10485760",
    "kafka.request.timeout.ms": "60000",
    "kafka.max.block.ms": "60000",
}

_OFFSET_SCHEMA = only(COMMIT_SCHEMA, "partition_id", "next_offset")
_OFFSET_RANGE_SCHEMA = "partition_id long, first_offset long, next_offset long, first_delivery int, last_delivery int"


class SendError(RuntimeError):
    """Raised when batch ``attempt_id`` was not fully accepted, but all earlier batches were."""

    def __init__(self, message: str, attempt_id: int) -> None:
        super().__init__(message)
        self.attempt_id = attempt_id


def _normalize_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the common topic schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("partition_id"),
        F.col("timestamp").alias("appended_at"),
        "value",
    )


def _filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages at or above their partition's ``next_offset``, or all if it has none."""
    is_in_range = F.col("next_offset").isNull() | (
        F.col("msg_offset") >= F.col("next_offset")
    )
    # Safe to broadcast: there is only one offset per topic partition.
    joined_df = messages.join(F.broadcast(offsets), "partition_id", "left")
    return joined_df.filter(is_in_range).select(*TOPIC_SCHEMA.names)


def _merge_offset_ranges(extents: DataFrame) -> DataFrame:
    return extents.groupBy("partition_id").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("next_offset").alias("next_offset"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )


def _numeric_globs_from(min_value: int) -> list[str]:
    """Return glob patterns that together match all integers >= ``min_value``."""
    digits = str(min_value)
    same_length_globs = [
        f"{digits[:i]}[{int(digit) + 1}-9]{'?' * (len(digits) - i - 1)}"
        for i, digit in enumerate(digits)
        if digit != "9"
    ]
    return [digits, *same_length_globs, f"{'?' * len(digits)}?*"]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the data source named by ``connector`` and override the
    defaults. Spark cannot query a broker for end offsets, so the first start from a timestamp or
    explicit offsets scans the topic once. Explicit offsets also fix the partition assignment.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def source_options(
        self,
        start: StartPosition = "latest",
        limit: int | None = MAX_OFFSETS_PER_TRIGGER,
    ) -> dict[str, str]:
        """Return connector options to read from ``start``, up to ``limit`` messages per trigger."""
        rate_limit = {} if limit is None else {"maxOffsetsPerTrigger": str(limit)}
        return self._with_connection(
            CONSUMER_OPTIONS | self._subscription(start) | rate_limit
        )

    def sink_options(self) -> dict[str, str]:
        """Return connector options for publishing."""
        return self._with_connection(PRODUCER_OPTIONS | {"topic": self.name})

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        options = self.source_options("earliest", limit=None)
        return _normalize_kafka_columns(
            spark.read.format(self.connector).options(**options).load()
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition = "latest",
        limit: int | None = MAX_OFFSETS_PER_TRIGGER,
    ) -> DataFrame:
        """Stream messages from ``start``, at most ``limit`` per micro-batch."""
        if isinstance(start, DataFrame):
            start = init_start_offsets(spark, self, checkpoint, start)
        options = self.source_options(start, limit)
        messages = _normalize_kafka_columns(
            spark.readStream.format(self.connector).options(**options).load()
        )
        if isinstance(start, datetime):
            # Kafka seeks to the first message at or after the timestamp, but older ones may follow.
            return _filter_from_offsets(
                messages, init_start_offsets(spark, self, checkpoint, start)
            )
        return messages

    def ends(self, spark: SparkSession) -> DataFrame:
        """Return each partition's end offset as ``(partition_id, next_offset)``."""
        return end_offsets(self.read(spark))

    def publish(self, messages: DataFrame) -> None:
        """Send each ``value`` and block until the broker has acknowledged all of them."""
        writer = messages.select("value").write.format(self.connector).mode("append")
        writer.options(**self.sink_options()).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes each ``value`` of a stream."""
        writer = messages.select("value").writeStream.format(self.connector)
        return writer.options(**self.sink_options())

    def _with_connection(self, defaults: dict[str, str]) -> dict[str, str]:
        return defaults | {"kafka.bootstrap.servers": self.servers} | dict(self.options)

    def _subscription(self, start: StartPosition) -> dict[str, str]:
        if isinstance(start, datetime):
            return {
                "subscribe": self.name,
                "startingTimestamp": str(epoch_micros(start) // 1000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        if isinstance(start, DataFrame):
            # Collect one row per partition, since the connector takes them as a single option.
            offsets = {row.partition_id: row.next_offset for row in start.collect()}
            if not offsets:
                return self._subscription("latest")
            return {
                "assign": json.dumps({self.name: sorted(offsets)}),
                "startingOffsets": json.dumps({self.name: offsets}, sort_keys=True),
            }
        return {"subscribe": self.name, "startingOffsets": start}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as compressed Parquet segments of at most ``segment_size`` messages each.

    Spark rate-limits a file stream by file count, so the segment size is used to convert a message
    limit to a file limit. Each write adds a ``delivery=n`` subdirectory. A small index table tracks
    the offset ranges per delivery, compacting older entries into progressively larger groups, so
    producers and late subscribers avoid scanning old messages. Concurrent writers are unsupported.
    """

    path: str
    segment_size: int = SEGMENT_SIZE

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return storage.read_or_empty(spark, self.path, TOPIC_SCHEMA).select(
            *TOPIC_SCHEMA.names
        )

    def stream(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: StartPosition = "latest",
        limit: int | None = MAX_OFFSETS_PER_TRIGGER,
    ) -> DataFrame:
        """Stream messages from ``start``, at most ``limit`` per micro-batch.

        Messages before the start offsets do not count toward the limit. Partitions added later
        are read from the beginning.
        """
        storage.make_folder(spark, self.path)
        reader = spark.readStream.schema(TOPIC_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if limit is not None:
            if limit < self.segment_size:
                raise ValueError(
                    f"the intake limit is below one segment of {self.segment_size}"
                )
            reader = reader.option("maxFilesPerTrigger", limit // self.segment_size)
        if isinstance(start, str) and start == "earliest":
            return reader.parquet(self.path)
        marker_dir = f"{checkpoint}/subscription"
        if not storage.glob_names(spark, f"{marker_dir}/*"):
            new_subscription = self._subscribe(
                init_start_offsets(spark, self, checkpoint, start)
            )
            storage.make_folder(spark, f"{marker_dir}/{new_subscription}")
        (name,) = storage.glob_names(spark, f"{marker_dir}/*")
        delivery_globs = (
            f"delivery={pattern}"
            for pattern in _numeric_globs_from(int(name.partition("-")[0]))
        )
        source_dirs = ",".join([f"_subscribers/{name}/delivery=0", *delivery_globs])
        return reader.parquet(f"{self.path}/{{{source_dirs}}}")

    def ends(self, spark: SparkSession) -> DataFrame:
        """Return each partition's end offset as ``(partition_id, next_offset)``."""
        return _merge_offset_ranges(self._extents(spark)).select(
            "partition_id", "next_offset"
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have partitions, offsets and timestamps assigned."""
        self._write(messages, self._next_delivery(messages.sparkSession))

    def publish(self, messages: DataFrame) -> None:
        """Append each ``value``. Like a keyless Kafka producer, a task writes to one partition."""
        records = messages.select(
            "value",
            F.spark_partition_id().cast("long").alias("partition_id"),
            (F.monotonically_increasing_id() % 2**ROW_BITS).alias("msg_offset"),
            F.current_timestamp().alias("appended_at"),
        )
        if delivery_id := self._next_delivery(messages.sparkSession):
            # The index is small: a few rows per partition, and one partition per publishing task.
            offset_ranges = self._index.unmerged(
                messages.sparkSession, before=delivery_id
            ).coalesce(1)
            next_offsets = offset_ranges.groupBy("partition_id").agg(
                F.max("next_offset").alias("next_offset")
            )
            records = records.join(
                F.broadcast(next_offsets), "partition_id", "left"
            ).withColumn(
                "msg_offset", F.col("msg_offset") + F.zeroifnull("next_offset")
            )
        self._write(records, delivery_id)

    def _write(self, messages: DataFrame, delivery_id: int) -> None:
        writer = messages.select(*TOPIC_SCHEMA.names).write.mode("append")
        writer = writer.option("maxRecordsPerFile", self.segment_size)
        writer.parquet(self._folder(delivery_id), compression="zstd")

    @property
    def _index(self) -> EpochTable:
        return EpochTable(
            f"{self.path}/_index", _OFFSET_RANGE_SCHEMA, _merge_offset_ranges
        )

    def _folder(self, delivery_id: int) -> str:
        return f"{self.path}/delivery={delivery_id}"

    def _measure(self, spark: SparkSession, delivery_id: int) -> DataFrame:
        messages = spark.read.schema(TOPIC_SCHEMA).parquet(self._folder(delivery_id))
        range_columns = {
            "first_offset": F.col("msg_offset"),
            "next_offset": F.col("msg_offset") + 1,
            "first_delivery": F.lit(delivery_id),
            "last_delivery": F.lit(delivery_id),
        }
        return _merge_offset_ranges(messages.withColumns(range_columns))

    def _next_delivery(self, spark: SparkSession) -> int:
        """Return the next delivery id, first indexing the last one so a crash cannot omit it."""
        delivery_id = self._index.next_epoch(spark)
        if not storage.exists(spark, self._folder(delivery_id)):
            return delivery_id
        self._index.write(self._measure(spark, delivery_id), delivery_id)
        return delivery_id + 1

    def _extents(self, spark: SparkSession) -> DataFrame:
        """Return per-partition offset ranges for each delivery or compacted group of deliveries."""
        unindexed_id = self._index.next_epoch(spark)
        indexed_ranges = self._index.unmerged(spark, before=unindexed_id)
        if not storage.exists(spark, self._folder(unindexed_id)):
            return indexed_ranges
        return indexed_ranges.union(self._measure(spark, unindexed_id))

    def _subscribe(self, offsets: DataFrame) -> str:
        """Create a subscription at ``offsets`` and return its name, prefixed with a delivery id.

        Deliveries from that id onward are entirely at or above the offsets and are read in place.
        Unread messages from earlier deliveries are copied into the subscriber's own segments.
        """
        spark = offsets.sparkSession
        start = F.col("start")
        has_unread = start.isNull() | (F.col("next_offset") > start)
        first_unread, last_skipped = (
            self._extents(spark)
            .join(offsets.toDF("partition_id", "start"), "partition_id", "left")
            .agg(
                F.min(F.when(has_unread, F.col("first_delivery"))),
                F.max(F.when(F.col("first_offset") < start, F.col("last_delivery"))),
            )
            .first()
        )
        first_in_place = 0 if last_skipped is None else last_skipped + 1
        name = f"{first_in_place}-{uuid.uuid4().hex}"
        if first_unread is not None and first_unread < first_in_place:
            messages = spark.read.schema(TOPIC_SCHEMA).parquet(self.path)
            unread_df = _filter_from_offsets(
                messages.filter(messages.delivery.between(first_unread, last_skipped)),
                offsets,
            )
            FolderTopic(f"{self.path}/_subscribers/{name}", self.segment_size).append(
                unread_df
            )
        return name


Topic = KafkaTopic | FolderTopic


def read_start_offsets(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the ``(partition_id, next_offset)`` rows saved by :func:`init_start_offsets`, if any."""
    return storage.read_or_empty(spark, f"{checkpoint}/start_offsets", _OFFSET_SCHEMA)


def init_start_offsets(
    spark: SparkSession, topic: Topic, checkpoint: str, start: StartPosition
) -> DataFrame:
    """Resolve each partition's start offset once, saving it in ``checkpoint`` for later calls.

    A timestamp skips everything up to and including the last message older than it. Partitions
    missing from explicit offsets start at their end offset.
    """
    offsets_path = f"{checkpoint}/start_offsets"
    if storage.is_complete(spark, offsets_path):
        return read_start_offsets(spark, checkpoint)
    if isinstance(start, datetime):
        offsets = end_offsets(topic.read(spark), before=start)
    elif isinstance(start, DataFrame):
        explicit_offsets = start.select(
            "partition_id", F.col("next_offset").alias("given")
        )
        joined_df = topic.ends(spark).join(explicit_offsets, "partition_id", "full")
        offsets = joined_df.withColumn(
            "next_offset", F.coalesce("given", "next_offset")
        ).drop("given")
    elif start == "latest":
        offsets = topic.ends(spark)
    else:
        raise ValueError(f"unknown start position {start!r}")
    return storage.save(offsets, offsets_path)


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(servers, name)
