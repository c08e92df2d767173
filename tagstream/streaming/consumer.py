"""Base consumer class and shared helpers for output paths, checkpoints and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagstream.functions.times import TICK_SECONDS
from tagstream.session import (
    default_settings,
    get_shuffle_partitions,
    temporary_settings,
)
from tagstream.sources import storage

# Keep state off-heap with changelog checkpointing, so it can exceed executor memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A plain rename is atomic on local disk, and Spark's default manager spawns a process per rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def with_trigger(
    writer: DataStreamWriter, every: int | None = TICK_SECONDS
) -> DataStreamWriter:
    """Trigger at wall-clock multiples of ``every`` seconds; if None, drain the input and stop."""
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every} seconds")


def with_checkpoint(writer: DataStreamWriter, path: str) -> DataStreamWriter:
    """Checkpoint offsets, state and epoch ids to ``path`` for recovery after a restart."""
    return writer.option("checkpointLocation", path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@dataclass(frozen=True)
class Consumer(ABC):
    """A streaming job that writes results under ``output`` and tracks progress in ``checkpoint``.

    The two directories must be used as a pair. All consumers write idempotently, so retrying a
    micro-batch after a failure does not change the result.
    """

    output: str
    checkpoint: str

    @classmethod
    def in_scratch(cls, spark: SparkSession, **kwargs: Any) -> Self:
        """Create a consumer for a one-off run, with both directories in shared scratch space."""
        scratch_dir = storage.new_scratch_path(spark, cls.__name__)
        return cls(f"{scratch_dir}/output", f"{scratch_dir}/checkpoint", **kwargs)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Return the results written so far."""

    def width(self, spark: SparkSession) -> int:
        """Return the state and shuffle partition count. A checkpoint retains its initial value."""
        return get_shuffle_partitions(spark)

    def start(
        self, stream: DataFrame, every: int | None = TICK_SECONDS
    ) -> StreamingQuery:
        """Start or resume the job with a trigger interval of ``every`` seconds."""
        spark = stream.sparkSession
        self._check_folders(spark)
        settings = dict(_STATE_SETTINGS)
        if storage.qualify_path(spark, self.checkpoint).startswith("file:"):
            settings |= _LOCAL_CHECKPOINT_SETTINGS
        writer = with_checkpoint(
            with_trigger(self.writer(stream), every), self.checkpoint
        )
        shuffle_settings = {"spark.sql.shuffle.partitions": str(self.width(spark))}
        with default_settings(spark, settings), temporary_settings(
            spark, shuffle_settings
        ):
            return writer.start()

    def drain(self, stream: DataFrame) -> None:
        """Start or resume the job, process all available input, and stop."""
        query = self.start(stream, every=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _check_folders(self, spark: SparkSession) -> None:
        """Reject existing output for a new checkpoint: epochs restart at 0 and would collide."""
        is_new = not storage.exists(spark, f"{self.checkpoint}/offsets")
        if is_new and storage.glob_names(
            spark, f"{self.output}/*/{{epoch=0,_spark_metadata}}"
        ):
            raise ValueError(f"{self.output} holds the results of another checkpoint")
