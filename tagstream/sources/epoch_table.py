"""A keyed Parquet table that micro-batches update incrementally, without a full rewrite."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagstream.sources import storage

_FAN_IN = 16


def _compaction_span(epoch: int) -> int:
    """Return the number of epochs that the partition for ``epoch`` covers, including itself."""
    span = 1
    while (epoch + 1) % (span * _FAN_IN) == 0:
        span *= _FAN_IN
    return span


@dataclass(frozen=True)
class EpochTable:
    """A merge-on-read table in which epochs 0, 1, 2, ... each store only their changes.

    ``merge`` reduces the changes to one row per key. It must preserve the schema and be
    associative, such as a sum, a maximum or the latest version. Every 16th epoch compacts the
    previous 15, every 256th the previous 255, and so on, which keeps read and write amplification
    low. Rewriting an epoch overwrites it, and readers ignore an incomplete epoch.
    """

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def write(self, changes: DataFrame, epoch: int) -> None:
        """Write an epoch's changes. Every epoch must be written, even if it has no changes."""
        changes = changes.select(*self.columns)
        if (span := _compaction_span(epoch)) > 1:
            previous_changes = self._stored(
                changes.sparkSession, epoch + 1 - span, epoch
            )
            changes = self.merge(previous_changes.unionByName(changes))
        storage.save(changes, f"{self.path}/epoch={epoch}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just ``before`` the given epoch."""
        return self.merge(self.unmerged(spark, before))

    def unmerged(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the rows without merging, which saves a shuffle if the caller aggregates anyway."""
        return self._stored(
            spark, 0, self.next_epoch(spark) if before is None else before
        )

    def next_epoch(self, spark: SparkSession) -> int:
        """Return the next epoch to write, which equals the number of epochs written so far."""
        latest_epoch = storage.latest_complete_partition(spark, self.path, "epoch")
        return 0 if latest_epoch is None else latest_epoch + 1

    def _stored(self, spark: SparkSession, first: int, end: int) -> DataFrame:
        partition_paths, epoch = [], end - 1
        while epoch >= first:
            partition_paths.append(f"{self.path}/epoch={epoch}")
            epoch -= _compaction_span(epoch)
        if not partition_paths:
            return storage.create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*partition_paths)
