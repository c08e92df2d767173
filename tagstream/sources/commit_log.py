"""Storage for the committed offsets of consumer groups."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.times import epoch_micros
from tagstream.operators.offsets import get_committed_offsets
from tagstream.schemas import COMMIT_SCHEMA
from tagstream.sources import storage


@dataclass(frozen=True)
class CommitLog:
    """An ``offset_commits`` Parquet table. It is append-only, so groups never conflict."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the commits of all consumer groups."""
        return storage.read_or_empty(spark, self.path, COMMIT_SCHEMA)

    def append(self, commits: DataFrame) -> None:
        """Append commits to the log unchanged."""
        commits.select(*COMMIT_SCHEMA.names).write.mode("append").parquet(self.path)

    def positions(self, spark: SparkSession, group: str) -> DataFrame:
        """Return ``(partition_id, next_offset)`` for a group's latest commit in each partition."""
        return get_committed_offsets(self.read(spark), group)

    def commit(self, group: str, positions: DataFrame) -> None:
        """Commit ``positions`` as a group's latest, even if an earlier writer's clock was ahead."""
        self.committer(positions.sparkSession, group)(positions)

    def committer(self, spark: SparkSession, group: str) -> Callable[[DataFrame], None]:
        """Return a reusable :meth:`commit` function for a job that commits frequently.

        The job must be the group's only writer while it runs. The log is read once, up front, so
        the cost of a commit does not grow with the log.
        """
        group_commits = self.read(spark).filter(F.col("group_id") == group)
        latest_micros = (
            group_commits.agg(F.unix_micros(F.max("committed_at"))).first()[0] or 0
        )

        def commit(positions: DataFrame) -> None:
            nonlocal latest_micros
            latest_micros = max(latest_micros, epoch_micros(datetime.now(timezone.utc)))
            commit_ts = F.timestamp_micros(F.lit(latest_micros))
            self.append(
                positions.withColumns(
                    {"group_id": F.lit(group), "committed_at": commit_ts}
                )
            )

        return commit
