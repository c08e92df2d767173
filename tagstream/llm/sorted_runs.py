"""An append-only set of hashes on shared storage, stored as levelled sorted runs.

Each batch adds one run containing the hashes absent from all earlier runs. Once a level has
``fan_in`` runs, they are compacted into one run at the next level, so the run count grows
logarithmically. All runs use the same hash bucketing and are sorted within buckets. A batch is
therefore merge-joined with them bucket by bucket, without shuffling or sorting the runs again.
"""

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.corpus import DOC_KEY_TYPE
from tagstream.session import default_settings
from tagstream.sources import storage

# Force bucketed, row-based scans: a union of runs preserves bucketing only with both. Each bucket
# is a single file, so Spark can rely on its sort order.
_SORTED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.parquet.enableVectorizedReader": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@dataclass(frozen=True)
class SortedRuns:
    """Sorted runs of ``(hash binary, owner)`` stored under ``path``.

    The batch number determines which runs already exist, so a new session can resume where an
    earlier one stopped, provided it uses the same ``n_buckets`` and ``fan_in``.
    """

    spark: SparkSession
    path: str
    n_buckets: int
    fan_in: int = 4

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("a compaction needs at least two runs")

    def live_runs(self, n_batches: int) -> list[range]:
        """Return each live run's batch range after ``n_batches``, oldest and largest first."""
        runs, start = [], 0
        while start < n_batches:
            size = 1
            while start + size * self.fan_in <= n_batches:
                size *= self.fan_in
            runs.append(range(start, start + size))
            start += size
        return runs

    def _folder(self, run: range) -> str:
        base_path = (
            f"{storage.qualify_path(self.spark, self.path)}/buckets-{self.n_buckets}"
        )
        return f"{base_path}/batches={run.start}-{run.stop}"

    def _write(self, run: range, entries: DataFrame) -> None:
        """Write a run through a temporary external table, since Spark only buckets tables."""
        folder = self._folder(run)
        table = f"sorted_run_{uuid.uuid4().hex}"
        if not storage.is_complete(self.spark, folder):
            writer = (
                storage.safe_overwrite_writer(entries, folder)
                .format("parquet")
                .option("path", folder)
            )
            with default_settings(self.spark, _SORTED_SCAN_CONF):
                writer.bucketBy(self.n_buckets, "hash").sortBy("hash").saveAsTable(
                    table
                )
            self.spark.sql(f"DROP TABLE {table}")

    def _read(self, run: range) -> DataFrame:
        table = f"sorted_run_{uuid.uuid4().hex}"
        location = self._folder(run).replace("\\", "\\\\").replace("'", "\\'")
        if not storage.is_complete(self.spark, self._folder(run)):
            raise FileNotFoundError(
                f"batches {run.start} to {run.stop - 1} have not been added"
            )
        self.spark.sql(
            f"CREATE TABLE {table} (hash binary, owner {DOC_KEY_TYPE}) USING parquet CLUSTERED BY (hash) "
            f"SORTED BY (hash) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        entries = self.spark.table(table).select("hash", "owner")
        self.spark.sql(f"DROP TABLE {table}")
        return entries

    def entries(self, n_batches: int) -> DataFrame:
        """Return the distinct hashes in the first ``n_batches`` batches, with their owners."""
        return reduce(DataFrame.union, map(self._read, self.live_runs(n_batches)))

    def unseen(self, batch_no: int, batch: DataFrame) -> DataFrame:
        """Return the hashes in ``batch (hash, doc)`` that are absent from all earlier batches.

        The ``owner`` of a hash is the largest ``doc`` that contains it.
        """
        distinct_hashes = batch.groupBy("hash").agg(F.max("doc").alias("owner"))
        new_hashes = distinct_hashes.repartition(self.n_buckets, "hash")
        for run in self.live_runs(batch_no):
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), "hash", "left_anti"
            )
        return new_hashes

    def add(self, batch_no: int, batch: DataFrame) -> DataFrame:
        """Store and return the batch's :meth:`unseen` hashes. Adding a batch is idempotent."""
        new_run = range(batch_no, batch_no + 1)
        self._write(new_run, self.unseen(batch_no, batch))
        compacted_run = self.live_runs(batch_no + 1)[-1]
        if compacted_run != new_run:
            runs_to_merge = [
                run for run in self.live_runs(batch_no) if run.start in compacted_run
            ]
            entries = reduce(
                DataFrame.union, map(self._read, [*runs_to_merge, new_run])
            )
            self._write(compacted_run, entries.repartition(self.n_buckets, "hash"))
        return self._read(new_run)
