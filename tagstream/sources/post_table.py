"""A versioned table of posts keyed by id, into which new deliveries are upserted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.ordered import first_per_key
from tagstream.schemas import POST_FIELDS, POST_SCHEMA
from tagstream.sources import storage
from tagstream.sources.json_files import load_post_folder


def merge_posts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert posts by unique id; ``outcome`` marks each as inserted, updated or kept."""
    content = F.struct(*(name for name in POST_FIELDS if name != "id"))
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted").when(old != new, "updated").otherwise("kept")
    )
    return (
        existing.select("id", content.alias("old"))
        .join(incoming.select("id", content.alias("new")), "id", "full")
        .select("id", F.coalesce(new, old).alias("post"), outcome.alias("outcome"))
        .select("id", "post.*", "outcome")
    )


@dataclass(frozen=True)
class PostTable:
    """A versioned table in which each merge writes a full snapshot to ``path/posts/version=n``.

    Readers use the latest complete version, so an interrupted merge has no effect. Until the
    first merge, the table reads directly from ``initial`` without copying it.
    """

    path: str
    initial: DataFrame | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current version of the table."""
        return self._version(spark, self._latest(spark))

    def merge_files(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Upsert a directory of JSON array files and return the new version with its outcomes.

        Incoming posts are deduplicated by id, keeping the last in file order. Invalid files and
        posts without an id are quarantined in ``path/deliveries/version=n``.
        """
        latest_version = self._latest(spark)
        version = 0 if latest_version is None else latest_version + 1
        delivery_path = f"{self.path}/deliveries/version={version}"
        loaded = load_post_folder(spark, input_dir, delivery_path).posts
        storage.save(
            loaded.filter(F.col("id").isNull()), f"{delivery_path}/rejected_posts"
        )
        dedup_order = [F.desc("file_id"), F.desc("path"), F.desc("item_no")]
        incoming = first_per_key(
            loaded.filter(F.col("id").isNotNull()), ["id"], dedup_order
        )
        merged = merge_posts(self._version(spark, latest_version), incoming)
        return storage.save(merged, f"{self.path}/posts/version={version}")

    def _latest(self, spark: SparkSession) -> int | None:
        return storage.latest_complete_partition(spark, f"{self.path}/posts", "version")

    def _version(self, spark: SparkSession, version: int | None) -> DataFrame:
        if version is not None:
            return spark.read.schema(POST_SCHEMA).parquet(
                f"{self.path}/posts/version={version}"
            )
        if self.initial is not None:
            return self.initial.select(*POST_FIELDS)
        return storage.create_empty_df(spark, POST_SCHEMA)
