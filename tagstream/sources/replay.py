"""Backfill helpers that replay stored rows to a streaming job as if they were live data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tagstream.functions.columns import ColumnOrName, as_column
from tagstream.sources import storage
from tagstream.sources.topics import FolderTopic


def split_by_range(df: DataFrame, key: ColumnOrName, parts: int) -> list[DataFrame]:
    """Split ``df`` into ``parts`` consecutive ranges of the non-null integer ``key``."""
    key_col = as_column(key)
    probs = [i / parts for i in range(1, parts)]
    boundaries = (
        df.select(key_col.alias("key")).approxQuantile("key", probs, 0.01)
        if probs
        else []
    )
    splits = []
    for boundary in boundaries:
        splits.append(df.filter(key_col < boundary))
        df = df.filter(key_col >= boundary)
    return [*splits, df]


def replay(df: DataFrame, key: ColumnOrName, parts: int = 2) -> Iterator[DataFrame]:
    """Replay ``df`` in batches ordered by ``key``, yielding the stream after each batch.

    Files that arrive together are unordered, so the consumer should catch up after each batch.
    """
    spark = df.sparkSession
    replay_dir = storage.new_scratch_path(spark, "replay")
    for batch in split_by_range(df, key, parts):
        batch.write.mode("append").parquet(replay_dir)
        yield spark.readStream.schema(df.schema).parquet(replay_dir)


def create_scratch_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in the shared scratch space."""
    return FolderTopic(storage.new_scratch_path(spark, "topic"))
