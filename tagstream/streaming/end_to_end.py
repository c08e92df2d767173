"""Run the pipeline end to end and reconcile its counts with the input dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import total
from tagstream.operators.tags import tag_counts
from tagstream.sources import storage
from tagstream.sources.topics import MAX_OFFSETS_PER_TRIGGER
from tagstream.streaming.producer import Producer
from tagstream.streaming.snapshots import RankedCounts


class CountMismatchError(RuntimeError):
    """Raised when the consumer's counts do not match the input dataset."""


def publish_and_count(
    posts: DataFrame,
    producer: Producer,
    consumer: RankedCounts,
    limit: int | None = MAX_OFFSETS_PER_TRIGGER,
) -> DataFrame:
    """Publish posts numbered by ``index``, then count tags from the topic's earliest offsets.

    Returns the latest snapshot with each tag's ``dataset_count``, or raises if any count differs.
    In both cases the comparison is saved to ``comparison`` under the consumer's output directory.
    """
    spark = posts.sparkSession
    producer.send(posts)
    consumer.drain(consumer.subscribe(spark, producer.topic, "earliest", limit))
    expected = tag_counts(posts).withColumnRenamed("count", "dataset_count")
    comparison = storage.save(
        consumer.result(spark)
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("hashtag")
        .agg(
            F.max("rank").alias("rank"),
            total("count").alias("count"),
            total("dataset_count").alias("dataset_count"),
        )
        .select("rank", "hashtag", "count", "dataset_count"),
        f"{consumer.output}/comparison",
    )
    if mismatches := comparison.filter(F.col("count") != F.col("dataset_count")).take(
        5
    ):
        raise CountMismatchError(
            f"streamed and dataset counts differ, such as {mismatches}"
        )
    return comparison
