"""Repair a faulty delivery by reconciling a consumer's stored counts with the source dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import total
from tagstream.operators.messages import decode
from tagstream.operators.ordered import first_per_key, with_index
from tagstream.operators.tags import tag_counts
from tagstream.schemas import MESSAGE_SCHEMA, only
from tagstream.sources import storage
from tagstream.sources.epoch_table import EpochTable
from tagstream.streaming.end_to_end import CountMismatchError
from tagstream.streaming.producer import Producer


def _sum_count_deltas(changes: DataFrame) -> DataFrame:
    return changes.groupBy("hashtag").agg(F.sum("count").alias("count"))


def open_count_table(path: str) -> EpochTable:
    """Open a tag count table that stores count deltas per epoch."""
    return EpochTable(path, "hashtag string, count long", _sum_count_deltas)


def _find_missing_and_extra(
    posts: DataFrame, received: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Match on id and tags, and return the missing posts and the unmatched or duplicate records."""
    posts, records = (
        df.withColumn("pairing", F.struct("id", "hashtags")) for df in (posts, received)
    )
    first_arrivals = first_per_key(records, ["pairing"], ["arrival_no"])
    matched = storage.stage(first_arrivals.join(posts, "pairing", "left_semi"))
    missing_posts = posts.join(matched, "pairing", "left_anti").drop("pairing")
    return missing_posts, received.exceptAll(matched.select(*received.columns))


def _resend(missing_posts: DataFrame, producer: Producer) -> DataFrame:
    """Publish the posts and return their acknowledged messages, read back from the topic."""
    spark = missing_posts.sparkSession
    producer.send(with_index(storage.stage(missing_posts), "seq"))
    schema = only(MESSAGE_SCHEMA, "streaming_timestamp", "hashtags")
    messages = decode(producer.topic.read(spark), schema=schema)
    return messages.join(
        producer.acknowledged(spark), "streaming_timestamp", "left_semi"
    )


def repair_counts(
    posts: DataFrame, received: DataFrame, count_table: EpochTable, producer: Producer
) -> DataFrame:
    """Resend missing ``posts``, retract extra ``received`` records and correct ``count_table``.

    Returns ``(hashtag, count_before, retracted, added, count_after)``. Extra records are saved to
    ``surplus`` under the producer's output. The correction is a single epoch of the table (see
    :func:`open_count_table`), written only if the corrected counts match the dataset's. Rerunning
    with the same producer is idempotent: it sends nothing and rewrites the same epoch.
    """
    spark = posts.sparkSession
    marker_dir = f"{producer.output}/corrects"
    epoch = int(
        next(
            iter(storage.glob_names(spark, f"{marker_dir}/*")),
            count_table.next_epoch(spark),
        )
    )
    missing_posts, extra_records = _find_missing_and_extra(posts, received)
    count_dfs = {
        "count_before": count_table.unmerged(spark, before=epoch),
        "retracted": tag_counts(
            storage.save(extra_records, f"{producer.output}/surplus")
        ),
        "added": tag_counts(_resend(missing_posts, producer)),
        "expected": tag_counts(posts),
    }
    combined = storage.create_empty_df(spark, "hashtag string")
    for name, df in count_dfs.items():
        combined = combined.unionByName(
            df.withColumnRenamed("count", name), allowMissingColumns=True
        )
    totals = storage.stage(
        combined.groupBy("hashtag").agg(*(total(c).alias(c) for c in count_dfs))
    )
    delta = F.col("added") - F.col("retracted")
    if mismatches := totals.filter(
        F.col("count_before") + delta != F.col("expected")
    ).take(5):
        raise CountMismatchError(
            f"repaired and dataset counts would differ, such as {mismatches}"
        )

    storage.make_folder(spark, f"{marker_dir}/{epoch}")
    count_table.write(totals.withColumn("count", delta).filter("count <> 0"), epoch)
    repaired_counts = count_table.read(spark, before=epoch + 1).toDF(
        "tag", "count_after"
    )
    report = totals.join(repaired_counts, F.col("hashtag").eqNullSafe(F.col("tag")))
    return report.drop("expected", "tag")
