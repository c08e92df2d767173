"""Topic offset analysis: end offsets, committed offsets, consumer lag and offset gaps."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import total
from tagstream.functions.times import instant, next_tick
from tagstream.operators.ordered import fixed_width_bucket, with_running_aggregate
from tagstream.operators.tags import explode_tags, parse_message_tags
from tagstream.sources.storage import stage


def end_offsets(messages: DataFrame, before: datetime | None = None) -> DataFrame:
    """Return ``(partition_id, next_offset)`` for a consumer subscribing now or at ``before``."""
    offset = F.col("msg_offset")
    skipped = (
        offset
        if before is None
        else F.when(F.col("appended_at") < instant(before), offset)
    )
    return messages.groupBy("partition_id").agg(
        F.coalesce(F.max(skipped) + 1, F.min(offset)).alias("next_offset")
    )


def _latest_offset(group_id: str) -> Column:
    """Aggregate to a consumer group's latest committed offset, breaking ties by highest offset."""
    commit = F.when(
        F.col("group_id") == group_id, F.struct("committed_at", "next_offset")
    )
    return F.max(commit)["next_offset"]


def get_committed_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return ``(partition_id, next_offset)`` for each partition with a commit from the group."""
    group_commits = commits.filter(F.col("group_id") == group_id)
    return group_commits.groupBy("partition_id").agg(
        _latest_offset(group_id).alias("next_offset")
    )


def counts_by_group(
    messages: DataFrame, commits: DataFrame, **groups: str
) -> DataFrame:
    """Count tags in the messages each consumer group has consumed, in a single pass.

    ``groups`` maps output column names to consumer group ids.
    """
    committed_offsets = stage(
        commits.groupBy("partition_id").agg(
            *(_latest_offset(group_id).alias(name) for name, group_id in groups.items())
        )
    )
    consumed = (
        messages.join(committed_offsets, "partition_id")
        .withColumns({name: F.col("msg_offset") < F.col(name) for name in groups})
        .filter(F.array_contains(F.array(*groups), True))
    )
    return (
        explode_tags(consumed, *groups, tags=parse_message_tags())
        .groupBy("hashtag")
        .agg(*(F.count_if(name).alias(name) for name in groups))
    )


def compute_commit_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each distinct commit with the end offset at commit time, its lag and a rewind flag.

    Commits and messages are unioned into one timeline per partition, where the end offset is a
    running maximum. This avoids joining commits to messages.
    """
    history = with_running_aggregate(
        commits.select(
            "group_id", "partition_id", "committed_at", "next_offset"
        ).distinct(),
        "previous",
        F.max,
        F.struct("committed_at", "next_offset"),
        order=["committed_at", "next_offset"],
        slices=F.unix_seconds("committed_at"),
        within=["group_id", "partition_id"],
        include_current=False,
    )
    is_rewind = F.coalesce(
        F.col("next_offset") < F.col("previous.next_offset"), F.lit(False)
    )
    appends = messages.groupBy(
        "partition_id", F.col("appended_at").alias("committed_at")
    ).agg((F.max("msg_offset") + 1).alias("end_offset"))
    timeline = with_running_aggregate(
        history.withColumn("rewound", is_rewind)
        .drop("previous")
        .unionByName(appends, allowMissingColumns=True),
        "end_offset",
        F.max,
        "end_offset",
        order=["committed_at", F.col("group_id").isNotNull()],
        slices=F.unix_seconds("committed_at"),
        within=["partition_id"],
    )
    lag = F.col("end_offset") - F.col("next_offset")
    return timeline.filter(F.col("group_id").isNotNull()).select(
        "group_id",
        "partition_id",
        "committed_at",
        "next_offset",
        "end_offset",
        F.when(lag < 0, 0).otherwise(lag).alias("offset_lag"),
        "rewound",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the timestamps of the adjacent messages."""
    with_previous = with_running_aggregate(
        messages.select("partition_id", "msg_offset", "appended_at"),
        "below",
        F.max,
        F.struct("msg_offset", "appended_at"),
        order=["msg_offset"],
        slices=fixed_width_bucket("msg_offset"),
        within=["partition_id"],
        include_current=False,
    )
    first_missing = F.col("below.msg_offset") + 1
    return with_previous.filter(first_missing < F.col("msg_offset")).select(
        "partition_id",
        first_missing.alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - first_missing).alias("n_missing"),
        F.col("below.appended_at").alias("time_before"),
        F.col("appended_at").alias("time_after"),
    )


def compute_partition_loads(messages: DataFrame) -> DataFrame:
    """Compute message count, byte count and skew per partition and tick.

    Skew is the ratio to the mean load over all topic partitions, including those idle in that tick.
    """
    loads = stage(
        messages.groupBy(next_tick("appended_at").alias("tick"), "partition_id").agg(
            F.count("*").alias("n_messages"),
            total(F.octet_length("value")).alias("n_bytes"),
        )
    )
    n_partitions = loads.select("partition_id").distinct().count()

    def skew(load_col: str) -> Column:
        tick_total = F.sum(load_col).over(Window.partitionBy("tick"))
        return F.try_divide(n_partitions * F.col(load_col), tick_total)

    return loads.withColumns(
        {"message_skew": skew("n_messages"), "byte_skew": skew("n_bytes")}
    )
