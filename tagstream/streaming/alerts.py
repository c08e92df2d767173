"""Alerting consumers for tag count milestones, heavy hitters and overdue batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagstream.functions.columns import typed_literal, total
from tagstream.operators.audits import count_on_time_arrivals
from tagstream.operators.balance import skew_aware_join
from tagstream.operators.ordered import with_quantile_buckets
from tagstream.operators.sketches import frequent_items
from tagstream.operators.tags import explode_tags, tag_counts
from tagstream.sources import storage
from tagstream.sources.epoch_table import EpochTable
from tagstream.streaming.consumer import Consumer, cached
from tagstream.streaming.tables import TableConsumer

MILESTONES = [10**power for power in range(1, 19)]


def _find_milestone_buckets(bucketed_df: DataFrame, totals: DataFrame) -> DataFrame:
    """Find the buckets in which a tag's running count reaches a new power of ten.

    Returns the ``(hashtag, slice)`` key as ``stretch`` and the starting count as ``before``, found
    by subtracting the current and later buckets from the final counts in ``totals``.
    """
    reverse_window = Window.partitionBy("hashtag").orderBy(F.desc_nulls_first("slice"))
    count_before = F.col("before")
    count_after = F.col("before") + F.col("count")
    return (
        tag_counts(bucketed_df, "slice")
        .unionByName(totals, allowMissingColumns=True)
        .withColumn(
            "before", F.sum(F.coalesce("total", -F.col("count"))).over(reverse_window)
        )
        .filter(
            F.length(count_after.cast("string")) > F.length(count_before.cast("string"))
        )
        .select(F.struct("hashtag", "slice").alias("stretch"), "before")
    )


def _find_milestone_arrivals(
    bucketed_df: DataFrame, milestone_buckets: DataFrame
) -> DataFrame:
    """Find the milestone arrivals in ``milestone_buckets``, counting duplicates together."""
    running_window = Window.partitionBy("stretch").orderBy("arrival_no")
    count_after = F.col("after")
    reached_milestones = F.filter(
        typed_literal(MILESTONES, "array<long>"),
        lambda m: m.between(count_after - F.col("count") + 1, count_after),
    )
    return (
        explode_tags(bucketed_df, "slice", "arrival_no", "received_at")
        .withColumn("stretch", F.struct("hashtag", "slice"))
        .join(milestone_buckets, "stretch")
        .groupBy("stretch", "before", "arrival_no", "received_at")
        .count()
        .withColumn("after", F.col("before") + F.sum("count").over(running_window))
        .select(
            "stretch.hashtag", F.explode(reached_milestones).alias("milestone"), "*"
        )
    )


class MilestoneAlerts(TableConsumer):
    """Emits an alert for the arrival at which a tag's running count reaches 10, 100, 1000, etc.

    Micro-batches must be in ``arrival_no`` order; an out-of-order batch fails the query. Running
    counts are kept in the state store, and each micro-batch is bucketed by arrival to find where a
    tag reaches a milestone. Only those buckets are sorted, which avoids the skew of a per-key
    stateful function processing a hot tag in a single task.
    """

    schema = "hashtag string, milestone long, arrival_no long, received_at timestamp"

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrivals = stream.select("arrival_no", "received_at", "hashtags")
        totals = tag_counts(arrivals).withColumnRenamed("count", "total")
        return totals.unionByName(arrivals, allowMissingColumns=True)

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        is_total = F.col("total").isNotNull()
        with cached(batch):
            self._check_order(batch, epoch)
            bucketed_df = with_quantile_buckets(batch.filter(~is_total), "arrival_no")
            totals = batch.filter(is_total).select("hashtag", "total")
            with cached(
                _find_milestone_buckets(bucketed_df, totals)
            ) as milestone_buckets:
                # Materialize the cache so Spark can choose a broadcast join from the actual size.
                milestone_buckets.count()
                self.table.write(
                    _find_milestone_arrivals(bucketed_df, milestone_buckets), epoch
                )

    def merge(self, df: DataFrame) -> DataFrame:
        return df

    def _check_order(self, batch: DataFrame, epoch: int) -> None:
        """Save the ``arrival_no`` high-water mark; raise if the batch starts below the last one."""
        spark = batch.sparkSession
        path_prefix = f"{self.output}/reached/epoch="
        previous_df = storage.read_or_empty(
            spark, f"{path_prefix}{epoch - 1}", "reached long"
        )
        combined_df = batch.select("arrival_no").unionByName(
            previous_df, allowMissingColumns=True
        )
        batch_min, previous_max, new_max = combined_df.agg(
            F.min("arrival_no"),
            F.max("reached"),
            F.max(F.coalesce("arrival_no", "reached")),
        ).first()
        if None not in (batch_min, previous_max) and batch_min < previous_max:
            raise ValueError(
                f"arrivals are out of order: {batch_min} came after {previous_max}"
            )
        high_water_mark = storage.create_single_row_df(
            spark, reached=F.lit(new_max).cast("long")
        )
        storage.save(high_water_mark, f"{path_prefix}{epoch}")


@dataclass(frozen=True)
class HeavyHitterTags(Consumer):
    """Tracks tags with at least a ``share`` of all occurrences, using ``capacity`` counters.

    The only state carried between micro-batches is the counters and the exact total. Counts are
    underestimated by at most ``1 / capacity`` of the total, which the threshold accounts for.
    """

    share: float = 0.005
    capacity: int = 2000

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("hashtags").writeStream.foreachBatch(self._update)

    def result(self, spark: SparkSession) -> DataFrame:
        """Return ``(hashtag, approx_count, n_total)`` for tags that may have reached the share."""
        state = self._state(
            spark,
            storage.latest_complete_partition(spark, f"{self.output}/state", "epoch"),
        )
        threshold = (self.share - 1 / self.capacity) * F.col("n_total")
        heavy_hitters = state.filter(F.col("count") >= threshold)
        return heavy_hitters.withColumnRenamed("count", "approx_count")

    def _state(self, spark: SparkSession, epoch: int | None) -> DataFrame:
        schema = "hashtag string, count long, n_total long"
        if epoch is None:
            return storage.create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(f"{self.output}/state/epoch={epoch}")

    def _update(self, batch: DataFrame, epoch: int) -> None:
        state = self._state(batch.sparkSession, epoch - 1 if epoch else None)
        with cached(
            tag_counts(batch).filter(F.col("hashtag").isNotNull())
        ) as batch_counts:
            totals = batch_counts.agg(F.sum("count").alias("n")).union(
                state.agg(F.max("n_total"))
            )
            counters = frequent_items(
                batch_counts.union(state.drop("n_total")), self.capacity
            )
            storage.save(
                counters.withColumn("n_total", totals.agg(total("n")).scalar()),
                f"{self.output}/state/epoch={epoch}",
            )


def delivery_events(attempts: DataFrame, received: DataFrame) -> DataFrame:
    """Union acknowledged attempts and received records as input for :class:`OverdueBatchAlerts`."""
    acknowledged = attempts.filter("acked").select(
        "streaming_timestamp", "attempt_id", "run_id", "batch_size", "started_at"
    )
    arrivals = received.select(
        "streaming_timestamp", "arrival_no", "received_at"
    ).dropna()
    return acknowledged.unionByName(arrivals, allowMissingColumns=True)


@dataclass(frozen=True)
class OverdueBatchAlerts(TableConsumer):
    """Flags acknowledged batches that did not arrive in full within ``seconds`` of their start.

    The lag between the two streams is unbounded, which rules out a watermarked stream-stream join.
    Each micro-batch stores its events and recounts attempts with a matching ``streaming_timestamp``.
    """

    schema = "attempt_id long, run_id long, batch_size int, n_on_time long"

    seconds: int = 60

    @property
    def events(self) -> EpochTable:
        """The table of all :func:`delivery_events` processed so far."""
        schema = (
            "streaming_timestamp string, attempt_id long, run_id long, batch_size int, "
            "started_at timestamp, arrival_no long, received_at timestamp"
        )
        return EpochTable(f"{self.output}/events", schema)

    def upsert(self, batch: DataFrame, epoch: int) -> None:
        self.events.write(batch, epoch)
        events = self.events.read(batch.sparkSession, before=epoch + 1)
        if epoch:
            # Timestamps increase over time, so a lower bound lets the scan skip most history.
            timestamp_col = F.col("streaming_timestamp")
            recent_events = events.filter(
                timestamp_col >= batch.agg(F.min(timestamp_col)).first()[0]
            )
            affected_keys = batch.select(timestamp_col).distinct()
            events = skew_aware_join(
                recent_events, affected_keys, "streaming_timestamp", "left_semi"
            )
        is_attempt = F.col("attempt_id").isNotNull()
        attempts = events.filter(is_attempt)
        arrivals = events.filter(~is_attempt)
        self.table.write(
            count_on_time_arrivals(attempts, arrivals, self.seconds), epoch
        )

    def merge(self, df: DataFrame) -> DataFrame:
        attempts = df.groupBy("attempt_id", "run_id", "batch_size")
        return attempts.agg(F.max("n_on_time").alias("n_on_time"))

    def result(self, spark: SparkSession) -> DataFrame:
        """Return attempts with late or missing messages, counted in ``n_overdue``."""
        overdue_count = F.col("batch_size") - F.col("n_on_time")
        return (
            self.table.read(spark)
            .withColumn("n_overdue", overdue_count)
            .filter("n_overdue > 0")
        )
