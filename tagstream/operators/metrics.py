"""Delivery progress, throughput and latency metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import (
    ColumnOrName,
    int_div,
    prevent_pushdown,
    rate,
    total,
)
from tagstream.functions.times import (
    TICK_SECONDS,
    align_tick,
    next_tick,
    parse_time,
    seconds_between,
)
from tagstream.operators.ordered import (
    fixed_width_bucket,
    nth_value,
    with_running_aggregate,
    with_cumulative_counts,
)

LATENCY_PERCENTILES = (50, 95, 99)


def _distinct_timestamped_arrivals(received: DataFrame, *keep_cols: str) -> DataFrame:
    """Deduplicate arrivals and drop those without a valid batch timestamp."""
    batch_time = prevent_pushdown(parse_time("streaming_timestamp")).alias("stamp")
    return (
        received.select("arrival_no", batch_time, *keep_cols)
        .dropna(subset="stamp")
        .distinct()
    )


def infer_send_batches(received: DataFrame) -> DataFrame:
    """Reconstruct send batches ``(stamp, batch_size)`` from the received records."""
    return (
        _distinct_timestamped_arrivals(received)
        .groupBy("stamp")
        .agg(F.count("*").alias("batch_size"))
    )


def summarise_ingestion(batches: DataFrame) -> DataFrame:
    """Summarise batches ``(stamp, batch_size)`` in one row, with zeros for empty input."""
    totals = batches.agg(
        F.sum("batch_size").alias("n_messages"),
        F.count("*").alias("n_batches"),
        seconds_between(F.min("stamp"), F.max("stamp")).alias("runtime_seconds"),
        F.max_by("batch_size", "stamp").alias("last_batch_size"),
    ).fillna(0)
    return totals.select(
        "n_messages",
        "n_batches",
        "runtime_seconds",
        rate("n_messages", "runtime_seconds").alias("rate"),
        "last_batch_size",
    )


def with_running_total_by_tick(
    ticks: DataFrame, name: str, value: ColumnOrName
) -> DataFrame:
    """Add the inclusive running total of ``value``. Expects one row per ``tick``."""
    bucket = fixed_width_bucket(F.unix_seconds("tick"))
    return with_running_aggregate(
        ticks, name, F.sum, value, order=["tick"], slices=bucket
    )


def ingest_progress(
    batches: DataFrame, target: int, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Report progress towards ``target`` messages at the end of each tick interval with batches.

    ``batches`` has columns ``(stamp, batch_size)``. In the result, ``rate`` is the average
    throughput since the first batch and ``batch_size`` is the size of the latest batch.
    """
    ticks = batches.groupBy(next_tick("stamp", tick_seconds).alias("tick")).agg(
        F.sum("batch_size").alias("n"),
        F.max_by("batch_size", "stamp").alias("batch_size"),
    )
    start_time = batches.agg(F.min("stamp")).scalar()
    return (
        with_running_total_by_tick(ticks, "sent", "n")
        .withColumns({"goal": F.lit(target), "began": start_time})
        .select(
            "tick",
            "sent",
            (F.col("goal") - F.col("sent")).alias("remaining"),
            F.try_divide(100 * F.col("sent"), "goal").alias("percent_done"),
            rate("sent", seconds_between("began", "tick")).alias("rate"),
            "batch_size",
        )
    )


def summarise_runs(attempts: DataFrame) -> DataFrame:
    """Summarise each producer run in a send log. Only acknowledged batches count as sent."""
    last_seen = F.max(F.greatest("started_at", "finished_at"))
    runs = attempts.groupBy("run_id").agg(
        total(F.when(F.col("acked"), F.col("batch_size"))).alias("sent"),
        F.max("run_total").alias("goal"),
        F.count_if(~F.col("acked")).alias("n_failed"),
        seconds_between(F.min("started_at"), last_seen).alias("runtime_seconds"),
        F.max_by("batch_size", F.struct("started_at", "attempt_id")).alias(
            "last_batch_size"
        ),
    )
    return runs.select(
        "run_id",
        "sent",
        (F.col("goal") - F.col("sent")).alias("remaining"),
        "n_failed",
        "runtime_seconds",
        rate("sent", "runtime_seconds").alias("rate"),
        "last_batch_size",
    )


def latency_by_minute(received: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per minute of the batch timestamp.

    Latency is the time from batch timestamp to arrival, in microseconds.
    """
    latency_histogram = (
        _distinct_timestamped_arrivals(received, "received_at")
        .groupBy(
            align_tick("stamp", 60).alias("minute_start"),
            (F.unix_micros("received_at") - F.unix_micros("stamp")).alias("delay"),
        )
        .agg(F.count("*").alias("n"))
    )
    percentiles = [
        nth_value("delay", int_div(F.col("n_group") * percent + 99, 100)).alias(
            f"p{percent}_us"
        )
        for percent in LATENCY_PERCENTILES
    ]
    return (
        with_cumulative_counts(latency_histogram, ["minute_start"], "delay")
        .groupBy("minute_start")
        .agg(
            F.sum("n").alias("n_messages"),
            total(F.when(F.col("delay") < 0, F.col("n"))).alias("n_early"),
            *percentiles,
            F.max("delay").alias("max_us"),
        )
    )
