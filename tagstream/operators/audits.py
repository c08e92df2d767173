"""Reconcile received records against stored posts, the send log and the enrichment formulas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.columns import finite_or_null, prevent_pushdown, total
from tagstream.functions.payloads import encode_json
from tagstream.functions.times import MICROS_PER_SECOND
from tagstream.operators.balance import skew_aware_join
from tagstream.operators.enrich import with_engagement_totals, viral_score
from tagstream.operators.ordered import fixed_width_bucket, with_running_aggregate
from tagstream.schemas import POST_FIELDS

SCORE_TOLERANCE = 1e-6

_BATCH_ID_PATTERN = r"\A[0-9]+\.[0-9]+-([0-9]{1,9})\z"


def _content_digest() -> Column:
    """Hash a post's fields with SHA-256, so comparisons shuffle 32 bytes instead of the text."""
    return F.unhex(F.sha2(encode_json(*POST_FIELDS), 256))


def find_delivery_errors(posts: DataFrame, received: DataFrame) -> DataFrame:
    """Return ids that are ``missing``, ``unknown``, ``changed`` or ``duplicated`` on arrival."""
    arrivals = (
        received.filter(F.col("id").isNotNull())
        .select("id", "arrival_no", _content_digest().alias("digest"))
        .distinct()
        .groupBy("id")
        .agg(
            F.count("*").alias("n_received"),
            F.min("digest").alias("lowest"),
            F.max("digest").alias("highest"),
        )
    )
    stored = posts.select("id", _content_digest().alias("digest"))
    digest = F.col("digest")
    status = (
        F.when(F.col("n_received").isNull(), "missing")
        .when(digest.isNull(), "unknown")
        .when((F.col("lowest") != digest) | (F.col("highest") != digest), "changed")
        .when(F.col("n_received") > 1, "duplicated")
    )
    return (
        stored.join(arrivals, "id", "full")
        .select(
            "id", status.alias("status"), F.zeroifnull("n_received").alias("n_received")
        )
        .filter(F.col("status").isNotNull())
    )


def classify_send_attempts(attempts: DataFrame, received: DataFrame) -> DataFrame:
    """Classify attempts as complete, lost, leaked or failed, matching arrivals by timestamp."""
    arrivals = received.groupBy("streaming_timestamp").agg(
        F.count_distinct("arrival_no").alias("n_received")
    )
    n_received = F.zeroifnull("n_received")
    status = (
        F.when(F.col("acked") & (n_received >= F.col("batch_size")), "complete")
        .when(F.col("acked"), "lost")
        .when(n_received > 0, "leaked")
        .otherwise("failed")
    )
    return skew_aware_join(attempts, arrivals, "streaming_timestamp", "left").select(
        "attempt_id",
        "run_id",
        "batch_size",
        n_received.alias("n_received"),
        status.alias("status"),
    )


def count_on_time_arrivals(
    attempts: DataFrame, received: DataFrame, seconds: int
) -> DataFrame:
    """Count each attempt's arrivals within ``seconds`` of its start as ``n_on_time``.

    Arrivals are matched by batch timestamp. The result is the cumulative count at the end of the
    period minus the count just before it, which avoids a many-to-many join when attempts share
    a timestamp.
    """
    arrival_us = F.unix_micros("received_at").alias("at")
    arrivals = received.groupBy("streaming_timestamp", arrival_us).agg(
        F.count_distinct("arrival_no").alias("n")
    )
    start_us = F.unix_micros("started_at")
    tolerance_us = seconds * MICROS_PER_SECOND
    bounds = F.array(
        F.struct((start_us - tolerance_us - 1).alias("at"), F.lit(-1).alias("sign")),
        F.struct((start_us + tolerance_us).alias("at"), F.lit(1).alias("sign")),
    )
    attempts = attempts.withColumn(
        "period", F.struct("streaming_timestamp", "started_at")
    )
    periods = attempts.select("period", "streaming_timestamp", "started_at").distinct()
    boundary_events = periods.select("period", "streaming_timestamp", F.inline(bounds))
    timeline = with_running_aggregate(
        arrivals.unionByName(boundary_events, allowMissingColumns=True),
        "so_far",
        F.sum,
        "n",
        order=["at", F.asc_nulls_first("sign")],
        slices=fixed_width_bucket("at"),
        within=["streaming_timestamp"],
    )
    counts = (
        timeline.filter(F.col("sign").isNotNull())
        .groupBy("period")
        .agg(total(F.col("sign") * F.col("so_far")).alias("n_on_time"))
    )
    attempts_with_counts = skew_aware_join(attempts, counts, "period")
    return attempts_with_counts.select(
        "attempt_id", "run_id", "batch_size", "n_on_time"
    )


def find_enrichment_errors(received: DataFrame) -> DataFrame:
    """Return arrivals that violate the enrichment formulas, with the first invalid field."""
    records = received.withColumns(
        {
            "pos": F.regexp_extract("batch_id", _BATCH_ID_PATTERN, 1).try_cast("int"),
            "given": F.struct("total_likes", "total_retweets", "viral_score"),
        }
    )
    expected = viral_score(with_engagement_totals(records))
    score = F.col("viral_score")
    actual_score = F.col("given.viral_score").cast("double")
    score_matches = F.coalesce(
        F.abs(finite_or_null(actual_score) - score) <= SCORE_TOLERANCE * F.abs(score),
        actual_score.isNull() & score.isNull(),
    )
    reason = F.when(F.col("pos").isNull(), "batch_id")
    for name in ("total_likes", "total_retweets"):
        reason = reason.when(~F.col(name).eqNullSafe(F.col("given")[name]), name)
    reason = prevent_pushdown(reason.when(~score_matches, "viral_score")).alias(
        "reason"
    )
    return (
        expected.select("arrival_no", "id", reason).dropna(subset="reason").distinct()
    )
