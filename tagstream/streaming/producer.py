"""Producer that sends indexed posts to a topic in batches and resumes from its logged progress."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.columns import int_div, rate
from tagstream.functions.times import (
    TICK_SECONDS,
    align_tick,
    instant,
    iso_label,
    seconds_between,
)
from tagstream.operators.enrich import Batching, Clock, enrich
from tagstream.operators.messages import encode
from tagstream.operators.metrics import summarise_runs
from tagstream.operators.ordered import first_per_key
from tagstream.schemas import POST_FIELDS, TABLE_SCHEMAS
from tagstream.session import get_shuffle_partitions
from tagstream.sources import storage
from tagstream.sources.epoch_table import EpochTable
from tagstream.sources.json_files import load_post_folder, with_file_order_index
from tagstream.sources.topics import SendError, Topic

FIRST_ROUND_BATCHES = 2
TARGET_ROUND_DURATION = timedelta(seconds=TICK_SECONDS)

_ROUND_GROWTH_FACTOR = 8
_WORK_TO_OVERHEAD_RATIO = 4
# A failed round is logged as one attempt, whose batch size must fit in a 32-bit integer.
_MAX_POSTS_PER_ROUND = 2**31 - 1
# Staged posts are partitioned by index range so that each round can use partition pruning.
_POSTS_PER_STAGING_PARTITION = 1_000_000
_POSTS_PER_CHUNK = 10_000
_MICROSECOND = timedelta(microseconds=1)
_ATTEMPT_SCHEMA = TABLE_SCHEMAS["send_batches"]
# Additional log columns that hold the delivery state after each attempt.
_STATE_SCHEMA = "next_attempt long, next_batch long, sent long, n_posts long, rate double, sizes string"

_logger = logging.getLogger(__name__)


def _fetch_post_range(staged_posts: DataFrame, indexes: range) -> DataFrame:
    """Read an index range of posts into sorted partitions, regardless of the storage layout.

    Posts are distributed in contiguous chunks, so a large round uses all tasks and a small one
    avoids many tiny writes to the topic.
    """
    posts = staged_posts.filter(
        F.col("shelf").between(
            indexes[0] // _POSTS_PER_STAGING_PARTITION,
            indexes[-1] // _POSTS_PER_STAGING_PARTITION,
        )
        & F.col("index").between(indexes[0], indexes[-1])
    )
    n_tasks = min(
        get_shuffle_partitions(staged_posts.sparkSession),
        len(indexes) // _POSTS_PER_CHUNK,
    )
    if n_tasks < 2:
        return posts.coalesce(1).sortWithinPartitions("index")
    partition_id = (int_div("index", _POSTS_PER_CHUNK) % n_tasks).cast("int")
    return posts.repartitionById(n_tasks, partition_id).sortWithinPartitions("index")


@dataclass
class _ProducerRun:
    """State of a single producer run, including its progress in delivering ``n_posts``."""

    number: int
    began: datetime
    n_posts: int
    next_attempt: int = 0
    next_batch: int = 0
    sent: int = 0

    def __post_init__(self) -> None:
        self.first_attempt, self.sent_before = self.next_attempt, self.sent


@dataclass(frozen=True)
class Producer:
    """Publishes one dataset to ``topic`` and writes its log and reports under ``output``.

    Batches are sent in rounds (waves), each a single parallel Spark job. The first round has
    ``wave_batches`` batches, and later rounds are resized to take about ``wave_time`` (None
    disables resizing). Each round is logged after the topic responds, so delivery is at least once
    and a failure costs a few seconds of work. If the topic raises :class:`SendError`, the batches
    before the failed one are acknowledged. Any other error makes the round one failed attempt.

    Failed batches are resent with a new timestamp, up to ``retries`` consecutive times before the
    error is raised. Timestamps and batch sizes are derived from the attempt number. Without a
    ``clock``, timestamps begin at the start of the round and are a microsecond apart. The log uses
    wall-clock times unless ``timed_by_clock`` is set, in which case an attempt takes one clock step.
    """

    topic: Topic
    output: str
    clock: Clock | None = None
    batching: Batching = Batching()
    wave_batches: int = FIRST_ROUND_BATCHES
    wave_time: timedelta | None = TARGET_ROUND_DURATION
    retries: int = 0
    timed_by_clock: bool = False

    def send(self, posts: DataFrame, stop_at_batch: int | None = None) -> None:
        """Send the unacknowledged batches of ``posts``, which must have a zero-based ``index``.

        If the run fails, its :meth:`statistics` are saved before the error is raised.
        """
        spark = posts.sparkSession
        observation = Observation()
        partitioned_posts = posts.select(
            "index",
            *POST_FIELDS,
            int_div("index", _POSTS_PER_STAGING_PARTITION).alias("shelf"),
        )
        staging_path = storage.new_scratch_path(spark, "outbox")
        staged_posts = storage.save(
            partitioned_posts.observe(observation, F.count("*").alias("n")),
            staging_path,
            "shelf",
        )
        run = self._begin_run(spark, observation.get["n"])
        n_batches = self.wave_batches
        n_failures = 0
        min_duration = timedelta.max
        stop_at_batch = run.n_posts if stop_at_batch is None else stop_at_batch
        while run.sent < run.n_posts and run.next_batch < stop_at_batch:
            round_start = datetime.now(timezone.utc)
            sent_before = run.sent
            error = self._send_wave(
                run, staged_posts, min(n_batches, stop_at_batch - run.next_batch)
            )
            n_failures = n_failures * (run.sent == sent_before) + (error is not None)
            if n_failures > self.retries:
                self.statistics(spark)
                raise error
            if self.wave_time is not None and error is None:
                duration = datetime.now(timezone.utc) - round_start
                min_duration = min(min_duration, duration)
                n_batches = self._resized(n_batches, duration, min_duration)

    def send_files(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Ingest JSON array files into ``output``, send the posts and return :meth:`statistics`."""
        self.send(
            with_file_order_index(load_post_folder(spark, input_dir, self.output).posts)
        )
        return self.statistics(spark)

    def attempts(self, spark: SparkSession) -> DataFrame:
        """Return all attempts, including failures, as a ``send_batches`` table for the audits."""
        return self._log.read(spark).select(*_ATTEMPT_SCHEMA.names)

    def acknowledged(self, spark: SparkSession) -> DataFrame:
        """Return the :meth:`attempts` that the topic acknowledged."""
        return self.attempts(spark).filter("acked")

    def progress(self, spark: SparkSession) -> DataFrame:
        """Return the delivery progress at each topic response. Safe to call during a send.

        ``tick`` is the response time, floored to five seconds. ``rate`` is the average since the
        run started, and ``batch_size`` is the size of the last attempt.
        """
        log = self._log.read(spark).withColumn("tick", align_tick("finished_at"))
        return first_per_key(log, ["finished_at"], [F.desc("attempt_id")]).select(
            "attempt_id",
            "tick",
            "sent",
            (F.col("n_posts") - F.col("sent")).alias("remaining"),
            (100 * F.col("sent") / F.col("n_posts")).alias("percent_done"),
            "rate",
            "batch_size",
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Save and return each run's total, failures, runtime, rate and last batch size."""
        return storage.save(
            summarise_runs(self.attempts(spark)), f"{self.output}/statistics"
        )

    @property
    def _log(self) -> EpochTable:
        return EpochTable(
            f"{self.output}/attempts", f"{_ATTEMPT_SCHEMA.toDDL()}, {_STATE_SCHEMA}"
        )

    def _resized(
        self, n_batches: int, duration: timedelta, min_duration: timedelta
    ) -> int:
        """Return the next round's batch count, treating ``min_duration`` as the fixed overhead."""
        target_duration = max(self.wave_time, _WORK_TO_OVERHEAD_RATIO * min_duration)
        scale_factor = (target_duration - min_duration) / max(
            duration - min_duration, _MICROSECOND
        )
        target_batches = round(n_batches * min(scale_factor, _ROUND_GROWTH_FACTOR))
        return max(
            min(target_batches, _MAX_POSTS_PER_ROUND // max(self.batching.sizes)),
            self.wave_batches,
        )

    def _begin_run(self, spark: SparkSession, n_posts: int) -> _ProducerRun:
        """Register a new run before it sends anything, since it may never deliver a batch."""
        resume_state = ()
        if self._log.next_epoch(spark):
            last_attempt = self._log.read(spark).orderBy(F.desc("attempt_id")).first()
            if (last_attempt.n_posts, last_attempt.sizes) != (
                n_posts,
                str(list(self.batching.sizes)),
            ):
                raise ValueError(
                    f"{self.output} is the log of other batch sizes or other posts"
                )
            resume_state = (
                last_attempt.next_attempt,
                last_attempt.next_batch,
                last_attempt.sent,
            )
        runs_dir = f"{self.output}/runs"
        run_id = len(storage.glob_names(spark, f"{runs_dir}/*")) + 1
        storage.make_folder(spark, f"{runs_dir}/{run_id}")
        return _ProducerRun(run_id, datetime.now(timezone.utc), n_posts, *resume_state)

    def _send_wave(
        self, run: _ProducerRun, staged_posts: DataFrame, n_batches: int
    ) -> Exception | None:
        """Publish and log the next batches, and return the error if one of them failed."""
        batch_start = self.batching.start
        first_attempt = run.next_attempt
        # Shift the indexes past failed attempts so that batch numbers equal attempt numbers.
        index_offset = batch_start(first_attempt) - run.sent
        end_attempt = min(
            first_attempt + n_batches, self.batching.count(run.n_posts + index_offset)
        )
        posts = _fetch_post_range(
            staged_posts,
            range(run.sent, min(batch_start(end_attempt) - index_offset, run.n_posts)),
        )
        posts = posts.withColumn("index", F.col("index") + index_offset)

        round_start = datetime.now(timezone.utc)
        error = None
        clock = self.clock or Clock(
            round_start - first_attempt * _MICROSECOND, _MICROSECOND
        )
        messages = encode(enrich(posts, clock, self.batching), "batch_no", "pos")
        try:
            self.topic.publish(messages.withColumnRenamed("batch_no", "attempt_id"))
            failed_attempts = range(end_attempt, end_attempt)
        except SendError as exc:
            error, failed_attempts = exc, range(exc.attempt_id, exc.attempt_id + 1)
        except Exception as exc:
            error, failed_attempts = exc, range(first_attempt, end_attempt)

        spark = staged_posts.sparkSession
        log_rows = self._log_rows(
            spark, run, failed_attempts, error, clock, round_start
        )
        self._log.write(log_rows, self._log.next_epoch(spark))
        run.sent = min(batch_start(failed_attempts.start) - index_offset, run.n_posts)
        run.next_attempt, run.next_batch = (
            failed_attempts.stop,
            run.next_batch + failed_attempts.start - first_attempt,
        )
        self._announce(
            run, batch_start(end_attempt) - batch_start(end_attempt - 1), error
        )
        return error

    def _log_rows(
        self,
        spark: SparkSession,
        run: _ProducerRun,
        failed_attempts: range,
        error: Exception | None,
        clock: Clock,
        round_start: datetime,
    ) -> DataFrame:
        """Build a round's log rows: one per acknowledged attempt and one for all failed ones."""
        first_attempt = run.next_attempt
        batch_start = self.batching.start_of
        attempt_id = F.col("id")
        index_offset = self.batching.start(first_attempt) - run.sent
        acked = attempt_id < failed_attempts.start
        next_attempt = F.when(acked, attempt_id + 1).otherwise(failed_attempts.stop)
        start_index = batch_start(attempt_id) - index_offset
        end_index = F.least(
            batch_start(next_attempt) - index_offset, F.lit(run.n_posts)
        )
        sent = F.when(acked, end_index).otherwise(start_index)
        batch_no = attempt_id + (run.next_batch - first_attempt)
        if self.timed_by_clock:
            timestamps = map(
                clock.stamp,
                (F.lit(run.first_attempt).cast("long"), attempt_id, next_attempt),
            )
        else:
            timestamps = map(
                instant, (run.began, round_start, datetime.now(timezone.utc))
            )
        run_started_at, started_at, finished_at = timestamps
        columns = {
            "attempt_id": attempt_id,
            "run_id": F.lit(run.number).cast("long"),
            "run_total": F.lit(run.n_posts - run.sent_before).cast("long"),
            "batch_no": batch_no.cast("int"),
            "batch_size": (end_index - start_index).cast("int"),
            "streaming_timestamp": iso_label(clock.stamp(attempt_id)),
            "started_at": started_at,
            "finished_at": finished_at,
            "acked": acked,
            "error_text": F.when(~acked, repr(error)),
            "next_attempt": next_attempt,
            "next_batch": batch_no + acked.cast("long"),
            "sent": sent,
            "n_posts": F.lit(run.n_posts).cast("long"),
            "rate": rate(
                sent - run.sent_before, seconds_between(run_started_at, finished_at)
            ),
            "sizes": F.lit(str(list(self.batching.sizes))),
        }
        return spark.range(
            first_attempt,
            failed_attempts.start + bool(failed_attempts),
            numPartitions=1,
        ).withColumns(columns)

    @staticmethod
    def _announce(run: _ProducerRun, batch_size: int, error: Exception | None) -> None:
        if error:
            _logger.warning("Sending failed: %r", error)
        _logger.info(
            "%d sent, %d remaining (%.1f %% done), %.0f a second, in batches of %d",
            run.sent,
            run.n_posts - run.sent,
            100 * run.sent / run.n_posts,
            (run.sent - run.sent_before)
            / (datetime.now(timezone.utc) - run.began).total_seconds(),
            batch_size,
        )
