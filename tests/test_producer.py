import json
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

import pytest

from tagstream.operators import enrich
from tagstream.operators.audits import classify_send_attempts
from tagstream.operators.enrich import Batching
from tagstream.operators.messages import decode
from tagstream.operators.tags import tag_counts
from tagstream.plans.publishing import SEND_ATTEMPTS_SQL, publish_with_retries
from tagstream.sources.tables import read_table
from tagstream.sources.topics import FolderTopic, SendError
from tagstream.streaming.end_to_end import CountMismatchError, publish_and_count
from tagstream.streaming.producer import Producer
from tagstream.streaming.repair import open_count_table, repair_counts
from tagstream.streaming.snapshots import RankedCounts
from tests.flaky_topic import FlakyTopic
from tests.support import (
    UTC,
    assert_matches_sql,
    at,
    create_df,
    messages,
    rows,
    create_tagged_posts,
)

CLOCK = enrich.Clock(at("2024-02-01T00:00:00"))


@dataclass(frozen=True)
class LostAckTopic(FolderTopic):
    """Topic whose second publish writes the messages but times out before acknowledging them."""

    deliveries: list = field(default_factory=list)

    def publish(self, messages):
        super().publish(messages)
        self.deliveries.append(messages)
        if len(self.deliveries) == 2:
            raise TimeoutError


@dataclass(frozen=True)
class FullTopic(FolderTopic):
    """Topic that accepts the first 19 send attempts and raises SendError on the 20th."""

    def publish(self, messages):
        super().publish(messages.filter("attempt_id < 19"))
        if not messages.filter("attempt_id = 19").isEmpty():
            raise SendError("no room", 19)


@pytest.fixture
def posts(spark):
    return create_tagged_posts(spark, [["a"]] * 11).withColumnRenamed("seq", "index")


@pytest.fixture
def producer(tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    return Producer(topic, str(tmp_path / "log"), CLOCK, Batching([2]))


def read_sent_ids(spark, topic):
    return sorted(
        int(json.loads(row.value)["id"]) for row in topic.read(spark).collect()
    )


def test_batch_sizes_grow_to_maximum():
    assert Batching.growing().sizes[3:6] == (3375, 5062, 7593)
    assert Batching.growing().sizes[-2:] == (38436, 50000)
    assert Batching.growing(10, growth=1.0).sizes == (10,)


def test_batch_count_includes_partial_last_batch():
    assert [Batching([2, 3]).count(n) for n in range(10)] == [
        0,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
    ]
    assert Batching([1]).count(10**12) == 10**12


def test_schedule_repeats_last_batch_size(spark):
    positions = rows(enrich.with_batch_position(spark.range(9), "id", Batching([2, 3])))
    assert [row[1] for row in positions] == [0, 0, 1, 1, 1, 2, 2, 2, 3]
    assert [row[2] for row in positions] == [0, 1, 0, 1, 2, 0, 1, 2, 0]


def test_engagement_depends_on_batch_position(spark):
    cases = [
        (0, 0, 0, 0, 0, 0.0),
        (49, 10, 5, 59, 54, 0.113),
        (50, 10, 5, 60, 5, 0.065),
        (99, 500, 100, 599, 149, 0.748),
        (100, 10, 5, 10, 5, 0.015),
        (101, 2**31 - 1, None, 2**31, None, None),
    ]
    input_df = create_df(
        spark, [case[:3] for case in cases], "pos int, likes int, retweets int"
    )
    assert rows(enrich.viral_score(enrich.with_engagement_totals(input_df))) == cases


def test_restart_resends_only_unacknowledged_batches(spark, posts, producer):
    producer = replace(
        producer, topic=LostAckTopic(producer.topic.path), wave_time=None
    )
    with pytest.raises(TimeoutError):
        producer.send(posts)
    assert producer.acknowledged(spark).count() == 2

    producer.send(posts)
    producer.send(posts)
    assert read_sent_ids(spark, producer.topic) == sorted([*range(11), 4, 5, 6, 7])
    log = rows(producer.acknowledged(spark).select("batch_no", "run_id", "batch_size"))
    assert log == [(0, 1, 2), (1, 1, 2), (2, 2, 2), (3, 2, 2), (4, 2, 2), (5, 2, 1)]


def test_late_failure_with_default_settings_sends_no_duplicates(spark, tmp_path):
    posts = create_tagged_posts(spark, [None] * 20_000).withColumnRenamed(
        "seq", "index"
    )
    producer = Producer(FullTopic(str(tmp_path / "topic")), str(tmp_path / "log"))
    with pytest.raises(SendError):
        producer.send(posts)
    final_stats = spark.read.parquet(f"{producer.output}/statistics")
    assert rows(final_stats.select("sent", "remaining", "n_failed")) == [
        (19_000, 1000, 1)
    ]
    assert producer.progress(spark).count() >= 3
    assert "no room" in producer.attempts(spark).filter("not acked").first().error_text

    replace(producer, topic=FolderTopic(producer.topic.path)).send(posts)
    assert read_sent_ids(spark, producer.topic) == list(range(20_000))


def test_small_delivery_writes_single_ordered_segment(spark, posts, producer, tmp_path):
    replace(producer, wave_time=None, wave_batches=3).send(posts.repartition(4))
    assert len(list(tmp_path.glob("topic/delivery=*/*.parquet"))) == 2
    offsets_and_ids = rows(
        decode(producer.topic.read(spark), "msg_offset").select("msg_offset", "id")
    )
    assert offsets_and_ids == [(n, str(n)) for n in range(11)]


def test_retries_use_new_batch_ids_and_clock_based_batch_sizes(spark, posts, producer):
    clock = replace(CLOCK, step=timedelta(seconds=10))
    flaky = replace(
        producer, topic=FlakyTopic(producer.topic.path), clock=clock, retries=1
    )
    flaky = replace(flaky, batching=Batching([2, 4, 8]).paced(clock))
    with pytest.raises(SendError):
        flaky.send(posts)
    flaky.send(posts)
    log = flaky.attempts(spark).select(
        "attempt_id", "run_id", "batch_no", "batch_size", "acked"
    )
    assert [row[1:] for row in rows(log)] == [
        *[(1, 0, 2, False)] * 2,
        *[
            (2, 0, 2, True),
            (2, 1, 4, False),
            (2, 1, 4, True),
            (2, 2, 4, True),
            (2, 3, 1, True),
        ],
    ]
    assert read_sent_ids(spark, flaky.topic) == sorted([*range(11), 0, 0, 2, 3])
    assert decode(flaky.topic.read(spark)).select("batch_id").distinct().count() == 15


def test_send_attempts_on_flaky_topic_match_reference_sql(spark, data_dir, tmp_path):
    topic = FlakyTopic(str(tmp_path / "topic"))
    report = publish_with_retries(read_table(spark, data_dir, "posts"), topic)
    assert_matches_sql(report, data_dir, SEND_ATTEMPTS_SQL)


def test_send_attempts_reflect_topic_acknowledgements(spark, producer):
    report = publish_with_retries(
        create_tagged_posts(spark, [None] * 1500), producer.topic
    )
    attempts = rows(report.select("attempt_no", "acked", "n_in_topic"))
    assert attempts == [(1, True, 1000), (2, True, 500)]


def test_repair_validates_counts_and_is_idempotent(spark, producer, tmp_path):
    dataset = create_tagged_posts(spark, [["a"], ["lost"]])
    received = create_df(
        spark, [{"arrival_no": 1, "id": "0", "hashtags": ["a"]}] * 2, "received_posts"
    )
    counts = open_count_table(str(tmp_path / "counts"))
    with pytest.raises(CountMismatchError):
        repair_counts(dataset, received, counts, producer)
    counts.write(tag_counts(received), 0)
    for _ in range(2):
        report = repair_counts(dataset, received, counts, producer)
        assert rows(report) == [("a", 2, 1, 0, 1), ("lost", 0, 0, 1, 1)]
        assert rows(counts.read(spark)) == [("a", 1), ("lost", 1)]
    assert read_sent_ids(spark, producer.topic) == [1]
    assert spark.read.parquet(f"{producer.output}/surplus").count() == 1


def test_empty_run_still_increments_run_id(spark, posts, producer):
    producer.send(posts, stop_at_batch=0)
    producer.send(posts)
    assert rows(producer.acknowledged(spark).groupBy("run_id").count()) == [(2, 6)]


def test_restart_rejects_changed_batch_sizes(posts, producer):
    producer.send(posts, stop_at_batch=1)
    with pytest.raises(ValueError, match="other batch sizes"):
        replace(producer, batching=Batching([3])).send(posts)


def test_timestamps_progress_and_statistics_use_wall_clock(spark, posts, producer):
    start_time = datetime.now(UTC)
    replace(producer, clock=None, wave_batches=4).send(posts)
    end_time = datetime.now(UTC)

    received = decode(producer.topic.read(spark)).withColumnRenamed("id", "arrival_no")
    timestamps = [
        at(text) for (text,) in rows(received.select("streaming_timestamp").distinct())
    ]
    assert (
        len(timestamps) == 6
        and start_time < min(timestamps) < max(timestamps) < end_time
    )
    audit = classify_send_attempts(producer.acknowledged(spark), received)
    assert rows(audit.groupBy("status").count()) == [("complete", 6)]

    progress = producer.progress(spark).drop("tick", "rate")
    assert rows(progress) == [(3, 8, 3, 800 / 11, 2), (5, 11, 0, 100.0, 1)]
    stats = producer.statistics(spark).first()
    assert (stats.sent, stats.remaining, stats.last_batch_size) == (11, 0, 1)
    assert 0 < stats.runtime_seconds < (end_time - start_time).total_seconds()
    assert stats.rate == 11 / stats.runtime_seconds


def test_unexpected_message_raises_count_mismatch(spark, posts, producer):
    producer.topic.append(messages(spark, [[None]]))
    with pytest.raises(CountMismatchError):
        publish_and_count(posts, producer, RankedCounts.in_scratch(spark))
