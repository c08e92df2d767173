"""A counter's tasks per micro-batch stay bounded in a Spark session tuned for large tables."""

from dataclasses import replace
from pathlib import Path

import pytest

from tagstream.plans import counting, publishing
from tagstream.sources.replay import create_scratch_topic
from tagstream.streaming.consumer import Consumer
from tagstream.streaming.positions import OffsetTrackingCounts
from tagstream.streaming.snapshots import RankedCounts
from tests.support import messages, rows

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
JOBS = [
    counting.stream_intake_log,
    publishing.files_to_ranked_counts,
    counting.stream_snapshot_status,
    counting.stream_hashtag_counts,
    counting.stream_counts_after_restart,
    counting.live_tick_reports,
    counting.stream_group_resume,
    counting.stream_report_from_commits,
]


@pytest.fixture
def wide(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, "40")
    yield spark
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


def state_partitions(counter):
    return len(list(Path(counter.checkpoint).glob("state/0/[0-9]*")))


@pytest.mark.parametrize("job", JOBS)
def test_state_partitions_are_capped_with_many_shuffle_partitions(
    wide, odd_dir, monkeypatch, job
):
    started_counters = []
    original_start = Consumer.start

    def spy_start(counter, *args, **kwargs):
        started_counters.append(counter)
        return original_start(counter, *args, **kwargs)

    monkeypatch.setattr(Consumer, "start", spy_start)
    job(wide, odd_dir)
    assert max(map(state_partitions, started_counters)) == 8
    assert wide.conf.get(SHUFFLE_PARTITIONS_KEY) == "40"


def test_restart_from_checkpoint_preserves_partitions_and_counts(wide):
    topic = create_scratch_topic(wide)
    initial_counter = RankedCounts.in_scratch(wide, partitions=11)
    for n, counter in enumerate(
        [initial_counter, replace(initial_counter, partitions=None)]
    ):
        topic.append(messages(wide, [list("abcdef")], first_offset=n))
        counter.drain(counter.subscribe(wide, topic, "earliest"))
    assert state_partitions(counter) == 11
    assert rows(counter.result(wide).drop("rank")) == [(tag, 2) for tag in "abcdef"]


@pytest.mark.parametrize(
    "job",
    [
        publishing.files_to_ranked_counts,
        counting.stream_snapshot_status,
        counting.stream_hashtag_counts,
        counting.stream_counts_after_restart,
        counting.live_tick_reports,
        counting.stream_group_resume,
        counting.stream_report_from_commits,
    ],
)
def test_state_partitions_are_capped_on_large_cluster(wide, odd_dir, monkeypatch, job):
    started_counters = []
    original_start = Consumer.start

    def spy_start(counter, *args, **kwargs):
        started_counters.append(counter)
        return original_start(counter, *args, **kwargs)

    monkeypatch.setattr(Consumer, "start", spy_start)
    monkeypatch.setattr(type(wide.sparkContext), "defaultParallelism", 200)
    job(wide, odd_dir)
    assert max(map(state_partitions, started_counters)) == 16


@pytest.mark.parametrize("kind", [RankedCounts, OffsetTrackingCounts])
def test_checkpoint_with_many_partitions_resumes_with_fewer_tasks(
    wide, monkeypatch, kind
):
    task_counts = []
    original_publish = RankedCounts.publish

    def spy_publish(counter, counts, epoch):
        task_counts.append(counts.rdd.getNumPartitions())
        return original_publish(counter, counts, epoch)

    monkeypatch.setattr(RankedCounts, "publish", spy_publish)
    tags = [f"tag{n:03}" for n in range(200)]
    topic = create_scratch_topic(wide)
    initial_counter = kind.in_scratch(wide, partitions=24)
    for n, partitions in enumerate([24, None, 3]):
        counter = replace(initial_counter, partitions=partitions)
        topic.append(messages(wide, [tags], first_offset=n))
        counter.drain(counter.subscribe(wide, topic, "earliest"))
    assert task_counts == [24, 16, 3]
    assert state_partitions(counter) == 24
    assert rows(counter.result(wide).drop("rank")) == [(tag, 3) for tag in tags]
